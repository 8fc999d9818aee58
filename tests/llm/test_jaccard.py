import math
import random
import re
from collections import defaultdict
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorferry.llm import frames, queries, verification
from sensorferry.llm.components import connected_components
from sensorferry.llm.hashing import shingle_hashes, normalized_code_points
from sensorferry.llm.jaccard import jaccard_classes, deduplicate_by_class
from sensorferry.llm.lsh_forest import Forest
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    create_corpus_df,
    generate_text,
    stored_rows,
    with_conflicting_columns,
)


def brute_force_clusters(texts):
    shingles, neighbors = {}, defaultdict(set)
    for doc_id, text in texts.items():
        words = re.findall(r"\w+", text.casefold()) or [text]
        shingles[doc_id] = {
            " ".join(words[i : i + 5]) for i in range(max(1, len(words) - 4))
        }
    for a, b in combinations(shingles, 2):
        if 5 * min(len(shingles[a]), len(shingles[b])) >= 4 * max(
            len(shingles[a]), len(shingles[b])
        ):
            if 9 * len(shingles[a] & shingles[b]) >= 4 * (
                len(shingles[a]) + len(shingles[b])
            ):
                neighbors[a].add(b)
                neighbors[b].add(a)
    cluster_ids = {}
    for root in sorted(shingles):
        stack = [root]
        while stack:
            if (doc_id := stack.pop()) not in cluster_ids:
                cluster_ids[doc_id] = root
                stack += neighbors[doc_id]
    return sorted(
        (doc_id, cluster_ids[doc_id], len(neighbors[doc_id])) for doc_id in shingles
    )


def test_sample_documents_match_brute_force(spark, tables):
    expected = brute_force_clusters(
        {row["doc_id"]: row["text"] for row in stored_rows(tables, "documents")}
    )
    assert collect_sorted_rows(queries.jaccard_join(spark, tables)) == expected


def test_oversized_groups_count_each_link_exactly_once(spark, monkeypatch):
    monkeypatch.setattr(verification, "BLOCK_TEXTS", 8)
    monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
    rng = random.Random(0)
    base_words = generate_text(1, 120).split()
    chain_words = generate_text(2, 400).split()
    variants = [
        " ".join(f"v{n}" if rng.random() < 0.012 else word for word in base_words)
        for n in range(80)
    ]
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    prefixed = [
        f"{generate_text(3, 100)} {generate_text(100 + n, 25)}" for n in range(60)
    ]
    templated = [
        f"{generate_text(4, size)} no{n} {generate_text(5, size)}"
        for size in (15, 60)
        for n in range(20)
    ]
    blank_template = f"{generate_text(4, 15)} {generate_text(5, 15)}"
    suffixed = [
        f"{' '.join(base_words)} {' '.join(f's{n}x{i}' for i in range(20))}"
        for n in range(12)
    ]
    texts = variants + chain + prefixed + templated + templated[15:25] + suffixed
    texts += [prefixed[0] + " more", blank_template]
    rng.shuffle(texts)
    clustered_df = jaccard_classes(documents(spark, texts)).select(
        "doc_id", "class_id", "n_links"
    )
    assert collect_sorted_rows(clustered_df) == brute_force_clusters(
        dict(enumerate(texts))
    )


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    long_text = generate_text(9, 150_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "?"),
        (4, "Two words"),
        (None, "two, WORDS"),
        (None, "alone"),
    ]
    rows += [
        (5, "twice"),
        (5, "twice"),
        (5, "same id"),
        (6, long_text),
        (7, long_text + " end"),
    ]
    rows += [(8, "a b c d e f g h"), (9, "a b c d e f g h i"), (10, "a b c d e f g")]
    clustered_df = jaccard_classes(
        with_conflicting_columns(create_corpus_df(spark, "documents", rows))
    )
    assert collect_sorted_rows(clustered_df, "doc_id", "class_id", "n_links") == [
        *((None, None, 0), (None, 4, 1), (1, 1, 1), (2, 1, 1), (3, 3, 0), (4, 4, 1)),
        *(
            (5, 5, 0),
            (5, 5, 1),
            (5, 5, 1),
            (6, 6, 1),
            (7, 6, 1),
            (8, 8, 1),
            (9, 8, 1),
            (10, 10, 0),
        ),
    ]
    assert_conflicting_columns_preserved(clustered_df)
    retained_ids = [
        doc_id
        for (doc_id,) in collect_sorted_rows(
            deduplicate_by_class(clustered_df), "doc_id"
        )
    ]
    assert retained_ids == [None, 1, 3, 4, 5, 5, 6, 8, 10]


def test_handles_empty_table(spark):
    assert deduplicate_by_class(jaccard_classes(documents(spark, []))).collect() == []


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.text())
def test_tokenization_matches_word_regex(text):
    assert "".join(map(chr, normalized_code_points(text))) == " ".join(
        re.findall(r"\w+", text.casefold())
    )


def test_anagrams_and_reordered_words_have_distinct_hashes():
    words = ["".join(letters) for letters in product("abcdefgh", repeat=6)]
    assert len(shingle_hashes(" ".join(words), 1)) == len(words)
    assert (
        len(
            {
                shingle_hashes(" ".join(ngram), 5)[0]
                for ngram in product("abcde", repeat=5)
            }
        )
        == 5**5
    )


def test_prefix_shortening_stops_at_target_recall_and_skips_high_collision_trees():
    forest, pair_counts = Forest(), np.zeros((32, 9))
    pair_counts[:8, :8] = 10**6
    depths = forest.prefix_depths(pair_counts, 0.8, 0.9999)
    assert depths[:8] == [8] * 8 and max(depths[8:]) < 8
    assert 0.00008 < math.prod(1 - 0.8**depth for depth in depths) <= 0.0001
    assert forest.prefix_depths(pair_counts, 1.0, 0.9999) == [8] * 32
    with pytest.raises(ValueError):
        forest.prefix_depths(pair_counts, 0.3, 0.9999)


def test_intersection_sizes_are_exact_across_column_chunks(monkeypatch):
    monkeypatch.setattr(verification, "_COLUMNS_AT_ONCE", 7)
    rng = random.Random(0)
    sets = [set(rng.sample(range(60), size)) for size in range(0, 40, 3)]
    actual = verification.compute_intersection_sizes(
        [np.array(sorted(values), np.int64) for values in sets]
    )
    assert actual.tolist() == [[len(a & b) for b in sets] for a in sets]


def test_shuffled_chain_forms_single_component(spark):
    nodes = random.Random(0).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])] + [
        (51, 50),
        (60, 60),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "node long, root long")
    )
    assert collect_sorted_rows(components_df) == [
        (node, 0) for node in range(1, 40)
    ] + [(51, 50)]
