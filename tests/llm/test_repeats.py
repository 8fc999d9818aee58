import random
import re
from collections import Counter
from hashlib import sha256
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorferry.llm import bwt, frames, queries, repeats
from sensorferry.llm.repeats import remove_repeats
from sensorferry.sources.tables import table_location
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    create_corpus_df,
    generate_text,
    stored_rows,
    with_conflicting_columns,
)

BYTE_STRINGS = st.lists(st.sampled_from(b"ab\0\xff"), max_size=30).map(bytes)


def brute_force_repeats(texts, window):
    """Return the removed spans and retained bytes for each text."""
    counts = Counter(
        hash(t[i : i + window]) for t in texts for i in range(len(t) - window + 1)
    )
    results = []
    for text in texts:
        mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if counts[hash(text[i : i + window])] > 1:
                mask[i : i + window] = b"\1" * window
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), mask.__getitem__)
            if is_removed
        ]
        retained = bytes(byte for byte, is_removed in zip(text, mask) if not is_removed)
        results.append(([(run[0], run[-1] + 1) for run in runs], retained))
    return results


def brute_force_passages(texts, window):
    """Return the byte spans covered by repeated word n-grams in each text."""
    ngrams_by_text = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in map(bytes.split, texts)
    ]
    counts = Counter(ngram for ngrams in ngrams_by_text for ngram in ngrams)
    results = []
    for text, ngrams in zip(texts, ngrams_by_text):
        words, spans = list(re.finditer(rb"\S+", text)), []
        for ngram, first, last in zip(ngrams, words, words[window - 1 :]):
            if counts[ngram] > 1:
                overlaps = spans and first.start() < spans[-1][1]
                spans.append(
                    (spans.pop()[0] if overlaps else first.start(), last.end())
                )
        results.append(spans)
    return results


def assert_passages_match_brute_force(spark, texts, min_bytes, min_words):
    deduplicated_df = remove_repeats(documents(spark, texts), min_bytes, min_words)
    actual = collect_sorted_rows(
        deduplicated_df, "doc_id", "removed", "kept", "passages"
    )
    encoded = [(text or "").encode() for text in texts]
    assert [row[1:3] for row in actual] == brute_force_repeats(encoded, min_bytes)
    assert [row[3] for row in actual] == brute_force_passages(encoded, min_words)


def assert_matches_brute_force(spark, texts, window):
    actual = collect_sorted_rows(
        remove_repeats(documents(spark, texts), window), "doc_id", "removed", "kept"
    )
    expected = brute_force_repeats([(text or "").encode() for text in texts], window)
    assert [
        ([tuple(span) for span in spans], retained) for _, spans, retained in actual
    ] == expected


@settings(max_examples=200, deadline=None, derandomize=True)
@given(st.lists(BYTE_STRINGS, min_size=1, max_size=5))
def test_bwt_merge_sorts_all_suffixes_and_returns_lcp_array(strings):
    shards = [np.array([*string, 256 + n]) for n, string in enumerate(strings)]
    suffix_arrays = [bwt.suffix_array(shard) for shard in shards]
    suffixes = [
        shard[i:].tolist()
        for shard, offsets in zip(shards, suffix_arrays)
        for i in offsets
    ]
    interleave, lcp = bwt.merge(
        [shard[offsets - 1] for shard, offsets in zip(shards, suffix_arrays)], 64
    )
    merged = [suffixes[i] for i in interleave]
    assert merged == sorted(suffixes)
    assert lcp.tolist() == [len(commonprefix(pair)) for pair in zip(merged, merged[1:])]


@settings(max_examples=200, deadline=None, derandomize=True)
@given(st.lists(BYTE_STRINGS, min_size=1, max_size=6), st.integers(1, 9), st.booleans())
def test_repeated_spans_match_brute_force(strings, window, duplicate_first):
    weights = [1 + duplicate_first] + [1] * (len(strings) - 1)
    expected = brute_force_repeats(strings + strings[:duplicate_first], window)[
        : len(strings)
    ]
    actual = bwt.repeated_spans([strings[:2], [], strings[2:]], weights, window)
    assert actual == [spans for spans, _ in expected]


def test_sample_documents_match_brute_force(spark, tables):
    texts = {
        row["doc_id"]: row["text"].encode() for row in stored_rows(tables, "documents")
    }
    passages = dict(zip(texts, brute_force_passages(texts.values(), 51)))
    assert collect_sorted_rows(queries.suffix_dedup(spark, tables)) == sorted(
        (
            doc_id,
            len(text),
            len(text) - len(retained),
            len(spans),
            sha256(retained).hexdigest(),
        )
        + (sum(end - start for start, end in passages[doc_id]),)
        for (doc_id, text), (spans, retained) in zip(
            texts.items(), brute_force_repeats(texts.values(), 400)
        )
    )


def test_passage_over_50_words_below_byte_threshold_is_reported_but_not_removed(
    spark, tmp_path
):
    passage_51 = " ".join(f"é{n}" for n in range(51))
    passage_50 = " ".join(f"w{n}" for n in range(50))
    texts = [
        f"one {passage_51} two",
        f"three\n{passage_51}",
        f"four {passage_50} five",
        f"six {passage_50}",
        None,
    ]
    documents(spark, texts).write.parquet(table_location(str(tmp_path), "documents"))
    report_df = queries.suffix_dedup(spark, str(tmp_path))
    num_bytes = len(passage_51.encode())
    expected = [(0, 0, num_bytes), (1, 0, num_bytes), (2, 0, 0), (3, 0, 0), (4, 0, 0)]
    assert (
        collect_sorted_rows(report_df, "doc_id", "n_removed", "n_passage_bytes")
        == expected
    )


def test_passages_match_whole_words_regardless_of_whitespace(spark):
    first = generate_text(1, 51)
    second = generate_text(2, 51)
    long_text = generate_text(3, 34_000)
    texts = [None, "", " \n" * 300, f"\t{first}\n", first.replace(" ", " \r\n")]
    texts += [second, f"x{second}", f"{second}x", "a " * 51, "b " * 52, "c\0 é " * 200]
    texts += [
        f"{generate_text(4, 51)} and {generate_text(4, 51)}",
        generate_text(5, 60),
        generate_text(5, 60),
    ]
    texts += [long_text, " ".join(long_text.split()[32_740:32_840])]
    assert_passages_match_brute_force(spark, texts, 400, 51)


def test_repartitioning_skewed_passages_preserves_matches(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CROWDED_BYTES", 60)
    monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
    rng = random.Random(0)
    passage = list("cdefghijklmnopqr")

    def generate_noise():
        return rng.choices(["a", "b", "ab"], [5, 5, 1], k=rng.randrange(20))

    texts = [
        " ".join(generate_noise() + passage[rng.randrange(12) :] + generate_noise())
        for _ in range(150)
    ]
    # Twelve one-letter words span 23 bytes, so some byte- and word-level segments are identical.
    assert_passages_match_brute_force(spark, texts, 23, 12)


def test_passages_handle_conflicting_columns_empty_tables_and_zero_min_words(spark):
    assert_conflicting_columns_preserved(
        remove_repeats(
            with_conflicting_columns(documents(spark, ["a a a"])), min_words=2
        )
    )
    assert (
        remove_repeats(documents(spark, []), min_words=2).select("passages").collect()
        == []
    )
    with pytest.raises(ValueError, match="min_words"):
        remove_repeats(documents(spark, []), min_words=0)


def test_handles_boundaries_overlaps_and_long_texts(spark):
    first = generate_text(1, 100)[:400]
    second = generate_text(2, 100)[:400]
    long_text = generate_text(3, 30_000)
    texts = [None, "", f"<{first}>", f"[{first}]", f"<{second[1:]}>", f"[{second[1:]}]"]
    texts += ["x" * 400, "y" * 401, "abc" * 134, "def" * 135, "z" * 100_000]
    texts += [
        second[:200],
        second[200:],
        f"á{generate_text(4, 90)}é",
        f"š{generate_text(4, 90)}è",
    ]
    assert_matches_brute_force(
        spark, [*texts, long_text, long_text[32_500:33_300]], 400
    )


def test_repartitioning_skewed_anchors_preserves_matches(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CROWDED_BYTES", 60)
    monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
    rng = random.Random(0)
    passage = generate_text(1, 6)

    def generate_noise():
        return "".join(rng.choices("ab", k=rng.randrange(40)))

    texts = [
        generate_noise() + passage[rng.randrange(30) :] + generate_noise()
        for _ in range(150)
    ]
    assert_matches_brute_force(spark, texts, 24)


def test_handles_null_ids_duplicates_conflicting_columns_and_empty_tables(spark):
    duplicate_text = generate_text(1, 100)
    unique_text = generate_text(2, 100)
    docs_df = create_corpus_df(
        spark,
        "documents",
        [(1, duplicate_text), (1, duplicate_text), (1, unique_text), (None, "short")],
    )
    deduplicated_df = remove_repeats(with_conflicting_columns(docs_df))
    expected = [(None, b"short"), (1, b""), (1, b""), (1, unique_text.encode())]
    assert collect_sorted_rows(deduplicated_df, "doc_id", "kept") == expected
    assert_conflicting_columns_preserved(deduplicated_df)
    assert remove_repeats(documents(spark, [])).collect() == []
