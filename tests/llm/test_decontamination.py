"""The benchmark items and their misspelled copies are synthetic test data."""

import random

import numpy as np
import pytest

from sensorferry.llm import queries
from sensorferry.llm.decontamination import MatchConfig, find_leaks, normalized
from tests.helpers import get_executed_plan, collect_sorted_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    edit_distance,
    create_corpus_df,
    add_typos,
    generate_text,
    stored_rows,
    with_conflicting_columns,
)


def substring_edit_distances(passages, text):
    """Return each passage's minimum edit distance to a substring of the text, using full DP."""
    text_chars = np.array([*text])
    columns = np.arange(len(text) + 1)
    costs = np.zeros((len(passages), len(columns)), int)
    for chars in np.array([[*passage] for passage in passages]).T:
        updated = costs + 1
        updated[:, 1:] = np.minimum(
            updated[:, 1:], costs[:, :-1] + (chars[:, None] != text_chars)
        )
        costs = np.minimum.accumulate(updated - columns, axis=1) + columns
    assert costs[0].min() == edit_distance(passages[0], text, True)
    return costs.min(axis=1).tolist()


def brute_force_leaks(text, items, config):
    leaks = []
    for item_id, item in enumerate(map(normalized, items)):
        length = min(len(item), config.passage_chars)
        passages = [
            item[start : start + length] for start in range(len(item) - length + 1)
        ]
        distances = substring_edit_distances(passages, normalized(text))
        matches = [edits for edits in distances if edits <= config.budget(length)]
        if matches:
            leaks.append((item_id, min(matches), len(matches) / len(passages)))
    return leaks


@pytest.mark.parametrize(
    "matching, block_chars",
    [(MatchConfig(), 10**6), (MatchConfig(40, 0.15, 4, 20), 120)],
)
def test_find_leaks_matches_brute_force_alignment(spark, matching, block_chars):
    rng = random.Random(0)
    items = [generate_text(n, num_words) for n, num_words in enumerate([6, 11, 13, 16])]
    texts = [
        f"{generate_text(-n, n % 3)} {add_typos(rng, items[n % 4], n % 13)} {generate_text(500 + n, n % 5)}"
        for n in range(10, 114)
    ]
    benchmark_df = create_corpus_df(spark, "benchmark", enumerate(items))
    actual = collect_sorted_rows(
        find_leaks(documents(spark, texts), benchmark_df, matching, block_chars)
    )
    expected = [brute_force_leaks(text, items, matching) for text in texts]
    assert [[tuple(leak) for leak in row[-1]] for row in actual] == expected
    assert 20 < sum(map(bool, expected)) < len(texts)


@pytest.mark.parametrize("chars, typos", [(80, 0), (80, 3), (90, 4)])
def test_detects_excerpts_at_any_item_offset(spark, chars, typos):
    rng = random.Random(0)
    items = [generate_text(1, 30), "na no kata " * 14]
    texts = [
        f"{generate_text(start, start % 3, 'bb')} {add_typos(rng, item[start : start + chars], typos)}"
        for item in items
        for start in range(40)
    ]
    leaks_df = find_leaks(
        documents(spark, texts), create_corpus_df(spark, "benchmark", enumerate(items))
    )
    leaks = [
        [tuple(leak) for leak in row[1]]
        for row in collect_sorted_rows(leaks_df, "doc_id", "leaks")
    ]
    assert all(leaks)
    assert leaks == [brute_force_leaks(text, items, MatchConfig()) for text in texts]


@pytest.mark.parametrize("block_chars", [10**6, 20])
def test_short_items_require_full_match_and_are_reported_separately(spark, block_chars):
    items = ["Who wrote Kanora?", "今日は雨が降る。", "who wrote kanora", "?!"]
    texts = [
        "So: WHO wrote\nKanora",
        "彼は今日は雨が降ると言った",
        "who wrote kanoras",
        "?!",
        None,
    ]
    benchmark_df = create_corpus_df(spark, "benchmark", enumerate(items))
    leaks_df = find_leaks(
        documents(spark, texts), benchmark_df, block_chars=block_chars
    )
    actual = [
        row[1:]
        for row in collect_sorted_rows(leaks_df, "doc_id", "short_leaks", "leaks")
    ]
    assert actual == [([0, 2], []), ([1], [])] + [([], [])] * 3


def test_flags_exactly_the_sample_documents_containing_benchmark_items(spark, tables):
    items = [normalized(row["text"]) for row in stored_rows(tables, "benchmark")]
    texts = {
        row["doc_id"]: normalized(row["text"])
        for row in stored_rows(tables, "documents")
    }
    report_df = queries.decontamination(spark, tables)
    assert get_executed_plan(report_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(report_df)
    assert dict(collect_sorted_rows(report_df, "doc_id", "contaminated")) == {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }


def test_handles_edge_case_rows_and_empty_tables(spark):
    item = generate_text(1, 40)
    filler = generate_text(2, 90_000, "bb")
    items = [(1, item), (1, item), (None, "z" * 200), (3, None), (4, ""), (5, "yes")]
    benchmark_df = create_corpus_df(spark, "benchmark", items)
    texts = [
        None,
        "",
        "yes",
        f"{filler} {item} {filler}",
        item.upper().replace(" ", ",\n"),
    ]
    texts += ["z" * 9_000, item[:110]]
    leaks_df = find_leaks(
        with_conflicting_columns(documents(spark, texts)), benchmark_df
    )
    leaks = [
        [tuple(leak) for leak in row[1]]
        for row in collect_sorted_rows(leaks_df, "doc_id", "leaks")
    ]
    assert leaks[:6] == [[], [], [], [(1, 0, 1.0)], [(1, 0, 1.0)], [(None, 0, 1.0)]]
    assert 0 < leaks[6][0][2] < 0.5
    assert_conflicting_columns_preserved(leaks_df)

    assert find_leaks(documents(spark, []), benchmark_df).collect() == []
    no_leaks_df = find_leaks(
        documents(spark, [item] * 2), create_corpus_df(spark, "benchmark", [])
    )
    assert collect_sorted_rows(no_leaks_df, "leaks") == [([],)] * 2
