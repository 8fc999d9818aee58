"""The license notices and their misspellings are synthetic test data."""

import random

import duckdb

from sensorferry.llm import queries
from sensorferry.llm.licenses import scan_licenses
from sensorferry.llm.queries_sql import BASE_LICENSE_PLACES
from tests.helpers import get_executed_plan, collect_sorted_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    edit_distance,
    add_typos,
    generate_text,
    with_conflicting_columns,
)


def collect_notices(spark, texts, **options):
    scanned_df = scan_licenses(documents(spark, texts), **options)
    return [
        notices for _, notices in collect_sorted_rows(scanned_df, "doc_id", "notices")
    ]


def test_exact_match_positions_in_sample_documents_match_sql(spark, tables):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{tables}/documents.parquet").create_view("documents")
        expected = connection.sql(BASE_LICENSE_PLACES)
        report_df = queries.license_scan(spark, tables)
        assert get_executed_plan(report_df).count(
            "ArrowEvalPython"
        ) == 1 and "Exchange" not in get_executed_plan(report_df)
        assert collect_sorted_rows(report_df, *expected.columns) == sorted(
            expected.fetchall()
        )
    for base_labels, labels, score in collect_sorted_rows(
        report_df, "base_labels", "labels", "score"
    ):
        assert set(base_labels.split(",")) <= {"", *labels.split(",")}
        assert (0 < score <= 1) == bool(labels)


def test_span_offsets_refer_to_original_text(spark):
    text = "日誌 É.\nReleased UNDER the  M1T-Licence; see CC BY-NC-SA."
    (notices,) = collect_notices(spark, [text])
    assert [(n.label, n.edits, n.word, text[n.start : n.end]) for n in notices] == [
        ("mit", 2, 3, "UNDER the  M1T-Licence"),
        ("cc-by-nc", 0, 8, "CC BY-NC"),
    ]


def test_similar_phrases_do_not_cause_false_positives(spark):
    texts = [
        "Apache License, Version 1.1",
        "under the BSD license",
        "acc by nc",
        "cc by ncé",
    ]
    *unmatched, lgpl_notices = collect_notices(
        spark, [*texts, "GNU Lesser General Public License"]
    )
    assert unmatched == [[]] * 4
    assert [notice.label for notice in lgpl_notices] == ["lgpl"]


def test_seed_filtered_search_matches_brute_force(spark):
    rng = random.Random(0)
    phrase = "released into the public domain"
    texts = [f"it is {add_typos(rng, phrase, n % 6, 'xe t')} now" for n in range(200)]
    expected = []
    for words in map(str.split, texts):
        ngrams = (" ".join(words[a:b]) for b in range(len(words) + 1) for a in range(b))
        candidates = [ngram for ngram in ngrams if abs(len(ngram) - len(phrase)) <= 3]
        min_edits = min(
            (edit_distance(phrase, ngram, False) for ngram in candidates), default=4
        )
        expected.append([min_edits] if min_edits <= 3 else [])
    actual = collect_notices(spark, texts, notices={phrase: "free"})
    assert [[notice.edits for notice in notices] for notices in actual] == expected


def test_handles_edge_case_rows_and_empty_tables(spark):
    long_text = f"{generate_text(1, 200_000)} {'cc by nc ' * 1_000}"
    scanned_df = scan_licenses(
        with_conflicting_columns(
            documents(spark, [None, "", "--", long_text, long_text])
        )
    )
    counts = [
        (num_words, len(notices))
        for num_words, notices in collect_sorted_rows(scanned_df, "n_words", "notices")
    ]
    assert counts == [(0, 0)] * 3 + [(203_000, 1_000)] * 2
    assert_conflicting_columns_preserved(scanned_df)
    assert collect_notices(spark, []) == []
