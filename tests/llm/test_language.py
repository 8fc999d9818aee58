import zlib

import pytest

from sensorferry.llm import language, queries
from sensorferry.llm.language import identify_language, train_dictionaries
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    SYLLABLES,
    assert_conflicting_columns_preserved,
    documents,
    create_corpus_df,
    generate_text,
    stored_rows,
    with_conflicting_columns,
)

LABELLED_DOCUMENTS = [
    (n, generate_text(n, 200, name), name) for n, name in enumerate([*SYLLABLES] * 10)
]


@pytest.fixture(scope="module")
def dictionaries(spark):
    return train_dictionaries(create_corpus_df(spark, "documents", LABELLED_DOCUMENTS))


def test_identifies_language_of_held_out_documents(spark, tables):
    labels = {row["doc_id"]: row["lang"] for row in stored_rows(tables, "documents")}
    predictions = queries.language_id(spark, tables).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    held_out = [row for row in predictions if row.held_out]
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) > 0.98 * len(
        held_out
    )
    assert sum(row.rejected for row in held_out) < 0.02 * len(held_out)
    assert all(0 <= row.score <= 1 for row in predictions)


def test_training_ignores_duplicates_ids_and_invalid_rows(spark, dictionaries):
    noise_rows = [(None, *LABELLED_DOCUMENTS[0][1:])] * 50
    noise_rows += [(1, None, "aa"), (2, "12 34", "dd"), (3, "text", None)]
    labelled_df = with_conflicting_columns(
        create_corpus_df(spark, "documents", noise_rows + LABELLED_DOCUMENTS)
    )
    assert train_dictionaries(labelled_df) == dictionaries


def test_training_enforces_size_and_language_limits(spark, monkeypatch):
    labelled_df = create_corpus_df(spark, "documents", LABELLED_DOCUMENTS)
    small_dictionaries = train_dictionaries(
        labelled_df, sample_texts=2, dictionary_chars=100
    )
    assert {len(content.decode()) for content in small_dictionaries.values()} == {101}
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError):
        train_dictionaries(labelled_df)


def test_prediction_uses_full_text(spark, dictionaries):
    text = (
        f"{generate_text(50, 5_000, 'aa')} {generate_text(51, 200_000, 'bb').upper()}"
    )
    predictions_df = identify_language(documents(spark, [text, text]), dictionaries)
    assert (
        collect_sorted_rows(predictions_df, "lang_pred", "rejected")
        == [("bb", False)] * 2
    )


def test_narrow_margins_and_ties_are_rejected(spark, dictionaries):
    docs_df = documents(spark, ["これは辞書にない言語で書かれた文です。" * 3])
    assert collect_sorted_rows(
        identify_language(docs_df, dictionaries), "rejected"
    ) == [(True,)]
    identical_dictionaries = {"z": dictionaries["aa"], "y": dictionaries["aa"]}
    tied_df = identify_language(
        documents(spark, [generate_text(60, 100)]), identical_dictionaries
    )
    assert collect_sorted_rows(tied_df, "lang_pred", "score", "rejected") == [
        ("z", 0.0, True)
    ]


def test_handles_edge_case_rows_and_empty_tables(spark, dictionaries):
    docs_df = with_conflicting_columns(documents(spark, [None, "", "12 ½ _ !"]))
    predictions_df = identify_language(docs_df, dictionaries)
    assert (
        collect_sorted_rows(predictions_df, "lang_pred", "score", "rejected")
        == [("und", 0.0, True)] * 3
    )
    assert_conflicting_columns_preserved(predictions_df, replaced=["score"])

    assert train_dictionaries(documents(spark, [])) == {}
    assert identify_language(documents(spark, []), dictionaries).count() == 0
    single_doc_df = documents(spark, [generate_text(70, 50)])
    assert collect_sorted_rows(identify_language(single_doc_df, {}), "lang_pred") == [
        ("und",)
    ]
    single_language_df = identify_language(single_doc_df, {"aa": dictionaries["aa"]})
    assert collect_sorted_rows(single_language_df, "lang_pred", "rejected") == [
        ("aa", False)
    ]
    assert identify_language(single_doc_df, {"aa": b"a", "bb": b"b"}).first().rejected
