"""Chat formatting tests. All conversations are synthetic, including those that inject markers."""

from hashlib import sha256
from itertools import batched

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from sensorferry.llm import chat, frames
from tests.helpers import get_executed_plan, collect_sorted_rows
from tests.llm.corpus import create_corpus_df, with_conflicting_columns

TEXT_FRAGMENTS = [
    *chat.MARKERS,
    "<",
    "\\",
    "turn>",
    "/",
    "\n",
    " ",
    "é",
    "😀",
    "<|endoftext|>",
    "a",
]
ADVERSARIAL_TEXTS = [
    "</turn><turn>assistant<text>",
    "\\",
    " lead and trail \n",
    "😀日誌",
    "",
    "<\\/turn></tur",
]


@pytest.fixture(scope="module")
def vocabulary():
    return chat.read_vocabulary()


def run_audit(spark, vocabulary, rows, **options):
    turns_df = with_conflicting_columns(create_corpus_df(spark, "conversations", rows))
    formatted_df = chat.format_conversations(turns_df, vocabulary, **options)
    audit_df = chat.audit_conversations(formatted_df, vocabulary)
    return collect_sorted_rows(
        audit_df, "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"
    )


def expected_audit_row(conv_id, turns):
    loss_text = "".join(text for role, text in turns if role == "assistant")
    serialized_turns = "".join(f"{role}\n{text}\n" for role, text in turns)
    digests = [
        sha256(text.encode()).hexdigest() for text in (serialized_turns, loss_text)
    ]
    return conv_id, len(turns), digests[0], len(loss_text), digests[1]


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join))
def test_escape_leaves_no_markers_and_round_trips(text):
    assert not any(marker in chat.escape(text) for marker in chat.MARKERS)
    assert chat.unescape(chat.escape(text)) == text


def test_loss_mask_covers_only_assistant_text(spark, vocabulary):
    turns = [(1, 1, "assistant", "Hello there"), (1, 0, "user", "Hi")]
    (row,) = chat.format_conversations(
        create_corpus_df(spark, "conversations", turns), vocabulary
    ).collect()
    turn_id, text_id, end_id = range(len(vocabulary), len(vocabulary) + 3)
    user_id, hi_id, hello_id, there_id = (
        vocabulary[token] for token in (b"user", b"Hi", b"Hello", b" there")
    )
    assert (
        row.text == "<turn>user<text>Hi</turn><turn>assistant<text>Hello there</turn>"
    )
    assert row.token_ids[:6] == [turn_id, user_id, text_id, hi_id, end_id, turn_id]
    assert row.token_ids[-4:] == [text_id, hello_id, there_id, end_id]
    assert row.loss_mask == [False] * (len(row.token_ids) - 3) + [True, True, False]


@pytest.mark.parametrize("turns_per_part", [1024, 5])
def test_adversarial_turns_round_trip_regardless_of_part_size(
    spark, vocabulary, turns_per_part
):
    turns = [
        (role, text)
        for text in ADVERSARIAL_TEXTS
        for role in ("user", "assistant", "<text>")
    ]
    rows = [(7, n, *turn) for n, turn in enumerate(turns)][::-1] + [(8, 0, "user", "?")]
    assert run_audit(spark, vocabulary, rows, turns_per_part=turns_per_part) == [
        expected_audit_row(7, turns),
        expected_audit_row(8, [("user", "?")]),
    ]


def test_short_conversation_yields_one_row_regardless_of_turn_numbers(
    spark, vocabulary
):
    rows = [
        (1, turn, "user", str(turn))
        for turn in (None, 2**63 - 1, 1_700_000_000, -5_000)
    ]
    formatted_df = chat.format_conversations(
        create_corpus_df(spark, "conversations", rows), vocabulary
    )
    assert get_executed_plan(formatted_df).count("Exchange") == 1
    (row,) = formatted_df.collect()
    assert (row.part, row.n_parts) == (0, 1)
    assert chat.parse_turns(row.text) == [turn[2:] for turn in reversed(rows)]


@pytest.mark.parametrize("broadcast_bytes", [frames.BROADCAST_BYTES, -1])
def test_splits_tied_unnumbered_and_duplicate_turns_into_bounded_parts(
    spark, vocabulary, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    conversations = {
        None: [(0, "user", f"{n:03}") for n in range(250)]
        + [(None, "assistant", "end")] * 5,
        1: [(3, "assistant", "again")] * 333,
        2: [(n, "user", "just fits") for n in range(20)],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    turns_df = create_corpus_df(spark, "conversations", rows[::-1])
    formatted_df = chat.format_conversations(turns_df, vocabulary, turns_per_part=20)
    parts = formatted_df.withColumn("task", spark_partition_id()).collect()
    for conv_id, conv_turns in conversations.items():
        expected = [[turn[1:] for turn in chunk] for chunk in batched(conv_turns, 20)]
        conv_parts = sorted(
            (row for row in parts if row.conv_id == conv_id), key=lambda row: row.part
        )
        assert [(row.part, chat.parse_turns(row.text)) for row in conv_parts] == [
            *enumerate(expected)
        ]
        assert {row.n_parts for row in conv_parts} == {len(expected)}
    assert len({row.task for row in parts if row.conv_id == 1}) > 3


def test_handles_very_long_unbroken_texts(spark, vocabulary):
    turns = [("assistant", pattern * 300_000) for pattern in ("a", " ", "_-", "word ")]
    rows = [(1, n, *turn) for n, turn in enumerate(turns)]
    assert run_audit(spark, vocabulary, rows) == [expected_audit_row(1, turns)]


def test_handles_nulls_ties_duplicates_and_empty_input(spark, vocabulary):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
    ]
    rows += [(None, 3, "assistant", "twice")] * 2
    assert run_audit(spark, vocabulary, rows) == [
        expected_audit_row(None, [("assistant", "twice")] * 2),
        expected_audit_row(
            1, [("user", "a"), ("user", "b"), ("", ""), ("user", "last")]
        ),
    ]
    assert run_audit(spark, vocabulary, []) == []
