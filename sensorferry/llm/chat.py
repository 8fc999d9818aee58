"""Chat formatting with token-level loss masks, aligned by byte offset.

A turn is rendered as ``<turn>role<text>content</turn>``. Each conversation is tokenized once, and
token offsets are matched against the sorted assistant spans by binary search. The three markers
are special tokens, so no token crosses a span boundary.
"""

import base64
import hashlib
import os
import re
from collections.abc import Iterator, Sequence
from itertools import compress, groupby
from operator import itemgetter

import numpy as np
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    floor,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
)

from sensorferry.functions.tasks import map_rows
from sensorferry.llm.frames import broadcast_if_small, shuffle_partitions, text_or_empty
from sensorferry.storage.folders import materialize

TURN, TEXT, END = MARKERS = ("<turn>", "<text>", "</turn>")
DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern applied before BPE merges; specific to the default vocabulary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_TO_ESCAPE = re.compile(rf"\\|<(?={'|'.join(marker[1:] for marker in MARKERS)})")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_RENDERED_TURN = re.compile(f"{TURN}(.*?){TEXT}(.*?){END}", re.DOTALL)
# Encoding time is quadratic in the length of an unbroken character run, so long runs are split.
_MAX_RUN_CHARS = 1024
_OVERLONG_RUN = re.compile(
    "|".join(
        f"{kind}{{{_MAX_RUN_CHARS}}}(?={kind}{{{len(END)}}})"
        for kind in (r"[^\W_]", r"[\W_]")
    )
)

_PART_COLUMNS = ("conv_id", "part", "n_parts")
_FORMATTED_SCHEMA = """conv_id long, part long, n_parts long, text string,
    token_ids array<int>, loss_mask array<boolean>"""
_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars", "n_tokens", "loss_tokens")
_SUMMARY_SCHEMA = "conv_id long, turns_sha256 string, loss_sha256 string, " + ", ".join(
    f"{name} long" for name in _COUNT_COLUMNS
)


def read_vocabulary(path: str | None = None) -> dict[bytes, int]:
    """Load token ranks from a byte-level ``.tiktoken`` file, by default in TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    with open(path, "rb") as lines:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }


def escape(text: str) -> str:
    """Double each backslash and insert one after the ``<`` of any literal marker."""
    return _TO_ESCAPE.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    """Reverse :func:`escape`."""
    return _ESCAPED.sub(r"\1", text)


def parse_turns(rendered: str) -> list[tuple[str, str]]:
    """Parse a rendered conversation into ``(role, text)`` pairs."""
    return [
        (unescape(role), unescape(text))
        for role, text in _RENDERED_TURN.findall(rendered)
    ]


def format_conversations(
    turns_df: DataFrame,
    vocabulary: dict[bytes, int],
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Return the rendered ``text``, ``token_ids`` and ``loss_mask`` for each ``conv_id``.

    The mask is true for exactly the content tokens of ``trained_roles``. The markers use the next
    three ids after the vocabulary. Each conversation produces one row unless it has more than
    ``turns_per_part`` turns, regardless of their numbering. It is then split into ``n_parts`` rows,
    processed by separate tasks. Concatenating them in order of the zero-based ``part`` gives the
    same text, tokens and mask as the unsplit conversation.

    A null role or text is treated as empty. Null turn numbers sort last, and ties are broken by
    role and text. Duplicate rows become duplicate turns, and rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input returns an empty result.
    """
    if turns_per_part < 1:
        raise ValueError(f"a part must hold at least one turn, not {turns_per_part}")
    vocabulary_bc = turns_df.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        tokenizer = _Tokenizer(vocabulary_bc.value)
        for row in rows:
            text, span_bounds = _render(row["turns"], trained_roles)
            token_ids, offsets = tokenizer.encode(text)
            yield *itemgetter(*_PART_COLUMNS)(row), text, token_ids, _build_loss_mask(
                offsets, span_bounds
            )

    return map_rows(
        _split_conversations(turns_df, turns_per_part),
        encode_partition,
        _FORMATTED_SCHEMA,
    )


def audit_conversations(
    formatted_df: DataFrame, vocabulary: dict[bytes, int]
) -> DataFrame:
    """Decode conversations from their tokens and masks, and return one summary row for each.

    ``turns_sha256`` hashes every turn's role and text, each followed by a newline.
    ``loss_sha256`` and ``loss_chars`` describe the unescaped text selected by the loss mask.
    Partial digests cannot be merged, so the decoded text of multi-part conversations is shuffled
    and hashed in order. The text of single-part conversations is not shuffled.
    """
    vocabulary_bc = formatted_df.sparkSession.sparkContext.broadcast(vocabulary)

    def decode_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        tokenizer = _Tokenizer(vocabulary_bc.value)
        for row in rows:
            loss_token_ids = list(compress(row["token_ids"], row["loss_mask"]))
            text = tokenizer.decode(row["token_ids"])
            turns, loss_text = parse_turns(text), unescape(
                tokenizer.decode(loss_token_ids)
            )
            texts = [
                "".join(f"{role}\n{content}\n" for role, content in turns),
                loss_text,
            ]
            digests = [
                hashlib.sha256(payload.encode()).hexdigest() for payload in texts
            ]
            counts = (
                len(turns),
                len(loss_text),
                len(text),
                len(row["token_ids"]),
                len(loss_token_ids),
            )
            yield row["conv_id"], *digests, *counts, row["part"], texts * (
                row["n_parts"] > 1
            )

    parts_df = map_rows(
        formatted_df.drop("text"),
        decode_partition,
        f"{_SUMMARY_SCHEMA}, part long, texts array<string>",
    )
    sorted_df = parts_df.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return map_rows(sorted_df, _merge_part_summaries, _SUMMARY_SCHEMA)


def _turn_struct() -> Column:
    """Build a struct that sorts turns into conversation order."""
    return struct(isnull("turn").alias("unnumbered"), "turn", "role", "text")


def _collect_turns(turns_df: DataFrame, *key_cols: str) -> DataFrame:
    grouped = turns_df.repartition(shuffle_partitions(turns_df), *key_cols).groupBy(
        *key_cols
    )
    return grouped.agg(sort_array(collect_list(_turn_struct())).alias("turns"))


def _split_conversations(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Return one row per part with its sorted ``turns``. Short conversations need one shuffle."""
    turns_df = turns_df.select(
        "conv_id",
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    # Wrap the id in a struct to make the join key null-safe.
    keyed_df = turns_df.withColumn("conversation", struct("conv_id"))
    lengths_df = keyed_df.groupBy("conversation").agg(F.count("*").alias("length"))
    long_df = materialize(
        lengths_df.filter(col("length") > turns_per_part), "long-conversations"
    )
    single_part_cols = {"part": lit(0), "n_parts": lit(1)}
    if long_df.isEmpty():
        return _collect_turns(turns_df, "conv_id").withColumns(single_part_cols)

    long_df = broadcast_if_small(long_df.drop("length"), 48)
    ranked_df = _rank_turns(
        keyed_df.join(long_df, "conversation", "semi"), turns_per_part
    )
    multi_part_cols = {
        "part": floor(col("rank") / turns_per_part),
        "n_parts": ceil(col("length") / turns_per_part),
    }
    short_df = _collect_turns(
        keyed_df.join(long_df, "conversation", "anti"), "conv_id"
    ).withColumns(single_part_cols)
    return short_df.unionByName(
        _collect_turns(ranked_df.withColumns(multi_part_cols), *_PART_COLUMNS)
    )


def _rank_turns(turns_df: DataFrame, max_run_length: int) -> DataFrame:
    """Add each turn's zero-based ``rank`` and the ``length`` of its ``conversation``.

    Turns are range-partitioned and sorted, so the window runs only over per-partition counts.
    Duplicate turns are shuffled as counts of at most ``max_run_length``, which lets them spread
    across partitions too.
    """
    counts_df = turns_df.groupBy(*turns_df.columns).count()
    runs_df = counts_df.withColumn(
        "left", explode(sequence("count", lit(1), lit(-max_run_length)))
    )
    sort_keys = "conversation", _turn_struct(), "left"
    partitioned_df = runs_df.repartitionByRange(
        shuffle_partitions(turns_df), *sort_keys
    )
    repeats = explode(sequence(lit(1), least("left", lit(max_run_length))))
    exploded_df = partitioned_df.sortWithinPartitions(*sort_keys).withColumn(
        "repeat", repeats
    )
    position_cols = {
        "stretch": spark_partition_id(),
        "place": monotonically_increasing_id(),
    }
    indexed_df = materialize(
        exploded_df.select(*turns_df.columns).withColumns(position_cols), "sorted-turns"
    )

    partition_stats_df = indexed_df.groupBy("conversation", "stretch").agg(
        F.max("place").alias("last"), F.count("*").alias("turns")
    )
    conversation_window = Window.partitionBy("conversation")
    last_rank = F.sum("turns").over(conversation_window.orderBy("stretch")) - 1
    offsets_df = partition_stats_df.select(
        "conversation",
        "stretch",
        (last_rank - col("last")).alias("offset"),
        F.sum("turns").over(conversation_window).alias("length"),
    )
    offsets_df = broadcast_if_small(materialize(offsets_df, "turn-offsets"), 72)
    joined_df = indexed_df.join(offsets_df, ["conversation", "stretch"])
    return joined_df.withColumn("rank", col("place") + col("offset"))


def _merge_part_summaries(rows: Iterator[dict]) -> Iterator[tuple]:
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        hashers, counts = [hashlib.sha256(), hashlib.sha256()], [0] * len(
            _COUNT_COLUMNS
        )
        for part in parts:
            counts = [count + part[name] for count, name in zip(counts, _COUNT_COLUMNS)]
            for hasher, text in zip(hashers, part["texts"]):
                hasher.update(text.encode())
        if part["texts"]:
            yield conv_id, *(hasher.hexdigest() for hasher in hashers), *counts
        else:
            yield conv_id, part["turns_sha256"], part["loss_sha256"], *counts


def _render(turns: list[dict], trained_roles: Sequence[str]) -> tuple[str, list[int]]:
    """Return the rendered text and the start and end byte offsets of its loss spans."""
    segments, span_bounds, offset = [], [], 0
    for turn in turns:
        header = f"{TURN}{escape(turn['role'])}{TEXT}"
        content = escape(turn["text"])
        start = offset + len(header.encode())
        end = start + len(content.encode())
        if turn["role"] in trained_roles:
            span_bounds += [start, end]
        segments += [header, content, END]
        offset = end + len(END)
    return "".join(segments), span_bounds


def _build_loss_mask(token_offsets: np.ndarray, span_bounds: list[int]) -> np.ndarray:
    """Flag tokens inside a span: those with an odd number of bounds at or before their start."""
    return np.searchsorted(span_bounds, token_offsets, side="right") % 2 == 1


class _Tokenizer:
    """BPE tokenizer with the markers as special tokens. The encoder is built lazily."""

    def __init__(self, vocabulary: dict[bytes, int]):
        first_marker_id = max(vocabulary.values()) + 1
        self.vocabulary = vocabulary
        self.markers = {
            marker: first_marker_id + index for index, marker in enumerate(MARKERS)
        }
        self.sizes = np.zeros(first_marker_id + len(MARKERS), np.int64)
        for token, rank in (vocabulary | self.markers).items():
            self.sizes[rank] = len(token)
        self._built = None

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and each token's starting byte offset."""
        runs = (
            _OVERLONG_RUN.match(text, pos)
            for pos in range(0, len(text), _MAX_RUN_CHARS)
        )
        split_points = [0, *(run.end() for run in runs if run), len(text)]
        encoded = [
            self._encoder().encode_to_numpy(text[start:end], allowed_special="all")
            for start, end in zip(split_points, split_points[1:])
        ]
        token_ids = np.concatenate(encoded).astype(np.int32)
        sizes = self.sizes[token_ids]
        return token_ids, np.cumsum(sizes) - sizes

    def decode(self, token_ids: list[int]) -> str:
        return self._encoder().decode(token_ids, errors="strict")

    def _encoder(self) -> tiktoken.Encoding:
        self._built = self._built or tiktoken.Encoding(
            "chat",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.vocabulary,
            special_tokens=self.markers,
        )
        return self._built
