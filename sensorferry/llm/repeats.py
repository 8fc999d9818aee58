"""Exact substring deduplication: remove every long substring that is repeated in a corpus.

A merged index of the whole corpus is too large for one task, so suffixes are partitioned such that
identical windows are always co-located. A window's anchor (its minimizer) is the minimum hash of
its fixed-length substrings, and consecutive windows with the same anchor are shuffled as one
segment. An anchor that occurs once cannot be part of a repeat, and identical segments are
deduplicated into one weighted row. Each task then builds the Burrows-Wheeler transforms of small
shards of its segments and merges them (:mod:`.bwt`) to find the repeated spans.

A skewed anchor, one with too much segment data for a single merge (for example, from a passage
quoted by a third of all documents), is repartitioned using longer anchors.

Window sizes are measured in bytes or words. Both modes are searched in the same passes, and the
``in_words`` flag distinguishes their segments.
"""

import hashlib
import zlib
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    get,
    inline,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    substring,
    when,
    zip_with,
)

from sensorferry.functions.columns import bind_once
from sensorferry.functions.tasks import map_rows, map_values
from sensorferry.llm import bwt
from sensorferry.llm.frames import (
    broadcast_if_small,
    digest_of,
    join_lookup,
    shuffle_partitions,
    unique_column_names,
    text_or_empty,
)
from sensorferry.llm.hashing import run_starts, window_hashes
from sensorferry.storage.folders import materialize

CROWDED_BYTES = 512 << 10
MAX_WINDOW = bwt.MAX_SHARD_SYMBOLS // 4

_MERGE_SYMBOLS = 16 << 10
_SHARDS_PER_MERGE = 4
_WINDOWS_AT_ONCE = 1 << 15
_LAST_LEVEL = 2
_IS_SPACE = bytes(bytes([byte]).isspace() for byte in range(256))
_SPANS = "array<struct<start: int, end: int>>"
_SEGMENTS = """array<struct<
    in_words: boolean, start: int, size: int, anchor: long, periodic: boolean, digest: binary>>"""


def remove_repeats(
    docs: DataFrame, min_bytes: int = 400, min_words: int | None = None
) -> DataFrame:
    """Add the repeated spans of each ``text`` as ``removed`` and the remaining bytes as ``kept``.

    A byte is removed if it is part of a substring of length ``min_bytes`` that also occurs at
    another position, in the same or another document, including overlapping matches. All
    occurrences are removed, so duplicate rows both lose their text. Matches never cross document
    boundaries. Spans are maximal and sorted, with ``start`` and exclusive ``end`` as UTF-8 byte
    offsets. ``kept`` is binary because a span may end inside a multi-byte character.

    If ``min_words`` is set, ``passages`` lists, in the same format, the spans covered by repeated
    sequences of that many words, regardless of byte length. Words are split on any run of ASCII
    whitespace. Passages are only reported and do not affect what is removed.

    Null text is treated as empty, and text shorter than ``min_bytes`` is kept in full. IDs are
    ignored. Other columns are preserved unless an added column has the same name. Empty input
    produces an empty result.
    """
    if not 0 < min_bytes <= MAX_WINDOW:
        raise ValueError(f"min_bytes must be from 1 to {MAX_WINDOW}, not {min_bytes}")
    if min_words is not None and not 0 < min_words <= MAX_WINDOW:
        raise ValueError(f"min_words must be from 1 to {MAX_WINDOW}, not {min_words}")
    window_sizes = {False: min_bytes} | ({True: min_words} if min_words else {})
    output_names = {
        in_words: "passages" if in_words else "removed" for in_words in window_sizes
    }
    data = text_or_empty().cast("binary")
    any_mode = lit(None).cast("boolean").alias("in_words")
    texts = docs.select(
        any_mode, data.alias("data"), lit(1).cast("long").alias("weight")
    )
    span_aggs = (
        flatten(collect_list(when(col("in_words") == in_words, col("spans")))).alias(
            name
        )
        for in_words, name in output_names.items()
    )
    by_text = _repeated_spans(texts, window_sizes).groupBy("digest")
    repeats = materialize(
        by_text.agg(struct(*span_aggs).alias("spans")), "repeated-spans"
    )

    digest_col, spans_col = unique_column_names(docs, "digest", "spans")
    keyed = docs.withColumn(digest_col, digest_of(data))
    output_cols = {
        name: coalesce(col(spans_col)[name], array()) for name in output_names.values()
    }
    row_bytes = sum(64 + 32 * size(column) for column in output_cols.values())
    joined = join_lookup(
        keyed, repeats.toDF(digest_col, spans_col), digest_col, row_bytes
    )
    annotated = joined.withColumns(output_cols).drop(digest_col, spans_col)
    return annotated.withColumn(
        "kept", bind_once(data, partial(_remove_spans, col("removed")))
    )


def _repeated_spans(
    texts: DataFrame, window_sizes: Mapping[bool, int], level: int = 0
) -> DataFrame:
    """Return the ``digest`` and repeated ``spans`` of each ``data`` value that contains repeats.

    Each row counts as ``weight`` occurrences. Window sizes and results are keyed by ``in_words``.
    Rows where ``in_words`` is null are searched in every mode.
    """
    texts = texts.withColumn("owner", digest_of(col("data")))
    candidates = _find_candidate_segments(texts, window_sizes, level)
    segments, skewed_anchors = _distinct_segments(texts, candidates)

    # The last level has no skew: an anchor covers the whole window, so only duplicates share it.
    if level == _LAST_LEVEL or skewed_anchors.isEmpty():
        repeats = _merge_by_anchor(segments, window_sizes)
    else:
        segments = materialize(segments, "segments")
        skewed_segments = materialize(
            segments.join(skewed_anchors, "anchor", "semi"), "crowded-segments"
        )
        repeats = _merge_by_anchor(
            segments.join(skewed_anchors, "anchor", "anti"), window_sizes
        ).union(
            _repeated_spans(
                skewed_segments.select("in_words", "data", "weight"),
                window_sizes,
                level + 1,
            )
        )

    matches = candidates.join(repeats, ["in_words", "digest"]).withColumn(
        "span", explode("spans")
    )
    text_offsets = (
        (col("start") + col("span")[bound]).alias(bound) for bound in ("start", "end")
    )
    by_text = matches.groupBy("in_words", col("owner").alias("digest"))
    text_spans = by_text.agg(collect_set(struct(*text_offsets)).alias("all"))
    bounds = {"starts": sort_array("all.start"), "ends": sort_array("all.end")}
    spans = _merge_spans(col("starts"), col("ends")).alias("spans")
    return text_spans.withColumns(bounds).select("in_words", "digest", spans)


def _find_candidate_segments(
    texts: DataFrame, window_sizes: Mapping[bool, int], level: int
) -> DataFrame:
    """Locate the segments whose anchor occurs more than once, without shuffling any text."""

    def segment_text(row: dict) -> list[tuple]:
        return [
            segment
            for in_words, window_size in window_sizes.items()
            if row["in_words"] in (None, in_words)
            for segment in _split_segments(row["data"], in_words, window_size, level)
        ]

    segment_array = map_values(
        struct("in_words", "data"), lambda: segment_text, _SEGMENTS
    )
    segments = materialize(
        texts.select("owner", "weight", inline(segment_array)), "segment-places"
    )
    occurrences = F.sum(col("weight") + col("periodic").cast("long")).alias(
        "occurrences"
    )
    shared_anchors = (
        segments.groupBy("anchor").agg(occurrences).filter(col("occurrences") > 1)
    )
    shared_anchors = materialize(shared_anchors.select("anchor"), "shared-anchors")
    return materialize(
        join_lookup(segments, shared_anchors, "anchor", 24, "semi"), "shared-places"
    )


def _distinct_segments(
    texts: DataFrame, candidates: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated segments and the skewed anchors.

    Each segment has its ``in_words`` flag, ``anchor``, ``data`` and total ``weight``.
    """
    distinct = candidates.groupBy("in_words", "anchor", "digest", "size").agg(
        F.sum("weight").alias("weight"), F.min(struct("owner", "start")).alias("place")
    )
    segment = struct("in_words", "place.start", "size", "anchor", "weight")
    segment_list = collect_list(segment).alias("wanted")
    segments_by_text = materialize(
        distinct.groupBy("place.owner").agg(segment_list), "wanted-segments"
    )
    anchor_bytes = (
        segments_by_text.select(inline("wanted"))
        .groupBy("anchor")
        .agg(F.sum("size").alias("load"))
    )
    skewed_anchors = materialize(
        anchor_bytes.filter(col("load") > CROWDED_BYTES), "crowded-anchors"
    )

    # Deduplicate texts before joining. Spark pushes a broadcast semi join below the deduplication.
    text_keys = broadcast_if_small(segments_by_text.select("owner"), 48)
    source_texts = (
        texts.select("owner", "data")
        .dropDuplicates(["owner"])
        .join(text_keys, "owner", "semi")
    )
    segments = source_texts.join(segments_by_text, "owner").select(
        "data", inline("wanted")
    )
    segment_data = substring("data", col("start") + 1, col("size")).alias("data")
    return segments.select(
        "in_words", "anchor", segment_data, "weight"
    ), broadcast_if_small(skewed_anchors, 32)


def _merge_by_anchor(
    segments: DataFrame, window_sizes: Mapping[bool, int]
) -> DataFrame:
    def search_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        for in_words, mode_rows in groupby(rows, itemgetter("in_words")):
            tokenize = bytes.split if in_words else bytes
            for batch in _batch_by_anchor(
                row | {"string": tokenize(row["data"])} for row in mode_rows
            ):
                yield from _find_repeats_in_batch(
                    batch, in_words, window_sizes[in_words]
                )

    partitioned = segments.repartition(shuffle_partitions(segments), "anchor")
    sorted_segments = partitioned.sortWithinPartitions("in_words", "anchor")
    return map_rows(
        sorted_segments,
        search_partition,
        f"in_words boolean, digest binary, spans {_SPANS}",
    )


def _find_repeats_in_batch(
    batch: list[dict], in_words: bool, window_size: int
) -> Iterator[tuple]:
    """Yield the mode, digest and repeated byte spans of each segment that contains repeats."""
    num_shards = max(
        _SHARDS_PER_MERGE, 4 * window_size * len(batch) // bwt.MAX_SHARD_SYMBOLS + 1
    )
    shards = [batch[shard::num_shards] for shard in range(num_shards)]
    sharded_rows = [row for shard in shards for row in shard]
    strings = [[row["string"] for row in shard] for shard in shards]
    spans_per_row = bwt.repeated_spans(
        strings, [row["weight"] for row in sharded_rows], window_size
    )
    for row, spans in zip(sharded_rows, spans_per_row):
        if spans:
            starts, ends = _symbol_offsets(row["data"], in_words)
            byte_spans = [(starts[first], ends[stop - 1]) for first, stop in spans]
            yield in_words, _digest(row["data"]), byte_spans


def _batch_by_anchor(rows: Iterator[dict]) -> Iterator[list[dict]]:
    """Batch rows until they reach ``_MERGE_SYMBOLS`` symbols, keeping each anchor in one batch."""
    batch, num_symbols = [], 0
    for _, anchor_rows in groupby(rows, itemgetter("anchor")):
        for row in anchor_rows:
            batch.append(row)
            num_symbols += len(row["string"])
        if num_symbols >= _MERGE_SYMBOLS:
            yield batch
            batch, num_symbols = [], 0
    if batch:
        yield batch


def _split_segments(
    data: bytes, in_words: bool, window_size: int, level: int
) -> Iterator[tuple]:
    """Split a text into segments shorter than two windows, with each window in exactly one.

    A segment is ``periodic`` if its anchor recurs within it, so it may contain internal repeats.
    """
    anchor_size = (-(-window_size // 4), window_size - window_size // 12, window_size)[
        level
    ]
    if in_words:
        # These hashes are only used to select anchors. The merge compares words by their bytes.
        symbols = np.fromiter(map(zlib.crc32, data.split()), np.uint32)
    else:
        symbols = np.frombuffer(data, np.uint8)
    starts, ends = _symbol_offsets(data, in_words)
    for offset in range(0, len(symbols) - window_size + 1, _WINDOWS_AT_ONCE):
        chunk = symbols[offset : offset + _WINDOWS_AT_ONCE + window_size - 1]
        hashes = window_hashes(chunk, anchor_size).view(np.int64)
        anchors = _sliding_minimum(hashes, window_size - anchor_size + 1)
        is_run_start = run_starts(anchors)
        anchor_recurs = hashes[: len(anchors)] == anchors
        anchor_recurs[:-1] &= ~is_run_start[1:]
        anchor_recurs[-1] = False
        run_offsets = np.flatnonzero(is_run_start)
        runs = zip(
            run_offsets.tolist(),
            [*run_offsets[1:].tolist(), len(anchors)],
            anchors[run_offsets].tolist(),
            np.logical_or.reduceat(anchor_recurs, run_offsets).tolist(),
        )
        for run_start, run_end, anchor, periodic in runs:
            for pos in range(run_start, run_end, window_size):
                start = starts[offset + pos]
                end = ends[offset + min(pos + window_size, run_end) + window_size - 2]
                yield in_words, start, end - start, anchor, periodic, _digest(
                    data[start:end]
                )


def _symbol_offsets(data: bytes, in_words: bool) -> tuple[Sequence[int], Sequence[int]]:
    """Return the start and end byte offsets of each symbol (byte or word) in a text."""
    if not in_words:
        return range(len(data)), range(1, len(data) + 1)
    is_space = np.frombuffer((b" " + data + b" ").translate(_IS_SPACE), bool)
    boundaries = memoryview(np.flatnonzero(is_space[1:] != is_space[:-1]))
    return boundaries[::2], boundaries[1::2]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _digest(data: bytes) -> bytes:
    return hashlib.md5(data, usedforsecurity=False).digest()


def _merge_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent spans, given independently sorted start and end offsets."""
    merged_starts = F.filter(
        starts, lambda pos, i: coalesce(pos > get(ends, i - 1), lit(True))
    )
    merged_ends = F.filter(
        ends, lambda pos, i: coalesce(pos < get(starts, i + 1), lit(True))
    )
    return arrays_zip(merged_starts, merged_ends).cast(_SPANS)


def _remove_spans(spans: Column, data: Column) -> Column:
    """Return the bytes outside the spans. The string join copies them without UTF-8 validation."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], octet_length(data))
    gaps = zip_with(
        starts, ends, lambda start, end: substring(data, start + 1, end - start)
    )
    return array_join(gaps.cast("array<string>"), "").cast("binary")
