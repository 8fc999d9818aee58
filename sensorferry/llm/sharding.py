"""Size-balanced sharding by histogram sort (Kale and Krishnan, 1993), using Spark built-ins.

Every row has a 64-bit sort key. Each pass over a narrow table of keys and sizes computes the exact
byte count between split points, which are refined around each shard boundary until it is within
tolerance. The documents themselves are then shuffled only once.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    octet_length,
    regexp_extract,
    row_number,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from sensorferry.llm.frames import (
    long_array,
    range_index,
    shuffle_partitions,
    unique_column_names,
    text_or_empty,
)
from sensorferry.storage.folders import materialize

ROW_OVERHEAD_BYTES = 16

# Keys that differ only in this many low bits form a group, which is split only when necessary.
_MEMBER_BITS = 24
_BINS_PER_TASK = 4
_SPLIT_POINTS_PER_BOUNDARY = 64


class _HistogramBin(NamedTuple):
    """Statistics for one key range: min and max key, row count, total bytes and max row size."""

    low: int
    high: int
    rows: int
    size: int
    largest: int


def content_sort_key() -> Column:
    """Return a sort key that orders documents pseudorandomly but keeps identical texts adjacent."""
    group = shiftleft(xxhash64(text_or_empty()), _MEMBER_BITS)
    return group.bitwiseOR(shiftrightunsigned(xxhash64("doc_id"), 64 - _MEMBER_BITS))


def storage_sort_key(docs: DataFrame) -> Column:
    """Return a sort key that preserves Spark's Parquet write order: part number, then row index.

    Falls back to :func:`content_sort_key` for rows that are not read directly from Parquet.
    """
    try:
        metadata = docs.metadataColumn("_metadata")
        part = regexp_extract(metadata["file_name"], r"^part-(\d{1,6})", 1).try_cast(
            "long"
        )
        return shiftleft(coalesce(part, lit(0)), 40) + metadata["row_index"]
    except AnalysisException:
        return content_sort_key()


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    key: Column | None = None,
    tolerance: float = 0.001,
) -> DataFrame:
    """Add each row's ``size``, ``shard`` and ``slot`` (its 0-based position in the shard, by key).

    Shards are contiguous ranges of ``key``, which defaults to :func:`content_sort_key`. Each
    boundary deviates from its target by at most ``tolerance`` times the shard size or, failing
    that, half the largest document. Identical texts share a shard unless their combined size is
    too large to allow it.

    Row size is the text's UTF-8 byte length (0 for null) plus ``ROW_OVERHEAD_BYTES``. A null key is
    treated as 0. Rows with equal keys, such as duplicate rows, share a shard and are ordered by
    ``doc_id``. Some shards stay empty if there are too few rows. Other columns are preserved unless
    an added column has the same name.

    The shuffle is partitioned by histogram bin rather than by shard, and oversized bins are also
    split, so no task has to sort an entire shard or an entire group of duplicates.
    """
    if num_shards < 1:
        raise ValueError(f"there must be at least one shard, not {num_shards}")
    key_col, bin_col = unique_column_names(docs, "key", "cell")
    key = coalesce((content_sort_key() if key is None else key).cast("long"), lit(0))
    size = octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES
    keyed = docs.withColumns({key_col: key, "size": size})

    keys = materialize(keyed.select(col(key_col).alias("key"), "size"), "shard-keys")
    bins = _build_refined_histogram(keys, num_shards, tolerance)
    shard_starts = [0, *_find_shard_boundaries(bins, num_shards)]
    shard_by_bin = [bisect_right(shard_starts, index) - 1 for index in range(len(bins))]
    row_offsets = list(accumulate((bin_.rows for bin_ in bins), initial=0))
    slot_offsets = (
        row_offsets[i] - row_offsets[shard_starts[s]]
        for i, s in enumerate(shard_by_bin)
    )

    binned = keyed.withColumn(
        bin_col, range_index(col(key_col), [b.low for b in bins[1:]])
    )
    row_in_bin = row_number().over(
        Window.partitionBy(bin_col).orderBy(key_col, "doc_id")
    )
    output_cols = {
        "shard": get(long_array(shard_by_bin), col(bin_col)).cast("int"),
        "slot": get(long_array(slot_offsets), col(bin_col)) + row_in_bin - 1,
    }
    return binned.withColumns(output_cols).drop(key_col, bin_col)


def write_shards(sharded: DataFrame, location: str) -> None:
    """Write a new Parquet dataset partitioned by ``shard``; ``slot`` orders the rows of a shard."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        location
    )


def _build_refined_histogram(
    keys: DataFrame, num_shards: int, tolerance: float
) -> list[_HistogramBin]:
    target_num_bins = _BINS_PER_TASK * shuffle_partitions(keys)
    bins = _build_histogram(keys, [])
    while bins_to_split := _find_bins_to_split(
        bins, num_shards, tolerance, target_num_bins
    ):
        split_points = {
            point
            for bin_, count in bins_to_split.items()
            for point in _get_split_points(bin_, count)
        }
        bins = _build_histogram(
            keys, sorted(split_points.union(bin_.low for bin_ in bins))
        )
    return bins


def _build_histogram(
    keys: DataFrame, split_points: Sequence[int]
) -> list[_HistogramBin]:
    """Return the non-empty bins in key order; there are at most ``len(split_points) + 1``."""
    by_bin = keys.groupBy(range_index(col("key"), split_points).alias("cell"))
    bin_stats = by_bin.agg(
        F.min("key"), F.max("key"), F.count("*"), F.sum("size"), F.max("size")
    )
    return sorted(_HistogramBin(*row) for row in bin_stats.drop("cell").collect())


def _find_bins_to_split(
    bins: list[_HistogramBin], num_shards: int, tolerance: float, target_num_bins: int
) -> dict[_HistogramBin, int]:
    """Return sub-bin counts for bins too large for a task or with an out-of-tolerance boundary."""
    if not bins:
        return {}
    edges = list(accumulate((bin_.size for bin_ in bins), initial=0))
    total_bytes = edges[-1]
    max_row_bytes = max(bin_.largest for bin_ in bins)
    sub_bin_counts = {
        bin_: 4 * (bin_.size * target_num_bins // total_bytes) for bin_ in bins
    }
    for shard, nearest in enumerate(_find_shard_boundaries(bins, num_shards), start=1):
        target = total_bytes * shard / num_shards
        if abs(edges[nearest] - target) > tolerance * total_bytes / num_shards:
            sub_bin_counts[
                bins[bisect_left(edges, target) - 1]
            ] += _SPLIT_POINTS_PER_BOUNDARY

    def is_splittable(bin_: _HistogramBin) -> bool:
        return bin_.low < bin_.high and not (
            _is_single_group(bin_) and bin_.size <= max_row_bytes
        )

    return {
        bin_: count
        for bin_, count in sub_bin_counts.items()
        if count and is_splittable(bin_)
    }


def _find_shard_boundaries(bins: list[_HistogramBin], num_shards: int) -> list[int]:
    """Return the index of the bin starting nearest each shard's target offset, except shard 0."""
    edges = list(accumulate((bin_.size for bin_ in bins), initial=0))
    midpoints = [edge + bin_.size / 2 for edge, bin_ in zip(edges, bins)]
    return [
        bisect_left(midpoints, edges[-1] * shard / num_shards)
        for shard in range(1, num_shards)
    ]


def _get_split_points(bin_: _HistogramBin, num_sub_bins: int) -> range:
    """Return evenly spaced keys in a bin, aligned to group boundaries if it has multiple groups."""
    bits = ((bin_.high - bin_.low) // num_sub_bins).bit_length()
    spacing = 1 << (bits if _is_single_group(bin_) else max(bits, _MEMBER_BITS))
    return range((bin_.low // spacing + 1) * spacing, bin_.high + 1, spacing)


def _is_single_group(bin_: _HistogramBin) -> bool:
    return bin_.low >> _MEMBER_BITS == bin_.high >> _MEMBER_BITS
