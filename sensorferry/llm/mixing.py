"""Weighted source mixing using Pfair scheduling (Baruah et al., 1996).

Each source's documents are shuffled and split into blocks. With weight w, block j has release time
floor(j / w) and deadline ceil((j + 1) / w). Assigning each time step to the released block with the
earliest deadline meets all deadlines, so every prefix of the mix deviates from each source's
target share by less than one block.

Scheduling windows are computed from the unrounded weights, and steps are assigned per time range
(:mod:`.scheduling`). Documents map to blocks by rank. Only built-in Spark functions are used.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from heapq import heappop, heappush
from itertools import accumulate
from statistics import median_high

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    call_function,
    coalesce,
    col,
    get,
    least,
    lit,
    nullif,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from sensorferry.llm.frames import (
    broadcast_if_small,
    long_array,
    range_index,
    shuffle_partitions,
    unique_column_names,
)
from sensorferry.llm.scheduling import assign_steps

MAX_SOURCES = 10_000
_MAX_STEP = 1 << 62

Source = str | None


def source_sizes(docs: DataFrame) -> dict[Source, int]:
    """Count documents per source, including null. Raise if sources exceed ``MAX_SOURCES``."""
    sizes = dict(docs.groupBy("source").count().take(MAX_SOURCES + 1))
    if len(sizes) > MAX_SOURCES:
        raise ValueError(f"there are more than {MAX_SOURCES} sources; group them first")
    return sizes


def damped_weights(
    sizes: Mapping[Source, int], exponent: float = 0.5
) -> dict[Source, float]:
    """Return weights that scale linearly up to the median size, then as ``size ** exponent``."""
    median = median_high(sizes.values()) if sizes else 1
    return {
        name: min(size, median * (size / median) ** exponent)
        for name, size in sizes.items()
    }


def mix_sources(
    docs: DataFrame,
    weights: Mapping[Source, float],
    block_size: int = 4,
    steps: int | None = None,
    seed: int = 0,
    key: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Assign row positions that interleave each ``source`` in proportion to its weight.

    Adds the source's normalized ``weight``, the row's ``block`` of ``block_size`` documents, the
    block's ``release``, ``deadline`` and assigned ``step``, and an ``in_mix`` flag. Sort the
    included rows by ``position`` to get the mix. It runs for ``steps`` blocks, or by default until
    the earliest final deadline of any source; an empty source ends it before that source's share
    reaches one block. A source exhausted within ``steps`` leaves empty steps. Documents are never
    repeated. Raises ``ValueError`` if a weight is so small that its deadlines overflow 62 bits.

    Null is treated as a regular source. Rows whose source has no positive weight get nulls and are
    excluded from the mix. Within a source, rows are ordered by a hash of ``seed`` and the ``key``
    columns, which may contain nulls; rows with equal keys are ranked consecutively, ordered by
    ``text`` if that column exists. Existing columns are kept unless an output column has the same
    name. Empty input produces empty output.
    """
    shares = _normalize_weights(weights)
    index, rank, block_id = unique_column_names(docs, "index", "rank", "number")
    indexed = docs.withColumn(index, _source_index(list(shares)))
    sizes = dict(indexed.groupBy(index).count().collect())
    counts = [-(-sizes.get(source, 0) // block_size) for source in range(len(shares))]
    periods = [1 / share for share in shares.values()]
    ends = [math.ceil(count * period) for count, period in zip(counts, periods)]
    if (horizon := max(ends, default=0)) > _MAX_STEP:
        raise ValueError("a weight is too small for its source's steps to be numbered")
    if steps is None:
        steps = min(
            [
                horizon,
                *(end or math.ceil(period) - 1 for end, period in zip(ends, periods)),
            ]
        )

    offsets = list(accumulate(counts, initial=0))
    source, block = col(index), col("block")
    offset = get(long_array(offsets), source)
    windows = _scheduling_windows(source, block, periods, counts)
    blocks = docs.sparkSession.range(
        offsets[-1], numPartitions=shuffle_partitions(docs)
    )
    blocks = blocks.withColumn(index, range_index(col("id"), offsets[1:]))
    blocks = blocks.withColumn("block", col("id") - offset).withColumns(windows)
    schedule = assign_steps(blocks, horizon, len(shares)).toDF(block_id, "step")

    ranked = _with_rank(indexed, index, rank, xxhash64(lit(seed), *key))
    block_index = when(
        source < len(shares), _integer_divide(col(rank), lit(block_size))
    )
    weight = get(lit([*map(float, shares.values())]).cast("array<double>"), source)
    # Give rows without a block non-matching join keys, since nulls would skew to a single task.
    keyed = ranked.withColumn("block", block_index).withColumns(
        {
            "weight": weight,
            **windows,
            block_id: coalesce(offset + block, -1 - col(rank)),
        }
    )
    scheduled = keyed.drop("step").join(
        broadcast_if_small(schedule, 32), block_id, "left"
    )
    in_mix = coalesce(col("step") < steps, lit(False))
    position = when(in_mix, col("step") * block_size + col(rank) % block_size)
    return scheduled.withColumns({"in_mix": in_mix, "position": position}).drop(
        index, rank, block_id
    )


def earliest_deadline_first(quotas: Sequence[int]) -> list[list[int]]:
    """Return the steps assigned to each quota over one hyperperiod. Ties go to the earlier quota.

    This previews, without Spark, the schedule :func:`mix_sources` produces for integer weights.
    """
    hyperperiod = sum(quotas)
    steps = [[] for _ in quotas]
    waiting = [(0, source) for source in range(len(quotas))]
    ready = []
    for step in range(hyperperiod):
        while waiting and waiting[0][0] <= step:
            _, source = heappop(waiting)
            heappush(
                ready,
                (-(-(len(steps[source]) + 1) * hyperperiod // quotas[source]), source),
            )
        _, source = heappop(ready)
        steps[source].append(step)
        heappush(waiting, (len(steps[source]) * hyperperiod // quotas[source], source))
    return steps


def _normalize_weights(weights: Mapping[Source, float]) -> dict[Source, Fraction]:
    """Normalize the positive weights to exact fractions, sorted by source name with null last."""
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    names = sorted(filter(weights.get, weights), key=lambda name: (name is None, name))
    total = sum(Fraction(str(weights[name])) for name in names)
    return {name: Fraction(str(weights[name])) / total for name in names}


def _scheduling_windows(
    source: Column,
    block: Column,
    periods: Sequence[Fraction],
    block_counts: Sequence[int],
) -> dict[str, Column]:
    """Compute a block's exact ``release`` and ``deadline`` from source periods and block counts.

    A period (steps per block) may exceed the precision of any column type. Its first n multiples
    round the same way as those of the closest fraction with denominator at most n, except where the
    latter are integers. There, rounding depends on whether the fraction is above or below it.
    """
    approximations = [
        p.limit_denominator(n) if n else Fraction(0)
        for p, n in zip(periods, block_counts)
    ]
    numerator, denominator, is_above, is_below = (
        get(long_array(values), source).cast("decimal(19, 0)")
        for values in (
            [approx.numerator for approx in approximations],
            [approx.denominator for approx in approximations],
            [int(approx > period) for approx, period in zip(approximations, periods)],
            [int(approx < period) for approx, period in zip(approximations, periods)],
        )
    )
    return {
        "release": _integer_divide(
            block * numerator - least(is_above, block), denominator
        ),
        "deadline": _integer_divide((block + 1) * numerator + is_below - 1, denominator)
        + 1,
    }


def _source_index(names: Sequence[Source]) -> Column:
    """Return the index of a row's source in ``names`` (null last), or ``len(names)`` if absent."""
    name_array = lit([name for name in names if name is not None]).cast("array<string>")
    name_index = nullif(array_position(name_array, col("source")), lit(0)) - 1
    null_index = when(col("source").isNull() & lit(None in names), len(names) - 1)
    return coalesce(name_index, null_index, lit(len(names))).cast("int")


def _with_rank(
    df: DataFrame, source_col: str, rank_col: str, sort_hash: Column
) -> DataFrame:
    """Add a zero-based rank by ``sort_hash`` within each source, without sorting a whole source.

    Each source is bucketed by hash range. Only the bucket counts are combined to compute offsets.
    """
    bits = (4 * shuffle_partitions(df)).bit_length()
    bucket, offset = unique_column_names(df, "cell", "offset")
    source_bits = shiftleft(col(source_col).cast("long"), bits)
    bucketed = df.withColumn(
        bucket, source_bits + shiftrightunsigned(sort_hash, 64 - bits)
    )

    cumsum = F.sum("count").over(
        Window.partitionBy(shiftright(bucket, bits)).orderBy(bucket)
    )
    offsets = (
        bucketed.groupBy(bucket)
        .count()
        .select(bucket, (cumsum - col("count")).alias(offset))
    )
    bucket_window = Window.partitionBy(bucket).orderBy(
        sort_hash, *({"text"} & set(df.columns))
    )
    ranks = col(offset) + row_number().over(bucket_window) - 1
    return (
        bucketed.join(offsets, bucket).withColumn(rank_col, ranks).drop(bucket, offset)
    )


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
