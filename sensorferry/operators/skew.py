"""Mitigate data skew by salting hot keys.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle. It
does not help with windows, or with the usual case here: joining to an aggregate over the same key.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from sensorferry.functions.columns import alias_columns

SALT = "salt"
HOT_ROWS = 20_000
MAX_HOT_KEYS = 1_000
MAX_PIECES = 8_192

_SAMPLED_ROWS_OF_HOT_KEY = 100


def hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> list[int]:
    """Return the hashes of the most frequent keys with roughly ``HOT_ROWS`` rows or more.

    Counts are estimated from a sample; ``prepare`` can derive the key columns on that sample first.
    The estimate only affects partitioning, never results. A key excluded by the ``MAX_HOT_KEYS``
    limit accounts for at most about 0.1% of the rows.
    """
    fraction = min(1.0, _SAMPLED_ROWS_OF_HOT_KEY / HOT_ROWS)
    counts = (
        prepare(df.sample(fraction, seed=0))
        .groupBy(xxhash64(*keys).alias("hash"))
        .count()
    )
    frequent_keys = counts.filter(col("count") >= HOT_ROWS * fraction).orderBy(
        desc("count")
    )
    return [row["hash"] for row in frequent_keys.take(MAX_HOT_KEYS)]


def compute_salt_count(df: DataFrame) -> int:
    """Return the number of salt buckets needed to spread a hot key evenly over shuffle partitions."""
    return min(
        4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), MAX_PIECES
    )


def is_hot_key(keys: Sequence[str], hot: Sequence[int]) -> Column:
    """Check whether a row's key hash is among those returned by :func:`hot_keys`."""
    return xxhash64(*keys).isin(list(hot))


def salt(
    keys: Sequence[str], hot: Sequence[int], spread_by: Sequence[str], pieces: int
) -> Column:
    """Return a deterministic, retry-safe salt: 1 to ``pieces`` for hot keys, otherwise 0."""
    bucket = pmod(F.hash(*spread_by), lit(pieces)) + 1
    return when(is_hot_key(keys, hot), bucket).otherwise(0)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    hot: Sequence[int] | None = None,
    pieces: int | None = None,
) -> DataFrame:
    """Inner- or left-join a possibly skewed ``df`` to a ``lookup`` with few rows per key.

    Rows with a hot key are salted by hashing ``spread_by``, and only the lookup rows for hot keys
    are replicated to every salt bucket. Hot keys are detected from ``df`` unless ``hot`` is given.
    """
    hot = hot_keys(df, keys) if hot is None else hot
    if not hot:
        return df.join(lookup, list(keys), how)
    pieces = pieces or compute_salt_count(df)
    salt_values = when(is_hot_key(keys, hot), sequence(lit(1), lit(pieces)))
    replicated = lookup.withColumn(SALT, explode(coalesce(salt_values, array(lit(0)))))
    salted = df.withColumn(SALT, salt(keys, hot, spread_by, pieces))
    return salted.join(replicated, [*keys, SALT], how).drop(SALT)


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    spread_by: Sequence[str],
) -> DataFrame:
    """Add each group's ``aggregates`` to its rows in a single shuffle. Keys must not be null.

    Non-skewed groups are aggregated with a window. Hot keys are salted for that window, so their
    aggregates are computed separately and broadcast: one row per key, at most ``MAX_HOT_KEYS``.
    """
    hot = hot_keys(df, keys)
    window = Window.partitionBy(
        *keys, salt(keys, hot, spread_by, compute_salt_count(df))
    )
    windowed = df.withColumns(
        {name: expr.over(window) for name, expr in aggregates.items()}
    )
    if not hot:
        return windowed
    hot_groups = df.filter(is_hot_key(keys, hot)).groupBy(*keys)
    hot_aggs = broadcast(
        hot_groups.agg(struct(*alias_columns(aggregates)).alias("whole"))
    )
    final_aggs = {name: coalesce(f"whole.{name}", name) for name in aggregates}
    return (
        windowed.join(hot_aggs, list(keys), "left")
        .withColumns(final_aggs)
        .drop("whole")
    )
