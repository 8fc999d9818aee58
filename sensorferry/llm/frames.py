"""Shared DataFrame helpers for the corpus operators, using only built-in Spark functions."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    md5,
    sequence,
    spark_partition_id,
    split,
    unhex,
    when,
    xxhash64,
)

from sensorferry.functions.columns import to_column, evaluate_once
from sensorferry.storage.folders import materialize

BROADCAST_BYTES = 32 << 20

# Salt buckets are hash-partitioned, so they must be small to keep the tasks balanced.
_PIECES_PER_TASK = 16


def text_or_empty(text: Column | str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(to_column(text), lit(""))


def digest_of(value: Column) -> Column:
    """Return the 16-byte MD5 digest of a string or binary value, as a join or grouping key."""
    return unhex(md5(value))


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def unique_column_names(df: DataFrame, *names: str) -> list[str]:
    """Return temporary column names that do not collide with existing columns."""
    existing_names = {name.lower() for name in df.columns}
    prefix = "_"
    while any(prefix + name in existing_names for name in names):
        prefix += "_"
    return [prefix + name for name in names]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate an expensive struct once and add its fields, replacing columns of the same name."""
    (struct_col,) = unique_column_names(df, "fields")
    evaluated_df = evaluate_once(df, **{struct_col: struct})
    fields = {
        field: col(struct_col)[field]
        for field in evaluated_df.schema[struct_col].dataType.names
    }
    return evaluated_df.withColumns(fields).drop(struct_col)


def broadcast_if_small(table: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Add a broadcast hint if a materialized table's estimated size fits ``BROADCAST_BYTES``.

    Larger tables use a shuffle join, where adaptive query execution (AQE) splits the hot keys.
    """
    return broadcast(table) if _is_small(table, row_bytes) else table


def join_lookup(
    df: DataFrame,
    table: DataFrame,
    key: str,
    row_bytes: Column | int,
    how: str = "left",
) -> DataFrame:
    """Join a possibly skewed DataFrame to a materialized lookup table with one row per ``key``.

    A small table is broadcast. Otherwise rows are counted per key, and any key that exceeds one
    salt bucket is salted, including null. There are fewer hot keys than buckets, which bounds the
    size of their broadcast. This does not rely on AQE, which by default does not split a hot key
    when the join is followed by an aggregation on that key.
    """
    if _is_small(table, row_bytes):
        return df.join(broadcast(table), key, how)

    hash_col, buckets_col, salt_col = unique_column_names(
        df.join(table, key), "hashed", "pieces", "salt"
    )
    rows_per_bucket = df.count() // (_PIECES_PER_TASK * shuffle_partitions(df)) + 1
    required_buckets = ceil(count("*") / rows_per_bucket).alias(buckets_col)
    bucket_counts_df = df.groupBy(xxhash64(key).alias(hash_col)).agg(required_buckets)
    hot_keys_df = broadcast(
        materialize(bucket_counts_df.filter(col(buckets_col) > 1), "hot-keys")
    )

    def add_salt(side_df: DataFrame, value: Column) -> DataFrame:
        joined_df = side_df.join(hot_keys_df, xxhash64(key) == col(hash_col), "left")
        return joined_df.withColumn(salt_col, value).drop(hash_col, buckets_col)

    # Salt by partition id. Unlike a random salt, it is stable across task retries.
    num_buckets = coalesce(buckets_col, lit(1))
    replicated_df = add_salt(table, explode(sequence(lit(0), num_buckets - 1)))
    return (
        add_salt(df, spark_partition_id() % num_buckets)
        .join(replicated_df, [key, salt_col], how)
        .drop(salt_col)
    )


def long_array(values: Iterable[int]) -> Column:
    """Build a constant ``array<long>`` from a single Spark literal, regardless of its length."""
    csv_values = ",".join(map(str, values))
    return (split(lit(csv_values), ",") if csv_values else array()).cast("array<long>")


def range_index(key: Column, bounds: Sequence[int]) -> Column:
    """Count the ascending ``bounds`` that are <= ``key`` by binary search. Null returns 0."""
    bounds_array = long_array(bounds)
    steps = long_array(1 << bit for bit in reversed(range(len(bounds).bit_length())))

    def advance(index: Column, step: Column) -> Column:
        return when(get(bounds_array, index + step - 1) <= key, index + step).otherwise(
            index
        )

    return aggregate(steps.cast("array<int>"), lit(0), advance)


def _is_small(table: DataFrame, row_bytes: Column | int) -> bool:
    return (table.agg(F.sum(lit(row_bytes))).first()[0] or 0) <= BROADCAST_BYTES
