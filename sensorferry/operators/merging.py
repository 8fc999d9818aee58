"""Merge duplicate readings column by column.

Duplicates have nulls in different columns, so each column takes its first non-null value and a
merged row can combine several rows. Keeping one whole row, as ``dropDuplicates`` does, would lose
values.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    min_by,
    struct,
    when,
)

from sensorferry.functions.columns import all_labels, alias_columns
from sensorferry.functions.measurements import nan_to_null
from sensorferry.schema import (
    ARRIVAL_ORDER,
    FIELDS,
    KEY_COLUMNS,
    TIME_FIRST_KEY,
    VALUE_COLUMNS,
)


def first_non_null_aggregates(order: Column) -> dict[str, Column]:
    """Build aggregates that take the first non-null value of each non-key field by ``order``."""
    return {
        name: min_by(name, when(col(name).isNotNull(), order)) for name in VALUE_COLUMNS
    }


def merge_duplicates(
    readings: DataFrame, order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Merge duplicates into one row per room and timestamp, in a single shuffle.

    Partial aggregation merges duplicates map-side, so even a heavily duplicated reading reaches
    its reducer only once per task.
    """
    with_arrival = readings.withColumn("arrival", struct(*order))
    return (
        with_arrival.groupBy(*TIME_FIRST_KEY)
        .agg(*alias_columns(first_non_null_aggregates(col("arrival"))))
        .select(*FIELDS)
    )


def with_lineage(readings: DataFrame) -> DataFrame:
    """Return cleaned readings with ``<name>_from`` lineage columns giving each value's source."""
    position = struct(*ARRIVAL_ORDER)
    lineage_cols = {
        f"{name}_from": when(col(name).isNotNull(), position) for name in VALUE_COLUMNS
    }
    reject_cols = ["reject"] if "reject" in readings.columns else []
    return readings.select(*FIELDS, *alias_columns(lineage_cols), *reject_cols)


def merge_traced(readings: DataFrame) -> DataFrame:
    """Merge readings with lineage into one row per room and timestamp.

    The merge is associative and commutative, so it can be applied incrementally in any order.
    Rows with a ``reject`` are not merged into readings; their duplicates are counted in ``copies``.
    """

    def pack_with_lineage(name: str) -> Column:
        value_with_lineage = struct(
            *(f"{name}_from.{field}" for field in ARRIVAL_ORDER), name
        )
        return when(col(f"{name}_from").isNotNull(), value_with_lineage).alias(name)

    def extract_lineage(name: str) -> Column:
        position = struct(*(f"{name}.{field}" for field in ARRIVAL_ORDER))
        return when(col(name).isNotNull(), position).alias(f"{name}_from")

    reject_cols = ["reject"] if "reject" in readings.columns else []
    reject_counts = {"copies": count("reject")} if reject_cols else {}
    grouped = readings.select(
        *KEY_COLUMNS, *map(pack_with_lineage, VALUE_COLUMNS), *reject_cols
    ).groupBy(*TIME_FIRST_KEY, *reject_cols)
    earliest = grouped.agg(
        *(F.min(name).alias(name) for name in VALUE_COLUMNS),
        *alias_columns(reject_counts),
    )
    values = (col(name)[name].alias(name) for name in VALUE_COLUMNS)
    return earliest.select(
        *KEY_COLUMNS,
        *values,
        *map(extract_lineage, VALUE_COLUMNS),
        *reject_cols,
        *reject_counts,
    )


def _merge_outcome(was_stored: Column, filled_flags: Sequence[Column]) -> Column:
    return (
        when(~was_stored, "inserted")
        .when(reduce(operator.or_, filled_flags), "filled")
        .otherwise("unchanged")
        .alias("outcome")
    )


def upsert_fill_nulls(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert by key, inserting new rows and filling stored nulls without overwriting any value.

    NaN is treated as null. ``outcome`` records whether a row was inserted, filled or unchanged.
    """
    old = nan_to_null(stored).select(*KEY_COLUMNS, struct(*VALUE_COLUMNS).alias("old"))
    new = nan_to_null(incoming).select(
        *KEY_COLUMNS, struct(*VALUE_COLUMNS).alias("new")
    )
    pairs = {name: (col(f"old.{name}"), col(f"new.{name}")) for name in VALUE_COLUMNS}
    filled_flags = [
        old_value.isNull() & new_value.isNotNull()
        for old_value, new_value in pairs.values()
    ]
    return old.join(new, TIME_FIRST_KEY, "full").select(
        *KEY_COLUMNS,
        *(coalesce(*pair).alias(name) for name, pair in pairs.items()),
        _merge_outcome(col("old").isNotNull(), filled_flags),
    )


def with_outcome(merged: DataFrame, original: DataFrame) -> DataFrame:
    """Add the net ``outcome`` of all merges that turned ``original`` into ``merged``."""
    null_flags = struct(*(col(name).isNull().alias(name) for name in VALUE_COLUMNS))
    original_nulls = nan_to_null(original).select(
        *KEY_COLUMNS, null_flags.alias("holes")
    )
    filled_flags = [
        col(f"holes.{name}") & col(name).isNotNull() for name in VALUE_COLUMNS
    ]
    outcome = _merge_outcome(col("holes").isNotNull(), filled_flags)
    return (
        nan_to_null(merged)
        .join(original_nulls, TIME_FIRST_KEY, "left")
        .select(*FIELDS, outcome)
    )


def unify_history(
    stored: DataFrame, recent: DataFrame, documents: DataFrame
) -> DataFrame:
    """Merge both keyed tables and the target's documents, in that order of precedence.

    ``origins`` lists the sources that contain each reading.
    """
    sources = {
        "stored": stored.withColumn("seq_no", lit(0)),
        "recent": recent.withColumn("seq_no", lit(0)),
        "target": documents,
    }
    ranked_sources = [
        df.select(*FIELDS, "seq_no", lit(rank).alias("rank"))
        for rank, df in enumerate(sources.values())
    ]
    source_flags = {
        name: bool_or(col("rank") == rank) for rank, name in enumerate(sources)
    }
    aggregates = first_non_null_aggregates(struct("rank", "seq_no")) | {
        "origins": all_labels(source_flags)
    }
    readings = nan_to_null(reduce(DataFrame.unionByName, ranked_sources)).groupBy(
        *TIME_FIRST_KEY
    )
    return readings.agg(*alias_columns(aggregates)).select(*FIELDS, "origins")
