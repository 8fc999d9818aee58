"""Find the gap between the end of the initial migration and the start of live uploads.

``migrated`` is the published table, ``candidates`` is a later export, and ``uploads`` holds the
rows of the target index. Rows at or after ``min_time`` are live uploads; earlier ones are historical.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from sensorferry.functions.columns import first_label
from sensorferry.functions.times import at
from sensorferry.operators.cleaning import normalize_room, require_room
from sensorferry.operators.skew import salted_join
from sensorferry.operators.target import anti_join_on_key
from sensorferry.schema import KEY_COLUMNS
from sensorferry.settings import LIVE_LOWER_BOUND


def high_water_mark(readings: DataFrame) -> DataFrame:
    """Return one row with the latest ``utctime``, which is null if there is none."""
    return readings.agg(F.max("utctime").alias("utctime"))


def filter_since(readings: DataFrame, min_time: datetime) -> DataFrame:
    """Keep readings whose ``utctime`` is at or after ``min_time``."""
    return readings.filter(col("utctime") >= at(min_time))


def earliest_since(
    readings: DataFrame, min_time: datetime = LIVE_LOWER_BOUND
) -> DataFrame:
    """Return one row with the earliest ``utctime`` at or after ``min_time`` (null if none)."""
    return filter_since(readings, min_time).agg(F.min("utctime").alias("utctime"))


def filter_open_interval(
    readings: DataFrame, lower: Column, upper: Column
) -> DataFrame:
    """Keep readings with ``utctime`` strictly between the bounds. A null bound matches no rows."""
    return readings.filter((col("utctime") > lower) & (col("utctime") < upper))


def gap_bounds(
    migrated: DataFrame, uploads: DataFrame, min_time: datetime = LIVE_LOWER_BOUND
) -> tuple[Column, Column]:
    """Return the gap's bounds as scalar subqueries that Spark can push down into a scan."""
    return (
        high_water_mark(migrated).scalar(),
        earliest_since(uploads, min_time).scalar(),
    )


def select_gap(
    migrated: DataFrame,
    candidates: DataFrame,
    uploads: DataFrame,
    min_time: datetime = LIVE_LOWER_BOUND,
) -> DataFrame:
    """Return the candidates that fall within the gap."""
    return filter_open_interval(candidates, *gap_bounds(migrated, uploads, min_time))


def preview_gap(
    migrated: DataFrame,
    candidates: DataFrame,
    uploads: DataFrame,
    min_time: datetime = LIVE_LOWER_BOUND,
) -> DataFrame:
    """Return one row with both bounds and the candidate counts before, after and within the gap."""
    lower, upper = gap_bounds(migrated, uploads, min_time)
    utc_time = col("utctime")
    conditions = {
        "no_utctime": utc_time.isNull(),
        "before_gap": utc_time <= lower,
        "after_gap": utc_time >= upper,
        "gap_rows": (utc_time > lower) & (utc_time < upper),
    }
    classified = candidates.select(first_label(conditions).alias("place"))
    counts = classified.agg(
        *(count_if(col("place") == name).alias(name) for name in conditions)
    )
    return counts.select(
        lower.alias("lower_bound"), upper.alias("upper_bound"), *conditions
    )


def missed_readings(
    migrated: DataFrame,
    candidates: DataFrame,
    uploads: DataFrame,
    min_time: datetime = LIVE_LOWER_BOUND,
) -> DataFrame:
    """Return candidates that are not migrated, uploaded or in the gap, each with its ``cause``."""
    lower, upper = gap_bounds(migrated, uploads, min_time)
    utc_time = col("utctime")
    cause = first_label(
        {
            "no_utctime": utc_time.isNull(),
            "late": utc_time <= lower,
            "after_cutover": utc_time >= upper,
        }
    )
    outside_gap = candidates.select(
        *KEY_COLUMNS, "utctime", cause.alias("cause")
    ).dropna(subset="cause")
    existing_keys = migrated.select(*KEY_COLUMNS).unionByName(
        normalize_room(uploads.select(*KEY_COLUMNS).dropna())
    )
    return anti_join_on_key(outside_gap, existing_keys)


def room_bounds(
    migrated: DataFrame, uploads: DataFrame, min_time: datetime = LIVE_LOWER_BOUND
) -> DataFrame:
    """Return the gap's ``lower_bound`` and ``upper_bound`` per room. Missing bounds are null."""
    live_uploads = normalize_room(require_room(filter_since(uploads, min_time)))
    timestamps = migrated.select(
        "number", col("utctime").alias("migrated")
    ).unionByName(
        live_uploads.select("number", col("utctime").alias("live")),
        allowMissingColumns=True,
    )
    return timestamps.groupBy("number").agg(
        F.max("migrated").alias("lower_bound"), F.min("live").alias("upper_bound")
    )


def select_room_gaps(candidates: DataFrame, bounds: DataFrame) -> DataFrame:
    """Return candidates strictly within their room's bounds. A missing bound means unbounded."""
    utc_time = col("utctime")
    lower = col("lower_bound")
    upper = col("upper_bound")
    timestamped = candidates.filter(utc_time.isNotNull())
    with_bounds = salted_join(
        timestamped, bounds, ["number"], spread_by=["jptime"], how="left"
    )
    is_in_gap = (lower.isNull() | (utc_time > lower)) & (
        upper.isNull() | (utc_time < upper)
    )
    return with_bounds.filter(is_in_gap).select(*candidates.columns)
