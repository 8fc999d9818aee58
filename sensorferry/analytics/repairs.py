"""Repair data quality issues introduced by devices and earlier cleaning runs."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, when

from sensorferry.functions.columns import has_text
from sensorferry.functions.measurements import nan_to_null
from sensorferry.functions.times import HOUR, SECOND, jst_to_utc, to_micros
from sensorferry.operators.cleaning import normalize_room, parse_times
from sensorferry.operators.merging import first_non_null_aggregates
from sensorferry.operators.ordered import (
    SLICE,
    SLICE_WIDTH,
    carry_across_slices,
    collapse_sliced_runs,
    preceding_frame,
    assign_slices,
)
from sensorferry.operators.skew import salted_join
from sensorferry.schema import ARRIVAL_ORDER, FIELDS, KEY_COLUMNS
from sensorferry.storage.folders import materialize


def _timestamps_match() -> Column:
    return col("utctime").eqNullSafe(jst_to_utc("jptime"))


def repair_stale_utctime(readings: DataFrame) -> DataFrame:
    """Return all readings with ``utctime`` repaired and mismatches classified in ``finding``.

    Values that are ``missing`` or ``borrowed`` (copied from a consistent row) are recomputed from
    ``jptime``. ``unexplained`` values are left unchanged, since either timestamp may be wrong.
    ``old_utctime`` holds the original value.
    """
    consistent = readings.filter(_timestamps_match())
    valid_utctimes = (
        consistent.select("utctime").distinct().withColumn("borrowed", lit(True))
    )
    mismatched = salted_join(
        readings.filter(~_timestamps_match()),
        valid_utctimes,
        ["utctime"],
        KEY_COLUMNS,
        how="left",
    )

    old_utctime = col("utctime")
    cause = when(old_utctime.isNull(), "missing").when(col("borrowed"), "borrowed")
    repaired = mismatched.withColumns(
        {
            "utctime": when(cause.isNull(), old_utctime).otherwise(
                jst_to_utc("jptime")
            ),
            "old_utctime": old_utctime,
            "finding": coalesce(cause, lit("unexplained")),
        }
    )
    return consistent.unionByName(repaired.drop("borrowed"), allowMissingColumns=True)


def recover_missing_rooms(
    hits: DataFrame, max_age: timedelta = HOUR, slice_width: timedelta = SLICE_WIDTH
) -> DataFrame:
    """For each hit missing only its room, return the device's last room within ``max_age``."""
    parsed = parse_times(normalize_room(hits)).dropna(subset="event_time")
    is_room_missing = col("number").isNull()
    arrival_cols = (
        when(is_room_missing, col(name)).alias(name) for name in ARRIVAL_ORDER
    )
    parsed = parsed.select(
        *arrival_cols, "ip", "number", col("event_time").alias("jptime")
    )
    parsed = materialize(parsed, "timed-hits")

    filled = _forward_fill_rooms(parsed.filter(has_text("ip")), slice_width)
    filled = filled.filter(
        is_room_missing & (col("jptime") - col("donor.jptime") <= lit(max_age))
    )
    join_keys = ["ip", "jptime"]
    recovered = salted_join(
        parsed.filter(is_room_missing),
        filled.select(*join_keys, "donor"),
        join_keys,
        ARRIVAL_ORDER,
        how="left",
    )
    return recovered.select(
        *ARRIVAL_ORDER,
        "jptime",
        col("donor.number").alias("recovered_number"),
        col("donor.jptime").alias("donor_jptime"),
    )


def _forward_fill_rooms(hits: DataFrame, slice_width: timedelta) -> DataFrame:
    """Return distinct (device, time, room) rows with the last known room as of each timestamp."""
    observations = assign_slices(
        hits.select("ip", *KEY_COLUMNS), ["ip"], "jptime", slice_width
    ).distinct()
    # Negate the timestamp so min() picks the latest candidate, breaking ties by smallest room.
    candidate = when(
        has_text("number"), struct((-to_micros("jptime")).alias("age"), *KEY_COLUMNS)
    )
    with_slice_state = carry_across_slices(
        observations,
        ["ip"],
        {"best": F.min(candidate)},
        lambda window: {"earlier_best": F.min("best").over(preceding_frame(window))},
    )
    as_of_window = Window.partitionBy("ip", SLICE).orderBy("jptime")
    return with_slice_state.withColumn(
        "donor", least("earlier_best", F.min(candidate).over(as_of_window))
    )


def merge_near_duplicates(
    readings: DataFrame,
    closer_than: timedelta = SECOND,
    slice_width: timedelta = SLICE_WIDTH,
) -> DataFrame:
    """Merge each room's runs of consecutive readings that are less than ``closer_than`` apart."""
    initial_runs = nan_to_null(readings).withColumns(
        {"last_jptime": col("jptime"), "merged_rows": lit(1)}
    )
    merged = collapse_sliced_runs(
        assign_slices(initial_runs, ["number"], "jptime", slice_width),
        ["number"],
        ["jptime"],
        lambda previous: col("jptime") - previous("last_jptime") < lit(closer_than),
        {
            "jptime": F.min("jptime"),
            "last_jptime": F.max("last_jptime"),
            "merged_rows": F.sum("merged_rows"),
            **first_non_null_aggregates(col("jptime")),
        },
    )
    return merged.select(*FIELDS, "merged_rows")
