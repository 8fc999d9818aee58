"""Streaming jobs over the target's document feed, which may have duplicate and out-of-order rows."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, window
from pyspark.sql.streaming import StreamingQuery

from sensorferry.analytics.series import MAX_READING_GAP
from sensorferry.functions.columns import has_text, alias_columns
from sensorferry.functions.measurements import is_finite, nan_to_null
from sensorferry.functions.times import floor_time
from sensorferry.operators.cleaning import normalize_room, require_room
from sensorferry.operators.cutover import filter_since
from sensorferry.operators.ordered import collapse_runs
from sensorferry.operators.target import filter_by_index, select_keyed_documents
from sensorferry.schema import (
    DOUBLE,
    LONG,
    MEASUREMENTS,
    TARGET_READING_SCHEMA,
    TEXT,
    TIME,
    build_schema,
)
from sensorferry.settings import LIVE_LOWER_BOUND, TARGET_INDEX
from sensorferry.storage.journal import Journal
from sensorferry.storage.layered_table import LayeredTable
from sensorferry.streaming.runner import Pace, commit_each_batch, read_table_stream

WINDOW_LENGTH = "60 minutes"
WINDOW_STEP = "15 minutes"

_DISTINCT_UPLOAD_SCHEMA = build_schema(
    number=TEXT, jptime=TIME, **dict.fromkeys(MEASUREMENTS, DOUBLE)
)
_WINDOW_SCHEMA = build_schema(
    number=TEXT, window_start=TIME, readings=LONG, ppm_sum=DOUBLE, ppm_max=DOUBLE
)
_ACTIVITY_SCHEMA = build_schema(
    ip=TEXT, slot=TIME, first_utctime=TIME, last_utctime=TIME, uploads=LONG
)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task. An aggregation combines
    them before the shuffle, and a row counts as new if it has been seen in only one batch.
    """
    timestamped_df = stream_df.withColumn("batch_time", current_timestamp())
    seen_df = timestamped_df.groupBy(*stream_df.columns).agg(
        F.min("batch_time").alias("first_seen"), F.max("batch_time").alias("last_seen")
    )
    return seen_df.filter(col("first_seen") == col("last_seen")).select(
        *stream_df.columns
    )


def dedupe_uploads(
    spark: SparkSession,
    feed: str,
    output: str,
    pace: Pace = Pace(),
    index: str = TARGET_INDEX,
) -> StreamingQuery:
    """Append uploads, deduplicated by room, time and measurements."""
    documents_df = select_keyed_documents(
        read_table_stream(spark, feed, TARGET_READING_SCHEMA, pace), index
    )
    distinct_df = deduplicate_stream(
        nan_to_null(documents_df).select(*_DISTINCT_UPLOAD_SCHEMA.names)
    )
    return commit_each_batch(
        distinct_df,
        output,
        lambda batch_df, folder: batch_df.write.parquet(f"{folder}/uploads"),
        pace,
    )


def read_distinct_uploads(spark: SparkSession, output: str) -> DataFrame:
    """Read all uploads committed by :func:`dedupe_uploads`."""
    return Journal(spark, output).read("uploads", _DISTINCT_UPLOAD_SCHEMA)


def track_sliding_co2(
    spark: SparkSession,
    feed: str,
    output: str,
    pace: Pace = Pace(),
    floor: datetime = LIVE_LOWER_BOUND,
    index: str = TARGET_INDEX,
) -> StreamingQuery:
    """Maintain sliding-window aggregates of each room's distinct live CO2 readings."""
    live_df = filter_since(
        filter_by_index(
            read_table_stream(spark, feed, TARGET_READING_SCHEMA, pace), index
        ),
        floor,
    )
    valid_df = normalize_room(require_room(live_df)).filter(is_finite("ppm"))
    increments_df = deduplicate_stream(
        valid_df.select("number", "utctime", "ppm")
    ).select(
        "number",
        window("utctime", WINDOW_LENGTH, WINDOW_STEP)["start"].alias("window_start"),
        lit(1).alias("readings"),
        col("ppm").alias("ppm_sum"),
        col("ppm").alias("ppm_max"),
    )
    return commit_each_batch(
        increments_df, output, _windows_table(spark, output).append, pace
    )


def _windows_table(spark: SparkSession, output: str) -> LayeredTable:
    def merge_aggregates(df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("readings", "ppm_sum"))
        return df.groupBy("number", "window_start").agg(
            *sums, F.max("ppm_max").alias("ppm_max")
        )

    return LayeredTable(spark, output, _WINDOW_SCHEMA, "window_start", merge_aggregates)


def sliding_co2(spark: SparkSession, output: str) -> DataFrame:
    """Return the count, mean and maximum for each window committed by :func:`track_sliding_co2`."""
    windows_df = _windows_table(spark, output).read()
    mean = (col("ppm_sum") / col("readings")).alias("ppm_mean")
    return windows_df.select("number", "window_start", "readings", mean, "ppm_max")


def _activity_aggregates() -> dict[str, Column]:
    return {
        "first_utctime": F.min("first_utctime"),
        "last_utctime": F.max("last_utctime"),
        "uploads": F.sum("uploads"),
    }


def track_device_activity(
    spark: SparkSession,
    feed: str,
    output: str,
    pace: Pace = Pace(),
    floor: datetime = LIVE_LOWER_BOUND,
    index: str = TARGET_INDEX,
) -> StreamingQuery:
    """Maintain live upload aggregates per device and time slot, for :func:`read_device_sessions`.

    A slot is too short to span two sessions, so a late upload updates only one slot.
    ``session_window`` would require a watermark and drop the late upload.
    """
    live_df = filter_since(
        filter_by_index(
            read_table_stream(spark, feed, TARGET_READING_SCHEMA, pace), index
        ),
        floor,
    )
    increments_df = live_df.filter(has_text("ip")).select(
        "ip",
        floor_time("utctime", MAX_READING_GAP).alias("slot"),
        col("utctime").alias("first_utctime"),
        col("utctime").alias("last_utctime"),
        lit(1).alias("uploads"),
    )
    return commit_each_batch(
        increments_df, output, _activity_table(spark, output).append, pace
    )


def _activity_table(spark: SparkSession, output: str) -> LayeredTable:
    def merge_aggregates(df: DataFrame) -> DataFrame:
        return df.groupBy("ip", "slot").agg(*alias_columns(_activity_aggregates()))

    return LayeredTable(spark, output, _ACTIVITY_SCHEMA, "slot", merge_aggregates)


def read_device_sessions(spark: SparkSession, output: str) -> DataFrame:
    """Return each device's continuous upload sessions, based on the activity committed so far."""
    return collapse_runs(
        _activity_table(spark, output).read(),
        ["ip"],
        ["slot"],
        lambda previous: col("first_utctime") - previous("last_utctime")
        <= lit(MAX_READING_GAP),
        _activity_aggregates(),
    )
