"""Audit uploads to the target for bulk errors and out-of-order arrivals."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    floor,
    greatest,
    when,
)

from sensorferry.functions.times import micros_between
from sensorferry.operators.cleaning import normalize_room, require_room
from sensorferry.operators.cutover import filter_since
from sensorferry.operators.ordered import SLICE, carry_across_slices, preceding_frame
from sensorferry.settings import LIVE_LOWER_BOUND

UPLOADS_PER_SLICE = 2**16


def summarize_bulk_errors(errors: DataFrame) -> DataFrame:
    """Report entry, reading and room counts and the time range per index, status and error type."""
    by_cause = normalize_room(errors).groupBy("hit_index", "status", "failure.kind")
    return by_cause.agg(
        count("*").alias("entries"),
        count_distinct("number", "jptime").alias("readings"),
        count_distinct("number").alias("rooms"),
        F.min("jptime").alias("first_jptime"),
        F.max("jptime").alias("last_jptime"),
    )


def late_upload_report(
    uploads: DataFrame,
    lower_bound: datetime = LIVE_LOWER_BOUND,
    uploads_per_slice: int = UPLOADS_PER_SLICE,
) -> DataFrame:
    """Report the number of out-of-order live uploads and their maximum lateness per room.

    The high-water mark is a running maximum of ``utctime``, computed in slices of ``seq_no``.
    Each slice is seeded with the maximum of the preceding slices.
    """
    live_uploads = normalize_room(require_room(filter_since(uploads, lower_bound)))
    with_prior_max = carry_across_slices(
        live_uploads.withColumn(SLICE, floor(col("seq_no") / uploads_per_slice)),
        ["number"],
        {"latest": F.max("utctime")},
        lambda slice_window: {
            "earlier_mark": F.max("latest").over(preceding_frame(slice_window))
        },
    )
    preceding_window = preceding_frame(
        Window.partitionBy("number", SLICE).orderBy("seq_no")
    )
    with_watermark = with_prior_max.withColumn(
        "mark", greatest("earlier_mark", F.max("utctime").over(preceding_window))
    )
    is_late = col("utctime") < col("mark")
    lateness = when(is_late, micros_between("utctime", "mark")).otherwise(0)
    return with_watermark.groupBy("number").agg(
        count("*").alias("uploads"),
        count_if(is_late).alias("late_uploads"),
        F.max(lateness).alias("max_lateness_us"),
        F.max("utctime").alias("high_water_mark"),
    )
