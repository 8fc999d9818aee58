"""Backfill the readings between the initial migration and the first live upload."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from sensorferry.errors import NoLiveUploadError
from sensorferry.functions.times import at
from sensorferry.jobs.publish import write_readings_as_bulk
from sensorferry.jobs.reports import write_report
from sensorferry.operators.cutover import (
    filter_open_interval,
    gap_bounds,
    room_bounds,
    select_room_gaps,
)
from sensorferry.operators.target import filter_by_index
from sensorferry.settings import LIVE_LOWER_BOUND, TARGET_INDEX
from sensorferry.storage.folders import materialize


def backfill_gap(
    migrated: DataFrame,
    candidates_df: DataFrame,
    target_df: DataFrame,
    output_dir: str,
    live_lower_bound: datetime = LIVE_LOWER_BOUND,
    index: str = TARGET_INDEX,
) -> dict:
    """Write bulk requests for candidates between the last migrated reading and first live upload.

    Both bounds are exclusive. With no live uploads, the gap has no upper bound and the job fails
    before writing. With no migrated readings, the gap is empty.
    """
    spark = candidates_df.sparkSession
    bounds = gap_bounds(migrated, filter_by_index(target_df, index), live_lower_bound)
    lower, upper = spark.range(1, numPartitions=1).select(*bounds).first()
    if upper is None:
        raise NoLiveUploadError(
            f"{index} has no document from {live_lower_bound} on, so the gap has no end"
        )
    gap_df = filter_open_interval(candidates_df, at(lower), at(upper))
    gap_row_count = write_readings_as_bulk(gap_df, output_dir, index)
    return write_report(
        spark, output_dir, lower_bound=lower, upper_bound=upper, gap_rows=gap_row_count
    )


def backfill_gap_per_room(
    migrated: DataFrame,
    candidates_df: DataFrame,
    target_df: DataFrame,
    output_dir: str,
    live_lower_bound: datetime = LIVE_LOWER_BOUND,
    index: str = TARGET_INDEX,
) -> dict:
    """Backfill using per-room bounds, since rooms cut over on different days.

    Writes requests to ``<output_dir>/actions``, and room bounds and counts to ``<output_dir>/rooms``.
    """
    bounds_df = materialize(
        room_bounds(migrated, filter_by_index(target_df, index), live_lower_bound),
        "room-bounds",
    )
    gap_df = select_room_gaps(candidates_df, bounds_df)
    gap_row_count = write_readings_as_bulk(gap_df, f"{output_dir}/actions", index)
    counts_df = gap_df.groupBy("number").agg(count("*").alias("gap_rows"))
    bounds_df.join(counts_df, "number", "full").fillna(0, ["gap_rows"]).write.parquet(
        f"{output_dir}/rooms"
    )
    return write_report(candidates_df.sparkSession, output_dir, gap_rows=gap_row_count)
