"""Streaming jobs that update the keyed readings table and publish from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence
from pyspark.sql.streaming import StreamingQuery

from sensorferry.jobs.publish import write_readings_as_bulk
from sensorferry.operators.cleaning import clean_hits, set_aside
from sensorferry.operators.merging import with_lineage
from sensorferry.schema import (
    KEY_COLUMNS,
    LONG,
    READING_SCHEMA,
    SENSOR_HIT_SCHEMA,
    build_schema,
)
from sensorferry.settings import TARGET_INDEX
from sensorferry.sources.tables import streamed_readings_table
from sensorferry.streaming.runner import Pace, commit_each_batch, read_table_stream


def clean_arriving_hits(
    spark: SparkSession, hits_folder: str, table_location: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Clean and merge each batch of hits into a table, with the same result as a single full load.

    Batches may be processed out of arrival order, so the table tracks the lineage of each value
    and an earlier hit can still replace it. The table is the job's only state.

    Each batch is read and parsed only once: rejected hits go through the merge with the readings.
    """

    def merge_batch(batch_df: DataFrame, folder: str) -> dict:
        table = streamed_readings_table(batch_df.sparkSession, table_location)
        cleaned_df = with_lineage(clean_hits(batch_df, keep_rejects=True))
        commit_metadata = table.append(
            cleaned_df, folder, aside=col("reject").isNotNull()
        )
        rejects_schema = build_schema(
            reject=cleaned_df.schema["reject"].dataType, copies=LONG
        )
        copy_number = explode(sequence(lit(1), "copies"))
        rejects_df = table.read_aside(folder, rejects_schema).withColumn(
            "copy", copy_number
        )
        set_aside(rejects_df.select("reject.*")).write.parquet(f"{folder}/rejects")
        return commit_metadata

    hits_df = read_table_stream(spark, hits_folder, SENSOR_HIT_SCHEMA, pace)
    return commit_each_batch(hits_df, table_location, merge_batch, pace)


def publish_arriving_readings(
    spark: SparkSession,
    readings_folder: str,
    output: str,
    migrated: DataFrame,
    pace: Pace = Pace(),
    index: str = TARGET_INDEX,
) -> StreamingQuery:
    """Append bulk requests for incoming readings whose keys are not in ``migrated``."""

    def publish_batch(batch_df: DataFrame, folder: str) -> dict:
        min_time, max_time = (
            batch_df.agg(agg_fn("jptime")).scalar() for agg_fn in (F.min, F.max)
        )
        migrated_in_range_df = migrated.filter(
            col("jptime").between(min_time, max_time)
        )
        new_df = batch_df.join(migrated_in_range_df, KEY_COLUMNS, "left_anti")
        return {"sent": write_readings_as_bulk(new_df, f"{folder}/actions", index)}

    readings_df = read_table_stream(spark, readings_folder, READING_SCHEMA, pace)
    return commit_each_batch(readings_df, output, publish_batch, pace)
