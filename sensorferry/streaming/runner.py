"""File stream sources and exactly-once micro-batch commits.

Each streaming job stores its checkpoint inside its output folder so that the two stay in sync.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from sensorferry.session import overridden
from sensorferry.sources.dumps import SCAN_OPTIONS, TEXT_FILE_SCHEMA, select_file_lines
from sensorferry.sources.odd_names import stream_special_name_lines
from sensorferry.storage.journal import Journal

# With no watermark, state is never evicted, so it must be stored on disk rather than on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Allow queries with a Python data source to process a backlog in multiple batches.
_TRIGGER_SETTINGS = {"spark.sql.streaming.triggerAvailableNowWrapper.enabled": "true"}


@dataclass(frozen=True)
class Pace:
    """Trigger, batch size and partitioning settings for a streaming query.

    Without an ``interval``, such as ``"5 minutes"``, the query processes the available files and
    stops. For stateful jobs, the number of ``partitions`` is fixed by the first run.
    """

    interval: str | None = None
    batch_bytes: int = 64 * 2**30
    partitions: int | None = None


def _create_stream_reader(
    spark: SparkSession, schema: StructType, config: Pace
) -> DataStreamReader:
    # With the default maxFileAge, Spark would ignore a file moved in a week after it was written.
    return spark.readStream.schema(schema).options(
        **SCAN_OPTIONS, maxBytesPerTrigger=config.batch_bytes, maxFileAge="36500d"
    )


def read_table_stream(
    spark: SparkSession, folder: str, schema: StructType, config: Pace
) -> DataFrame:
    """Stream rows from Parquet files as they arrive in a folder."""
    return _create_stream_reader(spark, schema, config).parquet(folder)


def read_dump_stream(spark: SparkSession, folder: str, config: Pace) -> DataFrame:
    """Stream lines from dump files as they arrive in a folder. Files must be added atomically."""
    text_df = _create_stream_reader(spark, TEXT_FILE_SCHEMA, config).text(folder)
    return select_file_lines(text_df, stream_special_name_lines(spark, folder), folder)


def _default_partitions(spark: SparkSession) -> int:
    """Return one partition per core, or the shuffle partition count under dynamic allocation."""
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true":
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    return spark.sparkContext.defaultParallelism


def start(
    spark: SparkSession, writer: DataStreamWriter, output: str, config: Pace
) -> StreamingQuery:
    """Start a query, or resume it from the checkpoint in ``output``."""
    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    num_partitions = str(config.partitions or _default_partitions(spark))
    settings = (
        _STATE_SETTINGS
        | _TRIGGER_SETTINGS
        | {"spark.sql.shuffle.partitions": num_partitions}
    )
    # A query copies the session config on start, so the caller's settings can be restored afterwards.
    with overridden(spark, settings):
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{output}/_checkpoint"
        )


def commit_each_batch(
    stream_df: DataFrame,
    output: str,
    write_batch: Callable[[DataFrame, str], dict | None],
    config: Pace,
) -> StreamingQuery:
    """Start a query that commits each batch to ``output`` using ``write_batch(batch_df, folder)``."""

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        journal = Journal(batch_df.sparkSession, output)
        label = f"batch-{batch_id}"
        latest_commit = journal.latest()
        if latest_commit is None or not latest_commit.folder.endswith(f"-{label}"):
            journal.commit(label, lambda folder: write_batch(batch_df, folder))
        else:
            # A replayed batch is not written again, but it must still run to persist its state.
            batch_df.write.format("noop").mode("append").save()

    writer = stream_df.writeStream.outputMode("update").foreachBatch(commit_batch)
    return start(stream_df.sparkSession, writer, output, config)
