"""Jobs that watch a folder for new dump files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when
from pyspark.sql.streaming import StreamingQuery

from sensorferry.jobs.reindex import reindex_lines
from sensorferry.operators.cleaning import (
    BAD_TIME_REASONS,
    DROP_REASONS,
    project_readings,
    set_aside,
    with_reject_reason,
)
from sensorferry.schema import LONG, TEXT, TIME, build_schema
from sensorferry.sources.dumps import with_positions
from sensorferry.sources.envelopes import decode_hits
from sensorferry.storage.folders import staged
from sensorferry.storage.journal import Journal
from sensorferry.streaming.runner import Pace, commit_each_batch, read_dump_stream

_COUNT_COLUMNS = ["records", "bad_lines", "dropped", "bad_times", "landed"]
_LEDGER_SCHEMA = build_schema(
    file_name=TEXT, **dict.fromkeys(_COUNT_COLUMNS, LONG), last_jptime=TIME
)


def ingest_dump_folder(
    spark: SparkSession, dump_folder: str, output: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Append valid hits to ``landing``, malformed lines to ``quarantine`` and counts to ``ledger``."""
    return commit_each_batch(
        read_dump_stream(spark, dump_folder, pace), output, _ingest_batch, pace
    )


def read_ingest_ledger(spark: SparkSession, output: str) -> DataFrame:
    """Return line counts by outcome for each file ingested by :func:`ingest_dump_folder`."""
    ledger_df = Journal(spark, output).read("ledger", _LEDGER_SCHEMA)
    return ledger_df.groupBy("file_name").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        F.max("last_jptime").alias("last_jptime"),
    )


def reindex_arriving_dumps(
    spark: SparkSession,
    dump_folder: str,
    output: str,
    pace: Pace = Pace(),
    keep_space: bool = False,
) -> StreamingQuery:
    """Append reindex requests for each new dump, and quarantine lines without a document body."""

    def reindex_batch(lines: DataFrame, folder: str) -> dict:
        return reindex_lines(with_positions(lines), folder, keep_space=keep_space)

    return commit_each_batch(
        read_dump_stream(spark, dump_folder, pace), output, reindex_batch, pace
    )


def _ingest_batch(lines: DataFrame, folder: str) -> None:
    classified_df = with_reject_reason(decode_hits(with_positions(lines)))
    rejected_line = when(col("reason").isNotNull(), col("line"))
    with staged(
        classified_df.withColumn("line", rejected_line), "triaged-lines"
    ) as staged_df:
        _write_ingest_outputs(staged_df, folder)


def _write_ingest_outputs(classified_df: DataFrame, folder: str) -> None:
    reason = col("reason")
    count_conditions = {
        "records": ~reason.eqNullSafe("blank"),
        "bad_lines": ~reason.isin("blank", *DROP_REASONS, *BAD_TIME_REASONS),
        "dropped": reason.isin(DROP_REASONS),
        "bad_times": reason.isin(BAD_TIME_REASONS),
        "landed": reason.isNull(),
    }
    ledger_df = classified_df.groupBy("file_name").agg(
        *(count_if(count_conditions[name]).alias(name) for name in _COUNT_COLUMNS),
        F.max(when(reason.isNull(), col("event_time"))).alias("last_jptime"),
    )
    project_readings(classified_df).drop("line").write.parquet(f"{folder}/landing")
    set_aside(classified_df).write.parquet(f"{folder}/quarantine")
    ledger_df.write.parquet(f"{folder}/ledger")
