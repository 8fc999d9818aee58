"""Archive documents missing from the target before the source cluster is decommissioned."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count, count_if, lit, struct

from sensorferry.functions.columns import first_label
from sensorferry.functions.file_names import dump_name
from sensorferry.functions.json_values import identity
from sensorferry.operators.cleaning import clean_hits
from sensorferry.operators.exporting import filter_by_index_pattern
from sensorferry.operators.target import select_keyed_documents
from sensorferry.schema import KEY_COLUMNS
from sensorferry.settings import (
    DRIVING_LOG_INDICES,
    SENSOR_INDICES,
    TARGET_INDEX,
    TRIP_KEY,
)
from sensorferry.sinks.dumps import format_envelope_line, write_dumps
from sensorferry.sources.dumps import exported_documents
from sensorferry.sources.envelopes import unwrap_source
from sensorferry.storage.folders import materialize

_ID_COLUMNS = ["hit_index", "hit_id"]


def retire_source_cluster(
    documents: DataFrame,
    target: DataFrame,
    copies: DataFrame,
    folder: str,
    sensor_pattern: str = SENSOR_INDICES,
    log_pattern: str = DRIVING_LOG_INDICES,
    index: str = TARGET_INDEX,
) -> DataFrame:
    """Dump every unmigrated document to ``<folder>/archive`` and return the archive as read back.

    A sensor document counts as migrated if ``target`` has its cleaned room and time, and a driving
    log if ``copies`` has an equal body in the same index. Any other document is archived with a
    ``reason``: its index is ``not_covered`` by the migration, cleaning finds it ``unusable``, or it
    is ``missing``. ``<folder>/indices`` holds the ``arrived`` and ``archived`` counts per index.
    """
    readings = clean_hits(
        unwrap_source(filter_by_index_pattern(documents, sensor_pattern))
    )
    readings = _with_arrival_status(
        readings, select_keyed_documents(target, index), struct(*KEY_COLUMNS)
    )
    log_key = struct("hit_index", identity("body", TRIP_KEY)["digest"].alias("digest"))
    logs = _with_arrival_status(
        filter_by_index_pattern(documents, log_pattern), copies, log_key
    )
    statuses = (
        readings.union(logs)
        .groupBy(*_ID_COLUMNS)
        .agg(bool_or("arrived").alias("arrived"))
    )
    with_status = documents.join(materialize(statuses, "traces"), _ID_COLUMNS, "left")

    arrived = col("arrived")
    hit_index = col("hit_index")
    reasons = {
        "not_covered": ~hit_index.rlike(sensor_pattern) & ~hit_index.rlike(log_pattern),
        "unusable": arrived.isNull(),
        "missing": ~arrived,
    }
    classified = with_status.withColumn("reason", first_label(reasons))
    line = format_envelope_line(
        hit_index, col("hit_id"), col("body"), reason=col("reason")
    )
    lines = classified.dropna(subset="reason").select(dump_name(hit_index), line)
    write_dumps(lines.toDF("file_name", "line"), f"{folder}/archive")
    counts = count_if(arrived).alias("arrived"), count("reason").alias("archived")
    classified.groupBy("hit_index").agg(*counts).write.parquet(f"{folder}/indices")

    archive = exported_documents(
        documents.sparkSession, f"{folder}/archive", notes=["reason"]
    )
    return archive.drop("file_name")


def _with_arrival_status(
    source: DataFrame, target: DataFrame, join_key: Column
) -> DataFrame:
    """Flag each source document as ``arrived`` if its join key exists in the target.

    Both sides of the join are materialized so that Spark can split skewed partitions.
    """
    source_keys = materialize(
        source.select(*_ID_COLUMNS, join_key.alias("key")), "sought-keys"
    )
    target_keys = materialize(
        target.select(join_key.alias("key")).distinct(), "held-keys"
    )
    joined = source_keys.join(
        target_keys.withColumn("arrived", lit(True)), "key", "left"
    )
    return joined.select(*_ID_COLUMNS, "arrived").fillna(False)
