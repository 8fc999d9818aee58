"""Queries that export or profile dumps."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sensorferry.audits import fields, files
from sensorferry.functions.file_names import is_dump
from sensorferry.jobs import export, retire
from sensorferry.operators import cleaning, exporting
from sensorferry.settings import CATCH_UP_START, DRIVING_LOG_INDICES, SENSOR_INDICES
from sensorferry.sources.arrays import explode_array_hits, split_arrays
from sensorferry.sources.dumps import exported_documents
from sensorferry.sources.envelopes import decode_hits
from sensorferry.sources.tables import load, load_tables
from sensorferry.storage.folders import materialize, scratch_folder


def _export_and_read_back(
    spark: SparkSession, tables: str, pattern: str, since: datetime | None = None
) -> DataFrame:
    folder = scratch_folder(spark, "dump")
    export.export_indices(load(spark, tables, "source_docs"), pattern, folder, since)
    return exported_documents(spark, folder).drop("file_name")


def export_sensor_indices(spark: SparkSession, tables: str) -> DataFrame:
    """Export every sensor index and read the dump back."""
    return _export_and_read_back(spark, tables, SENSOR_INDICES)


def export_sensor_indices_since(spark: SparkSession, tables: str) -> DataFrame:
    """Export the sensor documents from ``CATCH_UP_START`` onward and read the dump back."""
    return _export_and_read_back(spark, tables, SENSOR_INDICES, CATCH_UP_START)


def export_driving_logs(spark: SparkSession, tables: str) -> DataFrame:
    """Export every driving-log index and read the dump back."""
    return _export_and_read_back(spark, tables, DRIVING_LOG_INDICES)


def retire_source_cluster(spark: SparkSession, tables: str) -> DataFrame:
    """Archive every source cluster document that is missing from the target."""
    inputs = load_tables(
        spark, tables, "source_docs", "target_readings", "drive_copies"
    )
    return retire.retire_source_cluster(*inputs, scratch_folder(spark, "retirement"))


def union_dumps(spark: SparkSession, tables: str) -> DataFrame:
    """Union the hits from the decoded, JSON Lines and JSON array dumps, tagged with their origin."""
    lines = decode_hits(load(spark, tables, "dump_lines").filter(is_dump("file_name")))
    arrays = split_arrays(
        load(spark, tables, "array_files").filter(is_dump("file_name"))
    )
    dumps = {
        "hits": load(spark, tables, "sensor_hits"),
        "lines": lines.filter(col("fault").isNull()),
        "arrays": explode_array_hits(arrays),
    }
    return cleaning.coerce_measurements(exporting.union_dumps(dumps))


def count_per_file(spark: SparkSession, tables: str) -> DataFrame:
    """Write a manifest with line and byte counts for each file in the dump folder."""
    return materialize(
        files.count_per_file(load(spark, tables, "dump_lines")), "manifest"
    )


def dump_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Count the readings shared by each pair of dump files."""
    return files.dump_overlap(load(spark, tables, "sensor_hits"))


def choose_dumps_to_keep(spark: SparkSession, tables: str) -> DataFrame:
    """Select a small set of dump files that covers every reading."""
    return files.choose_dumps_to_keep(load(spark, tables, "sensor_hits"))


def profile_document_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Profile the fields and JSON types in each source index."""
    return fields.profile_document_fields(load(spark, tables, "source_docs"))
