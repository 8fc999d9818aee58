"""Readers for Parquet tables with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from sensorferry import schema
from sensorferry.errors import MigrationError
from sensorferry.operators.merging import merge_traced
from sensorferry.storage.keyed_table import KeyedTable
from sensorferry.storage.layered_table import LayeredTable

# Schemas of the tables in a migration folder, each stored as <name>.parquet.
TABLE_SCHEMAS = {
    "source_docs": schema.DOCUMENT_SCHEMA,
    "sensor_hits": schema.SENSOR_HIT_SCHEMA,
    "dump_lines": schema.DUMP_LINE_SCHEMA,
    "array_files": schema.ARRAY_FILE_SCHEMA,
    "stored_readings": schema.READING_SCHEMA,
    "recent_readings": schema.READING_SCHEMA,
    "aging_readings": schema.READING_SCHEMA,
    "target_readings": schema.TARGET_READING_SCHEMA,
    "bulk_errors": schema.BULK_ERROR_SCHEMA,
    "drive_dump": schema.DUMPED_DOCUMENT_SCHEMA,
    "drive_copies": schema.DOCUMENT_SCHEMA,
}


def table_location(tables_folder: str, name: str) -> str:
    """Return the path of the named table in ``tables_folder``."""
    return f"{tables_folder}/{name}.parquet"


def load(spark: SparkSession, tables_folder: str, name: str) -> DataFrame:
    """Load the named table from ``tables_folder``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        table_location(tables_folder, name)
    )


def load_tables(
    spark: SparkSession, tables_folder: str, *names: str
) -> list[DataFrame]:
    """Load the named tables in the order given."""
    return [load(spark, tables_folder, name) for name in names]


def streamed_readings_table(spark: SparkSession, location: str) -> LayeredTable:
    """Return the readings table that a streaming job maintains at ``location``."""
    return LayeredTable(
        spark,
        location,
        schema.READING_WITH_LINEAGE_SCHEMA,
        "jptime",
        merge_traced,
        key=schema.TIME_FIRST_KEY,
    )


def scan_readings(spark: SparkSession, location: str) -> DataFrame:
    """Read cleaned readings from a keyed table, a streaming table or plain Parquet."""
    table = KeyedTable(spark, location)
    latest_commit = table.journal.latest()
    if latest_commit and "layers" in latest_commit.facts:
        return streamed_readings_table(spark, location).read().select(*schema.FIELDS)
    if latest_commit:
        return table.read()
    if table.journal.was_started():
        raise MigrationError(f"no load into {location} has finished")
    return spark.read.schema(schema.READING_SCHEMA).parquet(location)
