"""Queries that run individual migration steps in isolation so their output can be inspected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from sensorferry.functions import times
from sensorferry.functions.columns import alias_columns
from sensorferry.functions.measurements import nan_to_null
from sensorferry.jobs import export, publish
from sensorferry.jobs.load import upsert_table
from sensorferry.operators import (
    cleaning,
    cutover,
    exporting,
    merging,
    publishing,
    reindexing,
)
from sensorferry.operators.target import filter_by_index, select_keyed_documents
from sensorferry.schema import ARRIVAL_ORDER, FIELDS, KEY_COLUMNS
from sensorferry.settings import (
    CATCH_UP_START,
    DRIVING_LOG_INDICES,
    LIVE_LOWER_BOUND,
    SENSOR_INDICES,
)
from sensorferry.sinks.bulk import read_bulk, write_bulk
from sensorferry.sinks.delivery import rehearse
from sensorferry.sources import dumps, envelopes
from sensorferry.sources import tables as sources
from sensorferry.sources.tables import load, load_tables
from sensorferry.storage.folders import scratch_folder


def scan_indices_matching(spark: SparkSession, tables: str) -> DataFrame:
    """Return the source documents whose index matches the sensor index pattern."""
    return exporting.filter_by_index_pattern(
        load(spark, tables, "source_docs"), SENSOR_INDICES
    )


def write_dumps(spark: SparkSession, tables: str) -> DataFrame:
    """Dump every source index as a backup before decommissioning, and read the dumps back."""
    output_dir = scratch_folder(spark, "dump")
    export.export_indices(load(spark, tables, "source_docs"), ".*", output_dir)
    return dumps.exported_documents(spark, output_dir).drop("file_name")


def export_indices(spark: SparkSession, tables: str) -> DataFrame:
    """Export the sensor and driving-log indices in one run, and count the documents per dump."""
    output_dir = scratch_folder(spark, "dump")
    index_pattern = f"{SENSOR_INDICES}|{DRIVING_LOG_INDICES}"
    export.export_indices(load(spark, tables, "source_docs"), index_pattern, output_dir)
    grouped_by_file = dumps.exported_documents(spark, output_dir).groupBy("file_name")
    return grouped_by_file.agg(count("*").alias("documents"))


def unwrap_source(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the eleven raw fields from each sensor document."""
    documents_df = scan_indices_matching(spark, tables)
    return envelopes.unwrap_source(documents_df.select("hit_index", "hit_id", "body"))


def require_timestamp(spark: SparkSession, tables: str) -> DataFrame:
    """Return the hits that have a timestamp."""
    return cleaning.require_timestamp(load(spark, tables, "sensor_hits"))


def require_room(spark: SparkSession, tables: str) -> DataFrame:
    """Return the hits that have a room number."""
    return cleaning.require_room(load(spark, tables, "sensor_hits"))


def normalize_room(spark: SparkSession, tables: str) -> DataFrame:
    """Return each raw room number with its normalized value and hit count."""
    hits_df = require_room(spark, tables).withColumn("spelling", col("number"))
    grouped_by_spelling = cleaning.normalize_room(hits_df).groupBy("number", "spelling")
    return grouped_by_spelling.agg(count("*").alias("hits"))


def utc_to_jst(spark: SparkSession, tables: str) -> DataFrame:
    """Convert each stored reading's UTC timestamp to JST."""
    derived_jptime = times.utc_to_jst("utctime").alias("derived_jptime")
    return load(spark, tables, "stored_readings").select(
        *KEY_COLUMNS, "utctime", derived_jptime
    )


def resolve_event_time(spark: SparkSession, tables: str) -> DataFrame:
    """Resolve each hit's event time and flag whether it was derived from UTC."""
    parsed_df = cleaning.parse_times(load(spark, tables, "sensor_hits")).dropna(
        subset="event_time"
    )
    return parsed_df.select(
        *ARRIVAL_ORDER, "event_time", col("jp_clock").isNull().alias("derived")
    )


def reconcile_temperature(spark: SparkSession, tables: str) -> DataFrame:
    """Return both temperature columns, filling a null or zero ``temp`` from ``temperature``."""
    typed_df = cleaning.coerce_measurements(load(spark, tables, "sensor_hits"))
    return cleaning.reconcile_temperature(typed_df).select(
        *ARRIVAL_ORDER, "temp", "temperature"
    )


def project_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Return the valid hits as typed readings, before deduplication."""
    return cleaning.clean_hits(load(spark, tables, "sensor_hits")).select(
        *ARRIVAL_ORDER, *FIELDS
    )


def merge_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate target documents by room and timestamp, merging values in arrival order."""
    documents_df = select_keyed_documents(load(spark, tables, "target_readings"))
    return merging.merge_duplicates(nan_to_null(documents_df), order=["seq_no"])


def scan_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Read the stored table with the same reader as the publish job."""
    return sources.scan_readings(
        spark, sources.table_location(tables, "stored_readings")
    )


def write_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Create a keyed table from the stored readings, upsert the recent ones, and read it back."""
    table_path = scratch_folder(spark, "readings")
    for readings_df in load_tables(spark, tables, "stored_readings", "recent_readings"):
        upsert_table(readings_df, table_path)
    return sources.scan_readings(spark, table_path)


def format_timestamps(spark: SparkSession, tables: str) -> DataFrame:
    """Format each stored reading's JST and UTC timestamps for publishing."""
    return load(spark, tables, "stored_readings").select(
        "number", *alias_columns(publishing.format_times_with_offset())
    )


def route_constant(spark: SparkSession, tables: str) -> DataFrame:
    """Route all stored readings to the target index."""
    return publishing.route_to_index(load(spark, tables, "stored_readings"))


def sparse_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Serialize each stored reading to JSON, omitting missing values."""
    return publishing.with_sparse_json_body(
        load(spark, tables, "stored_readings")
    ).select(*KEY_COLUMNS, "body")


def bulk_actions(spark: SparkSession, tables: str) -> DataFrame:
    """Build the bulk actions for publishing the stored table."""
    return publishing.build_bulk_actions(route_constant(spark, tables))


def bulk_write(spark: SparkSession, tables: str) -> DataFrame:
    """Write the actions for the stored table as bulk request files, and read them back."""
    output_dir = scratch_folder(spark, "publish")
    write_bulk(bulk_actions(spark, tables), output_dir)
    return read_bulk(spark, output_dir)


def bulk_failures(spark: SparkSession, tables: str) -> DataFrame:
    """Return the dead-letter records from a dry-run delivery of the recent table."""
    recent_df = load(spark, tables, "recent_readings")
    delivery = publish.deliver_readings(
        recent_df, rehearse, scratch_folder(spark, "delivery")
    )
    return delivery.dead_letters


def high_water_mark(spark: SparkSession, tables: str) -> DataFrame:
    """Return the latest UTC timestamp loaded by the initial migration."""
    return cutover.high_water_mark(load(spark, tables, "stored_readings"))


def filter_since(spark: SparkSession, tables: str) -> DataFrame:
    """Return the live uploads in the target index."""
    return cutover.filter_since(
        filter_by_index(load(spark, tables, "target_readings")), LIVE_LOWER_BOUND
    )


def earliest_since(spark: SparkSession, tables: str) -> DataFrame:
    """Return the UTC timestamp of the earliest live upload."""
    return cutover.earliest_since(
        filter_by_index(load(spark, tables, "target_readings"))
    )


def filter_open_interval(spark: SparkSession, tables: str) -> DataFrame:
    """Return the recent readings strictly between ``CATCH_UP_START`` and ``LIVE_LOWER_BOUND``."""
    recent_df = load(spark, tables, "recent_readings")
    return cutover.filter_open_interval(
        recent_df, times.at(CATCH_UP_START), times.at(LIVE_LOWER_BOUND)
    )


def select_gap(spark: SparkSession, tables: str) -> DataFrame:
    """Return the recent readings that the backfill would send."""
    stored_df, recent_df = load_tables(
        spark, tables, "stored_readings", "recent_readings"
    )
    return cutover.select_gap(
        stored_df, recent_df, filter_by_index(load(spark, tables, "target_readings"))
    )


def count_gap(spark: SparkSession, tables: str) -> DataFrame:
    """Count the readings that the backfill would send."""
    return select_gap(spark, tables).agg(count("*").alias("gap_rows"))


def route_by_filename(spark: SparkSession, tables: str) -> DataFrame:
    """Return the source and target index of each valid driving log."""
    routed_df = reindexing.select_sendable_hits(load(spark, tables, "drive_dump"))
    return routed_df.select(*ARRIVAL_ORDER, "hit_index", "target_index")


def write_verbatim(spark: SparkSession, tables: str) -> DataFrame:
    """Write bulk actions directly from the driving-log table, and read them back."""
    output_dir = scratch_folder(spark, "reindex")
    routed_df = reindexing.select_sendable_hits(load(spark, tables, "drive_dump"))
    write_bulk(reindexing.index_actions(routed_df), output_dir, split_by_index=True)
    return read_bulk(spark, output_dir).drop("doc_id")
