"""Queries that write bulk requests for readings, then read back and return those requests."""

from pyspark.sql import DataFrame, SparkSession

from sensorferry.jobs import backfill, migrate, publish
from sensorferry.operators import publishing
from sensorferry.schema import KEY_COLUMNS
from sensorferry.sinks.bulk import read_bulk
from sensorferry.sinks.delivery import rehearse
from sensorferry.sources.tables import load, load_tables, table_location
from sensorferry.storage.folders import scratch_folder

_CUTOVER_TABLES = ["stored_readings", "recent_readings", "target_readings"]


def _read_published_actions(spark: SparkSession, folder: str) -> DataFrame:
    return publishing.describe_actions(read_bulk(spark, folder)).drop("index_name")


def publish_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the stored table as sparse documents with timezone-aware timestamps."""
    folder = scratch_folder(spark, "publish")
    publish.publish_table(spark, table_location(tables, "stored_readings"), folder)
    return _read_published_actions(spark, folder)


def route_by_year(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the stored table to one index per year."""
    folder = scratch_folder(spark, "publish")
    stored_location = table_location(tables, "stored_readings")
    publish.publish_routed(spark, stored_location, folder, publishing.route_by_year)
    return publishing.describe_actions(read_bulk(spark, folder)).drop(
        "jptime_text", "utctime_text"
    )


def resume_publish(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the stored readings that are missing from the target."""
    folder = scratch_folder(spark, "publish")
    publish.resume_publish(
        *load_tables(spark, tables, "stored_readings", "target_readings"), folder
    )
    return _read_published_actions(spark, folder)


def replay_failed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Republish readings that failed with transient errors and are still missing from the target."""
    folder = scratch_folder(spark, "replay")
    inputs = load_tables(
        spark, tables, "stored_readings", "bulk_errors", "target_readings"
    )
    publish.replay_failed(*inputs, folder)
    return _read_published_actions(spark, folder)


def deliver_with_dead_letters(spark: SparkSession, tables: str) -> DataFrame:
    """Dry-run delivery of the stored table and dead-letter the documents that would be rejected."""
    stored = load(spark, tables, "stored_readings")
    delivery = publish.deliver_readings(
        stored, rehearse, scratch_folder(spark, "delivery")
    )
    return delivery.results.select(*KEY_COLUMNS, "ok", "error", "chunk_id", "doc_id")


def dedupe_target(spark: SparkSession, tables: str) -> DataFrame:
    """Delete the duplicate documents that reruns and retries left in the target."""
    target = load(spark, tables, "target_readings")
    return publish.dedupe_target(target, scratch_folder(spark, "dedupe"))


def backfill_gap(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the recent readings between the first migration and the first live upload."""
    folder = scratch_folder(spark, "backfill")
    backfill.backfill_gap(*load_tables(spark, tables, *_CUTOVER_TABLES), folder)
    return _read_published_actions(spark, folder)


def backfill_gap_per_room(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the recent readings in the cutover gap, computed per room."""
    folder = scratch_folder(spark, "backfill")
    backfill.backfill_gap_per_room(
        *load_tables(spark, tables, *_CUTOVER_TABLES), folder
    )
    return _read_published_actions(spark, folder)


def migrate_sensor_data(spark: SparkSession, tables: str) -> DataFrame:
    """Export, clean and publish all sensor documents from the source cluster."""
    folder = scratch_folder(spark, "migration")
    migrate.migrate_sensor_data(load(spark, tables, "source_docs"), folder)
    return _read_published_actions(spark, folder)


def catch_up_after_cutover(spark: SparkSession, tables: str) -> DataFrame:
    """Export and clean the source cluster's recent documents, then backfill the cutover gap."""
    inputs = load_tables(
        spark, tables, "source_docs", "stored_readings", "target_readings"
    )
    folder = scratch_folder(spark, "catch-up")
    migrate.catch_up_after_cutover(*inputs, folder)
    return _read_published_actions(spark, folder)
