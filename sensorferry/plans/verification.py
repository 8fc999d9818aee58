"""Read-only queries that verify whether readings were delivered to the target."""

from pyspark.sql import DataFrame, SparkSession

from sensorferry.audits import reconciliation, uploads
from sensorferry.operators import cutover
from sensorferry.operators.target import filter_by_index, select_keyed_documents
from sensorferry.sources.tables import load, load_tables


def _load_stored_and_recent(spark: SparkSession, tables: str) -> list[DataFrame]:
    return load_tables(spark, tables, "stored_readings", "recent_readings")


def _load_uploads(spark: SparkSession, tables: str) -> DataFrame:
    return filter_by_index(load(spark, tables, "target_readings"))


def _load_target_documents(spark: SparkSession, tables: str) -> DataFrame:
    return select_keyed_documents(load(spark, tables, "target_readings"))


def cutover_bounds(spark: SparkSession, tables: str) -> DataFrame:
    """Return the bounds and row counts for the gap between the migration and live uploads."""
    return cutover.preview_gap(
        *_load_stored_and_recent(spark, tables), _load_uploads(spark, tables)
    )


def find_missed_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Find recent readings not covered by the migration, the backfill or live uploads."""
    return cutover.missed_readings(
        *_load_stored_and_recent(spark, tables), _load_uploads(spark, tables)
    )


def snapshot_diff(spark: SparkSession, tables: str) -> DataFrame:
    """Diff the stored and recent tables over their overlapping time range."""
    return reconciliation.snapshot_diff(*_load_stored_and_recent(spark, tables))


def reconcile_daily_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Check, by room and day, that the target contains each expected reading exactly once."""
    stored_df, recent_df = _load_stored_and_recent(spark, tables)
    expected_df = stored_df.unionByName(recent_df)
    return reconciliation.reconcile_daily_counts(
        expected_df, _load_target_documents(spark, tables)
    )


def verify_published_values(spark: SparkSession, tables: str) -> DataFrame:
    """Return field-level mismatches between published documents and stored readings."""
    stored_df = load(spark, tables, "stored_readings")
    return reconciliation.verify_published_values(
        stored_df, _load_target_documents(spark, tables)
    )


def fingerprint_room_days(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a checksum per room and day for both the stored table and the target."""
    stored_df = load(spark, tables, "stored_readings")
    return reconciliation.fingerprint_room_days(
        stored_df, _load_target_documents(spark, tables)
    )


def audit_sample(spark: SparkSession, tables: str) -> DataFrame:
    """Return a deterministic sample of up to five stored readings per room and month."""
    return reconciliation.audit_sample(load(spark, tables, "stored_readings"))


def summarize_bulk_errors(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize upload failures by cause, with the number of affected readings."""
    return uploads.summarize_bulk_errors(load(spark, tables, "bulk_errors"))


def late_upload_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report the lateness of out-of-order live uploads for each room."""
    return uploads.late_upload_report(_load_uploads(spark, tables))
