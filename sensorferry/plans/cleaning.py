"""Queries that clean and merge sensor hits, or audit those steps."""

from pyspark.sql import DataFrame, SparkSession

from sensorferry.audits import hits as audits
from sensorferry.functions.measurements import reconciled_temp
from sensorferry.functions.times import iso_text
from sensorferry.jobs.load import load_hits, load_hits_by_file, upsert_table
from sensorferry.operators import cleaning, merging
from sensorferry.operators.target import select_keyed_documents
from sensorferry.schema import ARRIVAL_ORDER, MEASUREMENTS, TIME_COLUMNS
from sensorferry.sources.tables import load, table_location
from sensorferry.storage.folders import materialize, scratch_folder
from sensorferry.storage.keyed_table import KeyedTable


def create_table_from_stored_readings(spark: SparkSession, tables: str) -> str:
    """Create a keyed table initialized from ``stored_readings`` and return its location."""
    location = scratch_folder(spark, "readings")
    KeyedTable(spark, location).adopt(table_location(tables, "stored_readings"))
    return location


def clean_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Clean and deduplicate the raw sensor dump into one typed row per room and timestamp."""
    return load_hits(
        load(spark, tables, "sensor_hits"), scratch_folder(spark, "readings")
    ).read()


def resume_cleaning(spark: SparkSession, tables: str) -> DataFrame:
    """Merge the sensor dump into the stored table, stopping halfway and resuming in a second run."""
    hits = load(spark, tables, "sensor_hits")
    location = create_table_from_stored_readings(spark, tables)
    batch_size = max((hits.select("file_name").distinct().count() + 1) // 2, 1)
    load_hits_by_file(hits, location, files_per_commit=batch_size, max_commits=1)
    table = load_hits_by_file(hits, location, files_per_commit=batch_size)
    return merging.with_outcome(table.read(), load(spark, tables, "stored_readings"))


def upsert_fill_nulls(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert recent readings into the stored table without overwriting existing values."""
    recent = load(spark, tables, "recent_readings")
    return upsert_table(recent, create_table_from_stored_readings(spark, tables))


def unified_history(spark: SparkSession, tables: str) -> DataFrame:
    """Merge both keyed tables and the target documents, and write them as one history table."""
    history = merging.unify_history(
        load(spark, tables, "stored_readings"),
        load(spark, tables, "recent_readings"),
        select_keyed_documents(load(spark, tables, "target_readings")),
    )
    return materialize(history, "history")


def normalize_timestamps(spark: SparkSession, tables: str) -> DataFrame:
    """Return each hit's wall-clock timestamps and the canonical event time used in its key."""
    parsed = cleaning.parse_times(load(spark, tables, "sensor_hits"))
    return parsed.select(
        *ARRIVAL_ORDER,
        parsed["jp_clock"].alias("jptime"),
        parsed["utc_clock"].alias("utctime"),
        "malformed",
        "event_time",
        iso_text("event_time").alias("event_text"),
    )


def localize_timestamps(spark: SparkSession, tables: str) -> DataFrame:
    """Convert each hit's timestamps to instants by applying their UTC offsets."""
    localized = cleaning.localize_timestamps(load(spark, tables, "sensor_hits"))
    return localized.select(*ARRIVAL_ORDER, "jp_instant", "utc_instant")


def coerce_measurements(spark: SparkSession, tables: str) -> DataFrame:
    """Cast measurements to numbers and reconcile temperature with zero as missing and as valid."""
    return cleaning.coerce_measurements(load(spark, tables, "sensor_hits")).select(
        *ARRIVAL_ORDER,
        *MEASUREMENTS,
        reconciled_temp("temp", "temperature").alias("reconciled_temp"),
        reconciled_temp("temp", "temperature", zero_is_missing=False).alias(
            "temp_keeping_zero"
        ),
    )


def quarantine_hits(spark: SparkSession, tables: str) -> DataFrame:
    """Write every hit rejected during cleaning to a rejects table, with the reason."""
    rejects = cleaning.select_rejects(
        cleaning.with_reject_reason(load(spark, tables, "sensor_hits"))
    )
    return materialize(rejects, "rejects").select(
        *ARRIVAL_ORDER, "hit_id", "number", *TIME_COLUMNS, "reason"
    )


def cleaning_funnel(spark: SparkSession, tables: str) -> DataFrame:
    """Count each dump file's hits by cleaning outcome."""
    return audits.cleaning_funnel(load(spark, tables, "sensor_hits"))


def merge_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Report conflicting fields among duplicate hits and the hit that takes precedence."""
    return audits.merge_conflicts(load(spark, tables, "sensor_hits"))


def merge_lineage(spark: SparkSession, tables: str) -> DataFrame:
    """Trace each merged reading back to its source dump files."""
    return audits.merge_lineage(load(spark, tables, "sensor_hits"))


def rank_unparsed_measurements(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten most frequent non-numeric values of each measurement."""
    return audits.rank_unparsed_measurements(load(spark, tables, "sensor_hits"))


def device_clock_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Report the clock skew between each device's two timestamp fields."""
    return audits.device_clock_audit(load(spark, tables, "sensor_hits"))
