"""Queries that analyze and repair room and device time series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sensorferry.analytics import devices, repairs, series
from sensorferry.jobs.models import archive_thinned
from sensorferry.schema import KEY_COLUMNS
from sensorferry.sources.tables import load, load_tables
from sensorferry.storage.folders import materialize, scratch_folder


def latest_reading_per_room(spark: SparkSession, tables: str) -> DataFrame:
    """Return the last known state of each room."""
    return series.latest_reading_per_room(load(spark, tables, "recent_readings"))


def room_rollups(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate each room's readings by hour, day and month."""
    return series.room_rollups(load(spark, tables, "stored_readings"))


def sensor_outages(spark: SparkSession, tables: str) -> DataFrame:
    """Find gaps in each room's time series after combining stored and recent readings."""
    stored, recent = load_tables(spark, tables, "stored_readings", "recent_readings")
    return series.sensor_outages(stored.unionByName(recent))


def resample_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Resample each room's CO2 readings to five-minute intervals."""
    return series.resample_readings(load(spark, tables, "stored_readings"))


def high_co2_episodes(spark: SparkSession, tables: str) -> DataFrame:
    """Find the periods in which a room's CO2 stayed above 1,000 ppm."""
    return series.high_co2_episodes(load(spark, tables, "stored_readings"))


def flag_sensor_faults(spark: SparkSession, tables: str) -> DataFrame:
    """Flag CO2 readings that come from a stuck sensor or are isolated spikes."""
    return series.flag_sensor_faults(load(spark, tables, "stored_readings"))


def thin_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Downsample each room's readings to at least 15 minutes apart and archive them."""
    stored = load(spark, tables, "stored_readings")
    return archive_thinned(stored, scratch_folder(spark, "archive")).select(
        *KEY_COLUMNS, "stands_for"
    )


def repair_stale_utctime(spark: SparkSession, tables: str) -> DataFrame:
    """Write the stored table with repaired UTC timestamps and return the ones that were incorrect."""
    repaired = repairs.repair_stale_utctime(load(spark, tables, "stored_readings"))
    findings = materialize(repaired, "repaired-readings").dropna(subset="finding")
    return findings.select(
        *KEY_COLUMNS, "old_utctime", "finding", col("utctime").alias("new_utctime")
    )


def recover_missing_rooms(spark: SparkSession, tables: str) -> DataFrame:
    """Infer the likely room for each hit rejected because its room is missing."""
    return repairs.recover_missing_rooms(load(spark, tables, "sensor_hits"))


def merge_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Merge stored readings that are less than one second apart."""
    return repairs.merge_near_duplicates(load(spark, tables, "stored_readings"))


def device_room_history(spark: SparkSession, tables: str) -> DataFrame:
    """Return each device's room assignment history."""
    return devices.device_room_history(load(spark, tables, "stored_readings"))


def room_device_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Find connected components of rooms that share devices and so should be cut over together."""
    return devices.room_connected_components(load(spark, tables, "sensor_hits"))
