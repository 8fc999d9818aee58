"""Approximate queries that reduce cost in exchange for a stated error bound."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sensorferry.audits import sketches
from sensorferry.functions.times import at
from sensorferry.operators.target import select_keyed_documents
from sensorferry.settings import LIVE_LOWER_BOUND
from sensorferry.sources.tables import load
from sensorferry.storage.folders import materialize


def approx_distinct_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the number of distinct readings per dump file and overall."""
    file_sketches = materialize(
        sketches.key_sketches(load(spark, tables, "sensor_hits")), "sketches"
    )
    return sketches.estimate_readings(file_sketches)


def approx_ppm_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each room's CO2 quantiles in the stored table and the target's migrated history."""
    documents = select_keyed_documents(load(spark, tables, "target_readings"))
    datasets = {
        "stored": load(spark, tables, "stored_readings"),
        "target": documents.filter(col("jptime") < at(LIVE_LOWER_BOUND)),
    }
    return sketches.ppm_quantiles(datasets)


def approx_heavy_rooms(spark: SparkSession, tables: str) -> DataFrame:
    """Find the rooms that account for a large share of the sensor dump (heavy hitters)."""
    return sketches.heavy_hitter_rooms(load(spark, tables, "sensor_hits"))


def approx_unsent_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Find stored readings definitely absent from the target, using a probabilistic key filter."""
    documents = select_keyed_documents(load(spark, tables, "target_readings"))
    key_filter = materialize(sketches.key_filter(documents), "key-filter")
    return sketches.find_definitely_absent_keys(
        load(spark, tables, "stored_readings"), key_filter
    )


def balanced_upload_slices(spark: SparkSession, tables: str) -> DataFrame:
    """Split the stored table into 16 time ranges with roughly equal row counts."""
    return sketches.balanced_slices(load(spark, tables, "stored_readings"))
