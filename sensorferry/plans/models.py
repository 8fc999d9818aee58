"""Queries that fit models to the readings."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from sensorferry.analytics import drift, rooms
from sensorferry.jobs import models
from sensorferry.operators.merging import upsert_fill_nulls
from sensorferry.settings import LIVE_LOWER_BOUND
from sensorferry.sources.tables import load, load_tables
from sensorferry.storage.folders import materialize, scratch_folder


def calibrate_temperature_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a linear regression between the two temperature fields for each room."""
    return rooms.calibrate_temperature_fields(load(spark, tables, "stored_readings"))


def impute_missing_ppm(spark: SparkSession, tables: str) -> DataFrame:
    """Impute missing and held-out CO2 values in the stored table."""
    stored = load(spark, tables, "stored_readings")
    return models.impute_missing_ppm(stored, scratch_folder(spark, "imputation"))


def forecast_hourly_co2(spark: SparkSession, tables: str) -> DataFrame:
    """Forecast each room's CO2 one hour ahead with a model trained on the migrated history."""
    stored, recent = load_tables(spark, tables, "stored_readings", "recent_readings")
    return models.forecast_hourly_co2(
        stored, recent, LIVE_LOWER_BOUND, scratch_folder(spark, "forecast")
    )


def cluster_room_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster rooms by their daily CO2 profile."""
    return rooms.cluster_room_profiles(load(spark, tables, "stored_readings"))


def score_drifting_sensors(spark: SparkSession, tables: str) -> DataFrame:
    """Rank devices by drift from their own baseline."""
    inputs = load_tables(
        spark, tables, "stored_readings", "recent_readings", "aging_readings"
    )
    history = reduce(upsert_fill_nulls, inputs).select("ip", "jptime", "ppm")
    return drift.score_drifting_sensors(materialize(history, "history"))
