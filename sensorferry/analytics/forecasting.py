"""Forecast each room's CO2 level one hour ahead.

A single global regression predicts the hourly change from the level, its trend and the time of
day. Room identity is not a feature, so the model also applies to unseen rooms.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, lead, lit, median, when

from sensorferry.analytics.regression import (
    LinearModel,
    daily_fourier_terms,
    is_plausible,
    clamp_to_plausible,
)
from sensorferry.analytics.series import ppm_series
from sensorferry.functions.times import HOUR, floor_time
from sensorferry.storage.folders import materialize

OUTDOOR_PPM = 400

# A larger change within one hour indicates a faulty sensor.
MAX_HOURLY_CHANGE = 600


def hourly_steps(readings: DataFrame) -> DataFrame:
    """Return median CO2 levels for each room and hour that follows an hour with readings.

    ``earlier_level`` and ``previous_level`` are the two-hour and one-hour lags; ``actual_level`` is
    the level of the hour itself. Window partitions are bounded at one row per calendar hour.
    """
    by_hour = ppm_series(readings).groupBy(
        "number", floor_time("jptime", HOUR).alias("hour")
    )
    levels = by_hour.agg(median("ppm").alias("level"))
    room_window = Window.partitionBy("number").orderBy("hour")

    def get_level_at(offset_hours: int) -> Column:
        expected_hour = col("hour") + lit(offset_hours * HOUR)
        actual_hour = lead("hour", offset_hours).over(room_window)
        return when(
            actual_hour == expected_hour, lead("level", offset_hours).over(room_window)
        )

    return levels.select(
        "number",
        (col("hour") + lit(HOUR)).alias("hour_start"),
        get_level_at(-1).alias("earlier_level"),
        col("level").alias("previous_level"),
        get_level_at(1).alias("actual_level"),
    )


def _features() -> dict[str, Column]:
    level = clamp_to_plausible("previous_level")
    excess = level - OUTDOOR_PPM
    trend = level - col("earlier_level")
    fourier_terms = daily_fourier_terms("hour_start")
    return {
        "excess": excess,
        "trend": when(F.abs(trend) <= MAX_HOURLY_CHANGE, trend).otherwise(0),
        **fourier_terms,
        **{f"excess_{name}": excess * term for name, term in fourier_terms.items()},
    }


def fit_forecaster(history: DataFrame) -> LinearModel:
    """Fit a linear model of the hourly CO2 change on historical readings."""
    steps = materialize(
        hourly_steps(history).filter(is_plausible("previous_level")), "hourly-steps"
    )
    change = col("actual_level") - col("previous_level")
    return LinearModel.fit(steps, _features(), change, max_label=MAX_HOURLY_CHANGE)


def forecast_levels(readings: DataFrame, model: LinearModel) -> DataFrame:
    """Return the ``forecast`` and actual level for each hour that follows an hour with readings."""
    forecast = clamp_to_plausible("previous_level") + model.predict(_features())
    steps = hourly_steps(readings).withColumn("forecast", greatest(forecast, lit(0.0)))
    return steps.drop("earlier_level")


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error of the forecasts and a persistence baseline."""
    actual = col("actual_level")
    return forecasts.agg(
        count(actual).alias("hours"),
        avg(F.abs(col("forecast") - actual)).alias("mean_error"),
        avg(F.abs(col("previous_level") - actual)).alias("baseline_mean_error"),
    )
