"""Jobs that impute, forecast or downsample readings and write the results."""

from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sensorferry.analytics.forecasting import (
    fit_forecaster,
    forecast_errors,
    forecast_levels,
)
from sensorferry.analytics.imputation import (
    held_out_errors,
    mark_holdout,
    impute_ppm,
    median_known_ppm,
)
from sensorferry.analytics.thinning import thin_readings
from sensorferry.functions.times import HOUR, at
from sensorferry.jobs.reports import write_report
from sensorferry.schema import KEY_COLUMNS
from sensorferry.storage.folders import write_json, write_table


def impute_missing_ppm(readings: DataFrame, folder: str) -> DataFrame:
    """Write ``estimates`` for missing and held-out CO2 values, the model and its held-out error."""
    split = mark_holdout(readings)
    median_ppm = median_known_ppm(split)
    estimates, model = impute_ppm(split, median_ppm)
    estimates = write_table(estimates, f"{folder}/estimates")
    write_json(
        readings.sparkSession,
        f"{folder}/model.json",
        {"typical": median_ppm, **asdict(model)},
    )
    write_report(
        readings.sparkSession,
        folder,
        **held_out_errors(estimates, median_ppm).first().asDict(),
    )
    return estimates


def forecast_hourly_co2(
    history: DataFrame, recent: DataFrame, start: datetime, folder: str
) -> DataFrame:
    """Train on ``history``; write ``forecasts`` from ``start`` onward, the model and its error."""
    model = fit_forecaster(history)
    write_json(history.sparkSession, f"{folder}/model.json", asdict(model))
    model_input = recent.filter(col("jptime") >= at(start - 2 * HOUR))
    forecasts = forecast_levels(model_input, model).filter(
        col("hour_start") >= at(start)
    )
    forecasts = write_table(forecasts, f"{folder}/forecasts")
    write_report(
        history.sparkSession, folder, **forecast_errors(forecasts).first().asDict()
    )
    return forecasts


def archive_thinned(readings: DataFrame, location: str) -> DataFrame:
    """Write the downsampled readings with all their columns plus ``stands_for``."""
    return write_table(readings.join(thin_readings(readings), KEY_COLUMNS), location)
