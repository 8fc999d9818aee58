"""Rank devices by sensor drift to prioritize recalibration.

Rooms are empty at night and CO2 settles near the outdoor level, so a device's night-time median
serves as its baseline. Each device's recent readings are scored against reference statistics from
its own earlier readings. Devices are scored independently.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    greatest,
    least,
    lit,
    median,
    regr_slope,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from sensorferry.analytics.regression import LOWEST_PPM, is_plausible, ppm_percentile
from sensorferry.functions.columns import has_text, alias_columns
from sensorferry.functions.measurements import is_finite
from sensorferry.functions.times import HOUR, MICROSECOND, at, day_of, to_micros
from sensorferry.operators.ordered import SLICE, running_totals
from sensorferry.operators.skew import salted_join
from sensorferry.storage.folders import materialize

NIGHT_HOURS = [0, 1, 2, 3, 4, 5]
MIN_NIGHT_READINGS = 10
MIN_READINGS = 100

# Defaults for devices with insufficient history; the baseline is near the outdoor level.
USUAL_BASELINE_PPM = 450.0
USUAL_SPREAD_PPM = 150.0
# Minimum upper bound of the normal range, so a device's first fully occupied room is not flagged.
FULL_ROOM_PPM = 2_000.0
# Noise floor: smaller differences are sensor noise, even for a very stable device.
NOISE_PPM = 20.0
# Readings more than this far outside the device's historical range are outliers.
RANGE_MARGIN_PPM = 200.0
# Outlier fraction that scores the same as a baseline shift of one interquartile range (IQR).
UNUSUAL_SHARE_PER_POINT = 0.05


def _night_quartiles() -> Column:
    has_enough_readings = count("night_ppm") >= MIN_NIGHT_READINGS
    return when(has_enough_readings, ppm_percentile("night_ppm", [0.25, 0.5, 0.75]))


def _baseline_aggregates() -> dict[str, Column]:
    quartiles = _night_quartiles()
    plausible = when(is_plausible("ppm"), col("ppm"))
    bounds = when(
        count(plausible) >= MIN_READINGS, ppm_percentile(plausible, [0.01, 0.99])
    )
    return {
        "normal_baseline": quartiles[1],
        "normal_spread": quartiles[2] - quartiles[0],
        "normal_low": bounds[0],
        "normal_high": bounds[1],
    }


def _device_series(readings: DataFrame) -> DataFrame:
    valid_readings = readings.filter(has_text("ip") & is_finite("ppm"))
    night_ppm = when(
        F.hour("jptime").isin(NIGHT_HOURS) & is_plausible("ppm"), col("ppm")
    )
    return valid_readings.select("ip", "jptime", "ppm", night_ppm.alias("night_ppm"))


def score_drifting_sensors(
    readings: DataFrame, split_at: datetime | None = None
) -> DataFrame:
    """Rank all devices with a finite CO2 reading by descending ``score``, starting at 1.

    ``readings`` counts a device's recent readings, which start at ``split_at`` or, by default, at
    the device's median hour. The score combines the baseline shift, normalized by the reference
    IQR, with the outlier fraction, and is downweighted for devices with few readings.
    ``recent_trend`` is the baseline's slope in ppm per 30 days.
    """
    series = _with_recent_flag(_device_series(readings), split_at)
    devices = _summarise_drift(_with_baselines(materialize(series, "device-series")))

    shift = col("recent_baseline") - col("normal_baseline")
    drift = zeroifnull(F.abs(shift) / greatest("normal_spread", lit(NOISE_PPM)))
    sample_size_weight = least(col("readings") / MIN_READINGS, lit(1))
    score = sample_size_weight * (
        drift + col("unusual_share") / UNUSUAL_SHARE_PER_POINT
    )
    scored = devices.withColumns({"baseline_shift": shift, "score": score}).drop(
        "normal_spread"
    )

    # Baselines are within the plausible range, which bounds the score and hence the slice count.
    sliced = materialize(scored, "drift-scores").withColumn(
        SLICE, -floor(col("score") * 100)
    )
    ranked = running_totals(sliced, [desc("score"), "ip"], {"place": lit(1)})
    return ranked.select("place", *scored.columns)


def _with_recent_flag(series: DataFrame, split_at: datetime | None) -> DataFrame:
    if split_at is not None:
        return series.withColumn("later", col("jptime") >= at(split_at))
    hour = floor(to_micros("jptime") / (HOUR // MICROSECOND))
    median_hours = series.groupBy("ip").agg(median(hour).alias("middle"))
    joined = salted_join(series, median_hours, ["ip"], spread_by=["jptime"])
    return joined.withColumn("later", hour >= col("middle")).drop("middle")


def _with_baselines(series: DataFrame) -> DataFrame:
    baselines = (
        series.filter(~col("later"))
        .groupBy("ip")
        .agg(*alias_columns(_baseline_aggregates()))
    )
    return salted_join(
        series, baselines, ["ip"], spread_by=["jptime"], how="left"
    ).withColumns(
        {
            "own_baseline": col("normal_baseline").isNotNull(),
            "normal_baseline": coalesce("normal_baseline", lit(USUAL_BASELINE_PPM)),
            "normal_spread": coalesce("normal_spread", lit(USUAL_SPREAD_PPM)),
            "normal_low": coalesce("normal_low", lit(LOWEST_PPM)),
            "normal_high": greatest("normal_high", lit(FULL_ROOM_PPM)),
        }
    )


def _summarise_drift(readings: DataFrame) -> DataFrame:
    ppm, is_recent = col("ppm"), col("later")
    range_excess = greatest(col("normal_low") - ppm, ppm - col("normal_high"))
    is_outlier = is_recent & (~is_plausible(ppm) | (range_excess > RANGE_MARGIN_PPM))
    recent = readings.withColumn("night_ppm", when(is_recent, col("night_ppm")))
    return recent.groupBy("ip", "own_baseline", "normal_baseline", "normal_spread").agg(
        _night_quartiles()[1].alias("recent_baseline"),
        (regr_slope("night_ppm", unix_date(day_of("jptime"))) * 30).alias(
            "recent_trend"
        ),
        count_if(is_recent).alias("readings"),
        zeroifnull(try_divide(count_if(is_outlier), count_if(is_recent))).alias(
            "unusual_share"
        ),
    )
