"""Impute CO2 values that are still missing after duplicates are merged.

The initial estimate is a linear interpolation between the same device's nearest known values,
falling back to those of the same room and then to the global median. A regression corrects this
estimate. It is fitted on leave-one-out residuals: each training reading is interpolated without
its own value.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    minute,
    percentile_approx,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from sensorferry.analytics.regression import (
    LinearModel,
    daily_fourier_terms,
    is_plausible,
    ppm_percentile,
)
from sensorferry.analytics.series import SPIKE_PPM
from sensorferry.functions.measurements import finite_or_null
from sensorferry.functions.times import HOUR, MICROSECOND, to_micros
from sensorferry.operators.ordered import (
    SLICE_WIDTH,
    assign_slices,
    with_nearest_non_null,
)
from sensorferry.schema import KEY_COLUMNS
from sensorferry.storage.folders import materialize

# Readings at these minutes of the hour are held out for evaluation.
HELD_OUT_MINUTES = list(range(0, 60, 7))
MAX_DISTANCE = HOUR


def mark_holdout(readings: DataFrame) -> DataFrame:
    """Flag ``held_out`` readings and add ``known``, the CO2 value with holdout rows masked."""
    is_held_out = finite_or_null("ppm").isNotNull() & minute("jptime").isin(
        HELD_OUT_MINUTES
    )
    return readings.select(
        *KEY_COLUMNS,
        "ip",
        is_held_out.alias("held_out"),
        finite_or_null("ppm").alias("ppm"),
        when(~is_held_out, finite_or_null("ppm")).alias("known"),
    )


def median_known_ppm(split_df: DataFrame) -> float | None:
    """Return the median of the known values, or None if there are none."""
    return split_df.agg(ppm_percentile("known", 0.5)).first()[0]


def impute_ppm(
    split_df: DataFrame, median_ppm: float | None, slice_width: timedelta = SLICE_WIDTH
) -> tuple[DataFrame, LinearModel]:
    """Return an ``estimate`` for each reading without a known value, and the fitted model."""
    if median_ppm is None:
        return _select_estimates(split_df, lit(0.0)).limit(0), LinearModel()
    interpolated = materialize(
        _with_interpolations(split_df, slice_width), "ppm-bridges"
    )

    base_estimate = coalesce("device_bridge", "room_bridge", lit(median_ppm))
    is_isolated = col("room_bridge").isNull().cast("double")
    features = {
        "excess": base_estimate - median_ppm,
        "room_difference": zeroifnull(col("room_bridge") - base_estimate),
        "alone": is_isolated,
        **{
            f"alone_{name}": is_isolated * term
            for name, term in daily_fourier_terms("jptime").items()
        },
    }
    model = LinearModel.fit(
        interpolated, features, col("known") - base_estimate, max_label=SPIKE_PPM
    )
    return (
        _select_estimates(interpolated, base_estimate + model.predict(features)),
        model,
    )


def held_out_errors(estimates: DataFrame, median_ppm: float | None) -> DataFrame:
    """Return one row with the median absolute holdout error of the model and of a baseline.

    The baseline always predicts ``median_ppm``.
    """
    return estimates.filter("held_out").agg(
        count("*").alias("held_out"),
        percentile_approx(F.abs(col("ppm") - col("estimate")), 0.5).alias(
            "median_error"
        ),
        percentile_approx(F.abs(col("ppm") - median_ppm), 0.5).alias(
            "baseline_median_error"
        ),
    )


def _select_estimates(split_df: DataFrame, estimate: Column) -> DataFrame:
    missing = split_df.filter(col("known").isNull())
    return missing.select(
        *KEY_COLUMNS, "held_out", "ppm", greatest(estimate, lit(0)).alias("estimate")
    )


def _with_interpolations(split_df: DataFrame, slice_width: timedelta) -> DataFrame:
    with_micros = split_df.withColumn("time", to_micros("jptime"))
    points = with_micros.withColumns(
        {
            "point": when(is_plausible("known"), struct("time", "known")),
            "device": coalesce("ip", lit("")),
        }
    )
    df = assign_slices(points, ["number"], "jptime", slice_width)
    for name, partition_keys in [
        ("room_bridge", ["number"]),
        ("device_bridge", ["number", "device"]),
    ]:
        df = with_nearest_non_null(df, partition_keys, "time", "point")
        df = df.withColumn(name, _interpolate_ppm()).drop("before", "after")
    device_estimate = when(col("device") != "", col("device_bridge"))
    return df.select(
        *split_df.columns, "room_bridge", device_estimate.alias("device_bridge")
    )


def _interpolate_ppm() -> Column:
    """Interpolate linearly between the row's known neighbours within ``MAX_DISTANCE``.

    If only one is in range, use its value. If they differ by more than ``SPIKE_PPM``, treat the
    higher one as a spike and use the lower.
    """

    def get_neighbour(side: str) -> tuple[Column, Column]:
        distance = F.abs(col(f"{side}.time") - col("time"))
        return (
            when(distance <= MAX_DISTANCE // MICROSECOND, col(f"{side}.known")),
            distance,
        )

    (prev_ppm, prev_gap), (next_ppm, next_gap) = get_neighbour("before"), get_neighbour(
        "after"
    )
    interpolated = try_divide(
        prev_ppm * next_gap + next_ppm * prev_gap, prev_gap + next_gap
    )
    return when(F.abs(prev_ppm - next_ppm) <= SPIKE_PPM, interpolated).otherwise(
        least(prev_ppm, next_ppm)
    )
