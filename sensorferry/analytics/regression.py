"""Shared CO2 model utilities: range checks, time-of-day features and linear regression."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    cos,
    count_if,
    greatest,
    hour,
    least,
    lit,
    minute,
    percentile,
    rint,
    sin,
    when,
)

from sensorferry.functions.columns import to_column

# Outdoor air has about 400 ppm. Faulty sensors report 0 or 9999.
LOWEST_PPM, HIGHEST_PPM = 250, 5_000

_RIDGE_PENALTY = 0.1
_SIGNIFICANT_DIGITS = 6


def is_plausible(ppm: Column | str) -> Column:
    """Return whether the CO2 value is within the plausible indoor range."""
    return to_column(ppm).between(LOWEST_PPM, HIGHEST_PPM)


def clamp_to_plausible(ppm: Column | str) -> Column:
    """Clamp the value to the plausible range, preserving nulls."""
    clamped = least(greatest(ppm, lit(LOWEST_PPM)), lit(HIGHEST_PPM))
    return when(to_column(ppm).isNotNull(), clamped)


def ppm_percentile(ppm: Column | str, quantiles: float | list[float]) -> Column:
    """Build an exact percentile aggregate over values clamped and rounded to whole ppm.

    The aggregation buffer holds one count per plausible integer value, regardless of group size.
    Unlike an approximate sketch, the result is deterministic.
    """
    return percentile(rint(clamp_to_plausible(ppm)), quantiles)


def daily_fourier_terms(time_col: str) -> dict[str, Column]:
    """Return sine and cosine features with 24- and 12-hour periods to model daily seasonality."""
    angle = (hour(time_col) + minute(time_col) / 60) * (2 * math.pi / 24)
    return {
        f"{trig_fn.__name__}_{harmonic}": trig_fn(angle * harmonic)
        for harmonic in (1, 2)
        for trig_fn in (sin, cos)
    }


@dataclass(frozen=True)
class LinearModel:
    """Linear model with an intercept and a weight per named feature. Predicts zero if untrained."""

    intercept: float = 0.0
    weights: dict[str, float] = field(default_factory=dict)
    fitted_rows: int = 0
    trimmed_rows: int = 0

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Mapping[str, Column],
        label: Column,
        max_label: float,
    ) -> "LinearModel":
        """Fit a ridge regression using the normal equations, aggregated in a single pass.

        Rows whose absolute label exceeds ``max_label`` are excluded, since a few spikes would
        dominate the fit. Their count is recorded in ``trimmed_rows``.
        """
        vector = array_to_vector(
            array(*(value.cast("double") for value in features.values()))
        )
        inliers = df.filter(F.abs(label) <= max_label)
        train_df = inliers.select(vector.alias("features"), label.alias("label"))
        is_inlier = F.abs(label) <= max_label
        inlier_count, trimmed_count = df.agg(
            count_if(is_inlier), count_if(~is_inlier)
        ).first()
        if not inlier_count:
            return cls(trimmed_rows=trimmed_count)
        model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(train_df)
        weights = dict(zip(features, map(_steady, model.coefficients)))
        return cls(_steady(model.intercept), weights, inlier_count, trimmed_count)

    def predict(self, features: Mapping[str, Column]) -> Column:
        """Return the prediction as a native column expression."""
        terms = (features[name] * weight for name, weight in self.weights.items())
        return sum(terms, lit(self.intercept))


def _steady(value: float) -> float:
    """Round away floating-point noise that depends on task completion order."""
    return float(f"{value:.{_SIGNIFICANT_DIGITS}g}") if abs(value) > 1e-9 else 0.0
