"""Numeric parsing and missing-value handling for sensor measurements."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, nanvl, when

from sensorferry.functions.columns import to_column
from sensorferry.schema import MEASUREMENTS

# Decimal or scientific notation, or infinity. A plain cast would also accept "nan", "1d" and "0x1p3".
_NUMBER = r"(?i)^\s*+[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|inf(?:inity)?)\s*+\z"


def is_number(text: Column | str) -> Column:
    """Check whether :func:`to_number` can parse the text. Returns null for null input."""
    return to_column(text).rlike(_NUMBER)


def to_number(text: Column | str) -> Column:
    """Parse the text as a double, or return null if it is not numeric."""
    return when(is_number(text), to_column(text).try_cast("double"))


def reconciled_temp(
    temp: Column | str, temperature: Column | str, zero_is_missing: bool = True
) -> Column:
    """Return ``temp``, falling back to the secondary ``temperature`` field when it is missing.

    Devices without the primary sensor report zero, so zero is treated as missing by default.
    """
    primary_temp = (
        when(to_column(temp) != 0, to_column(temp))
        if zero_is_missing
        else to_column(temp)
    )
    return coalesce(primary_temp, temperature)


def is_finite(value: Column | str) -> Column:
    """Return false for infinities and NaN (which Spark orders above them), and null for null."""
    return (to_column(value) > -math.inf) & (to_column(value) < math.inf)


def finite_or_null(value: Column | str) -> Column:
    """Return the value if it is finite, otherwise null."""
    return when(is_finite(value), to_column(value))


def nan_to_null(readings_df: DataFrame) -> DataFrame:
    """Replace NaN with null in every measurement column."""
    return readings_df.withColumns(
        {name: nanvl(name, lit(None)) for name in MEASUREMENTS}
    )
