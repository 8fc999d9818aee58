"""General-purpose helpers for column expressions."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    inline,
    struct,
    transform,
    when,
)


def to_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def has_text(text: Column | str) -> Column:
    """Check whether the string is neither null nor empty. Never returns null."""
    return to_column(text).isNotNull() & (to_column(text) != "")


def first_label(conditions: Mapping[str, Column]) -> Column:
    """Return the key of the first true condition, or null if none is true."""
    return coalesce(
        *(when(condition, label) for label, condition in conditions.items())
    )


def all_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the keys of all true conditions as a comma-separated string."""
    return concat_ws(
        ",", *(when(condition, label) for label, condition in conditions.items())
    )


def bind_once(value: Column, expression: Callable[[Column], Column]) -> Column:
    """Return ``expression(value)``, evaluating an expensive ``value`` only once."""
    return transform(array(value), expression)[0]


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters do not re-evaluate them.

    Predicate pushdown inlines a projected expression into the filter, so a parsed column would be
    parsed again for every predicate on it. A generator acts as a pushdown barrier.
    """
    return df.select("*", inline(array(struct(*alias_columns(columns)))))
