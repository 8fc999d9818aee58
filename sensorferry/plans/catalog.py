"""Catalog for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sensorferry.plans import (
    cleaning,
    driving_logs,
    dumps,
    estimates,
    models,
    publishing,
    series,
    steps,
    verification,
)

QUERY_MODULES = [
    cleaning,
    publishing,
    dumps,
    driving_logs,
    verification,
    series,
    estimates,
    models,
    steps,
]


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Collect the query modules' public functions that return a DataFrame, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and function.__annotations__["return"] is DataFrame
        and not name.startswith("_")
    }
