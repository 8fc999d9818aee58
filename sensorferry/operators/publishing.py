"""Convert cleaned readings into bulk create actions for the target. No step requires a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    from_json,
    lit,
    map_keys,
    sha2,
    struct,
    substring_index,
    to_json,
    when,
    year,
)
from pyspark.sql.types import MapType

from sensorferry.functions.measurements import nan_to_null
from sensorferry.functions.times import iso_text
from sensorferry.schema import KEY_COLUMNS, JSON_FIELD_BY_COLUMN, TEXT, TIME
from sensorferry.settings import (
    EARLIER_YEARS_INDEX,
    LATER_YEARS_INDEX,
    SPLIT_YEAR,
    TARGET_INDEX,
)

# UTC offset appended to each timestamp column when it is published.
TIME_SUFFIXES = {"jptime": "+09:00", "utctime": "+00:00"}


def route_to_index(readings: DataFrame, index: str = TARGET_INDEX) -> DataFrame:
    """Route every reading to one index, overwriting any existing ``index_name``."""
    return readings.withColumn("index_name", lit(index))


def route_by_year(
    readings: DataFrame,
    split_year: int = SPLIT_YEAR,
    earlier: str = EARLIER_YEARS_INDEX,
    later: str = LATER_YEARS_INDEX,
) -> DataFrame:
    """Route readings before ``split_year`` (JST) to ``earlier`` and the rest to ``later``."""
    index = when(year("jptime") < split_year, earlier).otherwise(later)
    return readings.withColumn("index_name", index)


def format_times_with_offset() -> dict[str, Column]:
    """Format both timestamps as ISO 8601 strings with microsecond precision and a UTC offset."""
    return {name: iso_text(name, suffix) for name, suffix in TIME_SUFFIXES.items()}


def with_sparse_json_body(readings: DataFrame) -> DataFrame:
    """Serialize each reading into a JSON ``body`` column, omitting null and NaN values."""
    values = {
        name: col(name) for name in JSON_FIELD_BY_COLUMN
    } | format_times_with_offset()
    json_fields = [
        values[name].alias(json_field)
        for name, json_field in JSON_FIELD_BY_COLUMN.items()
    ]
    body = to_json(struct(*json_fields), {"ignoreNullFields": "true"})
    return nan_to_null(readings).withColumn("body", body)


def reading_id() -> Column:
    """Return the SHA-256 of the room and timestamp, an ID that is stable across runs and systems."""
    return sha2(concat("number", lit("|"), iso_text("jptime")), 256)


def build_bulk_actions(routed: DataFrame) -> DataFrame:
    """Build one ``create`` action per routed reading, including its key columns."""
    return with_sparse_json_body(routed).select(
        lit("create").alias("op_type"),
        col("index_name").alias("target_index"),
        reading_id().alias("doc_id"),
        *KEY_COLUMNS,
        "body",
    )


def describe_actions(actions: DataFrame) -> DataFrame:
    """Parse written bulk actions into each reading's key, timestamp strings and JSON field names."""
    parsed = actions.withColumn("parsed", from_json("body", MapType(TEXT, TEXT)))
    raw_values = {
        name: col("parsed")[json_field]
        for name, json_field in JSON_FIELD_BY_COLUMN.items()
    }
    return parsed.select(
        "op_type",
        "target_index",
        raw_values["number"].alias("number"),
        substring_index(raw_values["jptime"], TIME_SUFFIXES["jptime"], 1)
        .cast(TIME)
        .alias("jptime"),
        raw_values["jptime"].alias("jptime_text"),
        raw_values["utctime"].alias("utctime_text"),
        raw_values["index_name"].alias("index_name"),
        array_join(map_keys("parsed"), ",").alias("members"),
        col("body").alias("document"),
    )
