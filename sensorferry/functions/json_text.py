"""Strict, lossless parsing of JSON string columns."""

import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    lit,
    replace,
    size,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from sensorferry.functions.columns import to_column, bind_once
from sensorferry.functions.json_reader import JsonReader
from sensorferry.functions.tasks import map_values
from sensorferry.schema import TEXT, build_schema

# Spark's parsers stop after one value, so they accept two concatenated documents as valid. To catch
# this, the input is wrapped and the parser must reach this sentinel, which no input can predict.
END_SENTINEL = uuid.uuid4().hex

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def parse_object(text: Column | str, schema: StructType) -> Column:
    """Extract the schema's fields, or return null unless the text is exactly one JSON object.

    Field names are case-sensitive. Strings are decoded, and other values are returned as raw JSON.
    """
    text = try_validate_utf8(text)
    names = schema.names
    return map_values(text, lambda: partial(JsonReader().fields, names=names), schema)


def parse_array(text: Column | str) -> Column:
    """Return the raw elements, or null unless the text is exactly one complete JSON array."""
    return map_values(
        try_validate_utf8(text), lambda: JsonReader().elements, ArrayType(TEXT)
    )


def is_object(text: Column | str) -> Column:
    """Check whether the text is exactly one complete JSON object. Never returns null.

    Spark's native parser handles nearly all inputs. Only those it rejects, including valid JSON
    that exceeds its limits, fall back to :class:`JsonReader`.
    """

    def build_validator() -> Callable[[str | None], bool]:
        reader = JsonReader()
        return (
            lambda rejected_text: rejected_text is None
            or reader.members(rejected_text) is not None
        )

    text = coalesce(try_validate_utf8(text), lit(""))
    return map_values(when(~_spark_accepts(text), text), build_validator, "boolean")


def _spark_accepts(text: Column) -> Column:
    def is_fully_parsed(parsed: Column) -> Column:
        values = parsed[END_SENTINEL]
        has_sentinel = get(values, 1)[END_SENTINEL].isNotNull()
        return has_sentinel & parsed["error"].isNull() & (size(values) == 2)

    wrapped = concat(
        lit(f'{{"{END_SENTINEL}":['), text, lit(f',{{"{END_SENTINEL}":""}}]}}')
    )
    schema = build_schema(
        **{END_SENTINEL: ArrayType(build_schema(**{END_SENTINEL: TEXT}))}, error=TEXT
    )
    return text.startswith("{") & bind_once(
        from_json(wrapped, schema, _STRICT_JSON_OPTIONS), is_fully_parsed
    )


def to_single_line(document: Column | str) -> Column:
    """Replace line breaks with spaces. Safe for valid JSON, where they only occur between tokens."""
    space = lit(" ")
    return replace(replace(to_column(document), lit("\n"), space), lit("\r"), space)
