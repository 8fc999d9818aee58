"""Lossless, single-pass parsing and validation of ``{_index, _id, _source}`` envelopes."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_validate_utf8

from sensorferry.functions.columns import evaluate_once
from sensorferry.functions.json_reader import (
    JsonReader,
    RawValue,
    extract_scalar_fields,
)
from sensorferry.functions.json_text import parse_object
from sensorferry.functions.tasks import map_values
from sensorferry.schema import (
    FIELDS,
    JSON_FIELD_BY_COLUMN,
    SENSOR_BODY_SCHEMA,
    TEXT,
    build_schema,
)

_METADATA_FIELDS = ("_index", "_id")
_JSON_FIELD_NAMES = tuple(JSON_FIELD_BY_COLUMN.values())
_DECODED_HIT_SCHEMA = build_schema(
    **dict.fromkeys(["fault", "hit_index", "hit_id", *FIELDS], TEXT)
)
_DECODED_DOCUMENT_SCHEMA = build_schema(
    **dict.fromkeys(["fault", "hit_index", "hit_id", "body"], TEXT)
)


def decode_hits(lines_df: DataFrame) -> DataFrame:
    """Add ``hit_index``, ``hit_id`` and the raw reading fields, or ``fault`` for invalid lines."""
    return _flatten_struct(
        lines_df,
        map_values(
            _utf8_safe_line(),
            lambda: partial(_decode_hit, JsonReader()),
            _DECODED_HIT_SCHEMA,
        ),
    )


def decode_documents(
    lines_df: DataFrame, preserve_whitespace: Column | bool = False
) -> DataFrame:
    """Add ``hit_index``, ``hit_id`` and the verbatim ``body``, or ``fault`` for invalid lines.

    The body spans its opening to its closing brace. ``preserve_whitespace`` also includes the
    surrounding whitespace, which is correct when the envelope's writer added none of its own.
    """
    decoder_input = F.struct(
        _utf8_safe_line().alias("line"), lit(preserve_whitespace).alias("keep_space")
    )
    return _flatten_struct(
        lines_df,
        map_values(
            decoder_input,
            lambda: partial(_decode_document, JsonReader()),
            _DECODED_DOCUMENT_SCHEMA,
        ),
    )


def unwrap_source(documents_df: DataFrame) -> DataFrame:
    """Replace ``body`` with one raw string column for each of the eleven reading fields."""
    fields = parse_object("body", SENSOR_BODY_SCHEMA).cast(
        build_schema(**dict.fromkeys(FIELDS, TEXT))
    )
    return _flatten_struct(documents_df, fields).drop("body")


def _utf8_safe_line() -> Column:
    """Return ``line``, or a malformed JSON placeholder if it is not valid UTF-8."""
    return coalesce(try_validate_utf8("line"), lit("?"))


def _flatten_struct(df: DataFrame, struct: Column) -> DataFrame:
    return evaluate_once(df, decoded=struct).select(*df.columns, "decoded.*")


def _parse_envelope(
    reader: JsonReader, line: str
) -> tuple[str | None, list[str | None], RawValue | None]:
    """Return a line's first validation error, its index and id, and its ``_source`` if valid."""
    members = reader.members(line)
    if members is None:
        return "malformed" if line.strip(" \t") else "blank", [None, None], None
    metadata = [reader.content(members.get(name)) for name in _METADATA_FIELDS]
    source = members.get("_source")
    if source is None or source.text == "null":
        return "no_source", metadata, None
    return (
        (None, metadata, source)
        if source.text[0] == "{"
        else ("source_not_object", metadata, None)
    )


def _decode_document(reader: JsonReader, given: dict) -> tuple:
    error, metadata, source = _parse_envelope(reader, given["line"])
    return (
        error,
        *metadata,
        source and (source.spaced if given["keep_space"] else source.text),
    )


def _decode_hit(reader: JsonReader, line: str) -> tuple:
    envelope = reader.parsed(line)
    if metadata := extract_scalar_fields(envelope, _METADATA_FIELDS):
        if fields := extract_scalar_fields(envelope.get("_source"), _JSON_FIELD_NAMES):
            return None, *metadata, *fields
    error, metadata, source = _parse_envelope(reader, line)
    return (
        error,
        *metadata,
        *reader.fields(source.text if source else "{}", _JSON_FIELD_NAMES),
    )
