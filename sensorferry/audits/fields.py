"""Field profiling and type inference for schemaless documents."""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    create_map,
    left,
    lit,
    posexplode_outer,
    size,
    sort_array,
    to_json,
    transform_values,
    try_parse_json,
    try_variant_get,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema

from sensorferry.functions.columns import evaluate_once, bind_once
from sensorferry.functions.json_reader import JsonReader, escape_surrogates
from sensorferry.functions.json_text import END_SENTINEL
from sensorferry.functions.json_values import field_kinds
from sensorferry.functions.tasks import map_values
from sensorferry.schema import LONG, JSON_FIELD_BY_COLUMN, TEXT, build_schema

_FIELD_COUNT_SCHEMA = build_schema(index=TEXT, field=TEXT, kind=TEXT, count=LONG)
# Maps a JSON value's first character to its type. Any other character starts a number.
_TYPES = {
    '"': "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def profile_document_fields(documents: DataFrame) -> DataFrame:
    """Count the documents that contain each top-level field, by index and JSON type.

    ``known`` is false for fields that cleaning drops. Bodies are scanned once and parsed as
    variants. Only those Spark rejects (e.g. for duplicate keys) fall back to ``JsonReader``.
    """
    parsed = evaluate_once(documents, initials=_variant_first_chars(col("body")))
    unparsed_body = when(col("initials").isNull(), col("body"))
    first_chars = coalesce(
        "initials",
        map_values(unparsed_body, _build_first_chars_parser, "map<string, string>"),
    )
    fields = parsed.select("hit_index", posexplode_outer(first_chars))

    type_map = create_map(*(lit(text) for pair in _TYPES.items() for text in pair))
    json_type = coalesce(type_map[col("value")], lit("number")).alias("json_type")
    counts = fields.groupBy(
        "hit_index", col("key").alias("member_name"), json_type
    ).agg(
        F.count("*").alias("doc_count"),
        count_if(zeroifnull("pos") == 0).alias("firsts"),
    )
    index_doc_count = F.sum("firsts").over(Window.partitionBy("hit_index"))
    derived_columns = {
        "doc_share": col("doc_count") / index_doc_count,
        "known": col("member_name").isin(*JSON_FIELD_BY_COLUMN.values()),
    }
    return (
        counts.withColumns(derived_columns).dropna(subset="member_name").drop("firsts")
    )


def _variant_first_chars(body: Column) -> Column:
    """Map each field to its value's first character; null unless Spark parses exactly one object."""

    def extract_first_chars(wrapped: Column) -> Column:
        fields = try_variant_get(wrapped, "$[0]", "map<string, variant>")
        first_chars = transform_values(
            fields, lambda _, value: left(coalesce(to_json(value), lit("null")), lit(1))
        )
        return when(
            try_variant_get(wrapped, "$[1]", "string") == END_SENTINEL, first_chars
        )

    return bind_once(
        try_parse_json(concat(lit("["), body, lit(f',"{END_SENTINEL}"]'))),
        extract_first_chars,
    )


def _build_first_chars_parser() -> Callable[[str | None], dict[str, str]]:
    reader = JsonReader()

    def parse_first_chars(body: str | None) -> dict[str, str]:
        fields = (body and reader.members(body)) or {}
        return {
            escape_surrogates(name): value.text[0] for name, value in fields.items()
        }

    return parse_first_chars


def infer_target_mapping(routed: DataFrame) -> DataFrame:
    """Infer the mapping type of each field, including nested fields, per ``target_index``.

    A mix of integers and floats widens to ``double``, and any other mix of scalars to ``text``.
    No type can hold both an object and a scalar, so that mix is reported as a ``conflict``.
    """
    counts = _count_field_types(routed.select("target_index", "body"))
    counts = counts.toDF("target_index", "field_path", "kind", "values")
    fields = counts.groupBy("target_index", "field_path").agg(
        F.sum("values").alias("value_count"),
        sort_array(collect_set("kind")).alias("kinds"),
    )
    observed_types = array_join("kinds", ",")
    mapped_type = (
        when(size("kinds") == 1, observed_types)
        .when(observed_types == "double,long", "double")
        .when(array_contains("kinds", "object"), "conflict")
        .otherwise("text")
    )
    return fields.withColumns({"kinds": observed_types, "mapped_type": mapped_type})


def _count_field_types(indexed_bodies: DataFrame) -> DataFrame:
    """Count (field, type) pairs per index. Python workers return only per-batch counts."""

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies_by_index = defaultdict(list)
            for index, body in zip(*(column.to_pylist() for column in batch.columns)):
                bodies_by_index[index].append(body)
            rows = [
                {
                    "index": index,
                    "field": escape_surrogates(field),
                    "kind": field_type,
                    "count": count,
                }
                for index, bodies in bodies_by_index.items()
                for (field, field_type), count in Counter(field_kinds(bodies)).items()
            ]
            yield pa.RecordBatch.from_pylist(rows, to_arrow_schema(_FIELD_COUNT_SCHEMA))

    return (
        indexed_bodies.mapInArrow(count_per_batch, _FIELD_COUNT_SCHEMA)
        .groupBy("index", "field", "kind")
        .sum("count")
    )
