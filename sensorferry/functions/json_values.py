"""Semantic JSON comparison and typing, ignoring key order, whitespace, escapes and number format.

Spark's native JSON support is too lossy for this: ``from_json`` does not distinguish 1 from "1",
and the variant type rejects duplicate keys, loses precision on numbers with an exponent and does
not distinguish 1 from 1.0. Documents are therefore parsed in Python, one Arrow batch at a time.
Those that exceed the recursion limit are parsed and serialized iteratively, with the same result.
"""

import decimal
import hashlib
import json
import math
import re
from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, BinaryType

from sensorferry.functions.json_reader import escape_surrogates
from sensorferry.schema import TEXT, build_schema

_IDENTITY = build_schema(key=TEXT, digest=BinaryType())
_DIFFERENCES = ArrayType(build_schema(member_name=TEXT, difference=TEXT))

_EXACT_CONTEXT = decimal.Context(
    prec=decimal.MAX_PREC, Emin=decimal.MIN_EMIN, Emax=decimal.MAX_EMAX
)
_MAX_INTEGER_DIGITS = 4_000
_TOKEN_START = re.compile(r"[^\s,:]")

_JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    tuple: "number",
    bool: "boolean",
    type(None): "null",
    dict: "object",
    list: "array",
}
_FIELD_KINDS = {
    str: "text",
    int: "long",
    float: "double",
    bool: "boolean",
    dict: "object",
}


def identity(body: Column | str, key_field: str) -> Column:
    """Return a valid document's ``key`` (null unless it is a string) and content ``digest``.

    Two documents have the same digest exactly when they are equal as JSON values.
    """

    def compute_identities(bodies: pa.Array) -> pa.Array:
        canonicalize = _build_canonical_serializer()
        identities = []
        for document in map(_build_exact_parser(), bodies.to_pylist()):
            key = document.get(key_field)
            digest = hashlib.blake2b(
                canonicalize(document).encode(), digest_size=16
            ).digest()
            identities.append(
                (escape_surrogates(key) if isinstance(key, str) else None, digest)
            )
        return pa.array(identities, to_arrow_type(_IDENTITY))

    return arrow_udf(compute_identities, _IDENTITY)(body)


def member_differences(source: Column | str, target: Column | str) -> Column:
    """Return an array of (``member_name``, ``difference``) for top-level members that differ."""

    def diff_documents(source_batch: pa.Array, target_batch: pa.Array) -> pa.Array:
        parse = _build_exact_parser()
        pairs = zip(
            map(parse, source_batch.to_pylist()), map(parse, target_batch.to_pylist())
        )
        return pa.array(
            [_diff_members(*pair) for pair in pairs], to_arrow_type(_DIFFERENCES)
        )

    return arrow_udf(diff_documents, _DIFFERENCES)(source, target)


def field_kinds(documents: Iterable[str]) -> Iterator[tuple[str, str]]:
    """Yield the dotted path and type of each non-null value at any depth, flattening arrays."""
    decoder = json.JSONDecoder(parse_int=len)
    for document in documents:
        stack = list(_parse(decoder, document).items())
        while stack:
            path, value = stack.pop()
            if isinstance(value, list):
                stack += [(path, element) for element in value]
            elif value is not None:
                yield path, _FIELD_KINDS[type(value)]
                if isinstance(value, dict):
                    stack += [
                        (f"{path}.{name}", child) for name, child in value.items()
                    ]


def _parse_exact_number(text: str) -> int | tuple[float, str]:
    value = decimal.Decimal(text).normalize(_EXACT_CONTEXT)
    if value == value.to_integral_value() and value.adjusted() < _MAX_INTEGER_DIGITS:
        return int(value)
    # Valid JSON never contains NaN, so this tuple cannot collide with an array in the document.
    return math.nan, str(value)


def _build_exact_parser() -> Callable[[str], Any]:
    parse_number = cache(_parse_exact_number)
    return partial(
        _parse, json.JSONDecoder(parse_float=parse_number, parse_int=parse_number)
    )


def _build_canonical_serializer() -> Callable[[Any], str]:
    return partial(_serialize, json.JSONEncoder(sort_keys=True, check_circular=False))


def _parse(decoder: json.JSONDecoder, document: str) -> Any:
    try:
        return decoder.decode(document)
    except RecursionError:
        return _parse_iteratively(decoder, document)


def _parse_iteratively(decoder: json.JSONDecoder, document: str) -> Any:
    """Parse a document without recursion. The input must be valid JSON."""
    stack, name, pos = [[]], None, 0
    while token := _TOKEN_START.search(document, pos):
        parent, pos = stack[-1], token.end()
        if token[0] in "]}":
            stack.pop()
            continue
        if token[0] in "[{":
            stack.append(value := [] if token[0] == "[" else {})
        else:
            value, pos = decoder.scan_once(document, token.start())
        if isinstance(parent, list):
            parent.append(value)
        elif name is None:
            name = value
        else:
            parent[name], name = value, None
    return stack[0][0]


def _serialize(encoder: json.JSONEncoder, value: Any) -> str:
    try:
        return encoder.encode(value)
    except RecursionError:
        return "".join(_serialize_iteratively(encoder, value))


def _serialize_iteratively(encoder: json.JSONEncoder, value: Any) -> Iterator[str]:
    """Yield a value's JSON in chunks. Each stack entry holds a chunk and an optional next value."""
    stack = [("", value)]
    while stack:
        chunk, *next_values = stack.pop()
        yield chunk
        for value in next_values:
            if isinstance(value, dict):
                prefixes = [f"{encoder.encode(name)}: " for name in sorted(value)]
                brackets, items = "{}", zip(prefixes, map(value.get, sorted(value)))
            elif isinstance(value, list):
                brackets, items = "[]", (("", element) for element in value)
            else:
                yield encoder.encode(value)
                continue
            children = [
                (", " * bool(i) + prefix, item)
                for i, (prefix, item) in enumerate(items)
            ]
            stack += [(brackets[1],), *reversed(children), (brackets[0],)]


def _diff_members(source: dict, target: dict) -> list[tuple[str, str]]:
    canonicalize = _build_canonical_serializer()
    differences = {name: "added" for name in target if name not in source}
    for name, value in source.items():
        if name not in target:
            differences[name] = "dropped"
        elif _JSON_TYPES[type(value)] != _JSON_TYPES[type(target[name])]:
            differences[name] = "type_changed"
        elif canonicalize(value) != canonicalize(target[name]):
            differences[name] = "value_changed"
    return [
        (escape_surrogates(name), difference)
        for name, difference in differences.items()
    ]
