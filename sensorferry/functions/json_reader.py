"""JSON validation and raw value extraction on executors.

Spark's JSON functions re-serialize numbers and nested values, and fail at 1,000 nesting levels or
digits. This reader uses the standard library's scanner, preserves the source text and has no such
limits. All dump formats use it, so a document yields the same fields regardless of its format.
"""

import json
import re
from collections.abc import Sequence
from typing import Any, NamedTuple, NoReturn

_SPACE = re.compile(r"[ \t\n\r]*")
_CLOSING_BRACKETS = {"{": "}", "[": "]"}
_PARSE_ERRORS = (ValueError, IndexError, StopIteration)


class RawValue(NamedTuple):
    """A value's raw JSON, without (``text``) and with (``spaced``) its surrounding whitespace."""

    text: str
    spaced: str


class JsonReader:
    """Strict JSON reader. Parsing returns None unless the whole input is JSON of the expected type."""

    def __init__(self):
        decoder = json.JSONDecoder(
            parse_float=str, parse_int=str, parse_constant=_reject_token
        )
        self._decode = decoder.decode
        self._scan = decoder.scan_once

    def members(self, text: str | None) -> dict[str, RawValue] | None:
        """Return an object's members by unescaped name, keeping the last value of duplicate keys."""
        items = self._items(text, "{")
        return None if items is None else dict(items)

    def elements(self, text: str | None) -> list[str] | None:
        """Return the raw JSON of each array element."""
        items = self._items(text, "[")
        return None if items is None else [value.text for _, value in items]

    def fields(self, text: str | None, names: Sequence[str]) -> tuple | None:
        """Return the :meth:`content` of each named member of an object."""
        if (
            scalar_fields := extract_scalar_fields(self.parsed(text), names)
        ) is not None:
            return scalar_fields
        members = self.members(text)
        return (
            None
            if members is None
            else tuple(self.content(members.get(name)) for name in names)
        )

    def content(self, value: RawValue | None) -> str | None:
        """Return decoded text for a string, None for a null or missing value, else the raw JSON."""
        if value is None or value.text == "null":
            return None
        return (
            escape_surrogates(self._decode(value.text))
            if value.text[0] == '"'
            else value.text
        )

    def parsed(self, text: str | None) -> Any:
        """Parse the text in a single pass, keeping numbers as strings. Return None on failure."""
        try:
            return self._decode(text or "")
        except (ValueError, RecursionError):
            return None

    def _items(
        self, text: str | None, opener: str
    ) -> list[tuple[str | None, RawValue]] | None:
        text = (text or "").strip(" \t\n\r")
        items = []
        closer = _CLOSING_BRACKETS[opener]
        try:
            _expect(opener, text, 0)
            pos = (
                _skip_whitespace(text, 1)
                if text[_skip_whitespace(text, 1)] == closer
                else 0
            )
            while text[pos] != closer:
                name, padded_start = self._label(
                    text, _expect("," if pos else opener, text, pos), closer
                )
                start = _skip_whitespace(text, padded_start)
                end = self._end(text, start)
                pos = _skip_whitespace(text, end)
                items.append((name, RawValue(text[start:end], text[padded_start:pos])))
        except _PARSE_ERRORS:
            return None
        return items if pos + 1 == len(text) else None

    def _label(self, text: str, pos: int, closer: str) -> tuple[str | None, int]:
        """Return a member's name and the position after its colon, or ``(None, pos)`` in an array."""
        if closer == "]":
            return None, pos
        name, pos = json.decoder.scanstring(
            text, _expect('"', text, _skip_whitespace(text, pos))
        )
        return name, _expect(":", text, _skip_whitespace(text, pos))

    def _end(self, text: str, pos: int) -> int:
        try:
            return self._scan(text, pos)[1]
        except RecursionError:
            return self._end_without_recursion(text, pos)

    def _end_without_recursion(self, text: str, pos: int) -> int:
        bracket_stack = []
        while True:
            if text[pos := _skip_whitespace(text, pos)] not in _CLOSING_BRACKETS:
                pos = self._scan(text, pos)[1]
            else:
                bracket_stack.append(_CLOSING_BRACKETS[text[pos]])
                if text[pos := _skip_whitespace(text, pos + 1)] != bracket_stack[-1]:
                    pos = self._label(text, pos, bracket_stack[-1])[1]
                    continue
            while (
                bracket_stack
                and text[pos := _skip_whitespace(text, pos)] == bracket_stack[-1]
            ):
                pos += len(bracket_stack.pop())
            if not bracket_stack:
                return pos
            pos = self._label(text, _expect(",", text, pos), bracket_stack[-1])[1]


def extract_scalar_fields(parsed: Any, names: Sequence[str]) -> tuple | None:
    """Return a parsed object's named members if all are strings, numbers or null, else None."""
    if type(parsed) is not dict:
        return None
    values = tuple(map(parsed.get, names))
    try:
        "".join([value for value in values if value is not None]).encode()
    except (TypeError, UnicodeEncodeError):
        return None
    return values


def escape_surrogates(text: str) -> str:
    """Backslash-escape lone surrogates, which JSON can represent but UTF-8 cannot encode."""
    return text if text.isascii() else text.encode(errors="backslashreplace").decode()


def _skip_whitespace(text: str, pos: int) -> int:
    return _SPACE.match(text, pos).end() if text[pos] <= " " else pos


def _expect(expected_char: str, text: str, pos: int) -> int:
    if text[pos] != expected_char:
        _reject_token(text[pos])
    return pos + 1


def _reject_token(token: str) -> NoReturn:
    raise ValueError(f"{token} is not JSON here")
