"""Compare JsonReader with the standard library parser. The malformed inputs are synthetic."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorferry.functions.json_reader import JsonReader

TOKENS = [
    *"{}[],: \t\f",
    '"a"',
    '"a":',
    '"\\u0061":',
    "1",
    "1.50",
    "null",
    "NaN",
    "x",
    '"',
    "{}",
]
TEXTS = st.lists(st.sampled_from(TOKENS), max_size=7).map("".join)
DEPTH = 12_000


def parsed(text):
    try:
        return json.loads(text, parse_constant=int)
    except ValueError:
        return None


@settings(max_examples=2_000, deadline=None, derandomize=True)
@given(TEXTS, st.sampled_from(["{%s}", '{"a":%s}', " [%s] ", "%s"]))
def test_validation_and_extraction_match_stdlib(fragment, template):
    reader, text = JsonReader(), template % fragment
    expected = parsed(text)
    members = reader.members(text)
    elements = reader.elements(text)
    assert (members is not None, elements is not None) == (
        type(expected) is dict,
        type(expected) is list,
    )
    if members is not None:
        assert {
            name: json.loads(member.text) for name, member in members.items()
        } == expected
        assert reader.fields(text, ["a"]) == (reader.content(members.get("a")),)
    if elements is not None:
        assert [json.loads(element) for element in elements] == expected


@pytest.mark.parametrize(
    "core", ["", "1, 2", '{ "a" : [ ] ,"b":{}}', "1,", "{1}", '{"a"}', "[}", "1 2"]
)
def test_parsing_is_independent_of_nesting_depth(core):
    deep_array = "[" * DEPTH + core + "]" * DEPTH
    expected = None if parsed(f"[{core}]") is None else (deep_array, "1")
    assert JsonReader().fields(f'{{"a":{deep_array},"b":1}}', ["a", "b"]) == expected
