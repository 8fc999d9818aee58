import json
import math
from datetime import datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from sensorferry.functions import json_values, times
from sensorferry.functions.file_names import (
    escape_name,
    index_of_dump,
    is_dump,
    unescape_name,
)
from sensorferry.functions.json_text import is_object, parse_array, parse_object
from sensorferry.functions.json_values import field_kinds, identity, member_differences
from sensorferry.functions.measurements import to_number
from sensorferry.functions.tasks import map_rows
from sensorferry.schema import TEXT, TIME, build_schema
from sensorferry.sources.envelopes import decode_documents
from tests.helpers import create_df

JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.text('{}[]",:\\ _source ', max_size=9),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(
        st.sampled_from(["a", "_source", '"_source']), children, max_size=3
    ),
)
JSON_OBJECTS = st.dictionaries(
    st.sampled_from(["a", "}", "_source"]), JSON_VALUES, max_size=3
)


def evaluate(spark, column_fn, values, data_type=TEXT):
    df = create_df(
        spark, build_schema(value=data_type), ({"value": value} for value in values)
    )
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def decode_bodies(spark, lines):
    df = create_df(spark, build_schema(line=TEXT), ({"line": line} for line in lines))
    return [row.body for row in decode_documents(df).collect()]


def assert_maps(spark, column_fn, cases, data_type=TEXT):
    assert dict(zip(cases, evaluate(spark, column_fn, cases, data_type))) == cases


def test_instant_uses_default_timezone_only_without_offset(spark):
    last_second = datetime(2022, 12, 31, 23, 59, 59)
    with_fraction = last_second.replace(microsecond=999_000)
    utc_cases = {
        "2022-12-31T23:59:59.999": with_fraction,
        "2022-12-31T23:59:59": last_second,
        "2022-12-31T23:59:59+00:00": last_second,
        "2022-12-31T23:59:59.999+00:00": with_fraction,
        "2022-12-31T23:59:59Z": last_second,
        "2023-03-27T09:56:00.078045": datetime(2023, 3, 27, 9, 56, 0, 78_045),
        "2023-1-1T0:0:0-0330": datetime(2023, 1, 1, 3, 30),
    }
    jst_cases = {
        "2023-03-27T18:56:00.078045": datetime(2023, 3, 27, 9, 56, 0, 78_045),
        "2023-1-1T0:0:0": datetime(2022, 12, 31, 15),
        "2022-12-31T23:59:59Z": last_second,
    }
    assert_maps(spark, lambda text: times.instant(text, "utc"), utc_cases)
    assert_maps(spark, lambda text: times.instant(text, "JST"), jst_cases)


def test_unknown_timezone_raises_before_reading_rows(spark):
    with pytest.raises(ValueError, match="pst"):
        times.instant(lit("2022-12-31T23:59:59.999+00:00"), "pst")


def test_malformed_timestamps_parse_to_null(spark):
    malformed = [
        *(
            "2022-12-31 23:59:59",
            "2022-12-31T23:59:59.999+00:00Z",
            "2023-02-29T00:00:00",
        ),
        *(
            "2023-01-01",
            "2023-01-01T00:00",
            "2023-01-01T24:00:00",
            "2023-01-01T00:00:00.",
        ),
        *(
            " 2023-01-01T00:00:00",
            "2023-01-01T00:00:00\n",
            "２023-01-01T00:00:00",
            "",
            None,
        ),
        *(
            "2023-01-01T00:00:00+9",
            "2023-01-01T00:00:00+24:00",
            "0000-01-01T00:00:00",
            "a+bc",
        ),
    ]
    assert set(evaluate(spark, times.wall_clock, malformed)) == {None}
    assert set(evaluate(spark, lambda text: times.instant(text, "jst"), malformed)) == {
        None
    }


def test_wall_clock_discards_the_offset(spark):
    timestamp_strings = [
        "2024-02-29T02:30:00.5",
        "2024-2-29T2:30:0.500Z",
        "2024-02-29T02:30:00.50-0330",
    ]
    expected = datetime(2024, 2, 29, 2, 30, 0, 500_000)
    assert_maps(spark, times.wall_clock, dict.fromkeys(timestamp_strings, expected))


@settings(max_examples=5, deadline=None, derandomize=True)
@given(moments=st.lists(st.datetimes(min_value=datetime(1000, 1, 1)), min_size=20))
def test_timestamp_arithmetic_matches_python(spark, moments):
    moments = [
        *moments,
        datetime(2023, 3, 12, 2, 31),
        datetime(1969, 12, 31, 23, 59, 59, 1),
    ]
    interval = timedelta(minutes=5)
    for column_fn, reference_fn in [
        (times.iso_text, lambda dt: dt.isoformat(timespec="microseconds")),
        (times.to_micros, lambda dt: (dt - times.EPOCH) // times.MICROSECOND),
        (lambda col: times.from_micros(times.to_micros(col)), lambda dt: dt),
        (
            lambda col: times.floor_time(col, interval),
            lambda dt: dt - (dt - times.EPOCH) % interval,
        ),
    ]:
        assert evaluate(spark, column_fn, moments, TIME) == list(
            map(reference_fn, moments)
        )


def test_timezone_aware_literal_is_converted_to_utc(spark):
    aware_dt = datetime(2023, 5, 1, 9, tzinfo=timezone(timedelta(hours=9)))
    assert spark.range(1).select(times.at(aware_dt)).first()[0] == datetime(2023, 5, 1)


def test_floor_time_interval_must_evenly_divide_a_day():
    with pytest.raises(ValueError):
        times.floor_time("jptime", timedelta(minutes=7))


def test_to_number_parses_measurement_strings(spark):
    numbers = {
        "21.5": 21.5,
        "1e3": 1000.0,
        ".5": 0.5,
        "21.": 21.0,
        "007": 7.0,
        "\x0b+18\r\n": 18.0,
    }
    infinities = {
        "inf": math.inf,
        " -Infinity\t": -math.inf,
        "+INF": math.inf,
        "1e999": math.inf,
    }
    invalid = [
        None,
        "",
        " ",
        "nan",
        "abc",
        "true",
        "1,5",
        "1d",
        "1f",
        "0x1p3",
        "1_000",
        "１",
        "İnf",
    ]
    assert_maps(spark, to_number, numbers | infinities | dict.fromkeys(invalid))


def test_is_object_accepts_only_a_single_json_object(spark):
    # The malformed inputs are synthetic.
    valid = [
        "{}",
        ' {"a": [1, {"b": null}], "a": 2}\t',
        '{"__end__":true}',
        '{"__end__":"x"}',
    ]
    invalid = [
        *(
            None,
            "",
            "null",
            "1",
            '"{}"',
            "[]",
            "[{}]",
            "{",
            '{"a":1',
            '{"a":1}}',
            "{}{}",
            "{},{}",
        ),
        *(
            "{} x",
            "{'a':1}",
            '{"a":NaN}',
            '{"a":01}',
            '{"a":1,}',
            '{"a":"\t"}',
            '{"a":{"b":1,}}',
        ),
        *('{},"b":{}', '{}],"b":[{}', "{}]}", "{},null]}"),
    ]
    assert_maps(
        spark, is_object, dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    )


def test_parse_object_is_case_sensitive_and_returns_strings(spark):
    cases = {
        '{"a":"x\\n"}': "x\n",
        '{"a":13}': "13",
        '{"a":true}': "true",
        '{"a":[1]}': "[1]",
        '{"a":null}': None,
        '{"A":1,"b":{"a":1}}': None,
        '{"a":1,"a":2}': "2",
    }
    assert_maps(
        spark, lambda text: parse_object(text, build_schema(a=TEXT))["a"], cases
    )


def test_parse_array_accepts_only_a_single_json_array(spark):
    cases = {"[]": [], '[\n{"a":1},\nnull]\n': ['{"a":1}', "null"]}
    invalid = ["", "{}", "[1", "[][]", "[],[]", "[1,]"]
    assert_maps(spark, parse_array, cases | dict.fromkeys(invalid))


@settings(max_examples=10, deadline=None, derandomize=True)
@given(
    cases=st.lists(
        st.tuples(JSON_VALUES, JSON_OBJECTS, JSON_VALUES, st.booleans()), min_size=15
    )
)
def test_extracts_source_regardless_of_field_position(spark, cases):
    lines, bodies = [], []
    for before, body, after, source_is_last in cases:
        bodies.append(json.dumps(body, ensure_ascii=False))
        suffix = "" if source_is_last else f', "z":{json.dumps(after)}'
        lines.append(
            f'{{"y":{json.dumps(before)} , "_source" : {bodies[-1]} {suffix}}}'
        )
    assert decode_bodies(spark, lines) == bodies


def test_extracts_large_and_deeply_nested_sources_intact(spark):
    long_body = json.dumps({"memo": '"\\' * 200_000})
    deep_body = '{"a":' * 200 + "1.50" + "}" * 200
    cases = {
        f'{{"_source":{long_body},"sort":[1]}}': long_body,
        f'{{"_id":"1","_source":{deep_body}}}': deep_body,
    }
    assert decode_bodies(spark, cases) == list(cases.values())


def test_document_digests_match_by_exact_json_value(spark):
    equivalence_classes = [
        ["1", "1.0", "1e0", "10E-1"],
        ["0", "-0.0", "0e9999"],
        ["1.5", "1.50", "15e-1"],
        ["9007199254740993", "9007199254740993.0"],
        ["9007199254740992"],
        ["1e99999", "10e99998"],
        ["1e5000", "1" + "0" * 5_000],
        ["0.1"],
        ["0.1000000000000000000000000000000000000000001"],
        ["true"],
        ['"1"', '"\\u0031"'],
        ['"1.5"'],
        ['"\\ud800"'],
        ["null"],
        ["[1,2]", "[ 1.0, 2 ]"],
        ["[2,1]"],
        ['{"a":1,"b":{"c":2,"d":3}}', '{"b":{"d":3,"c":2},"a":0,"a":1}'],
        ['{"a":null}'],
        ["{}"],
    ]
    class_by_body = {
        f'{{"v":{text}}}': n
        for n, texts in enumerate(equivalence_classes)
        for text in texts
    }
    digests = evaluate(
        spark, lambda text: F.hex(identity(text, "v")["digest"]), class_by_body
    )
    assert (
        len(set(digests))
        == len(set(zip(digests, class_by_body.values())))
        == len(equivalence_classes)
    )


def test_comparison_and_type_inference_handle_deep_nesting(spark):
    payloads = [
        '{"a":1.0,"b":["]",null]}',
        '{ "b" : ["\\u005d", null], "a":0, "a":1 }',
        '{"a":2}',
    ]
    original, equivalent, changed = (
        f'{{"k":"x","v":{"[" * 50_000}{payload}{"]" * 50_000}}}' for payload in payloads
    )
    identities = evaluate(
        spark, lambda text: identity(text, "k"), [original, equivalent, changed]
    )
    assert identities[0] == identities[1] != identities[2] and identities[2].key == "x"
    differences = evaluate(
        spark,
        lambda text: member_differences(lit(original), text),
        [equivalent, changed],
    )
    assert differences == [[], [("v", "value_changed")]]
    assert dict(field_kinds([original])) == {
        "k": "text",
        "v": "object",
        "v.a": "double",
        "v.b": "text",
    }


@settings(max_examples=300, deadline=None, derandomize=True)
@given(JSON_VALUES)
def test_iterative_parser_and_serializer_match_stdlib(value):
    encoder = json.JSONEncoder(sort_keys=True)
    text = json.dumps(value, indent=1)
    assert json_values._parse_iteratively(json.JSONDecoder(), text) == value
    assert "".join(
        json_values._serialize_iteratively(encoder, value)
    ) == encoder.encode(value)


def test_file_names(spark):
    names = ["a.json", "B.JSON", "a.json.bak", "sub/c.json", "b.json"]
    assert evaluate(spark, is_dump, names) == [True, False, False, False, True]
    assert not any(evaluate(spark, lambda name: is_dump(name, allow=[]), names))
    assert_maps(
        spark, index_of_dump, {"a+b c.v1.json": "a+b c.v1", "😀.json.json": "😀.json"}
    )
    special_names = ["a b+c%41~41*.json", "日誌/😀:=", "_."]
    assert (
        evaluate(spark, lambda name: unescape_name(escape_name(name)), special_names)
        == special_names
    )


def test_map_rows_round_trips_values(spark):
    input_df = spark.range(1_200, numPartitions=1).selectExpr(
        "id + 9007199254740993 AS big",
        "if(id = 700, NULL, id) AS sparse",
        "if(id = 1100, NULL, array_repeat(struct(id, id > 5 AS b), int(id % 3))) AS nested",
        "if(id % 2 = 0, NULL, concat('é', id)) AS text",
        "binary(string(id)) AS raw",
    )
    result_df = map_rows(
        input_df, lambda rows: (tuple(row.values()) for row in rows), input_df.schema
    )
    assert result_df.collect() == input_df.collect()
