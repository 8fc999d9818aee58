"""Tests for plain-file dump folders. The malformed lines and files are synthetic."""

import json
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException, PySparkException

from sensorferry.errors import BadInputError
from sensorferry.jobs.export import export_indices
from sensorferry.jobs.screen import (
    read_array_dumps,
    validate_dump_folder,
    write_manifest,
)
from sensorferry.operators.exporting import union_dumps
from sensorferry.schema import DOCUMENT_SCHEMA
from sensorferry.session import overridden
from sensorferry.sources import odd_names
from sensorferry.sources.dumps import (
    LINE_ORDER,
    exported_documents,
    read_exported_hits,
    scan_documents,
    scan_lines,
    with_line_numbers,
)
from sensorferry.sources.envelopes import decode_hits
from sensorferry.storage.folders import materialize
from tests.helpers import collect_non_null_dicts, collect_sorted_rows, write_files

LINE = '{"_index":"i","_id":"1","_source":{"b":1.50, "a":null}}'
SPECIAL_FILE_NAMES = ["a b+c.v1.json", "100%41_試験.json", "[x]*.json"]


def test_reads_only_top_level_json_files_and_preserves_names(spark, tmp_path):
    skipped = ["B.JSON", "notes.txt", "a.json.bak", "sub/c.json"]
    folder = write_files(
        tmp_path / "du mp+%日", dict.fromkeys(SPECIAL_FILE_NAMES + skipped, LINE)
    )
    assert collect_sorted_rows(scan_documents(spark, folder + "/")) == [
        (name, "i", "1", '{"b":1.50, "a":null}') for name in sorted(SPECIAL_FILE_NAMES)
    ]


def test_allow_and_deny_lists(spark, tmp_path):
    folder = write_files(tmp_path, dict.fromkeys(SPECIAL_FILE_NAMES, LINE))
    filtered_df = scan_documents(
        spark, folder, allow=SPECIAL_FILE_NAMES[:2], deny=SPECIAL_FILE_NAMES[1:]
    )
    assert collect_sorted_rows(filtered_df, "file_name") == [(SPECIAL_FILE_NAMES[0],)]
    assert scan_documents(spark, folder, allow=[]).count() == 0


def test_excluded_files_are_not_opened(spark, tmp_path):
    folder = write_files(
        tmp_path, {"a.json": LINE, "denied.json": LINE, "notes.txt": "x"}
    )
    filtered_df = scan_documents(spark, folder, deny=["denied.json"])
    for name in ("denied.json", "notes.txt"):
        (tmp_path / name).unlink()
    assert filtered_df.count() == 1


def test_reads_files_with_names_spark_hides_or_cannot_open(spark, tmp_path):
    names = [
        ".ds-co2.json",
        "_a=b.json",
        "_b.json",
        "a.json",
        "co2_12:00 日+%.json",
        "dump=c.json",
    ]
    lines_folder = write_files(
        tmp_path / "li nes+%日", dict.fromkeys([*names, "_no.json", "_.txt"], LINE)
    )
    result_df = scan_documents(spark, lines_folder, deny=["_no.json"], strict=True)
    assert collect_sorted_rows(result_df, "file_name", "hit_id") == [
        (name, "1") for name in names
    ]

    arrays_folder = write_files(
        tmp_path / "arrays", dict.fromkeys(names, f"[{LINE}]") | {"_e.json": ""}
    )
    result_df = read_array_dumps(spark, arrays_folder, f"{tmp_path}/broken")
    assert collect_sorted_rows(result_df, "file_name", "hit_id") == [
        (name, "1") for name in names
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/broken")) == [
        ("_e.json",)
    ]


def test_unreadable_hidden_file_fails_scan(spark, tmp_path):
    documents_df = scan_documents(spark, write_files(tmp_path, {"_a.json": LINE}))
    (tmp_path / "_a.json").unlink()
    with pytest.raises(PySparkException, match="_a.json"):
        documents_df.collect()


def test_line_numbers_match_for_hidden_and_regular_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(odd_names, "RANGE_BYTES", 50)
    lines = ["é" * (n * 7 % 60) for n in range(1, 20)] + ["", "last"]
    text = "\ufeff" + "\r\n".join(lines[:5]) + "\n" + "\n".join(lines[5:])
    folder = write_files(tmp_path / "dump", {"_a.json": text, "a.json": text})
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        numbered_df = with_line_numbers(materialize(scan_lines(spark, folder), "lines"))
    assert collect_sorted_rows(numbered_df, "line_no", "line") == sorted(
        [*enumerate(lines, 1)] * 2
    )
    manifest_df = write_manifest(spark, folder, f"{tmp_path}/manifest")
    assert (
        collect_sorted_rows(manifest_df, "line_count", "blank_lines") == [(21, 1)] * 2
    )


def test_extracts_source_verbatim_or_reports_malformed_line(spark, tmp_path):
    deep_body = '{"a":' * 20_000 + "1" + "}" * 20_000
    long_body = '{"a":' + "9" * 5_000 + "}"
    body_by_line = {
        f'{{"_id":"{{","_source":{deep_body},"sort":[1]}}': deep_body,
        f'{{"_source":{long_body}}}': long_body,
        '{"_padding":["x","y"],"_source":{"a":1}}': '{"a":1}',
        '{"_padding":"x","_source": {"a":2} }': '{"a":2}',
        '{"\\u005fsource":{"a":3}}': '{"a":3}',
        '{"_source":{"a":0},"_source":{"a":4}}': '{"a":4}',
    }
    fake_sentinel_line = '{"_source":{"a":1}},{"__end__":""}]} junk'
    folder = write_files(
        tmp_path / "dump", {"a.json": "\n".join([*body_by_line, fake_sentinel_line])}
    )
    assert collect_sorted_rows(scan_documents(spark, folder), "body") == sorted(
        zip(body_by_line.values())
    )
    quarantined_df = validate_dump_folder(spark, folder, f"{tmp_path}/quarantine")
    assert collect_sorted_rows(quarantined_df, "line", "reason") == [
        (fake_sentinel_line, "malformed")
    ]
    with pytest.raises(PySparkException, match="malformed line in a.json"):
        scan_documents(spark, folder, strict=True).collect()


def test_line_truncated_inside_multibyte_character_is_malformed(spark, tmp_path):
    for name in ("a.json", "_b.json"):
        (tmp_path / name).write_bytes(
            '{"_source":{"a":"日'.encode()[:-1] + b"\n" + LINE.encode()
        )
    faults = collect_sorted_rows(decode_hits(scan_lines(spark, str(tmp_path))), "fault")
    assert faults == [(None,)] * 2 + [("malformed",)] * 2
    assert scan_documents(spark, str(tmp_path)).count() == 2


def test_line_array_and_export_readers_return_same_fields(spark, tmp_path):
    deep_array = "[" * 2_000 + "]" * 2_000
    long_number = "1234567890" * 500 + ".5"
    raw_fields = {
        "number": "1.10",
        "PPM": "1e999",
        "data": '{"v": 1e3}',
        "ms": long_number,
        "ip": deep_array,
    }
    body = (
        "{" + ", ".join(f'"{name}": {text}' for name, text in raw_fields.items()) + "}"
    )
    line = f'{{"_source":{body}}}'
    export_indices(
        spark.createDataFrame([("1", "i", body)], DOCUMENT_SCHEMA),
        "i",
        f"{tmp_path}/export",
    )
    arrays_folder = write_files(tmp_path / "arrays", {"a.json": f"[{line}]"})
    for hits_df in (
        decode_hits(
            scan_lines(spark, write_files(tmp_path / "lines", {"a.json": line}))
        ),
        read_array_dumps(spark, arrays_folder, f"{tmp_path}/broken"),
        read_exported_hits(spark, f"{tmp_path}/export"),
    ):
        assert collect_sorted_rows(hits_df, *raw_fields) == [tuple(raw_fields.values())]


def test_preserves_line_order_across_file_splits(spark, tmp_path):
    numbers = [str(n) for n in range(2_000)]
    folder = write_files(
        tmp_path, dict.fromkeys(["b-1.json", "a-2.json"], "\n".join(numbers))
    )
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        lines_df = scan_lines(spark, folder)
        assert lines_df.rdd.getNumPartitions() > 20
        assert [
            row.line for row in lines_df.orderBy(*LINE_ORDER).collect()
        ] == numbers * 2


def test_quarantines_bad_lines_with_first_matching_reason(spark, tmp_path):
    reason_by_line = {
        " \t": "blank",
        LINE[:-1]: "malformed",
        LINE + LINE: "malformed",
        '{"_source":{"a":1,}}': "malformed",
        '{"_source":null}': "no_source",
        '{"_Source":{}}': "no_source",
        '{"_source":"{}"}': "source_not_object",
    }
    folder = write_files(
        tmp_path / "dump", {"a.json": "\n".join([*reason_by_line, '{"_source":{}}'])}
    )
    quarantined_df = validate_dump_folder(spark, folder, f"{tmp_path}/quarantine")
    assert dict(collect_sorted_rows(quarantined_df, "line", "reason")) == reason_by_line
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == len(reason_by_line)


def test_quarantines_entire_malformed_array_file(spark, tmp_path):
    element = '{"_id":"1","_source":{"number":"a","ms":13}}'
    files = {
        "good.json": f'[\n{element},\n{element},{{"_id":"2"}}]',
        "none.json": "[]",
        "cut.json": f"[{element},",
        "empty.json": "",
        "lone.json": element,
        "excluded.json": "[",
        "sub/empty.json": "",
    }
    folder = write_files(tmp_path / "dump", files)
    hits_df = read_array_dumps(
        spark, folder, f"{tmp_path}/broken", exclude=["excluded.json"]
    )
    assert collect_sorted_rows(hits_df, "hit_id", "number", "ms") == [
        ("1", "a", "13")
    ] * 2 + [("2", None, None)]
    quarantined_df = spark.read.parquet(f"{tmp_path}/broken")
    assert collect_sorted_rows(quarantined_df) == [
        ("cut.json",),
        ("empty.json",),
        ("lone.json",),
    ]
    with pytest.raises(BadInputError):
        read_array_dumps(spark, folder, f"{tmp_path}/strict", strict=True)


def test_export_is_valid_json_and_round_trips(spark, tmp_path):
    expected_rows = [
        ("a+leaf.v1", "1", '{"b":1.50,"a":null,"n":9007199254740993,"s":"\\u00e9"}'),
        ("leaf_日誌.json", '"}', ' { "_source" : [ {} ] }\t'),
        ("leaf_日誌.json", "1", "{}"),
        ("leaf" + "走" * 80, ',"_source":', "{}"),
    ]
    excluded_rows = [
        ("LEAF", "1", "{}"),
        ("leaf", "2", "[1]"),
        ("leaf", "3", '{"a":\n'),
    ]
    documents_df = spark.createDataFrame(
        expected_rows + excluded_rows, ["hit_index", "hit_id", "body"]
    )
    folder = f"{tmp_path}/dump"

    assert export_indices(documents_df, "leaf", folder) == {
        "exported": 4,
        "set_aside": 2,
    }
    for read in (exported_documents, scan_documents):
        assert (
            collect_sorted_rows(read(spark, folder), *documents_df.columns)
            == expected_rows
        )
    part_files = (tmp_path / "dump").glob("*.json/part-*")
    records = [
        json.loads(line)
        for part_file in part_files
        for line in part_file.read_text().splitlines()
    ]
    assert sorted((record["_index"], record["_id"]) for record in records) == [
        row[:2] for row in expected_rows
    ]
    assert {tuple(record) for record in records} == {("_index", "_id", "_source")}
    with pytest.raises(AnalysisException, match="already exists"):
        export_indices(documents_df, "leaf", folder)


def test_export_since_filter_applies_utc_offsets(spark, tmp_path):
    bodies = {
        "at": {"utctime": "2023-05-01T09:00:00+09:00"},
        "after": {"utctime": "2023-04-30T23:00:00-0330"},
        "before": {"utctime": "2023-05-01T08:59:59.999999+09:00"},
        "malformed": {"utctime": "2023-06-01", "JPtime": "2023-06-01T00:00:00"},
        "elsewhere": {
            "UTCTIME": "2023-06-01T00:00:00",
            "a": {"utctime": "2023-06-01T00:00:00"},
        },
    }
    rows = [(hit_id, "co2", json.dumps(body)) for hit_id, body in bodies.items()]
    documents_df = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    export_indices(documents_df, "co2", f"{tmp_path}/d", since=datetime(2023, 5, 1))
    assert collect_sorted_rows(
        exported_documents(spark, f"{tmp_path}/d"), "hit_id"
    ) == [("after",), ("at",)]


def test_unions_dumps_by_column_name(spark):
    first_df = spark.createDataFrame(
        [("f", "1", "x")], "file_name string, ppm string, fw string"
    )
    second_df = spark.createDataFrame([("2", "g")], "rh string, file_name string")
    assert collect_non_null_dicts(union_dumps({"a": first_df, "b": second_df})) == [
        {"origin": "a", "file_name": "f", "ppm": "1"},
        {"origin": "b", "file_name": "g", "rh": "2"},
    ]
