"""Tests for cleaning hits and merging them into a keyed table. The malformed hits are synthetic."""

import json
from datetime import datetime

import pytest

from sensorferry.errors import BadInputError
from sensorferry.jobs import load
from sensorferry.plans import shared_sql as sql
from sensorferry.schema import JSON_FIELD_BY_COLUMN
from sensorferry.session import overridden
from sensorferry.storage.keyed_table import KeyedTable
from tests.helpers import (
    assert_matches_sql,
    collect_non_null_dicts,
    hits,
    collect_sorted_rows,
    fetch_sql_rows,
    write_files,
)

DIRTY_READINGS = [
    {
        "number": "e101",
        "jptime": "2023-03-27T18:56:00.078045",
        "utctime": "2023-03-27T09:56:00.078045",
        "temp": "21.5",
        "rh": "",
        "ppm": "nan",
    },
    {
        "number": "E101",
        "utctime": "2023-03-27T09:56:00.078045Z",
        "temp": "99",
        "temperature": "22",
        "rh": "40",
        "ppm": "612",
        "ip": "10.0.0.1",
    },
    {
        "number": "e102",
        "jptime": "",
        "utctime": "2022-12-31T23:59:59",
        "temp": "0",
        "temperature": "3.5",
        "ppm": "0",
        "ip": "",
    },
    {
        "number": "E102",
        "jptime": "2023-01-01T08:59:59+09:00",
        "utctime": "2022-12-31T23:59:59+00:00",
        "temp": "7",
        "rh": "err",
        "ppm": "500",
        "ip": "10.0.0.2",
    },
    {"number": "e103", "jptime": "2023-01-02T09:00:00", "temp": "0"},
    {"jptime": "2023-01-02T09:00:00", "utctime": "garbage", "temp": "20"},
    {"number": "e104", "jptime": "", "temp": "20"},
    {"number": "", "utctime": "2023-01-03T00:00:00+09:00", "temperature": "18"},
]
CLEAN_READINGS = [
    {
        "number": "",
        "jptime": datetime(2023, 1, 3, 9),
        "utctime": datetime(2023, 1, 3),
        "temp": 18.0,
        "temperature": 18.0,
    },
    {
        "number": "E101",
        "jptime": datetime(2023, 3, 27, 18, 56, 0, 78_045),
        "utctime": datetime(2023, 3, 27, 9, 56, 0, 78_045),
        "temp": 21.5,
        "temperature": 22.0,
        "rh": 40.0,
        "ppm": 612.0,
        "ip": "10.0.0.1",
    },
    {
        "number": "E102",
        "jptime": datetime(2023, 1, 1, 8, 59, 59),
        "utctime": datetime(2022, 12, 31, 23, 59, 59),
        "temp": 3.5,
        "temperature": 3.5,
        "ppm": 0.0,
        "ip": "",
    },
    {"number": "E103", "jptime": datetime(2023, 1, 2, 9)},
]
BAD_TIME_READING = {
    "number": "e105",
    "jptime": "2023-01-02T09:00:00",
    "utctime": "2023-01-02",
}
READING = {"number": "a", "jptime": "2023-01-01T00:00:00"}


def serialize_dump(*rows):
    sources = (
        {JSON_FIELD_BY_COLUMN[name]: value for name, value in row.items()}
        for row in rows
    )
    return "".join(json.dumps({"_source": source}) + "\n" for source in sources)


def test_hits_are_cleaned_and_merged_column_by_column(spark, tmp_path):
    table = load.load_hits(
        hits(spark, *DIRTY_READINGS, BAD_TIME_READING), str(tmp_path)
    )
    assert collect_non_null_dicts(table.read()) == CLEAN_READINGS
    assert collect_non_null_dicts(load.rejects(table)) == [
        BAD_TIME_READING
        | {"file_name": "a.json", "line_no": 9, "reason": "bad_utctime"}
    ]


def test_preserves_zero_temperature_when_configured(spark, tmp_path):
    table = load.load_hits(
        hits(spark, *DIRTY_READINGS), str(tmp_path), zero_is_missing=False
    )
    temp_by_room = dict(collect_sorted_rows(table.read(), "number", "temp"))
    assert temp_by_room == {"": 18, "E101": 21.5, "E102": 0, "E103": 0}


def test_strict_mode_fails_without_output_but_ignores_dropped_hits(spark, tmp_path):
    with pytest.raises(BadInputError, match="bad_utctime"):
        load.load_hits(
            hits(spark, *DIRTY_READINGS, BAD_TIME_READING), str(tmp_path), strict=True
        )
    assert list(tmp_path.iterdir()) == []
    assert (
        load.load_hits(hits(spark, *DIRTY_READINGS), str(tmp_path), strict=True)
        .read()
        .count()
        == 4
    )


def test_load_dump_folder_is_idempotent(spark, tmp_path):
    files = {
        "B.json": serialize_dump(*DIRTY_READINGS[:3], BAD_TIME_READING) + "\n{\n{",
        "a.json": serialize_dump(*DIRTY_READINGS[3:]),
    }
    folder = write_files(tmp_path / "dump", files)
    table_path = f"{tmp_path}/table"
    table = load.load_dump_folder(spark, folder, table_path)
    assert collect_non_null_dicts(table.read()) == CLEAN_READINGS
    expected_rejects = [
        ("B.json", "bad_utctime", serialize_dump(BAD_TIME_READING).strip())
    ]
    expected_rejects += [("B.json", "malformed", "{")] * 2
    assert (
        collect_sorted_rows(load.rejects(table), "file_name", "reason", "line")
        == expected_rejects
    )
    assert (
        collect_non_null_dicts(load.load_dump_folder(spark, folder, table_path).read())
        == CLEAN_READINGS
    )
    assert (
        collect_sorted_rows(load.rejects(table), "file_name", "reason", "line")
        == expected_rejects
    )


def test_failed_strict_load_leaves_table_unchanged(spark, tmp_path):
    table = load.load_hits(hits(spark, *DIRTY_READINGS), f"{tmp_path}/table")
    folder = write_files(tmp_path / "dump", {"a.json": serialize_dump(READING) + "{}"})
    with pytest.raises(BadInputError, match="no_source in a.json"):
        load.load_dump_folder(spark, folder, f"{tmp_path}/table", strict=True)
    assert collect_non_null_dicts(table.read()) == CLEAN_READINGS


def test_load_by_file_resumes_after_crash_and_skips_committed_files(
    spark, tmp_path, monkeypatch
):
    hits_df = hits(
        spark,
        READING | {"file_name": "c.json", "ppm": "3", "rh": "3", "ms": "3"},
        READING | {"file_name": "b.json", "ppm": "2", "rh": "2"},
        READING | {"file_name": "a.json", "ppm": "1"},
        BAD_TIME_READING | {"file_name": "a.json"},
        BAD_TIME_READING | {"file_name": "b.json"},
    )
    table = load.load_hits_by_file(
        hits_df, str(tmp_path), files_per_commit=1, max_commits=1
    )
    original_merge = KeyedTable.merge

    def merge_then_crash(*args):
        original_merge(*args)
        raise OSError

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(KeyedTable, "merge", merge_then_crash)
        load.load_hits_by_file(hits_df, str(tmp_path), files_per_commit=1)
    assert collect_sorted_rows(table.read(), "ppm", "rh", "ms") == [(1, None, None)]
    assert collect_sorted_rows(load.finished_files(table)) == [("a.json", 2)]

    for _ in range(2):
        load.load_hits_by_file(hits_df, str(tmp_path), files_per_commit=1)
    assert collect_sorted_rows(table.read(), "ppm", "rh", "ms") == [(1, 2, "3")]
    assert collect_sorted_rows(load.finished_files(table)) == [
        ("a.json", 2),
        ("b.json", 2),
        ("c.json", 1),
    ]
    assert collect_sorted_rows(load.rejects(table), "line_no") == [(4,), (5,)]


@pytest.mark.parametrize("split_bytes", ["20k", "128m"])
def test_load_result_is_independent_of_file_split_size(
    spark, tables, tmp_path, split_bytes
):
    files_sql = """SELECT file_name, string_agg(line, chr(10) ORDER BY line_no)
        FROM dump_lines GROUP BY file_name"""
    folder = write_files(tmp_path / "dump", dict(fetch_sql_rows(tables, files_sql)))
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        table = load.load_dump_folder(spark, folder, f"{tmp_path}/table")
    assert_matches_sql(
        table.read(), tables, sql.merge_duplicates(sql.clean_hits(sql.LINE_HITS))
    )
