"""Test reindexing, and check JSON comparisons against pure Python reference implementations."""

import hashlib
import json
from collections import Counter, defaultdict
from contextlib import contextmanager
from fractions import Fraction

import pytest

from sensorferry.audits.fields import profile_document_fields
from sensorferry.errors import BadInputError
from sensorferry.jobs import reindex
from sensorferry.jobs.export import export_indices
from sensorferry.jobs.reindex import reindex_dumps, restore_dump_folders
from sensorferry.plans import driving_logs
from sensorferry.plans.shared_sql import SENDABLE_LOGS
from sensorferry.schema import DOCUMENT_SCHEMA
from sensorferry.session import overridden
from sensorferry.sinks.bulk import read_bulk
from sensorferry.storage.folders import staged
from tests.helpers import (
    assert_same_rows,
    collect_sorted_rows,
    fetch_sql_rows,
    write_files,
)


def tagged(value):
    """Return a hashable (JSON type, content) pair that compares equal for equal JSON values."""
    if isinstance(value, dict):
        return "object", frozenset(
            (name, tagged(child)) for name, child in value.items()
        )
    if isinstance(value, list):
        return "array", tuple(map(tagged, value))
    return type(value).__name__, value


def parse_exact_json(body):
    return tagged(json.loads(body, parse_int=Fraction, parse_float=Fraction))


@pytest.fixture
def dumped(any_tables):
    query = f"SELECT target_index, line_no, body FROM {SENDABLE_LOGS} ORDER BY line_no"
    return fetch_sql_rows(any_tables, query)


@pytest.fixture
def copied(any_tables):
    return fetch_sql_rows(
        any_tables, "SELECT hit_index, hit_id, body FROM drive_copies"
    )


@pytest.fixture
def trips(dumped, copied):
    docs_by_trip = defaultdict(lambda: ([], []))
    for side, rows in enumerate([dumped, copied]):
        for index, _, body in rows:
            trip_id = json.loads(body).get("trip_id")
            if isinstance(trip_id, str):
                docs_by_trip[index, trip_id][side].append(parse_exact_json(body))
    return docs_by_trip


def test_compare_documents(spark, any_tables, trips):
    def get_match_status(source_docs, target_docs):
        if not source_docs or not target_docs:
            return "missing" if source_docs else "extra"
        return "equal" if len({*source_docs, *target_docs}) == 1 else "different"

    expected = [
        (*key, *map(len, sides), get_match_status(*sides))
        for key, sides in trips.items()
    ]
    assert {row[-1] for row in expected} == {"missing", "extra", "equal", "different"}
    assert_same_rows(driving_logs.compare_documents(spark, any_tables), expected)


def test_diff_document_fields(spark, any_tables, trips):
    def classify_change(old, new):
        if old is None or new is None:
            return "added" if old is None else "dropped"
        return "type_changed" if old[0] != new[0] else "value_changed"

    expected = []
    for key, (source_docs, target_docs) in trips.items():
        if len(source_docs) == len(target_docs) == 1:
            old, new = dict(source_docs[0][1]), dict(target_docs[0][1])
            pairs = {name: (old.get(name), new.get(name)) for name in old | new}
            expected += [
                (*key, name, classify_change(a, b))
                for name, (a, b) in pairs.items()
                if a != b
            ]
    assert expected
    assert_same_rows(driving_logs.diff_document_fields(spark, any_tables), expected)


def test_verify_reindex(spark, any_tables, dumped, copied):
    expected = []
    for index in {row[0] for row in dumped + copied}:
        source, target = (
            Counter(parse_exact_json(body) for name, _, body in rows if name == index)
            for rows in (dumped, copied)
        )
        counters = source, target, source & target, source - target, target - source
        expected.append((index, *(counter.total() for counter in counters)))
    assert_same_rows(driving_logs.verify_reindex(spark, any_tables), expected)


def test_resume_reindex(spark, any_tables, dumped, copied):
    unmatched_copies = Counter(
        (index, parse_exact_json(body)) for index, _, body in copied
    )
    expected = []
    for index, line_no, body in dumped:
        unmatched_copies[index, parse_exact_json(body)] -= 1
        if unmatched_copies[index, parse_exact_json(body)] < 0:
            expected.append((index, line_no, body))
    assert_same_rows(driving_logs.resume_reindex(spark, any_tables), expected)


def test_infer_target_mapping(spark, any_tables, dumped):
    type_names = {
        dict: "object",
        str: "text",
        bool: "boolean",
        int: "long",
        float: "double",
    }
    types_by_field = defaultdict(list)

    def collect_types(index, path, value):
        if isinstance(value, list):
            for element in value:
                collect_types(index, path, element)
            return
        if path and value is not None:
            types_by_field[index, ".".join(path)].append(type_names[type(value)])
        for name in value if isinstance(value, dict) else ():
            collect_types(index, [*path, name], value[name])

    def resolve_type(types):
        if len(types) == 1 or types == {"double", "long"}:
            return min(types)
        return "conflict" if "object" in types else "text"

    for index, _, body in dumped:
        collect_types(index, [], json.loads(body))
    expected = [
        (*field, len(types), ",".join(sorted(set(types))), resolve_type(set(types)))
        for field, types in types_by_field.items()
    ]
    assert_same_rows(driving_logs.infer_target_mapping(spark, any_tables), expected)


def test_profile_uses_last_duplicate_key_and_counts_all_rows(spark):
    bodies = ['{"PPM":"1","\\u0050PM":1}', '{"ppm":null}', "[]", '{"PPM":NaN}', ""]
    documents_df = spark.createDataFrame(
        [("1", "i", body) for body in bodies], DOCUMENT_SCHEMA
    )
    assert collect_sorted_rows(profile_document_fields(documents_df)) == [
        ("i", "PPM", "number", 1, 0.2, True),
        ("i", "ppm", "null", 1, 0.2, False),
    ]


def test_reindex_copies_dumps_verbatim_to_index_named_after_file(spark, tmp_path):
    body = '{"b":1.50, "a":null}'
    line = f'{{"_index":"other","_id":"1","_source":{body},"sort":[1]}}\n'
    files = {"a+b c.json.json": line * 2 + '\n{"_id":"2"}', "skipped.JSON": line}
    output_dir = f"{tmp_path}/out"
    dump_dir = write_files(tmp_path / "dump", files)
    assert reindex_dumps(spark, dump_dir, output_dir) == {"sent": 2, "set_aside": 1}

    actions_df = read_bulk(spark, output_dir)
    assert (
        collect_sorted_rows(actions_df.drop("doc_id"))
        == [("index", "a+b c.json", body)] * 2
    )
    assert actions_df.select("doc_id").distinct().count() == 2
    quarantine_df = spark.read.parquet(f"{output_dir}/quarantine")
    counts_df = spark.read.parquet(f"{output_dir}/files")
    assert collect_sorted_rows(quarantine_df) == [
        ("a+b c.json.json", '{"_id":"2"}', "no_source")
    ]
    assert collect_sorted_rows(counts_df) == [("a+b c.json.json", 2, 1)]

    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "40"}):
        reindex_dumps(spark, dump_dir, f"{tmp_path}/again")
    assert collect_sorted_rows(
        read_bulk(spark, f"{tmp_path}/again")
    ) == collect_sorted_rows(actions_df)
    with pytest.raises(BadInputError, match="blank in line 3 of a"):
        reindex_dumps(spark, dump_dir, f"{tmp_path}/strict", strict=True)
    assert not (tmp_path / "strict").exists()


def test_export_and_reindex_preserve_long_index_names(spark, tmp_path):
    rows = [("1", f"{prefix}{'走' * 79}", "{}") for prefix in "日月"]
    export_indices(spark.createDataFrame(rows, DOCUMENT_SCHEMA), "", f"{tmp_path}/dump")
    reindex_dumps(spark, f"{tmp_path}/dump", f"{tmp_path}/out")
    actions_df = read_bulk(spark, f"{tmp_path}/out")
    assert collect_sorted_rows(actions_df, "target_index", "body") == [
        row[1:] for row in rows
    ]


def test_restore_is_all_or_nothing_per_file(spark, tmp_path):
    # The malformed lines are synthetic test data.
    line = '{"_source": {"é":1} }\n'
    dump_dirs = {
        "old": write_files(
            tmp_path / "old", {"_a:.json": line * 2, "b.json": f"{line}\n{line}{{"}
        ),
        "new": write_files(tmp_path / "new", {"b.json": line}),
    }
    assert collect_sorted_rows(
        restore_dump_folders(spark, dump_dirs, f"{tmp_path}/out")
    ) == [
        ("new", "b.json", 1, 0, None, 1, 8),
        ("old", "_a:.json", 2, 0, None, 2, 16),
        ("old", "b.json", 4, 2, 2, 0, 0),
    ]
    assert read_bulk(spark, f"{tmp_path}/out").count() == 3
    with pytest.raises(BadInputError, match="line 2 of b.json"):
        restore_dump_folders(
            spark, dict(reversed(dump_dirs.items())), f"{tmp_path}/no", strict=True
        )
    assert not (tmp_path / "no").exists()


def test_restore_scans_staged_lines_exactly_twice(spark, tmp_path, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    @contextmanager
    def spy_staged(df, purpose):
        with staged(df, purpose) as staged_df:
            yield staged_df.mapInArrow(count_rows, staged_df.schema)

    monkeypatch.setattr(reindex, "staged", spy_staged)
    dump_dir = write_files(tmp_path / "dump", {"a.json": '{"_source":{}}\n' * 5})
    report_df = restore_dump_folders(spark, {"old": dump_dir}, f"{tmp_path}/out")
    assert collect_sorted_rows(report_df) == [("old", "a.json", 5, 0, None, 5, 10)]
    assert rows_read.value == 2 * 5


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_restore_validates_and_numbers_lines_across_file_splits(
    spark, tmp_path, broadcast_limit
):
    # The malformed lines are synthetic test data.
    line = '{"_id":null,"_source":{}}'.ljust(1_000) + "\n"
    files = {
        "intact.json": line * 6,
        "late.json": f'{line * 5}{{"_source":null}}\n{line * 3}\n',
        "empty.json": "",
        "dump=parts.json/part-00000-a.txt": line * 3,
        "dump=parts.json/part-00001-a.txt": f"{line}{{",
        "dump=stray.json/notes.txt": "no part of a dump",
    }
    (tmp_path / "none").mkdir()
    dump_dirs = {
        "old": write_files(tmp_path / "dump", files),
        "none": f"{tmp_path}/none",
    }
    spark_conf = {
        "spark.sql.files.maxPartitionBytes": "2500",
        "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
    }
    with overridden(spark, spark_conf):
        report_df = restore_dump_folders(spark, dump_dirs, f"{tmp_path}/out")
    assert collect_sorted_rows(report_df) == [
        ("old", "intact.json", 6, 0, None, 6, 12),
        ("old", "late.json", 10, 2, 6, 0, 0),
        ("old", "parts.json", 5, 1, 5, 0, 0),
    ]
    expected_ids = (
        hashlib.md5(f"intact\n{line_no}\n{{}}".encode()).hexdigest()
        for line_no in range(1, 7)
    )
    assert collect_sorted_rows(read_bulk(spark, f"{tmp_path}/out"), "doc_id") == sorted(
        zip(expected_ids)
    )
