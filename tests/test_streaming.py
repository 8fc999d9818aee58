"""Streaming tests that restart the job and replay each batch to simulate crash recovery."""

import json
import math
from datetime import datetime
from functools import partial

import pytest

from sensorferry.jobs.load import rejects
from sensorferry.operators import skew
from sensorferry.operators.publishing import describe_actions
from sensorferry.schema import SENSOR_HIT_SCHEMA
from sensorferry.sinks.bulk import read_bulk
from sensorferry.sources.tables import scan_readings
from sensorferry.storage import layered_table
from sensorferry.storage.journal import Journal
from sensorferry.storage.keyed_table import KeyedTable
from sensorferry.streaming import dual_writes, dumps, uploads
from sensorferry.streaming.readings import (
    clean_arriving_hits,
    publish_arriving_readings,
)
from sensorferry.streaming.runner import Pace
from tests.helpers import (
    NOON,
    collect_non_null_dicts,
    hits,
    minutes_after,
    readings,
    collect_sorted_rows,
    target,
    write_files,
)

JULY_END = datetime(2023, 7, 31, 23, 30)


@pytest.fixture
def feed(tmp_path):
    return f"{tmp_path}/feed"


@pytest.fixture
def output(tmp_path):
    return f"{tmp_path}/output"


@pytest.fixture
def run(spark, tmp_path, output):
    def run_and_replay(job, *input_dirs):
        job(spark, *input_dirs, output, pace=Pace(partitions=2)).awaitTermination()
        # Delete the last checkpoint commit file to simulate a crash just after writing a batch.
        commits_dir = tmp_path / "output" / "_checkpoint" / "commits"
        last_commit = max(commits_dir.glob("[0-9]*"))
        last_commit.unlink()
        (commits_dir / f".{last_commit.name}.crc").unlink()
        job(spark, *input_dirs, output, pace=Pace(partitions=2)).awaitTermination()

    return run_and_replay


def append_parquet_file(df, path):
    df.coalesce(1).write.mode("append").parquet(path)


def test_late_hit_from_earlier_file_takes_precedence(spark, run, feed, output):
    reading = {"number": "a", "jptime": "2023-01-01T00:00:00"}
    june_reading = reading | {"jptime": "2023-06-01T00:00:00"}
    batches = [
        [
            reading | {"file_name": "b", "ppm": "2", "rh": "2"},
            reading | {"utctime": "?"},
        ],
        [reading | {"file_name": "c", "rh": "3", "ms": "3"}, june_reading],
        [reading | {"file_name": "a", "ppm": "1"}],
    ]
    for batch in batches:
        append_parquet_file(hits(spark, *batch), feed)
        run(clean_arriving_hits, feed)
    assert collect_sorted_rows(scan_readings(spark, output), "ppm", "rh", "ms") == [
        (None,) * 3,
        (1, 2, "3"),
    ]
    assert collect_sorted_rows(rejects(KeyedTable(spark, output)), "reason") == [
        ("bad_utctime",)
    ]
    assert list(Journal(spark, output).latest().facts["layers"].values()) == [1, 2, 1]


def test_batch_is_read_once_for_readings_and_rejects(spark, feed, output):
    # The malformed timestamp is synthetic test data.
    append_parquet_file(
        hits(
            spark, *({"number": "a", "jptime": ts} for ts in (NOON.isoformat(), "noon"))
        ),
        feed,
    )
    query = clean_arriving_hits(spark, feed, output, Pace(partitions=2))
    query.awaitTermination()
    assert sum(batch.numInputRows for batch in query.recentProgress) == 2
    assert collect_sorted_rows(scan_readings(spark, output), "number", "jptime") == [
        ("A", NOON)
    ]
    assert collect_sorted_rows(
        rejects(KeyedTable(spark, output)), "number", "jptime"
    ) == [("a", "noon")]


def test_malformed_hits_are_quarantined_unmodified(
    spark, run, feed, output, monkeypatch
):
    monkeypatch.setattr(layered_table, "LAYERS_PER_TIER", 2)
    # The malformed timestamps are synthetic test data.
    valid = {"number": "", "jptime": NOON.isoformat()}
    duplicate = valid | {
        "file_name": "a",
        "line_no": 1,
        "hit_id": "x",
        "utctime": "?",
        "ppm": "1.0",
    }
    no_lineage = {"file_name": None, "line_no": None, "number": "b", "jptime": "noon"}
    missing_keys = [{}, {"number": "a", "jptime": ""}, {"jptime": "noon"}]
    batches = (
        [],
        [no_lineage],
        [valid, duplicate, duplicate],
        [valid, *missing_keys],
        [valid | {"rh": "2"}],
    )
    for batch in batches:
        append_parquet_file(hits(spark, *batch), feed)
        run(clean_arriving_hits, feed)
    journal = Journal(spark, output)
    assert collect_non_null_dicts(scan_readings(spark, output)) == [
        {"number": "", "jptime": NOON, "rh": 2}
    ]
    assert list(journal.latest().facts["layers"].values()) == [1]
    rejects_df = spark.read.parquet(*journal.outputs("rejects"))
    assert rejects_df.columns == [*SENSOR_HIT_SCHEMA.names, "reason"]
    assert collect_non_null_dicts(rejects_df) == [
        {"number": "b", "jptime": "noon", "reason": "bad_jptime"},
        *[duplicate | {"reason": "bad_utctime"}] * 2,
    ]


def test_new_files_are_ingested_and_counted_once(spark, run, tmp_path, feed, output):
    # The malformed lines are synthetic test data.
    times = ["2023-03-01T12:00:00", "", "noon"]
    lines = [json.dumps({"_source": {"number": "a", "JPtime": time}}) for time in times]
    batches = [
        {"a b+%.json": "\n".join([*lines, " ", "{"])},
        {"blank.json": "\n", "c.txt": "x"},
    ]
    for files in batches:
        write_files(tmp_path / "feed", files)
        run(dumps.ingest_dump_folder, feed)
    assert collect_sorted_rows(dumps.read_ingest_ledger(spark, output)) == [
        ("a b+%.json", 4, 1, 1, 1, 1, NOON),
        ("blank.json", 0, 0, 0, 0, 0, None),
    ]
    journal = Journal(spark, output)
    assert collect_sorted_rows(
        journal.read("landing", "number string, jptime timestamp_ntz")
    ) == [("A", NOON)]
    assert collect_sorted_rows(journal.read("quarantine", "reason string")) == [
        ("bad_jptime",),
        ("malformed",),
    ]


def test_each_dump_is_reindexed_once(spark, run, tmp_path, feed, output):
    for name in ("_a.json", "b.json", "c:.json"):
        write_files(tmp_path / "feed", {name: '{"_source":{"km":1.50}}\n' * 2 + "{}"})
        run(dumps.reindex_arriving_dumps, feed)
    actions = collect_sorted_rows(read_bulk(spark, output), "target_index", "body")
    assert actions == [
        (index, '{"km":1.50}') for index in sorted(["_a", "b", "c:"] * 2)
    ]
    assert Journal(spark, output).read("quarantine", "line string").count() == 3


def test_publish_skips_already_migrated_readings(spark, run, feed, output):
    job = partial(publish_arriving_readings, migrated=readings(spark, {"jptime": NOON}))
    for times in ([minutes_after(1), NOON], [minutes_after(-90_000)]):
        append_parquet_file(
            readings(spark, *({"jptime": time} for time in times)), feed
        )
        run(job, feed)
    published_df = describe_actions(read_bulk(spark, output))
    assert collect_sorted_rows(published_df, "jptime") == [
        (minutes_after(-90_000),),
        (minutes_after(1),),
    ]


def test_duplicates_are_dropped_regardless_of_lateness(spark, run, feed, output):
    upload = {"number": "a", "jptime": NOON}
    july_upload = upload | {"jptime": JULY_END}
    late_uploads = [upload | {"ppm": math.nan}, upload | {"ppm": 1}]
    for batch in ([upload, upload], [july_upload], late_uploads):
        append_parquet_file(target(spark, *batch), feed)
        run(uploads.dedupe_uploads, feed)
    distinct_rows = collect_sorted_rows(
        uploads.read_distinct_uploads(spark, output), "number", "jptime", "ppm"
    )
    assert distinct_rows == [("A", NOON, None), ("A", NOON, 1), ("A", JULY_END, None)]


def test_sliding_windows_include_late_readings_and_ignore_duplicates(
    spark, run, feed, output
):
    upload = {"number": "a", "utctime": minutes_after(45, JULY_END), "ppm": 600.0}
    for batch in (
        [upload],
        [upload, {"number": "A", "utctime": JULY_END, "ppm": 400.0}],
        [upload],
    ):
        append_parquet_file(target(spark, *batch), feed)
        run(uploads.track_sliding_co2, feed)
    summaries = [(1, 400, 400)] * 3 + [(2, 500, 600)] + [(1, 600, 600)] * 3
    assert collect_sorted_rows(uploads.sliding_co2(spark, output)) == [
        ("A", minutes_after(15 * n, JULY_END), *summary)
        for n, summary in enumerate(summaries, -3)
    ]


def test_late_upload_merges_two_sessions(spark, run, feed, output):
    session_sizes = []
    for offsets in ([0, 60, 91], [30, 30]):
        batch = [{"ip": "x", "utctime": minutes_after(n, JULY_END)} for n in offsets]
        append_parquet_file(target(spark, *batch), feed)
        run(uploads.track_device_activity, feed)
        session_sizes.append(
            [
                row[-1]
                for row in collect_sorted_rows(
                    uploads.read_device_sessions(spark, output)
                )
            ]
        )
    assert session_sizes == [[1, 1, 1], [4, 1]]


def test_dual_writes_are_matched_regardless_of_arrival_order(
    spark, run, feed, output, small_hot_keys, monkeypatch
):
    salt_calls, original_salt = [], skew.salt
    monkeypatch.setattr(
        skew, "salt", lambda *args: salt_calls.append(args) or original_salt(*args)
    )

    def make_document(seq_no, number, ppm):
        return {
            "seq_no": seq_no,
            "number": number,
            "jptime": NOON,
            "utctime": JULY_END,
            "ppm": ppm,
        }

    hot_key_docs = [make_document(n, "a", 1.0) for n in range(6)]
    late_docs = [make_document(6, "b", 2.0), make_document(7, "a", math.nan)]
    for room, documents in [("C", []), ("B", hot_key_docs), ("A", late_docs)]:
        append_parquet_file(
            readings(spark, {"number": room, "ppm": 1.0}), f"{feed}/old"
        )
        append_parquet_file(
            target(spark, *documents, make_document(9, "unmatched", 1.0)), f"{feed}/new"
        )
        run(dual_writes.match_dual_writes, f"{feed}/old", f"{feed}/new")
        assert bool(salt_calls) == (room != "C")
    pairs = collect_sorted_rows(
        dual_writes.read_matched_pairs(spark, output), "seq_no", "agrees"
    )
    assert pairs == [(seq_no, seq_no != 6) for seq_no in range(8)]


def test_running_stream_processes_new_files_and_preserves_session_conf(
    spark, feed, output
):
    original_conf = spark.conf.getAll
    append_parquet_file(target(spark), feed)
    query = uploads.dedupe_uploads(
        spark, feed, output, Pace("0 seconds", 1, partitions=2)
    )
    try:
        for room in "aba":
            append_parquet_file(target(spark, {"number": room, "jptime": NOON}), feed)
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(
        uploads.read_distinct_uploads(spark, output), "number"
    ) == [("A",), ("B",)]
    assert spark.conf.getAll == original_conf
