import json
import math
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import col, concat, lit

from sensorferry.errors import NoLiveUploadError
from sensorferry.jobs import backfill, publish
from sensorferry.plans import publishing, steps
from sensorferry.session import overridden
from sensorferry.sinks.bulk import read_bulk, read_requests, write_bulk
from sensorferry.sinks.delivery import Outcome, deliver
from tests.helpers import (
    NOON,
    minutes_after,
    readings,
    collect_sorted_rows,
    fetch_sql_rows,
    target,
)

HAS_INFINITE_VALUE = (
    "coalesce(isinf(temp) OR isinf(rh) OR isinf(ppm) OR isinf(temperature), false)"
)


def read_output_lines(output_dir):
    return [
        line
        for part in output_dir.rglob("part-*")
        for line in part.read_text().splitlines()
    ]


def make_numbered_actions(spark, count, op_type="create"):
    return spark.range(count, numPartitions=1).select(
        lit(op_type).alias("op_type"),
        concat(lit('"日:'), col("id") % 2).alias("target_index"),
        col("id").cast("string").alias("doc_id"),
        lit('{"delete":{}}').alias("body"),
    )


def make_rows_for_utc_days(*days):
    times = [datetime(2023, *day) if day else None for day in days]
    return [
        {"jptime": minutes_after(n), "utctime": time} for n, time in enumerate(times)
    ]


def test_document_omits_missing_values_and_keeps_empty_strings(spark, tmp_path):
    row = {"temp": math.nan, "rh": 0.0, "ppm": -math.inf, "ip": "", "index_name": "old"}
    publish.write_readings_as_bulk(readings(spark, row), f"{tmp_path}/out")
    action, document = map(json.loads, read_output_lines(tmp_path))
    assert action["create"]["_index"] == "co2_modbus"
    assert list(document.items()) == [
        ("number", "A"),
        ("JPtime", "2023-03-01T12:00:00.000000+09:00"),
        ("RH", 0),
        ("ip", ""),
        ("PPM", "-Infinity"),
        ("index_name", "co2_modbus"),
    ]


@pytest.mark.parametrize("split_by_index", [False, True])
def test_bulk_requests_respect_size_limit_and_round_trip(
    spark, tmp_path, split_by_index
):
    actions = make_numbered_actions(spark, 450)
    output_dir = f"{tmp_path}/out"
    assert write_bulk(actions, output_dir, split_by_index) == 450
    assert len(list(tmp_path.rglob("part-*"))) == (2 if split_by_index else 1)
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "333"}):
        sizes = [
            len(request.lines) // 2
            for request in read_requests(spark, output_dir).collect()
        ]
        assert collect_sorted_rows(read_bulk(spark, output_dir)) == collect_sorted_rows(
            actions
        )
    assert max(sizes) == 100 and sum(sizes) == 450 and len(sizes) <= 6


def test_dedupe_target_writes_delete_actions_without_bodies(spark, tmp_path):
    row = {"number": "a", "jptime": NOON, "ppm": math.nan, "rh": 0.0}
    documents = target(
        spark, row, row | {"number": "A"}, row | {"rh": -0.0}, row | {"ms": ""}
    )
    publish.dedupe_target(documents, str(tmp_path))
    assert collect_sorted_rows(read_bulk(spark, f"{tmp_path}/actions")) == [
        ("delete", "co2_modbus", hit_id, None) for hit_id in ("id2", "id3")
    ]


def test_resume_publish_reports_sent_and_skipped_counts(spark, tmp_path):
    stored_df = readings(
        spark, {}, {"jptime": minutes_after(1)}, {"jptime": minutes_after(2)}
    )
    target_df = target(spark, *[{"number": "a", "jptime": NOON}] * 2)
    metrics = publish.resume_publish(stored_df, target_df, f"{tmp_path}/out")
    assert metrics == {"sent": 2, "skipped": 1}
    assert json.loads((tmp_path / "out" / "_REPORT").read_text()) == metrics


def test_backfill_gap_bounds_are_exclusive(spark, tmp_path):
    candidates = readings(
        spark, *make_rows_for_utc_days((5, 10), (5, 16), (6, 15), (7, 3), (7, 4), None)
    )
    target_df = target(spark, *make_rows_for_utc_days((5, 16), (7, 3)))
    migrated_df = readings(spark, *make_rows_for_utc_days((5, 16)))
    assert backfill.backfill_gap(
        migrated_df, candidates, target_df, f"{tmp_path}/gap"
    ) == {
        "lower_bound": datetime(2023, 5, 16),
        "upper_bound": datetime(2023, 7, 3),
        "gap_rows": 1,
    }
    assert "2023-06-15" in read_output_lines(tmp_path)[1]
    metrics = backfill.backfill_gap(
        readings(spark), candidates, target_df, f"{tmp_path}/none"
    )
    assert metrics["gap_rows"] == 0


def test_backfill_without_upper_bound_fails_before_writing(spark, tmp_path):
    stored_df = readings(spark, *make_rows_for_utc_days((5, 16)))
    with pytest.raises(NoLiveUploadError):
        backfill.backfill_gap(
            stored_df,
            stored_df,
            target(spark, *make_rows_for_utc_days((5, 31))),
            f"{tmp_path}/gap",
        )
    assert list(tmp_path.iterdir()) == []


def test_backfill_writes_bounds_and_row_counts_per_room(spark, tmp_path):
    june_row = make_rows_for_utc_days((6, 15))[0]
    backfill.backfill_gap_per_room(
        readings(spark, *make_rows_for_utc_days((5, 16))),
        readings(
            spark, june_row, june_row | {"number": "B"}, june_row | {"number": "C"}
        ),
        target(spark, june_row | {"number": "b"}),
        str(tmp_path),
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/rooms")) == [
        ("A", datetime(2023, 5, 16), None, 1),
        ("B", None, datetime(2023, 6, 15), 0),
        ("C", None, None, 1),
    ]


def test_delivery_continues_after_rejections_and_failed_requests(spark, tmp_path):
    request_count = spark.sparkContext.accumulator(0)
    outcomes_by_id = {"7": Outcome(400, "bad field"), "8": Outcome(409, "exists")}

    def sender(chunk):
        request_count.add(1)
        if chunk[0].doc_id == "100":
            raise ConnectionError
        return [outcomes_by_id.get(action.doc_id, Outcome(201)) for action in chunk]

    delivery = deliver(make_numbered_actions(spark, 250), sender, f"{tmp_path}/first")
    results = delivery.results.collect()
    assert sorted(Counter(row.chunk_id for row in results).values()) == [50, 100, 100]
    assert {int(row.doc_id) for row in results if not row.ok} == {7, *range(100, 200)}
    assert (
        dict(collect_sorted_rows(delivery.dead_letters, "doc_id", "error"))["7"]
        == "400: bad field"
    )
    assert request_count.value == 3

    def accept_all(chunk):
        return [Outcome(201)] * len(chunk)

    redelivery = deliver(delivery.dead_letters, accept_all, f"{tmp_path}/second")
    assert collect_sorted_rows(redelivery.results, "ok") == [(True,)] * 101


def test_missing_outcome_fails_entire_chunk(spark, tmp_path):
    delivery = deliver(
        make_numbered_actions(spark, 2), lambda chunk: [Outcome(201)], str(tmp_path)
    )
    assert delivery.dead_letters.count() == 2


def test_dry_run_rejects_exactly_the_readings_with_infinite_values(spark, any_tables):
    results = publishing.deliver_with_dead_letters(spark, any_tables)
    expected = fetch_sql_rows(
        any_tables,
        f"SELECT number, jptime, NOT {HAS_INFINITE_VALUE} FROM stored_readings",
    )
    rows = results.collect()
    assert collect_sorted_rows(results, "number", "jptime", "ok") == sorted(expected)
    assert all(row.ok == (row.error is None) for row in rows)
    assert len({row.doc_id for row in rows}) == len(rows)
    assert max(Counter(row.chunk_id for row in rows).values()) <= 100

    rejected = fetch_sql_rows(
        any_tables,
        f"SELECT number, jptime FROM recent_readings WHERE {HAS_INFINITE_VALUE}",
    )
    assert collect_sorted_rows(
        steps.bulk_failures(spark, any_tables), "number", "jptime"
    ) == sorted(rejected)
