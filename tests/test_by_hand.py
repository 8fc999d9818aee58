"""Test reports on small inputs against manually computed results."""

import math
from datetime import datetime

import pytest

from sensorferry.plans import cleaning, dumps, publishing, series, verification
from tests import awkward
from tests.helpers import NOON, minutes_after, collect_sorted_rows

NOON_READING = {"number": "a", "jptime": NOON.isoformat()}
JULY = datetime(2023, 7, 1)


@pytest.fixture
def ask(spark, tmp_path):
    return lambda query, **rows_by_table: query(
        spark, awkward.write_tables(tmp_path, rows_by_table)
    )


def make_file_rows(**rows_by_file):
    return [
        {"file_name": name, "line_no": line_no} | row
        for name, rows in rows_by_file.items()
        for line_no, row in enumerate(rows, 1)
    ]


def room(ppm_by_minute, number="A"):
    return [
        make_reading(minute, number=number, ppm=ppm)
        for minute, ppm in ppm_by_minute.items()
    ]


def make_reading(minute, **overrides):
    return {"number": "A", "jptime": minutes_after(minute)} | overrides


def make_uploads(*rows):
    metadata = {"hit_id": "x", "hit_index": "co2_modbus"}
    return [metadata | {"seq_no": seq_no} | row for seq_no, row in enumerate(rows)]


DUMP = make_file_rows(
    a=[NOON_READING | {"ppm": "400"}, NOON_READING | {"ppm": "400.0"}, {"number": "a"}],
    b=[
        NOON_READING | {"ppm": "500", "rh": "40"},
        NOON_READING | {"ppm": "500"},
        NOON_READING | {"number": None},
        NOON_READING | {"utctime": "noon"},
    ],
)


def test_cleaning_funnel(ask):
    assert collect_sorted_rows(ask(cleaning.cleaning_funnel, sensor_hits=DUMP)) == [
        ("a", 3, 1, 0, 0, 1, 0, 1),
        ("b", 4, 0, 1, 1, 0, 1, 1),
    ]


def test_merge_conflicts(ask):
    conflicts_df = ask(cleaning.merge_conflicts, sensor_hits=DUMP)
    assert collect_sorted_rows(conflicts_df) == [("A", NOON, "ppm", 2, "a", 1, 2)]


def test_merge_lineage(ask):
    lineage_df = ask(cleaning.merge_lineage, sensor_hits=DUMP)
    assert collect_sorted_rows(lineage_df) == [
        ("A", NOON, 4, 2, "a", 1, None, "b", "a", 2)
    ]


def test_unified_history(ask):
    history_df = ask(
        cleaning.unified_history,
        stored_readings=[make_reading(0, ppm=math.nan, temp=0.0)],
        recent_readings=[make_reading(0, ppm=2.0, temp=2.0)],
        target_readings=make_uploads(
            make_reading(0, number="a", rh=3.0),
            make_reading(0, rh=4.0),
            make_reading(1),
        ),
    )
    assert collect_sorted_rows(
        history_df, "jptime", "temp", "ppm", "rh", "origins"
    ) == [
        (NOON, 0, 2, 3, "stored,recent,target"),
        (minutes_after(1), None, None, None, "target"),
    ]


def test_replay_failed_documents(ask):
    failures = [(0, 429), (0, 503), (1, 429), (1, 400), (2, 503), (3, 409), (9, 429)]
    replayed_df = ask(
        publishing.replay_failed_documents,
        stored_readings=[make_reading(minute) for minute in range(5)],
        bulk_errors=make_uploads(
            *(
                make_reading(minute, number="a", status=status)
                for minute, status in failures
            )
        ),
        target_readings=make_uploads(make_reading(2)),
    )
    assert collect_sorted_rows(replayed_df, "number", "jptime") == [("A", NOON)]


def test_find_missed_readings(ask):
    utc_times = [NOON, None, NOON, minutes_after(1), JULY, JULY]
    missed_df = ask(
        verification.find_missed_readings,
        stored_readings=[make_reading(0, utctime=NOON)],
        recent_readings=[
            make_reading(minute, utctime=utc_time)
            for minute, utc_time in enumerate(utc_times)
        ],
        target_readings=make_uploads(make_reading(5, utctime=JULY)),
    )
    assert collect_sorted_rows(missed_df, "jptime", "cause") == [
        (minutes_after(1), "no_utctime"),
        (minutes_after(2), "late"),
        (minutes_after(4), "after_cutover"),
    ]


def test_snapshot_diff(ask):
    diff_df = ask(
        verification.snapshot_diff,
        stored_readings=[
            make_reading(0),
            make_reading(1, ppm=math.nan),
            make_reading(2),
            make_reading(4, rh=1.0),
        ],
        recent_readings=[
            make_reading(1),
            make_reading(3),
            make_reading(4, ms=""),
            make_reading(5),
        ],
    )
    assert collect_sorted_rows(diff_df, "jptime", "difference", "changed_fields") == [
        (minutes_after(2), "only_stored", None),
        (minutes_after(3), "only_recent", None),
        (minutes_after(4), "changed", "rh,ms"),
    ]


def test_reconcile_daily_counts(ask):
    counts_df = ask(
        verification.reconcile_daily_counts,
        stored_readings=[make_reading(0), make_reading(1)],
        recent_readings=[make_reading(1), make_reading(2)],
        target_readings=make_uploads(
            make_reading(0),
            make_reading(0, number="a"),
            make_reading(0),
            make_reading(7),
        ),
    )
    assert collect_sorted_rows(counts_df) == [("A", NOON.date(), 3, 4, 2, 1, 2)]


def test_resample_readings(ask):
    stored = room({0: 400.0, 2: math.nan, 8: 480.0, 12: 400.0, 43: 900.0})
    assert collect_sorted_rows(
        ask(series.resample_readings, stored_readings=stored)
    ) == [
        ("A", NOON, 400, False),
        ("A", minutes_after(5), 450, True),
        ("A", minutes_after(10), 440, True),
    ]


def test_high_co2_episodes(ask):
    stored = room(
        {0: 1300.0, 1: None, 30: 1300.0, 31: 1600.0, 62: 1100.0, 63: 1000.0, 64: 1001.0}
    )
    assert collect_sorted_rows(
        ask(series.high_co2_episodes, stored_readings=stored)
    ) == [
        ("A", NOON, minutes_after(31), 3, 1600, minutes_after(31), 1400),
        ("A", minutes_after(62), minutes_after(62), 1, 1100, minutes_after(62), 1100),
        ("A", minutes_after(64), minutes_after(64), 1, 1001, minutes_after(64), 1001),
    ]


def test_sensor_outages(ask):
    tables = {
        "stored_readings": [make_reading(0), make_reading(61)],
        "recent_readings": [make_reading(30)],
    }
    outages_df = ask(series.sensor_outages, **tables)
    assert collect_sorted_rows(outages_df) == [
        ("A", minutes_after(30), minutes_after(61), 31 * 60_000_000)
    ]


def test_device_room_history(ask):
    stored = [
        make_reading(minute, number=number, ip="x")
        for minute, number in enumerate("AABA")
    ]
    assert collect_sorted_rows(
        ask(series.device_room_history, stored_readings=stored)
    ) == [
        ("x", 1, "A", NOON, minutes_after(1), minutes_after(2), 2),
        ("x", 2, "B", minutes_after(2), minutes_after(2), minutes_after(3), 1),
        ("x", 3, "A", minutes_after(3), minutes_after(3), None, 1),
    ]


def test_latest_reading_per_room(ask):
    recent = [
        make_reading(0, ppm=400.0, temp=20.0),
        make_reading(1, ppm=math.inf, temp=0.0),
        make_reading(2),
    ]
    latest_df = ask(series.latest_reading_per_room, recent_readings=recent)
    assert collect_sorted_rows(latest_df) == [
        ("A", minutes_after(2), 400, NOON, 0, minutes_after(1), None, None)
    ]


def test_recover_missing_rooms(ask):
    observations = [("b", 0), ("a", 0), (None, 60), (None, 61), ("c", 62)]
    hits = [
        {"number": number, "ip": "x", "jptime": minutes_after(minute).isoformat()}
        for number, minute in observations
    ]
    assert collect_sorted_rows(
        ask(series.recover_missing_rooms, sensor_hits=make_file_rows(f=hits))
    ) == [
        ("f", 3, minutes_after(60), "A", NOON),
        ("f", 4, minutes_after(61), None, None),
    ]


def test_retire_source_cluster(ask):
    migrated_body = '{"number":"a","utctime":"2023-03-01T03:00:00"}'
    cases = [
        ("co2", migrated_body, None),
        ("co2", migrated_body, None),
        ("co2", migrated_body.replace("03:00:00", "03:00:01"), "missing"),
        ("co2", migrated_body.replace("T03", " 03"), "unusable"),
        ("leaf", '{"km":1.50,"a":null}', None),
        ("leaf", ' {"km":1.51} ', "missing"),
        ("leaf2", '{"km":1.50,"a":null}', "missing"),
        ("leaf_co2", migrated_body, None),
        ("leaf_co2", "{}", "missing"),
        (".CO2:" + "日" * 80, migrated_body, "not_covered"),
    ]
    archive_df = ask(
        dumps.retire_source_cluster,
        source_docs=[
            {"hit_index": index, "hit_id": str(n), "body": body}
            for n, (index, body, _) in enumerate(cases)
        ],
        target_readings=make_uploads(make_reading(0), make_reading(0, number="a")),
        drive_copies=[
            {"hit_index": "leaf", "hit_id": "x", "body": '{"a":null, "km":15e-1}'}
        ],
    )
    assert collect_sorted_rows(archive_df) == sorted(
        (index, str(n), body, reason)
        for n, (index, body, reason) in enumerate(cases)
        if reason
    )
