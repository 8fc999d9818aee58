import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from sensorferry.audits import files
from sensorferry.audits.files import choose_dumps_to_keep, dump_overlap
from sensorferry.audits.reconciliation import room_day_digests
from sensorferry.plans import dumps, shared_sql, verification
from tests.helpers import (
    assert_same_rows,
    hits,
    minutes_after,
    readings,
    collect_sorted_rows,
    fetch_sql_rows,
)


def greedy_cover(file_keys):
    keys_by_file, covered, selected = defaultdict(set), set(), []
    for file_name, *key in file_keys:
        keys_by_file[file_name].add(tuple(key))
    while gains := {
        name: len(keys - covered)
        for name, keys in keys_by_file.items()
        if keys - covered
    }:
        best_file = min(gains, key=lambda name: (-gains[name], name))
        covered |= keys_by_file[best_file]
        selected.append((len(selected) + 1, best_file, gains[best_file], len(covered)))
    return selected


def test_dump_selection_matches_greedy_set_cover(spark, any_tables):
    query = f"SELECT file_name, number, jptime FROM {shared_sql.CLEANED_HITS}"
    file_keys = fetch_sql_rows(any_tables, query)
    assert_same_rows(
        dumps.choose_dumps_to_keep(spark, any_tables), greedy_cover(file_keys)
    )


@pytest.mark.parametrize("seed", [0, 1])
def test_greedy_order_is_preserved_across_sites_and_ties(spark, seed):
    rng = random.Random(seed)
    file_keys = [
        (f"{rng.randrange(8)}-{site}.json", f"{site}-{rng.randrange(12)}")
        for site in range(10)
        for _ in range(30)
    ]
    timestamp = "2023-01-01T00:00:00"
    rows = (
        {"file_name": name, "number": room, "jptime": timestamp}
        for name, room in file_keys
    )
    assert_same_rows(choose_dumps_to_keep(hits(spark, *rows)), greedy_cover(file_keys))


def test_dump_selection_limits_group_size_per_task(spark, monkeypatch):
    spans = {
        "a": (0, 6),
        "b": (4, 10),
        "c": (9, 12),
        "d": (11, 14),
        "e": (13, 20),
        "f": (30, 32),
    }
    file_keys = [
        (f"{name}.json", str(n)) for name, span in spans.items() for n in range(*span)
    ]
    group_sizes, map_rows = [], files.map_rows

    def spy_map_rows(df, *args):
        group_sizes.extend(count for _, count in df.groupBy("group").count().collect())
        return map_rows(df, *args)

    monkeypatch.setattr(files, "map_rows", spy_map_rows)
    monkeypatch.setattr(files, "_HOLDINGS_PER_TASK", 8, raising=False)
    timestamp = "2023-01-01T00:00:00"
    rows = (
        {"file_name": name, "number": room, "jptime": timestamp}
        for name, room in file_keys
    )
    assert_same_rows(choose_dumps_to_keep(hits(spark, *rows)), greedy_cover(file_keys))
    assert max(group_sizes) <= 8


def test_job_count_stays_low_for_chain_of_overlapping_files(spark):
    file_keys = [
        (f"{n:04}.json", str(n + step)) for n in range(1_000) for step in (0, 1)
    ]
    timestamp = "2023-01-01T00:00:00"
    rows = (
        {"file_name": name, "number": room, "jptime": timestamp}
        for name, room in file_keys
    )
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    jobs_before = scheduler.numTotalJobs()
    assert_same_rows(choose_dumps_to_keep(hits(spark, *rows)), greedy_cover(file_keys))
    assert scheduler.numTotalJobs() - jobs_before < 120


def test_dump_overlap_counts_shared_reading_once_per_file_pair(spark):
    names = [f"{n:03}.json" for n in range(150)]
    rows = (
        {"file_name": name, "number": "a", "jptime": "2023-01-01T00:00:00"}
        for name in names
    )
    overlap = collect_sorted_rows(
        dump_overlap(hits(spark, *rows)), "file_a", "file_b", "shared_keys"
    )
    assert overlap == [(*pair, 1) for pair in combinations(names, 2)]


def test_room_day_sync_status_matches_content_equality(spark, any_tables):
    stored = defaultdict(Counter)
    published = defaultdict(Counter)
    for counts_by_room_day, source in [
        (stored, "stored_readings"),
        (published, shared_sql.TARGET_DOCUMENTS),
    ]:
        normalized_source = shared_sql.nan_to_null(source)
        query = f"SELECT number, jptime, temp, rh, ppm, temperature FROM {normalized_source}"
        for number, timestamp, *measurements in fetch_sql_rows(any_tables, query):
            counts_by_room_day[number, timestamp.date()][timestamp, *measurements] += 1
    expected = [
        (
            *key,
            stored[key].total(),
            published[key].total(),
            stored[key] == published[key],
        )
        for key in stored | published
    ]
    fingerprints_df = verification.fingerprint_room_days(spark, any_tables)
    assert_same_rows(fingerprints_df.drop("stored_digest", "target_digest"), expected)


def test_digest_depends_only_on_content(spark):
    first = {"temp": 0.0}
    second = {"jptime": minutes_after(1), "ppm": 400.0}
    cases = {
        "original": [first, second],
        "reordered": [second, {"temp": -0.0, "rh": math.nan, "ip": "ignored"}],
        "moved": [{"rh": 0.0}, second],
        "doubled": [first, first, second],
        "other doubled": [first, second, second],
    }
    rows = (
        row | {"number": name} for name, case_rows in cases.items() for row in case_rows
    )
    digests = dict(
        collect_sorted_rows(
            room_day_digests(readings(spark, *rows)), "number", "digest"
        )
    )
    assert digests["original"] == digests["reordered"]
    assert len(set(digests.values())) == 4
    assert {len(digest) for digest in digests.values()} == {64}
