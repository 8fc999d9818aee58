"""Tests that order-dependent operators give the same results regardless of slice boundaries."""

import random
from collections import defaultdict
from datetime import timedelta

import pytest

from sensorferry.analytics import devices, repairs, series, thinning
from sensorferry.audits.uploads import late_upload_report
from sensorferry.operators.target import filter_by_index
from sensorferry.plans import series as queries
from sensorferry.plans import series_sql, verification_sql
from sensorferry.sources.tables import load
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    hits,
    minutes_after,
    readings,
    collect_sorted_rows,
    fetch_sql_rows,
)

WIDTHS = [timedelta(minutes=7), timedelta(hours=2), timedelta(days=400)]


def downsample_rows(keys):
    samples = defaultdict(list)
    for number, time in sorted(keys):
        if not samples[number] or time - samples[number][-1][1] >= timedelta(
            minutes=15
        ):
            samples[number].append([number, time, 0])
        samples[number][-1][2] += 1
    return [row for rows in samples.values() for row in rows]


@pytest.mark.parametrize("width", WIDTHS, ids=str)
@pytest.mark.parametrize(
    "operator, source",
    [
        (series.resample_readings, "stored_readings"),
        (series.high_co2_episodes, "stored_readings"),
        (series.flag_sensor_faults, "stored_readings"),
        (repairs.merge_near_duplicates, "stored_readings"),
        (devices.device_room_history, "stored_readings"),
        (repairs.recover_missing_rooms, "sensor_hits"),
    ],
)
def test_result_is_independent_of_slice_width(
    spark, awkward_tables, small_hot_keys, operator, source, width
):
    result = operator(load(spark, awkward_tables, source), slice_width=width)
    assert_matches_sql(
        result, awkward_tables, getattr(series_sql, operator.__name__.upper())
    )


@pytest.mark.parametrize("size", [1, 5_000, 2**40])
def test_late_upload_report_is_independent_of_slice_size(spark, awkward_tables, size):
    uploads = filter_by_index(load(spark, awkward_tables, "target_readings"))
    report = late_upload_report(uploads, uploads_per_slice=size)
    assert_matches_sql(report, awkward_tables, verification_sql.LATE_UPLOAD_REPORT)


def test_ten_equal_readings_flag_sensor_as_stuck_regardless_of_time_gaps(spark):
    values = [500.0] * 9 + [501.0] * 10
    rows = (
        {"jptime": minutes_after(5_000 * n), "ppm": ppm} for n, ppm in enumerate(values)
    )
    flagged_df = series.flag_sensor_faults(readings(spark, *rows))
    assert (
        collect_sorted_rows(flagged_df, "ppm", "stuck", "spike")
        == [(501.0, True, False)] * 10
    )


def test_downsampling_matches_reference_implementation(spark, any_tables):
    keys = fetch_sql_rows(any_tables, "SELECT number, jptime FROM stored_readings")
    assert_same_rows(queries.thin_readings(spark, any_tables), downsample_rows(keys))


@pytest.mark.parametrize("width", WIDTHS, ids=str)
def test_downsampling_carries_state_across_slices_of_gapless_series(spark, width):
    rng = random.Random(0)
    keys = {("dense", minutes_after(rng.uniform(0, 3_000))) for _ in range(12_000)}
    keys |= {("regular", minutes_after(n * 7 / 3)) for n in range(2_000)}
    stored_df = readings(
        spark, *({"number": number, "jptime": time} for number, time in keys)
    )
    assert_same_rows(
        thinning.thin_readings(stored_df, slice_width=width), downsample_rows(keys)
    )


def test_connected_components_handle_long_chains_and_isolated_rooms(spark):
    chain = [
        {"number": f"r{n + offset:03}", "ip": str(n)}
        for n in range(199)
        for offset in (0, 1)
    ]
    isolated = [{"number": name, "ip": ip} for name in "xy" for ip in ("", None)]
    components = devices.room_connected_components(hits(spark, *chain, *isolated))
    expected = [(f"R{n:03}", "R000", 200, 199) for n in range(200)]
    assert collect_sorted_rows(components) == [
        *expected,
        ("X", "X", 1, 0),
        ("Y", "Y", 1, 0),
    ]
