"""Check that approximate results stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import accumulate, pairwise

from pyspark.sql.functions import col, lit

from sensorferry.audits import sketches
from sensorferry.functions.times import from_micros
from sensorferry.plans import estimates
from sensorferry.plans.shared_sql import CLEANED_HITS, TARGET_DOCUMENTS
from tests.helpers import minutes_after, readings, collect_sorted_rows, fetch_sql_rows


def test_approx_distinct_readings(spark, any_tables):
    exact_rows = fetch_sql_rows(
        any_tables,
        f"""SELECT coalesce(file_name, '*'), count(*), count(DISTINCT (number, jptime))
        FROM {CLEANED_HITS} GROUP BY ROLLUP (file_name)""",
    )
    approx_rows = collect_sorted_rows(
        estimates.approx_distinct_readings(spark, any_tables)
    )
    for (*actual, approx_count), (*expected, exact_count) in zip(
        approx_rows, sorted(exact_rows), strict=True
    ):
        assert actual == expected
        assert abs(approx_count - exact_count) <= max(0.05 * exact_count, 2)


def test_approx_ppm_quantiles(spark, any_tables):
    groups = fetch_sql_rows(
        any_tables,
        f"""SELECT side, number, list(ppm ORDER BY ppm) FROM (
            SELECT 'stored' AS side, number, ppm FROM stored_readings UNION ALL
            SELECT 'target', number, ppm FROM {TARGET_DOCUMENTS} WHERE jptime < '2023-06-01')
        WHERE isfinite(ppm) GROUP BY side, number""",
    )
    approx_rows = collect_sorted_rows(estimates.approx_ppm_quantiles(spark, any_tables))
    for row, (side, number, values) in zip(approx_rows, sorted(groups), strict=True):
        assert row[:3] == (side, number, len(values))
        tolerance = 0.01 * len(values) + 1
        for quantile, estimate in zip([0.5, 0.9, 0.99], row[3:]):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert estimate in values
            assert (
                min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
            )


def test_approx_heavy_hitter_rooms(spark, any_tables):
    room_counts = Counter(
        fetch_sql_rows(any_tables, "SELECT upper(number) FROM sensor_hits")
    )
    del room_counts[(None,)]
    total = room_counts.total()
    expected = [
        (room, count, total)
        for (room,), count in room_counts.items()
        if count >= 0.015 * total
    ]
    assert collect_sorted_rows(
        estimates.approx_heavy_rooms(spark, any_tables)
    ) == sorted(expected)


def test_approx_unsent_readings(spark, any_tables):
    exact_rows = fetch_sql_rows(
        any_tables,
        f"""SELECT number, jptime FROM stored_readings
        ANTI JOIN {TARGET_DOCUMENTS} USING (number, jptime)""",
    )
    approx_rows = collect_sorted_rows(
        estimates.approx_unsent_readings(spark, any_tables)
    )
    assert Counter(approx_rows) <= Counter(exact_rows)
    assert len(exact_rows) - len(approx_rows) <= 0.02 * len(exact_rows) + 3


def test_key_filter_is_compact_and_has_no_false_negatives(spark):
    keys_df = (
        spark.range(200_000)
        .select(lit("A"), from_micros("id"))
        .toDF("number", "jptime")
    )
    present_df = keys_df.filter(col("jptime") < from_micros(lit(100_000)))
    key_filter_df = sketches.key_filter(present_df)
    assert key_filter_df.count() * len(key_filter_df.columns) * 8 < 2 * 100_000
    assert sketches.find_definitely_absent_keys(present_df, key_filter_df).count() == 0
    assert sketches.find_definitely_absent_keys(keys_df, key_filter_df).count() > 99_000


def test_balanced_slices(spark, any_tables):
    timestamps = sorted(
        ts for (ts,) in fetch_sql_rows(any_tables, "SELECT jptime FROM stored_readings")
    )
    slices = collect_sorted_rows(estimates.balanced_upload_slices(spark, any_tables))
    tolerance = 0.005 * len(timestamps) + 1 + max(Counter(timestamps).values())
    for (slice_no, min_ts, max_ts, size), cumulative_size in zip(
        slices, accumulate(row[3] for row in slices)
    ):
        assert size == bisect_right(timestamps, max_ts) - bisect_left(
            timestamps, min_ts
        )
        assert abs(cumulative_size - slice_no * len(timestamps) / 16) <= tolerance
    assert sum(row[3] for row in slices) == len(timestamps)
    assert all(previous[2] < current[1] for previous, current in pairwise(slices))


def test_equal_timestamps_are_assigned_to_same_slice(spark):
    rows = [{"number": str(n)} for n in range(40)] + [{"jptime": minutes_after(1)}]
    assert collect_sorted_rows(
        sketches.balanced_slices(readings(spark, *rows)), "readings"
    ) == [(1,), (40,)]
