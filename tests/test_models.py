import json
import math
import random
from collections import defaultdict
from datetime import datetime, timedelta
from statistics import fmean, median

import pytest
from pyspark.sql.functions import col, datediff, greatest, lit, minute, when

from sensorferry.analytics.drift import score_drifting_sensors
from sensorferry.analytics.forecasting import forecast_levels
from sensorferry.analytics.imputation import mark_holdout, impute_ppm
from sensorferry.analytics.regression import LinearModel
from sensorferry.analytics.rooms import cluster_room_profiles
from sensorferry.functions.times import DAY, at
from sensorferry.jobs.models import forecast_hourly_co2, impute_missing_ppm
from sensorferry.plans import models, shared_sql
from sensorferry.schema import KEY_COLUMNS
from sensorferry.sources.tables import load, load_tables
from tests.helpers import (
    assert_same_rows,
    minutes_after,
    readings,
    collect_sorted_rows,
    fetch_sql_rows,
)

HOLDOUT_FILTER = "coalesce(isfinite(ppm) AND minute(jptime) % 7 = 0, false)"
TRAINING_FILTER = "coalesce(isfinite(ppm) AND minute(jptime) % 7 <> 0, false)"
JUNE = datetime(2023, 6, 1)


def test_imputes_all_missing_and_holdout_values(spark, any_tables):
    imputed_df = models.impute_missing_ppm(spark, any_tables)
    expected_sql = f"""SELECT number, jptime, {HOLDOUT_FILTER}, CASE WHEN {HOLDOUT_FILTER} THEN ppm END
        FROM stored_readings WHERE NOT {TRAINING_FILTER}"""
    assert_same_rows(
        imputed_df.drop("estimate"), fetch_sql_rows(any_tables, expected_sql)
    )
    assert all(
        0 <= estimate < math.inf
        for (estimate,) in collect_sorted_rows(imputed_df, "estimate")
    )


def test_imputation_beats_median_baseline_without_holdout_leakage(
    spark, tables, tmp_path
):
    stored_df = load(spark, tables, "stored_readings")
    imputed_df = impute_missing_ppm(stored_df, f"{tmp_path}/true")
    holdout_rows = collect_sorted_rows(imputed_df.filter("held_out"), "ppm", "estimate")
    [(median_ppm,)] = fetch_sql_rows(
        tables, f"SELECT median(ppm) FROM stored_readings WHERE {TRAINING_FILTER}"
    )
    median_abs_error = median(abs(ppm - estimate) for ppm, estimate in holdout_rows)
    assert median_abs_error <= 0.2 * median(
        abs(ppm - median_ppm) for ppm, _ in holdout_rows
    )
    report = json.loads((tmp_path / "true" / "_REPORT").read_text())
    assert report["median_error"] == pytest.approx(median_abs_error, rel=0.02)

    holdout_offset = when(minute("jptime") % 7 == 0, 500).otherwise(0)
    perturbed_df = stored_df.withColumn("ppm", col("ppm") + holdout_offset).repartition(
        5
    )
    rerun_df = impute_missing_ppm(perturbed_df, f"{tmp_path}/altered")
    assert collect_sorted_rows(
        rerun_df, *KEY_COLUMNS, "estimate"
    ) == collect_sorted_rows(imputed_df, *KEY_COLUMNS, "estimate")


def test_imputation_is_independent_of_time_slice_width(
    spark, awkward_tables, small_hot_keys
):
    split_df = mark_holdout(load(spark, awkward_tables, "stored_readings"))
    narrow_slice_rows, wide_slice_rows = (
        collect_sorted_rows(impute_ppm(split_df, 500.0, width)[0])
        for width in (timedelta(minutes=7), 400 * DAY)
    )
    assert narrow_slice_rows == wide_slice_rows


@pytest.mark.parametrize(
    "training, rows", [([], 0), ([0.0], 2), ([500.0], 2), ([500.0, 600.0], 2)]
)
def test_imputation_with_few_or_no_training_rows(spark, tmp_path, training, rows):
    training_rows = (
        {"jptime": minutes_after(n + 1), "ppm": ppm} for n, ppm in enumerate(training)
    )
    stored_df = readings(spark, {"ppm": 400.0}, {"number": "unseen"}, *training_rows)
    estimates = collect_sorted_rows(
        impute_missing_ppm(stored_df, str(tmp_path)), "estimate"
    )
    assert [0 <= estimate < math.inf for (estimate,) in estimates] == [True] * rows


def test_forecasts_next_hour_for_every_observed_hour(spark, any_tables):
    forecasts_df = models.forecast_hourly_co2(spark, any_tables)
    expected_sql = """
        WITH levels AS (
            SELECT number, date_trunc('hour', jptime) AS start, median(ppm) AS level
            FROM recent_readings WHERE isfinite(ppm) GROUP BY 1, 2)
        SELECT a.number, a.start + INTERVAL 1 HOUR AS hour_start, a.level, b.level
        FROM levels a
        LEFT JOIN levels b ON b.number = a.number AND b.start = a.start + INTERVAL 1 HOUR
        WHERE hour_start >= '2023-06-01'"""
    assert_same_rows(
        forecasts_df.drop("forecast"), fetch_sql_rows(any_tables, expected_sql)
    )
    assert all(
        0 <= forecast < math.inf
        for (forecast,) in collect_sorted_rows(forecasts_df, "forecast")
    )


def test_saved_forecast_model_is_accurate_without_lookahead_bias(
    spark, tables, tmp_path
):
    stored_df, recent_df = load_tables(
        spark, tables, "stored_readings", "recent_readings"
    )
    forecasts_df = forecast_hourly_co2(stored_df, recent_df, JUNE, str(tmp_path))
    eval_rows = collect_sorted_rows(forecasts_df.dropna(), "actual_level", "forecast")
    [(median_ppm,)] = fetch_sql_rows(
        tables, "SELECT median(ppm) FROM stored_readings WHERE isfinite(ppm)"
    )
    mean_abs_error = fmean(abs(actual - forecast) for actual, forecast in eval_rows)
    assert mean_abs_error <= 0.6 * fmean(
        abs(actual - median_ppm) for actual, _ in eval_rows
    )
    assert json.loads((tmp_path / "_REPORT").read_text())[
        "mean_error"
    ] == pytest.approx(mean_abs_error)

    cutoff = at(datetime(2023, 7, 15))
    model = LinearModel(**json.loads((tmp_path / "model.json").read_text()))
    backtest_df = forecast_levels(recent_df.filter(col("jptime") < cutoff), model)
    in_backtest_period = col("hour_start").between(at(JUNE), cutoff)
    expected_df = forecasts_df.filter(in_backtest_period).drop("actual_level")
    assert collect_sorted_rows(
        backtest_df.filter(in_backtest_period).drop("actual_level")
    ) == collect_sorted_rows(expected_df)


def test_room_clusters_are_compact_and_deterministic(spark, any_tables):
    slot_medians_sql = ", ".join(
        f"coalesce(median(ppm) FILTER (hour(jptime) // 4 = {n}), median(ppm))"
        for n in range(6)
    )
    expected_sql = f"SELECT number, [{slot_medians_sql}] FROM stored_readings WHERE isfinite(ppm) GROUP BY 1"
    rooms = collect_sorted_rows(models.cluster_room_profiles(spark, any_tables))
    assert [row[:2] for row in rooms] == sorted(
        fetch_sql_rows(any_tables, expected_sql)
    )

    def distance_to_centroid(profile, group):
        return math.dist(profile, [fmean(slot) for slot in zip(*group)])

    clusters = defaultdict(list)
    all_profiles = [row[1] for row in rooms]
    for _, profile, cluster_no, _ in rooms:
        clusters[cluster_no].append(profile)
    assert set(clusters) <= {0, 1, 2, 3}
    assert all(
        row[3] == pytest.approx(distance_to_centroid(row[1], clusters[row[2]]))
        for row in rooms
    )
    total_sum_of_squares = sum(
        distance_to_centroid(profile, all_profiles) ** 2 for profile in all_profiles
    )
    assert sum(row[3] ** 2 for row in rooms) <= 0.75 * total_sum_of_squares

    rerun_df = cluster_room_profiles(
        load(spark, any_tables, "stored_readings").repartition(5)
    )
    assert collect_sorted_rows(rerun_df, "number", "cluster_no") == [
        (row[0], row[2]) for row in rooms
    ]


def test_rooms_with_identical_profiles_form_one_cluster(spark):
    stored_df = readings(spark, *({"number": name, "ppm": 400.0} for name in "ab"))
    assert (
        collect_sorted_rows(cluster_room_profiles(stored_df), "cluster_no", "distance")
        == [(0, 0.0)] * 2
    )


def test_drifting_and_faulty_devices_rank_highest(spark):
    rng = random.Random(0)
    recent_offset_fns = {
        "drifting": lambda hour: 150 + hour / 2,
        "spiking": lambda hour: 9_000 if hour % 5 == 0 else 0,
        "steady": lambda hour: 0,
        "new": lambda hour: 0,
    }

    def generate_series(ip, hours, offset_fn):
        return [
            {
                "ip": ip,
                "jptime": JUNE + timedelta(hours=n),
                "ppm": rng.gauss(450, 8) + offset_fn(n),
            }
            for n in hours
        ]

    history_rows, recent_rows = [], []
    for ip, offset_fn in recent_offset_fns.items():
        history_rows += generate_series(
            ip, range(-300, 0) if ip != "new" else [], lambda hour: 0
        )
        recent_rows += generate_series(ip, range(300), offset_fn)
    ranking_df = score_drifting_sensors(
        readings(spark, *history_rows, *recent_rows), split_at=JUNE
    )
    devices = {row.ip: row for row in ranking_df.collect()}
    assert (devices["drifting"].place, devices["spiking"].place) == (1, 2)
    assert devices["drifting"].recent_trend == pytest.approx(360, rel=0.1)
    assert devices["steady"].score < 0.5 and devices["new"].score < 0.5
    assert devices["steady"].own_baseline and not devices["new"].own_baseline


def test_every_device_has_a_unique_rank(spark, any_tables):
    ranking = collect_sorted_rows(
        models.score_drifting_sensors(spark, any_tables), "place", "score", "ip"
    )
    devices_sql = f"""SELECT DISTINCT ip FROM (
            SELECT ip, ppm FROM {shared_sql.upsert_into_stored("recent_readings")}
            UNION ALL SELECT ip, ppm FROM aging_readings)
        WHERE ip <> '' AND isfinite(ppm)"""
    ranks, scores, ips = zip(*ranking)
    assert ranks == tuple(range(1, len(ranking) + 1))
    assert list(scores) == sorted(scores, reverse=True)
    assert sorted(zip(ips)) == sorted(fetch_sql_rows(any_tables, devices_sql))


def test_injected_drift_with_future_reading_ranks_first_without_changing_other_scores(
    spark, tables
):
    history_df = load(spark, tables, "aging_readings")
    before = {row.ip: row for row in score_drifting_sensors(history_df).collect()}
    stable_device = min(
        (row for row in before.values() if row.own_baseline), key=lambda row: row.score
    )
    elapsed_days = datediff("jptime", lit("2022-11-01"))
    drift_offset = when(
        col("ip") == stable_device.ip, greatest(elapsed_days - 140, lit(0)) * 20
    ).otherwise(0)
    future_df = readings(
        spark, {"ip": stable_device.ip, "jptime": datetime(2030, 1, 1), "ppm": 400.0}
    )
    perturbed_df = history_df.withColumn("ppm", col("ppm") + drift_offset).union(
        future_df
    )

    after = {row.ip: row for row in score_drifting_sensors(perturbed_df).collect()}
    assert after.pop(stable_device.ip).place == 1
    assert after and all(row.score == before[ip].score for ip, row in after.items())
