"""Tests for physical plan efficiency and data skew handling."""

from functools import partial
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    input_file_name,
    lit,
    spark_partition_id,
    when,
)

from sensorferry.analytics.thinning import thin_readings
from sensorferry.audits.hits import merge_conflicts
from sensorferry.functions.times import from_micros
from sensorferry.jobs.load import load_hits, merge_hits_with_rejects
from sensorferry.operators import skew
from sensorferry.operators.cleaning import clean_hits
from sensorferry.operators.merging import (
    merge_duplicates,
    merge_traced,
    with_lineage,
    upsert_fill_nulls,
)
from sensorferry.operators.ordered import SLICE, assign_slices
from sensorferry.operators.publishing import build_bulk_actions, route_to_index
from sensorferry.operators.skew import hot_keys, salted_join
from sensorferry.plans import cleaning, dumps, steps, verification
from sensorferry.schema import READING_WITH_LINEAGE_SCHEMA, VALUE_COLUMNS
from sensorferry.session import overridden
from sensorferry.sources.arrays import scan_files
from sensorferry.sources.tables import load, streamed_readings_table
from sensorferry.storage import layered_table
from sensorferry.storage.journal import Journal
from tests.helpers import (
    NOON,
    hits,
    get_executed_plan,
    collect_sorted_rows,
    write_files,
)


def test_cleaning_parses_timestamps_once_and_aggregates_before_single_shuffle(
    spark, tables
):
    with overridden(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_executed_plan(
            merge_hits_with_rejects(load(spark, tables, "sensor_hits"))
        )
    assert plan.count("Exchange") == plan.count("FileScan") == 1
    assert "IsNotNull(number)" in plan.partition("PushedFilters")[2]
    assert plan.index("Exchange") < plan.index("partial_min_by")
    assert sum("regexp_extract" in node for node in plan.splitlines()) == 1
    assert "Python" not in plan


def test_load_scans_input_once_and_range_partitions_by_time(spark, tables, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    hits_df = load(spark, tables, "sensor_hits")
    load_hits(hits_df.limit(10), str(tmp_path))
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        table = load_hits(hits_df.mapInArrow(count_rows, hits_df.schema), str(tmp_path))
    assert rows_read.value == hits_df.count()
    by_file = table.read().groupBy(input_file_name().alias("file"))
    ranges = collect_sorted_rows(
        by_file.agg(F.min("jptime"), F.max("jptime")).drop("file")
    )
    assert len(ranges) >= 8 and all(
        earlier[1] <= later[0] for earlier, later in pairwise(ranges)
    )


def test_streamed_layers_are_sorted_only_after_shuffle(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(layered_table, "LAYERS_PER_TIER", 2)
    table = streamed_readings_table(spark, str(tmp_path))
    journal = Journal(spark, str(tmp_path))
    for file_name, room, ppm in [("b", "", "2"), ("c", "a", None), ("a", "", "1")]:
        hit = {
            "file_name": file_name,
            "number": room,
            "jptime": NOON.isoformat(),
            "ppm": ppm,
        }
        journal.commit(
            "batch",
            partial(table.append, with_lineage(clean_hits(hits(spark, hit, hit)))),
        )
    assert sorted(journal.latest().facts["layers"].values()) == [1, 2]
    after_shuffle, before_shuffle = get_executed_plan(table.read()).split("Exchange")
    assert after_shuffle.count("Sort [") == 1 and "Sort" not in before_shuffle
    assert collect_sorted_rows(table.read(), "number", "ppm") == [("", 1), ("A", None)]


def test_one_aggregate_per_column_computes_value_and_lineage(spark):
    hit = {"number": "a", "jptime": NOON.isoformat()}
    duplicate = hit | {"line_no": 1, "ppm": "1", "ip": "", "ms": "1"}
    no_file = hit | {"file_name": None, "ppm": "2"}
    no_line = hit | {"line_no": None, "ms": "2"}
    merged_df = merge_traced(
        with_lineage(clean_hits(hits(spark, duplicate, duplicate, no_file, no_line)))
    )
    assert get_executed_plan(merged_df).count("partial_min") == len(VALUE_COLUMNS)
    assert merged_df.schema.simpleString() == READING_WITH_LINEAGE_SCHEMA.simpleString()
    assert collect_sorted_rows(
        merged_df, "ppm", "ppm_from", "ms", "ms_from", "ip", "rh", "rh_from"
    ) == [(2, (None, 3), "2", ("a.json", None), "", None, None)]


@pytest.mark.parametrize("hot_rows", [4, skew.HOT_ROWS])
def test_non_skewed_conflicts_are_resolved_in_one_shuffle(
    spark, tables, monkeypatch, hot_rows
):
    monkeypatch.setattr(skew, "HOT_ROWS", hot_rows)
    non_skewed_plan, *skewed_plans, _ = get_executed_plan(
        cleaning.merge_conflicts(spark, tables)
    ).split("FileScan")
    assert (
        non_skewed_plan.count("Exchange") == 1 and non_skewed_plan.count("Sort [") == 2
    )
    assert len(skewed_plans) == (hot_rows == 4)


@pytest.mark.parametrize("hot_rows", [4, skew.HOT_ROWS])
def test_edge_case_conflicts_match_with_and_without_skew_handling(
    spark, monkeypatch, hot_rows
):
    monkeypatch.setattr(skew, "HOT_ROWS", hot_rows)
    rows = [
        *[{"line_no": 2, "ppm": "2", "rh": "0", "ip": ""}] * 2,
        {"line_no": 3, "ppm": "1.0", "rh": "-0.0", "utctime": "0001-01-01T00:00:00"},
        {"line_no": 4, "utctime": "0001-01-01T00:00:00.000001"},
        {"line_no": None, "ppm": "1", "ip": "x"},
        {"number": "b", "file_name": None, "line_no": 9, "ms": "1"},
        {"number": "B", "ms": "2"},
        {"number": None, "ms": "3"},
        {"jptime": None, "ppm": "4"},
    ]
    hits_df = hits(
        spark, *({"number": "", "jptime": NOON.isoformat()} | row for row in rows)
    )
    assert collect_sorted_rows(merge_conflicts(hits_df)) == [
        ("", NOON, "ip", 2, "a.json", None, 2),
        ("", NOON, "ppm", 2, "a.json", 2, 2),
        ("", NOON, "utctime", 2, "a.json", 3, 1),
        ("B", NOON, "ms", 2, None, 9, 1),
    ]


def test_lineage_avoids_collect_aggregates(spark, tables):
    assert "collect_" not in get_executed_plan(cleaning.merge_lineage(spark, tables))


def test_profiling_scans_once_and_parses_json_natively(spark, tables):
    plan = get_executed_plan(dumps.profile_document_fields(spark, tables))
    assert plan.count("FileScan") == plan.count("parseJson") == 1


def test_downsampling_passes_slices_to_python_as_arrays_and_scans_once(spark, tables):
    plan = get_executed_plan(thin_readings(load(spark, tables, "stored_readings")))
    assert "jptime:" not in plan and plan.count("times:array<bigint>") == 2


def test_array_file_listing_is_not_collected_into_python(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(type(spark.range(0)), "inputFiles", None)
    file_names, _ = scan_files(
        spark, write_files(tmp_path, {"a b.json": "", "c.json": "[]"})
    )
    assert collect_sorted_rows(file_names) == [("a b.json",), ("c.json",)]


def test_upsert_reuses_merge_shuffle(spark, tables):
    merged_df = merge_duplicates(clean_hits(load(spark, tables, "sensor_hits")))
    upserted_df = upsert_fill_nulls(load(spark, tables, "stored_readings"), merged_df)
    assert get_executed_plan(upserted_df).count("Exchange") == 2


def test_publishing_avoids_shuffles_and_python_udfs(spark, tables):
    plan = get_executed_plan(
        build_bulk_actions(route_to_index(load(spark, tables, "stored_readings")))
    )
    assert "Exchange" not in plan and "Python" not in plan


def test_gap_bounds_are_pushed_down_to_scan(spark, tables):
    with overridden(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_executed_plan(steps.select_gap(spark, tables))
    assert "GreaterThan(utctime,ScalarSubquery" in plan
    assert "Join" not in plan


def test_audit_sample_applies_group_limit_before_shuffle(spark, tables):
    assert "row_number(), 5, Partial" in get_executed_plan(
        verification.audit_sample(spark, tables)
    )


@pytest.mark.parametrize("how, rows_out", [("inner", 120_000), ("left", 150_000)])
def test_salted_join_distributes_hot_key_across_partitions(spark, how, rows_out):
    key = when(col("id") < 50_000, 0).otherwise(col("id")).alias("key")
    skewed_df = spark.range(150_000).select("id", key)
    lookup_df = spark.range(120_000).select(col("id").alias("key"))
    assert len(hot_keys(skewed_df, ["key"])) == 1
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overridden(spark, shuffle_join_conf):
        joined_df = salted_join(
            skewed_df, lookup_df, ["key"], spread_by=["id"], how=how
        )
        sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(sizes) == rows_out
    assert max(sizes) < rows_out / 5


@pytest.mark.parametrize("micros_apart", [200_000, 3_000])
def test_skewed_slice_is_split_preserving_time_order(spark, micros_apart):
    burst_df = spark.range(100_000).select(
        from_micros(col("id") * micros_apart).alias("time")
    )
    sparse_df = spark.range(-5, 5).select(from_micros(col("id") * 10**11).alias("time"))
    sliced_df = assign_slices(
        burst_df.union(sparse_df).withColumn("room", lit("A")), ["room"], "time"
    )
    slices = collect_sorted_rows(
        sliced_df.groupBy(SLICE).agg(F.min("time"), F.max("time"), count("*"))
    )
    assert max(size for *_, size in slices) < 2_000
    assert all(earlier[2] < later[1] for earlier, later in pairwise(slices))
