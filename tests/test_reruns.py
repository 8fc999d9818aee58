"""Idempotency tests: rerunning a job after its output has been applied is a no-op."""

import pytest
from pyspark.sql.functions import col

from sensorferry.analytics.repairs import merge_near_duplicates
from sensorferry.analytics.thinning import thin_readings
from sensorferry.jobs import publish, reindex
from sensorferry.jobs.models import archive_thinned
from sensorferry.operators.merging import upsert_fill_nulls
from sensorferry.operators.publishing import describe_actions
from sensorferry.schema import FIELDS
from sensorferry.sinks.bulk import read_bulk
from sensorferry.sources.tables import load
from tests.helpers import collect_sorted_rows


@pytest.fixture
def table(spark, awkward_tables):
    return lambda name: load(spark, awkward_tables, name)


def apply_actions_to_target(target_df, actions):
    indexed_df = actions.withColumnRenamed("target_index", "hit_index")
    return target_df.unionByName(indexed_df, allowMissingColumns=True).select(
        *target_df.columns
    )


def test_resume_publish_is_idempotent(spark, table, tmp_path):
    stored_df = table("stored_readings")
    target_df = table("target_readings")
    assert publish.resume_publish(stored_df, target_df, f"{tmp_path}/first")["sent"] > 0
    target_df = apply_actions_to_target(
        target_df, describe_actions(read_bulk(spark, f"{tmp_path}/first"))
    )
    assert (
        publish.resume_publish(stored_df, target_df, f"{tmp_path}/second")["sent"] == 0
    )


def test_resume_reindex_is_idempotent(spark, table, tmp_path):
    dump_df = table("drive_dump")
    copies_df = table("drive_copies")
    assert reindex.resume_reindex(dump_df, copies_df, f"{tmp_path}/first").count() > 0
    copies_df = apply_actions_to_target(
        copies_df, read_bulk(spark, f"{tmp_path}/first")
    )
    assert reindex.resume_reindex(dump_df, copies_df, f"{tmp_path}/second").count() == 0


def test_dedupe_target_is_idempotent(spark, table, tmp_path):
    target_df = table("target_readings")
    assert publish.dedupe_target(target_df, f"{tmp_path}/first").count() > 0
    deleted_ids = read_bulk(spark, f"{tmp_path}/first").select(
        col("doc_id").alias("hit_id")
    )
    target_df = target_df.join(deleted_ids, "hit_id", "left_anti")
    assert publish.dedupe_target(target_df, f"{tmp_path}/second").count() == 0


def test_upsert_is_idempotent(table):
    merged_df = upsert_fill_nulls(table("stored_readings"), table("recent_readings"))
    rerun_df = upsert_fill_nulls(merged_df, table("recent_readings"))
    assert collect_sorted_rows(rerun_df) == [
        (*row, "unchanged") for row in collect_sorted_rows(merged_df, *FIELDS)
    ]


def test_merge_near_duplicates_is_idempotent(table):
    merged_df = merge_near_duplicates(table("stored_readings")).select(*FIELDS)
    assert collect_sorted_rows(merge_near_duplicates(merged_df)) == [
        (*row, 1) for row in collect_sorted_rows(merged_df)
    ]


def test_downsampling_is_idempotent(table, tmp_path):
    archive_df = archive_thinned(table("stored_readings"), f"{tmp_path}/archive")
    assert archive_df.columns == [*FIELDS, "stands_for"]
    assert (
        collect_sorted_rows(thin_readings(archive_df), "stands_for")
        == [(1,)] * archive_df.count()
    )
