from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from sensorferry.llm import frames
from sensorferry.session import overridden
from tests.helpers import get_executed_plan
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)

SHUFFLE_JOIN_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def rows(spark):
    """Return skewed rows: the join key is 0 for one third and null for another third."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS site"
    return spark.range(3_000, numPartitions=48).selectExpr(
        "id", key_expr, "'mine' AS _salt"
    )


@pytest.fixture
def lookup(spark):
    return spark.range(0, 3_000, 2, numPartitions=2).selectExpr(
        "id AS site", "-id AS value"
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi"])
def test_salted_join_matches_plain_join(rows, lookup, monkeypatch, how):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
    joined_df = frames.join_lookup(
        with_conflicting_columns(rows), lookup, "site", 16, how
    )
    expected_df = with_conflicting_columns(rows).join(lookup, "site", how)
    assert Counter(joined_df.collect()) == Counter(expected_df.collect())
    assert_conflicting_columns_preserved(joined_df)


def test_salting_spreads_hot_key_across_partitions(spark, rows, lookup, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
    with overridden(spark, SHUFFLE_JOIN_SETTINGS):
        joined_df = frames.join_lookup(rows, lookup, "site", 16)
        counts_df = (
            joined_df.withColumn("task", spark_partition_id())
            .groupBy("site", "task")
            .count()
        )
        assert "SortMergeJoin" in get_executed_plan(joined_df)
        assert counts_df.agg(F.max("count")).first()[0] < 3_000 / 8


def test_small_lookup_avoids_shuffle(spark, rows, lookup):
    with overridden(spark, SHUFFLE_JOIN_SETTINGS):
        assert "hashpartitioning" not in get_executed_plan(
            frames.join_lookup(rows, lookup, "site", 16)
        )
