import zlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id, when

from sensorferry.llm import queries
from sensorferry.llm.sharding import assign_shards, storage_sort_key, write_shards
from sensorferry.session import overridden
from tests.helpers import get_executed_plan, collect_sorted_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    create_corpus_df,
    stored_rows,
    with_conflicting_columns,
)


def assert_balanced(rows, num_shards, tolerance=0.001):
    total_size = sum(row.size for row in rows)
    max_size = max(row.size for row in rows)
    cumulative_size = 0
    for shard in range(num_shards):
        shard_rows = [row for row in rows if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        cumulative_size += sum(row.size for row in shard_rows)
        assert abs(cumulative_size - total_size * (shard + 1) / num_shards) <= max(
            max_size / 2, tolerance * total_size / num_shards
        )
    assert cumulative_size == total_size


def test_sample_documents_fill_forty_balanced_shards(spark, tables):
    texts = {
        row["doc_id"]: row["text"].encode() for row in stored_rows(tables, "documents")
    }
    report_df = queries.sharding(spark, tables)
    assert get_executed_plan(report_df).count(
        "Exchange"
    ) == 1 and "Python" not in get_executed_plan(report_df)
    rows = report_df.collect()
    assert sorted(row[:4] for row in rows) == sorted(
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    )
    assert_balanced(rows, 40)


def test_only_oversized_duplicate_groups_are_split_across_shards(spark):
    texts = (
        ["hot" * 9] * 3_000 + [f"text {n // 3}" for n in range(6_000)] + ["long" * 50]
    )
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        sharded_df = assign_shards(documents(spark, texts), 10)
        rows = sharded_df.withColumn("task", spark_partition_id()).collect()
    assert_balanced(rows, 10)
    shards_by_text = defaultdict(set)
    for row in rows:
        shards_by_text[row.text].add(row.shard)
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        texts[0]
    ]
    assert len({row.task for row in rows if row.text == texts[0]}) > 4


def test_skewed_keys_are_sorted_across_shards(spark):
    doc_id = col("doc_id")
    sort_key = when(doc_id < 990, doc_id + -(2**63)).otherwise(doc_id * 2**53)
    rows = assign_shards(documents(spark, ["x"] * 1_000), 7, sort_key).collect()
    assert_balanced(rows, 7)
    assert [row.doc_id for row in sorted(rows, key=lambda r: (r.shard, r.slot))] == [
        *range(1_000)
    ]


def test_written_shards_preserve_stored_table_order(spark, tmp_path):
    docs_df = documents(spark, map(str, range(300)))
    descending_df = docs_df.repartitionByRange(5, desc("doc_id")).sortWithinPartitions(
        desc("doc_id")
    )
    descending_df.write.parquet(f"{tmp_path}/sorted")
    stored_df = spark.read.parquet(f"{tmp_path}/sorted")
    write_shards(
        assign_shards(stored_df, 4, storage_sort_key(stored_df)), f"{tmp_path}/shards"
    )
    written_rows = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/shards"), "shard", "slot", "doc_id"
    )
    assert [doc_id for *_, doc_id in written_rows] == [*reversed(range(300))]
    assert assign_shards(docs_df, 4, storage_sort_key(docs_df)).count() == 300


def test_handles_edge_case_rows_and_empty_tables(spark):
    rows = [(None, None), (1, ""), (1, ""), (1, "é"), (2, "x" * 10**6)]
    sharded_df = assign_shards(
        with_conflicting_columns(create_corpus_df(spark, "documents", rows)), 40
    )
    assert collect_sorted_rows(sharded_df, "size") == [
        (16,),
        (16,),
        (16,),
        (18,),
        (10**6 + 16,),
    ]
    assert_balanced(sharded_df.collect(), 40)
    assert_conflicting_columns_preserved(sharded_df, replaced=["size"])
    assert assign_shards(documents(spark, []), 40).collect() == []
    with pytest.raises(ValueError):
        assign_shards(sharded_df, 0)
