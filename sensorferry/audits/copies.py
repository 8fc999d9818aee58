"""Compare dumped driving logs with their copies in the target, as JSON values.

``hits`` are the routed hits that reindexing sends. The two sides are unioned and aggregated rather
than joined, so heavily duplicated documents are counted without a many-to-many join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, inline, least, when

from sensorferry.functions.json_values import member_differences
from sensorferry.operators.reindexing import union_hits_and_copies
from sensorferry.settings import TRIP_KEY


def _side_counts() -> list[Column]:
    is_source = col("dumped")
    return [
        count_if(is_source).alias("dump_docs"),
        count_if(~is_source).alias("copy_docs"),
    ]


def _compare_by_key(
    hits: DataFrame, copies: DataFrame, key_field: str, *extra_aggs: Column
) -> DataFrame:
    keyed = union_hits_and_copies(hits, copies, key_field).dropna(subset="key")
    all_equal = (F.min("digest") == F.max("digest")).alias("all_equal")
    grouped = keyed.groupBy(col("key").alias(key_field), "target_index")
    return grouped.agg(*_side_counts(), all_equal, *extra_aggs)


def compare_documents(
    hits: DataFrame, copies: DataFrame, key_field: str = TRIP_KEY
) -> DataFrame:
    """Classify each key in each index as missing from the target, extra, equal or different."""
    status = (
        when(col("copy_docs") == 0, "missing")
        .when(col("dump_docs") == 0, "extra")
        .when(col("all_equal"), "equal")
        .otherwise("different")
    )
    return _compare_by_key(hits, copies, key_field).select(
        "target_index", key_field, "dump_docs", "copy_docs", status.alias("verdict")
    )


def diff_document_fields(
    hits: DataFrame, copies: DataFrame, key_field: str = TRIP_KEY
) -> DataFrame:
    """Return the top-level fields that differ, for keys with exactly one document on each side."""
    is_source, body = col("dumped"), col("body")
    source_body = F.max(when(is_source, body)).alias("original")
    target_body = F.max(when(~is_source, body)).alias("copy")
    is_one_to_one = (col("dump_docs") == 1) & (col("copy_docs") == 1)
    compared = _compare_by_key(hits, copies, key_field, source_body, target_body)
    mismatched = compared.filter(is_one_to_one & ~col("all_equal"))
    return mismatched.select(
        "target_index", key_field, inline(member_differences("original", "copy"))
    )


def verify_reindex(hits: DataFrame, copies: DataFrame) -> DataFrame:
    """Count matched, missing and surplus documents per index, matching on content digest."""
    by_digest = union_hits_and_copies(hits, copies).groupBy("target_index", "digest")
    digest_counts = by_digest.agg(*_side_counts())
    totals = digest_counts.groupBy("target_index").agg(
        F.sum("dump_docs").alias("dump_docs"),
        F.sum("copy_docs").alias("copy_docs"),
        F.sum(least("dump_docs", "copy_docs")).alias("matched"),
    )
    matched = col("matched")
    return totals.withColumns(
        {"missing": col("dump_docs") - matched, "surplus": col("copy_docs") - matched}
    )
