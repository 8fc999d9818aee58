"""Dual-write validation: check that both clusters receive the same measurements."""

import operator
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType

from sensorferry.functions.measurements import nan_to_null
from sensorferry.operators.cutover import filter_since
from sensorferry.operators.skew import salted_join
from sensorferry.operators.target import select_keyed_documents
from sensorferry.schema import (
    DOUBLE,
    KEY_COLUMNS,
    LONG,
    MEASUREMENTS,
    READING_SCHEMA,
    TARGET_READING_SCHEMA,
    TEXT,
    TIME,
    build_schema,
)
from sensorferry.settings import LIVE_LOWER_BOUND, TARGET_INDEX
from sensorferry.storage.folders import staged
from sensorferry.storage.journal import Journal
from sensorferry.storage.layered_table import LayeredTable
from sensorferry.streaming.runner import Pace, commit_each_batch, read_table_stream

_PAIR_SCHEMA = build_schema(seq_no=LONG, number=TEXT, jptime=TIME, agrees=BooleanType())
# Shared schema for both feeds. Only target documents have a seq_no.
_SEEN_WRITE_SCHEMA = build_schema(
    seq_no=LONG, number=TEXT, jptime=TIME, **dict.fromkeys(MEASUREMENTS, DOUBLE)
)


def match_dual_writes(
    spark: SparkSession,
    readings_feed: str,
    target_feed: str,
    output: str,
    pace: Pace = Pace(),
    floor: datetime = LIVE_LOWER_BOUND,
    index: str = TARGET_INDEX,
) -> StreamingQuery:
    """Append a row for each live document once a reading with the same key has also arrived.

    A pair agrees unless a measurement has different non-null values on the two sides. Rows from
    both feeds are stored in a history table, and each batch reads only its own time range. Hot
    keys are detected per batch, so keys that become skewed later are also salted.
    """

    def match_batch(batch_df: DataFrame, folder: str) -> dict:
        history_table = LayeredTable(
            batch_df.sparkSession, output, _SEEN_WRITE_SCHEMA, "jptime", lambda df: df
        )
        with staged(batch_df, "dual-writes") as new_df:
            min_time, max_time = (
                new_df.agg(agg_fn("jptime")).scalar() for agg_fn in (F.min, F.max)
            )
            history_df = history_table.read().filter(
                col("jptime").between(min_time, max_time)
            )
            pairs_df = _join_pairs(new_df, new_df.unionByName(history_df)).union(
                _join_pairs(history_df, new_df)
            )
            pairs_df.write.parquet(f"{folder}/pairs")
            return history_table.append(new_df, folder)

    target_df = read_table_stream(spark, target_feed, TARGET_READING_SCHEMA, pace)
    readings_df = read_table_stream(spark, readings_feed, READING_SCHEMA, pace)
    documents_df = filter_since(select_keyed_documents(target_df, index), floor)
    combined_df = nan_to_null(
        documents_df.unionByName(readings_df, allowMissingColumns=True)
    )
    return commit_each_batch(
        combined_df.select(*_SEEN_WRITE_SCHEMA.names), output, match_batch, pace
    )


def read_matched_pairs(spark: SparkSession, output: str) -> DataFrame:
    """Read all pairs committed by :func:`match_dual_writes`."""
    return Journal(spark, output).read("pairs", _PAIR_SCHEMA)


def _join_pairs(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    measurements = struct(*MEASUREMENTS)
    documents_df = left_df.dropna(subset="seq_no").select(
        "seq_no", *KEY_COLUMNS, measurements.alias("new")
    )
    readings_df = right_df.filter(col("seq_no").isNull()).select(
        *KEY_COLUMNS, measurements.alias("old")
    )
    old, new = col("old"), col("new")
    has_mismatch = reduce(
        operator.or_, (old[name] != new[name] for name in MEASUREMENTS)
    )
    joined_df = salted_join(
        documents_df, readings_df, KEY_COLUMNS, spread_by=["seq_no"]
    )
    return joined_df.select(
        "seq_no", *KEY_COLUMNS, (~has_mismatch.eqNullSafe(True)).alias("agrees")
    )
