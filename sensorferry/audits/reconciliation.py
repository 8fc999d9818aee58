"""Reconcile keyed tables with each other and with the target's keyed ``documents``."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    sha2,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from sensorferry.functions.columns import all_labels, first_label
from sensorferry.functions.measurements import nan_to_null
from sensorferry.functions.times import day_of, month_of
from sensorferry.operators.publishing import reading_id
from sensorferry.operators.skew import salted_join
from sensorferry.schema import KEY_COLUMNS, MEASUREMENTS, VALUE_COLUMNS

# Publishing overwrites index_name, so it is not expected to match the stored value.
UNCHANGED_ON_PUBLISH = [name for name in VALUE_COLUMNS if name != "index_name"]


def _pack_values(
    readings: DataFrame, struct_name: str, *extra_columns: str
) -> DataFrame:
    return nan_to_null(readings).select(
        *KEY_COLUMNS, *extra_columns, struct(*VALUE_COLUMNS).alias(struct_name)
    )


def snapshot_diff(stored: DataFrame, recent: DataFrame) -> DataFrame:
    """Return the readings that differ between two exports within their overlapping time range."""
    start = recent.agg(F.min("jptime")).scalar()
    end = stored.agg(F.max("jptime")).scalar()
    in_overlap = col("jptime").between(start, end)
    joined = _pack_values(stored.filter(in_overlap), "old").join(
        _pack_values(recent.filter(in_overlap), "new"), KEY_COLUMNS, "full"
    )
    old, new = col("old"), col("new")
    difference = first_label(
        {
            "only_stored": new.isNull(),
            "only_recent": old.isNull(),
            "changed": old != new,
        }
    )
    changed_fields = all_labels(
        {name: ~old[name].eqNullSafe(new[name]) for name in VALUE_COLUMNS}
    )
    return joined.filter(~old.eqNullSafe(new)).select(
        *KEY_COLUMNS,
        difference.alias("difference"),
        when(old != new, changed_fields).alias("changed_fields"),
    )


def reconcile_daily_counts(expected: DataFrame, documents: DataFrame) -> DataFrame:
    """Report, per room and day, whether the target contains every expected key exactly once."""
    all_keys = expected.select(*KEY_COLUMNS, lit(True).alias("known")).unionByName(
        documents.select(*KEY_COLUMNS, lit(False).alias("known"))
    )
    is_expected = col("known")
    target_count = col("copies")
    key_counts = all_keys.groupBy(*KEY_COLUMNS).agg(
        bool_or(is_expected).alias("known"), count_if(~is_expected).alias("copies")
    )
    return key_counts.groupBy("number", day_of("jptime").alias("reading_day")).agg(
        count_if(is_expected).alias("expected"),
        F.sum(target_count).alias("delivered"),
        count_if(target_count == 0).alias("missing"),
        count_if(~is_expected).alias("unexpected"),
        (F.sum(target_count) - count_if(target_count > 0)).alias("repeats"),
    )


def verify_published_values(stored: DataFrame, documents: DataFrame) -> DataFrame:
    """Report published field values that are missing, added or changed from the stored reading."""
    published = _pack_values(documents, "sent", "seq_no")
    joined = salted_join(
        published, _pack_values(stored, "kept"), KEY_COLUMNS, spread_by=["seq_no"]
    )

    def classify_difference(name: str) -> Column:
        stored_value = col(f"kept.{name}")
        published_value = col(f"sent.{name}")
        conditions = {
            "lost": stored_value.isNotNull() & published_value.isNull(),
            "invented": stored_value.isNull() & published_value.isNotNull(),
            "altered": stored_value != published_value,
        }
        return first_label(conditions).alias(name)

    differences = joined.select(
        "seq_no", *KEY_COLUMNS, *map(classify_difference, UNCHANGED_ON_PUBLISH)
    )
    fields = differences.unpivot(
        ["seq_no", *KEY_COLUMNS], UNCHANGED_ON_PUBLISH, "field_name", "difference"
    )
    return fields.dropna(subset="difference").select(
        "seq_no", "field_name", *KEY_COLUMNS, "difference"
    )


def room_day_digests(readings: DataFrame) -> DataFrame:
    """Compute the row count and a ``digest`` of timestamps and measurements per room and day.

    The digest is built from the sums of two row hashes. Unlike XOR, a sum does not cancel out
    duplicate rows. It is also order-independent, so each side can compute it locally.
    """
    # Replace nulls with NaN: the hash skips nulls, which would hide a value shifted to the next column.
    hash_columns = ["jptime", *(coalesce(name, lit(math.nan)) for name in MEASUREMENTS)]
    hash_sums = [
        F.sum(xxhash64(lit(seed), *hash_columns).cast("decimal(28,0)"))
        for seed in (1, 2)
    ]
    digest = sha2(concat_ws(",", count("*"), *hash_sums), 256)
    by_room_day = readings.groupBy("number", day_of("jptime").alias("reading_day"))
    return by_room_day.agg(count("*").alias("rows"), digest.alias("digest"))


def fingerprint_room_days(stored: DataFrame, documents: DataFrame) -> DataFrame:
    """Compare stored and target digests and flag whether each room and day is in sync."""
    join_keys = ["number", "reading_day"]
    stored_digests = room_day_digests(stored).toDF(
        *join_keys, "stored_rows", "stored_digest"
    )
    target_digests = room_day_digests(documents).toDF(
        *join_keys, "target_rows", "target_digest"
    )
    return stored_digests.join(target_digests, join_keys, "full").select(
        *join_keys,
        zeroifnull("stored_rows").alias("stored_rows"),
        zeroifnull("target_rows").alias("target_rows"),
        "stored_digest",
        "target_digest",
        col("stored_digest").eqNullSafe(col("target_digest")).alias("in_sync"),
    )


def audit_sample(readings: DataFrame, per_stratum: int = 5) -> DataFrame:
    """Return a sample stratified by room and month, taking the lowest key hashes (``ticket``)."""
    stratum_columns = ["number", "month"]
    keys = readings.select(*KEY_COLUMNS, month_of("jptime").alias("month"))
    # Spark pushes the row number limit down into each task before the shuffle.
    row_number = F.row_number().over(
        Window.partitionBy(*stratum_columns).orderBy("ticket")
    )
    ranked = keys.withColumn("ticket", reading_id()).withColumn("place", row_number)
    sampled = ranked.filter(col("place") <= per_stratum)
    stratum_sizes = keys.groupBy(*stratum_columns).agg(count("*").alias("stratum_rows"))
    return sampled.join(stratum_sizes, stratum_columns).select(
        *KEY_COLUMNS, "ticket", "stratum_rows"
    )
