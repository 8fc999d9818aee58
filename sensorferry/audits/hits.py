"""Audit how sensor dump hits are cleaned and merged, including what is silently discarded."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_union,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    isnull,
    lit,
    max_by,
    min_by,
    posexplode,
    row_number,
    size,
    struct,
    upper,
    when,
)

from sensorferry.functions.columns import has_text
from sensorferry.functions.measurements import is_number
from sensorferry.functions.times import MICROSECOND, SECOND, micros_between
from sensorferry.operators.cleaning import (
    BAD_TIME_REASONS,
    clean_hits,
    localize_timestamps,
    with_reject_reason,
)
from sensorferry.operators.skew import SALT, hot_keys, salt, compute_salt_count
from sensorferry.schema import (
    ARRIVAL_ORDER,
    KEY_COLUMNS,
    MEASUREMENTS,
    TIME_FIRST_KEY,
    VALUE_COLUMNS,
)

CLOCK_TOLERANCE = SECOND


def _aggregate_first_hits(hits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate cleaned hits by key: hit count, ``first`` hit and first non-null hit per field."""
    arrival = col("arrival")
    first_non_null_hits = [
        F.min(when(col(name).isNotNull(), arrival)).alias(name)
        for name in VALUE_COLUMNS
    ]
    grouped = (
        clean_hits(hits).withColumn("arrival", struct(*ARRIVAL_ORDER)).groupBy(*keys)
    )
    return grouped.agg(
        count("*").alias("hits"), F.min(arrival).alias("first"), *first_non_null_hits
    )


def _with_contributing_hits(readings: DataFrame) -> DataFrame:
    return readings.withColumn(
        "suppliers", array_distinct(array_compact(array(*VALUE_COLUMNS)))
    )


def merge_lineage(hits: DataFrame) -> DataFrame:
    """Report the source hits and files of each merged reading, and which provided its values.

    Hits are aggregated by reading and file, then by reading, to avoid collecting them into arrays.
    """
    by_reading = _aggregate_first_hits(hits, [*TIME_FIRST_KEY, "file_name"]).groupBy(
        *TIME_FIRST_KEY
    )
    first_hits = (F.min(name).alias(name) for name in ("first", *VALUE_COLUMNS))
    counts = F.sum("hits").alias("hits"), count("*").alias("file_count")
    readings = _with_contributing_hits(by_reading.agg(*counts, *first_hits))
    return readings.select(
        *KEY_COLUMNS,
        "hits",
        "file_count",
        col("first.file_name").alias("first_file"),
        col("first.line_no").alias("first_line"),
        *(
            col(f"{name}.file_name").alias(f"{name}_file")
            for name in ("temp", "rh", "ppm")
        ),
        size("suppliers").cast("long").alias("suppliers"),
    )


def cleaning_funnel(hits: DataFrame) -> DataFrame:
    """Count the hits per file that are rejected, insert a reading, fill a null or are redundant."""
    reason = col("reason")
    hits_by_file = with_reject_reason(hits).groupBy("file_name")
    cleaning_counts = hits_by_file.agg(
        count("*").alias("hits"),
        count_if(reason == "no_time").alias("no_time"),
        count_if(reason == "no_room").alias("no_room"),
        count_if(reason.isin(BAD_TIME_REASONS)).alias("bad_time"),
        count_if(reason.isNull()).alias("kept"),
    )
    contributing_hit = explode(array_union(array("first"), "suppliers")).alias("hit")
    readings = _with_contributing_hits(_aggregate_first_hits(hits, TIME_FIRST_KEY))
    contributions_by_file = readings.select("first", contributing_hit).groupBy(
        "hit.file_name"
    )
    merge_counts = contributions_by_file.agg(
        count_if(col("hit") == col("first")).alias("inserted"),
        count_if(col("hit") != col("first")).alias("filled"),
    )
    funnel = cleaning_counts.join(merge_counts, "file_name", "left").fillna(
        0, ["inserted", "filled"]
    )
    redundant = col("kept") - col("inserted") - col("filled")
    return funnel.withColumn("redundant", redundant).drop("kept")


def _unpivot_fields(cleaned: DataFrame) -> DataFrame:
    """Unpivot to one row per hit and non-null string ``value``; ``field`` indexes ``VALUE_COLUMNS``."""
    # Adding zero normalizes -0.0 to 0.0, the only equal numbers that cast to different strings.
    values = (
        col(name) + 0.0 if name in MEASUREMENTS else col(name) for name in VALUE_COLUMNS
    )
    string_values = array(*(value.cast("string") for value in values))
    # Use posexplode because unpivot would lose the partitioning by reading and add a shuffle.
    fields = cleaned.select(
        *KEY_COLUMNS, *ARRIVAL_ORDER, posexplode(string_values).alias("field", "value")
    )
    return fields.dropna(subset="value").withColumn("hits", lit(1))


def _conflicting_values(cleaned: DataFrame) -> DataFrame:
    """Return one row per hit and field whose value conflicts with another hit of the same reading.

    Most duplicates agree, so filtering them out before unpivoting keeps downstream stages small.
    """
    # Each task sorts both its hits and their conflicting values, so double the partition count.
    num_partitions = 2 * int(
        cleaned.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    by_reading = cleaned.repartition(num_partitions, *TIME_FIRST_KEY)
    key_window = Window.partitionBy(*TIME_FIRST_KEY)

    def keep_if_conflicting(name: str) -> Column:
        return when(
            F.min(name).over(key_window) != F.max(name).over(key_window), col(name)
        ).alias(name)

    conflicts = by_reading.select(
        *KEY_COLUMNS, *ARRIVAL_ORDER, *map(keep_if_conflicting, VALUE_COLUMNS)
    )
    return _unpivot_fields(conflicts.dropna("all", subset=VALUE_COLUMNS))


def _aggregate_conflicts(values: DataFrame) -> DataFrame:
    """Summarize conflicts per reading and field, weighting each input row by its ``hits`` count."""
    nulls_last_order = struct("file_name", isnull("line_no"), "line_no")
    value_counts = values.groupBy(*TIME_FIRST_KEY, "field", "value").agg(
        F.sum("hits").alias("hits"),
        min_by(struct(*ARRIVAL_ORDER), nulls_last_order).alias("first"),
    )
    field_stats = value_counts.groupBy(*TIME_FIRST_KEY, "field").agg(
        count("*").alias("distinct_values"),
        F.min("first").alias("winner"),
        (F.sum("hits") - min_by("hits", "first")).alias("overruled"),
    )
    return field_stats.filter(col("distinct_values") > 1).select(
        *KEY_COLUMNS,
        lit(VALUE_COLUMNS)[col("field")].alias("field_name"),
        "distinct_values",
        col("winner.file_name").alias("winner_file"),
        col("winner.line_no").alias("winner_line"),
        "overruled",
    )


def merge_conflicts(hits: DataFrame) -> DataFrame:
    """Report each reading's conflicting fields and the hit that takes precedence in the merge.

    Non-skewed keys are co-located and resolved with a single shuffle. Hot keys, if any, are read
    separately and salted, and their partial counts are summed.
    """
    skewed_keys = hot_keys(hits, KEY_COLUMNS, prepare=clean_hits)
    cleaned = clean_hits(hits).withColumn(
        SALT, salt(KEY_COLUMNS, skewed_keys, ARRIVAL_ORDER, compute_salt_count(hits))
    )
    unsalted_conflicts = _aggregate_conflicts(
        _conflicting_values(cleaned.filter(col(SALT) == 0))
    )
    if not skewed_keys:
        return unsalted_conflicts
    salted_values = _unpivot_fields(
        cleaned.filter(col(SALT) != 0).repartition(*TIME_FIRST_KEY, SALT)
    )
    # Within a file the first hit is just min(line_no), so duplicates aggregate without a sort.
    per_file = salted_values.groupBy(*TIME_FIRST_KEY, "field", "value", "file_name")
    per_file = per_file.agg(
        F.sum("hits").alias("hits"), F.min("line_no").alias("line_no")
    )
    return unsalted_conflicts.union(_aggregate_conflicts(per_file))


def rank_unparsed_measurements(hits: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` most frequent raw values that cleaning sets to null, per measurement."""
    raw_values = hits.unpivot("number", MEASUREMENTS, "field_name", "raw_text")
    unparsed = raw_values.filter(~is_number("raw_text")).groupBy(
        "field_name", "raw_text"
    )
    counts = unparsed.agg(
        count("*").alias("hits"), count_distinct(upper("number")).alias("rooms")
    )
    rank_window = Window.partitionBy("field_name").orderBy(desc("hits"), "raw_text")
    ranked = counts.select(
        "field_name",
        row_number().over(rank_window).alias("place"),
        "raw_text",
        "hits",
        "rooms",
    )
    return ranked.filter(col("place") <= top_n)


def device_clock_audit(hits: DataFrame) -> DataFrame:
    """Report the frequency and size of clock skew between each device's two timestamp fields."""
    localized = localize_timestamps(hits.filter(has_text("ip")))
    timestamped = localized.dropna(subset=["jp_instant", "utc_instant"])
    skew_counts = timestamped.groupBy(
        "ip", micros_between("utc_instant", "jp_instant").alias("skew")
    ).count()
    is_skewed = F.abs("skew") >= CLOCK_TOLERANCE // MICROSECOND
    return skew_counts.groupBy("ip").agg(
        F.sum("count").alias("hits"),
        F.sum(when(is_skewed, col("count")).otherwise(0)).alias("hits_off"),
        max_by("skew", when(is_skewed, struct("count", -col("skew")))).alias(
            "usual_skew_us"
        ),
        F.max(F.abs("skew")).alias("max_abs_skew_us"),
    )
