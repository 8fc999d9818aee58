"""Find existing, missing and duplicate documents in the target."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, struct

from sensorferry.operators.cleaning import normalize_room
from sensorferry.operators.skew import with_group_aggregates
from sensorferry.schema import KEY_COLUMNS, TIME_FIRST_KEY, VALUE_COLUMNS
from sensorferry.settings import TARGET_INDEX

# HTTP statuses: overload errors can be retried, but an invalid document will always be rejected.
TRANSIENT_ERROR_STATUSES = [429, 503]
PERMANENT_ERROR_STATUSES = [400]


def filter_by_index(df: DataFrame, index: str = TARGET_INDEX) -> DataFrame:
    """Return the rows whose ``hit_index`` exactly matches ``index``."""
    return df.filter(col("hit_index") == index)


def select_keyed_documents(df: DataFrame, index: str = TARGET_INDEX) -> DataFrame:
    """Return the index's rows with a non-null room and time, normalized to match the clean tables."""
    return normalize_room(filter_by_index(df, index).dropna(subset=KEY_COLUMNS))


def anti_join_on_key(readings: DataFrame, other: DataFrame) -> DataFrame:
    """Return the readings whose key is not in ``other``, which may contain duplicate keys."""
    return readings.join(
        other.select(*KEY_COLUMNS).distinct(), KEY_COLUMNS, "left_anti"
    )


def find_retryable_readings(
    readings: DataFrame, errors: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return the readings missing from the target that had transient errors but no permanent ones."""
    status = col("status")
    failures = errors.filter(
        status.isin(TRANSIENT_ERROR_STATUSES + PERMANENT_ERROR_STATUSES)
    )
    retry_flags = failures.groupBy(*KEY_COLUMNS).agg(
        bool_and(status.isin(TRANSIENT_ERROR_STATUSES)).alias("retry")
    )
    return readings.join(
        anti_join_on_key(retry_flags.filter("retry"), documents),
        KEY_COLUMNS,
        "left_semi",
    )


def find_duplicate_documents(target: DataFrame) -> DataFrame:
    """Return the duplicates within each index, with the first occurrence's id as ``kept_hit_id``."""
    documents = normalize_room(target.dropna(subset=KEY_COLUMNS)).select(
        "seq_no",
        "hit_id",
        "hit_index",
        *KEY_COLUMNS,
        struct(*VALUE_COLUMNS).alias("content")
    )
    dedup_keys = [*TIME_FIRST_KEY, "hit_index", "content"]
    aggregates = {"kept": F.min(struct("seq_no", "hit_id"))}
    with_first_hit = with_group_aggregates(
        documents, dedup_keys, aggregates, spread_by=["seq_no"]
    )
    return with_first_hit.filter(col("seq_no") != col("kept.seq_no")).select(
        "seq_no", "hit_index", "hit_id", col("kept.hit_id").alias("kept_hit_id")
    )
