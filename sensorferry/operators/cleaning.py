"""Convert raw sensor hits with all-string fields into typed readings. No step requires a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, struct, upper, when

from sensorferry.functions.columns import evaluate_once, first_label, has_text
from sensorferry.functions.measurements import reconciled_temp, to_number
from sensorferry.functions.times import instant, utc_to_jst, wall_clock
from sensorferry.schema import MEASUREMENTS

# Reject reasons. Hits with a missing key are dropped; those with a malformed time are quarantined.
DROP_REASONS = ["no_time", "no_room"]
BAD_TIME_REASONS = ["bad_utctime", "bad_jptime"]

_PARSED_TIME_COLUMNS = ["jp_clock", "utc_clock", "event_time"]


def _has_time() -> Column:
    return has_text("jptime") | has_text("utctime")


def _time_error_conditions() -> dict[str, Column]:
    return {
        "bad_utctime": has_text("utctime") & col("utc_clock").isNull(),
        "bad_jptime": has_text("jptime") & col("jp_clock").isNull(),
    }


def require_timestamp(hits: DataFrame) -> DataFrame:
    """Keep hits with text in at least one of the two timestamp fields."""
    return hits.filter(_has_time())


def require_room(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null room number. An empty string counts as a room."""
    return df.filter(col("number").isNotNull())


def exclude_dropped_hits(hits: DataFrame) -> DataFrame:
    """Keep hits with a room and a timestamp, plus any corrupt records from decoded lines."""
    has_key = _has_time() & col("number").isNotNull()
    return hits.filter(
        has_key | (col("fault") != "blank") if "fault" in hits.columns else has_key
    )


def normalize_room(df: DataFrame) -> DataFrame:
    """Upper-case the room number without trimming it."""
    return df.withColumn("number", upper("number"))


def parse_times(hits: DataFrame) -> DataFrame:
    """Parse both timestamps, adding ``jp_clock``, ``utc_clock``, ``malformed`` and ``event_time``.

    The clock columns hold wall-clock times, ignoring any offset. The event time is the JST time,
    derived from UTC if missing, and is null if either timestamp is malformed.
    """
    parsed = evaluate_once(
        hits, jp_clock=wall_clock("jptime"), utc_clock=wall_clock("utctime")
    )
    is_malformed = first_label(_time_error_conditions()).isNotNull()
    event_time = when(~is_malformed, coalesce("jp_clock", utc_to_jst("utc_clock")))
    return parsed.withColumns({"malformed": is_malformed, "event_time": event_time})


def localize_timestamps(
    hits: DataFrame, jp_zone: str = "jst", utc_zone: str = "utc"
) -> DataFrame:
    """Add ``jp_instant`` and ``utc_instant``: both timestamp strings resolved to UTC instants."""
    return evaluate_once(
        hits,
        jp_instant=instant("jptime", jp_zone),
        utc_instant=instant("utctime", utc_zone),
    )


def with_reject_reason(hits: DataFrame) -> DataFrame:
    """Parse the timestamps and add the first matching reject ``reason``, or null for a valid hit.

    Hits decoded from dump lines have a ``fault`` column, which takes precedence over other reasons.
    """
    reason = first_label(
        {
            "no_time": ~_has_time(),
            "no_room": col("number").isNull(),
            **_time_error_conditions(),
        }
    )
    if "fault" in hits.columns:
        reason = coalesce("fault", reason)
    return parse_times(hits).withColumn("reason", reason).drop("fault", "malformed")


def select_rejects(classified: DataFrame) -> DataFrame:
    """Return the rejected raw rows with their reject reasons."""
    return classified.filter(col("reason").isNotNull()).drop(*_PARSED_TIME_COLUMNS)


def set_aside(classified: DataFrame) -> DataFrame:
    """Return the malformed rows to quarantine, excluding rejects that are blank or lack a key."""
    return select_rejects(classified).filter(
        ~col("reason").isin("blank", *DROP_REASONS)
    )


def coerce_measurements(hits: DataFrame) -> DataFrame:
    """Cast the four measurement columns to numbers. Non-numeric strings become null."""
    return hits.withColumns({name: to_number(name) for name in MEASUREMENTS})


def reconcile_temperature(
    readings: DataFrame, zero_is_missing: bool = True
) -> DataFrame:
    """Fill a missing ``temp`` from the same row's ``temperature``."""
    return readings.withColumn(
        "temp", reconciled_temp("temp", "temperature", zero_is_missing)
    )


def cast_fields(classified: DataFrame, zero_is_missing: bool = True) -> DataFrame:
    """Cast the eleven fields of every row, valid or rejected. Other columns pass through."""
    with_times = classified.withColumns(
        {"jptime": col("event_time"), "utctime": col("utc_clock")}
    )
    typed = coerce_measurements(
        normalize_room(with_times.drop("reason", *_PARSED_TIME_COLUMNS))
    )
    return reconcile_temperature(typed, zero_is_missing)


def project_readings(
    classified: DataFrame, zero_is_missing: bool = True, keep_rejects: bool = False
) -> DataFrame:
    """Return the valid hits with their eleven fields typed. Other columns pass through.

    With ``keep_rejects``, rejected hits are kept too, with their raw row and reason in ``reject``.
    """
    is_valid = col("reason").isNull()
    if not keep_rejects:
        return cast_fields(classified.filter(is_valid), zero_is_missing)
    raw_row = struct(*classified.drop(*_PARSED_TIME_COLUMNS).columns)
    return cast_fields(
        classified.withColumn("reject", when(~is_valid, raw_row)), zero_is_missing
    )


def clean_hits(
    hits: DataFrame, zero_is_missing: bool = True, keep_rejects: bool = False
) -> DataFrame:
    """Return one typed reading per valid hit, without deduplicating.

    With ``keep_rejects``, each malformed hit also yields a row, with the raw hit in ``reject``.
    """
    return project_readings(
        with_reject_reason(exclude_dropped_hits(hits)), zero_is_missing, keep_rejects
    )
