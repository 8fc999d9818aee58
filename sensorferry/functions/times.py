"""Parsing, formatting and arithmetic for wall-clock timestamps.

All timestamps are ``timestamp_ntz``. This module avoids Spark's ``date_format``, ``date_trunc`` and
``timestampdiff`` because they convert through the session time zone, which shifts values that fall
in a daylight saving gap.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_substr,
    replace,
    right,
    rpad,
    split_part,
    substring,
    substring_index,
    trunc,
    when,
)

from sensorferry.functions.columns import to_column
from sensorferry.schema import TIME

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1)

# Supported default time zones for timestamps without an offset, as fixed UTC offsets.
ZONE_OFFSETS = {"jst": 9 * HOUR, "utc": timedelta(0)}

# A valid timestamp matches this pattern plus an optional offset. A plain cast would also accept a
# date alone, a space instead of the "T", padding and a seventh fractional digit.
_DIGITS = r"(?!0000)\d{4}-\d\d?-\d\d?T\d\d?:\d\d?:\d\d?(?:\.\d{1,6})?"
_OFFSET = r"Z|[+-](?:[01]\d|2[0-3]):?[0-5]\d"


def at(timestamp: datetime | None) -> Column:
    """Build a timestamp literal, converting timezone-aware values to UTC."""
    if timestamp is None:
        return lit(None).cast(TIME)
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return lit(timestamp.isoformat()).cast(TIME)


def wall_clock(text: Column | str) -> Column:
    """Parse a timestamp, discarding any offset. Returns null for malformed input."""
    return regexp_substr(text, lit(rf"^{_DIGITS}(?=(?:{_OFFSET})?\z)")).try_cast(TIME)


def instant(text: Column | str, default_zone: str) -> Column:
    """Parse a timestamp and normalize it to UTC. Returns null for malformed input.

    An explicit offset overrides ``default_zone``, which is ``jst`` or ``utc`` (case-insensitive).
    """
    if default_zone.lower() not in ZONE_OFFSETS:
        raise ValueError(
            f"unknown zone {default_zone!r}; expected one of {list(ZONE_OFFSETS)}"
        )
    suffix = right(text, lit(len("+09:00")))

    def parse_offset_minutes(sign: str) -> Column:
        offset = substring_index(suffix, sign, -1)
        hours = substring(offset, 1, 2)
        minutes = substring(offset, -2, 2)
        return hours.try_cast("int") * 60 + minutes.try_cast("int")

    utc_offset_minutes = (
        when(suffix.endswith("Z"), 0)
        .when(suffix.contains("+"), parse_offset_minutes("+"))
        .when(suffix.contains("-"), -parse_offset_minutes("-"))
        .otherwise(ZONE_OFFSETS[default_zone.lower()] // MINUTE)
    )
    return wall_clock(text) - lit(MINUTE) * utc_offset_minutes


def utc_to_jst(time: Column | str) -> Column:
    """Convert a timestamp from UTC to Japan Standard Time."""
    return to_column(time) + lit(ZONE_OFFSETS["jst"])


def jst_to_utc(time: Column | str) -> Column:
    """Convert a timestamp from Japan Standard Time to UTC."""
    return to_column(time) - lit(ZONE_OFFSETS["jst"])


def iso_text(time: Column | str, suffix: str = "") -> Column:
    """The time written like ``2023-01-02T09:00:00.000000``, followed by ``suffix``."""
    text = to_column(time).cast("string")
    seconds = replace(substring_index(text, ".", 1), lit(" "), lit("T"))
    fraction = rpad(split_part(text, lit("."), lit(2)), 6, "0")
    return concat(seconds, lit("."), fraction, lit(suffix))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return ((to_column(end) - to_column(start)).cast("decimal(18,6)") * 1_000_000).cast(
        "long"
    )


def to_micros(time: Column | str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(at(EPOCH), time)


def from_micros(micros: Column | str) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return at(EPOCH) + lit(MICROSECOND) * to_column(micros)


def day_of(time: Column | str) -> Column:
    """Return the date part of a timestamp."""
    return to_column(time).cast("date")


def month_of(time: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(day_of(time), "month")


def floor_time(time: Column | str, step: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``step``, measured from midnight."""
    if step < SECOND or step % SECOND or DAY % step:
        raise ValueError(
            f"the step must be whole seconds and divide a day, unlike {step}"
        )
    midnight = day_of(time).cast(TIME)
    seconds = (to_column(time) - midnight).cast("long")
    return midnight + lit(SECOND) * (seconds - seconds % (step // SECOND))
