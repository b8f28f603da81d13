"""Helpers for dates and UTC `timestamp_ntz` values, independent of the session time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    expr,
    floor,
    lit,
    regexp_replace,
    replace,
    timestamp_add,
    unix_date,
    unix_micros,
    when,
)

CLOSING_HOUR = 3

_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d\z"
_STANDARD_INSTANT_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"
)
_ISO_INSTANT_PATTERN = (
    r"^(?!0000)(\d{4})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?"
    r"(Z|[+-]\d\d(?::?\d\d)?)\z"
)


def parse_day(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format, or return null if invalid."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with `Z` or an offset into UTC, or return null if invalid.

    Spark's cast requires separators and seconds, so less common short forms are normalized first.
    """
    normalized = regexp_replace(text, _ISO_INSTANT_PATTERN, "$1-$2-$3T$4:$5:$6.$7$8")
    with_seconds = replace(normalized, lit(":."), lit(":00."))
    castable = when(text.rlike(_STANDARD_INSTANT_PATTERN), text).when(
        text.rlike(_ISO_INSTANT_PATTERN), with_seconds
    )
    return to_utc_ntz(castable.try_cast("timestamp"))


def to_utc_ntz(instant: Column) -> Column:
    """Convert a timezone-aware timestamp to a UTC `timestamp_ntz`."""
    return timestamp_add(
        "MICROSECOND", unix_micros(instant), utc_literal(datetime(1970, 1, 1))
    )


def day_column(day: date | Column) -> Column:
    """Return `day` as a column. Unlike `lit`, this supports years before 1000."""
    return day if isinstance(day, Column) else lit(day.isoformat()).cast("date")


def utc_literal(instant: datetime) -> Column:
    """Return `instant` as a UTC `timestamp_ntz` literal, treating naive datetimes as UTC."""
    if instant.tzinfo is not None:
        instant = instant.astimezone(UTC).replace(tzinfo=None)
    return lit(instant.isoformat()).cast("timestamp_ntz")


def time_slot(ts: Column, seconds: int) -> Column:
    """Return the index of the time bucket of width `seconds` that contains `ts`."""
    epoch_day = unix_date(ts.cast("date")).cast("long")
    second_of_day = (ts - ts.cast("date").cast("timestamp_ntz")).cast("long")
    return floor((epoch_day * 86_400 + second_of_day) / seconds)


def epoch_micros(ts: Column) -> Column:
    """Convert `ts` to microseconds since the Unix epoch."""
    seconds = (ts - utc_literal(datetime(1970, 1, 1))).cast("decimal(19,6)")
    return (seconds * 1_000_000).cast("long")


def millis_between(start: Column, end: Column) -> Column:
    """Return the milliseconds from `start` to `end`, rounded down."""
    return floor((end - start).cast("decimal(18,6)") * 1000).cast("long")


def is_late(arrived_at: Column, day: Column) -> Column:
    """Check whether a row arrived at or after its cutoff, `CLOSING_HOUR` on the following day."""
    next_midnight = date_add(day, 1).cast("timestamp_ntz")
    return arrived_at >= next_midnight + expr(f"INTERVAL {CLOSING_HOUR} HOURS")
