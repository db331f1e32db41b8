"""Timestamp parsing, formatting and UTC date arithmetic, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Provider date formats: 2024/01/31 with an optional time and offset, or ISO 8601 in UTC.
_SLASHED_DATE = r"\d{4}/\d\d/\d\d( \d\d:\d\d:\d\d( [+-]\d{4})?)?"
_ISO_DATE = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the resolution of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def parse_timestamp(column: str) -> Column:
    """Parse a date string into a timestamp, assuming UTC unless it has an offset.

    Unsupported formats and invalid dates, such as 30 February or any date in year 0, return null.
    """
    text = F.col(column)
    with_timezone = (
        F.when(F.length(text) == len("yyyy/MM/dd"), F.concat(text, F.lit(" 00:00:00Z")))
        .when(F.length(text) == len("yyyy/MM/dd HH:mm:ss"), F.concat(text, F.lit("Z")))
        .otherwise(text)
    )
    parsed_ts = F.replace(with_timezone, F.lit("/"), F.lit("-")).try_cast(
        "timestamp_ltz"
    )
    return F.when(text.rlike(rf"\A(?!0000)({_SLASHED_DATE}|{_ISO_DATE})\z"), parsed_ts)


def floor_time(ts: Column | str, step: timedelta, origin: datetime = EPOCH) -> Column:
    """Floor ``ts`` to a ``step`` boundary aligned to ``origin``, even if it precedes ``origin``."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(
        us - F.pmod(us - to_micros(origin - EPOCH), F.lit(to_micros(step)))
    )


def shift_time(
    ts: Column | str, step: timedelta, num_steps: Column | int = 1
) -> Column:
    """Shift ``ts`` by ``num_steps`` fixed-length intervals of ``step``."""
    return F.timestamp_micros(
        F.unix_micros(ts) + F.lit(to_micros(step)).cast("long") * num_steps
    )


def elapsed(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the elapsed time from ``start`` to ``end`` as a fractional number of ``unit``."""
    return (F.unix_micros(end) - F.unix_micros(start)) / to_micros(unit)


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(ts) / to_micros(DAY)).cast("int")
    )


def utc_text(ts: Column) -> Column:
    """Format a timestamp as an ISO 8601 UTC string with second precision."""
    second_of_hour = F.pmod(F.unix_seconds(ts), F.lit(3600))
    time_parts = (utc_hour(ts), F.floor(second_of_hour / 60), second_of_hour % 60)
    formatted = F.format_string(
        "%sT%02d:%02d:%02dZ", utc_day(ts).cast("string"), *time_parts
    )
    return F.when(ts.isNotNull(), formatted)


def utc_hour(ts: Column | str) -> Column:
    """Return the UTC hour (0-23) of a timestamp."""
    return F.pmod(F.floor(F.unix_micros(ts) / to_micros(HOUR)), F.lit(24)).cast("int")


def is_weekend(day: Column | str) -> Column:
    """Return whether a date is a Saturday or Sunday."""
    return F.weekday(day) >= 5


def duration_seconds(text: Column) -> Column:
    """Parse an ISO 8601 duration such as ``PT1M30S`` into seconds.

    Only integer hours, minutes and seconds are supported; anything else returns null.
    """
    pattern = r"\APT(?=\d)(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?\z"
    seconds = F.lit(0).cast("long")
    for group in (1, 2, 3):
        digits = F.concat(F.lit("0"), F.regexp_extract(text, pattern, group))
        seconds = F.try_add(F.try_multiply(seconds, F.lit(60)), digits.try_cast("long"))
    return F.when(text.rlike(pattern), seconds)
