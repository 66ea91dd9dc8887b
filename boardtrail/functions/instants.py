"""ISO-8601 timestamp and UTC date helpers, all independent of the session time zone."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    date_sub,
    datediff,
    floor,
    lit,
    overlay,
    replace,
    timestamp_add,
    timestamp_seconds,
    to_timestamp_ntz,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

_DATE = r"\d{4}-\d\d-\d\d"
_TIME = r"T\d\d:\d\d:\d\d(?:\.\d+)?"
_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


@cache
def parse_instant(column: str) -> Column:
    """Parse an ISO-8601 string as a timestamp, or null if invalid. Values without an offset are treated as UTC.

    The format is validated first because a plain cast also accepts a bare year or a time of day.
    """
    text = col(column)

    def matches_format(pattern: str) -> Column:
        return text.rlike(rf"\A{pattern}\z")

    normalized = (
        when(matches_format(_DATE + _TIME + _OFFSET), text)
        .when(matches_format(_DATE + _TIME), concat(text, lit("Z")))
        .when(
            matches_format(rf"{_DATE}T\d\d:\d\d{_OFFSET}"),
            overlay(text, lit(":00"), 17, 0),
        )
        .when(matches_format(rf"{_DATE}T\d\d:\d\d"), concat(text, lit(":00Z")))
        .when(matches_format(_DATE), concat(text, lit("T00:00:00Z")))
    )
    return normalized.try_cast("timestamp_ltz")


def format_instant(instant: Column | str) -> Column:
    """Format a timestamp as an ISO-8601 string in UTC with microsecond precision."""
    utc_timestamp = timestamp_add(
        "MICROSECOND", unix_micros(instant), to_timestamp_ntz(lit("1970-01-01"))
    )
    return concat(
        replace(utc_timestamp.cast("string"), lit(" "), lit("T")), lit("+00:00")
    )


def utc_date(instant: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(instant) / 86_400).cast("int"))


def utc_hour(instant: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(floor(unix_seconds(instant) / 3_600) * 3_600)


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(day, weekday(day))


def days_between(start_date: Column | str, end_date: Column | str) -> Column:
    """Return ``end_date`` minus ``start_date``, in days."""
    return datediff(end_date, start_date).cast("bigint")
