"""Date and timestamp arithmetic in UTC.

All timestamps are ``timestamp_ntz``, so results do not depend on the session time zone.
"""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    convert_timezone,
    dayofmonth,
    dayofweek,
    expr,
    lit,
    substring,
    substring_index,
    timestamp_add,
    trunc,
    try_make_timestamp_ntz,
    when,
)

from trendloom.functions.numbers import matches_pattern

EPOCH = datetime.datetime(1970, 1, 1)
DAY = datetime.timedelta(days=1)

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799

# ISO 8601 timestamp with second precision, followed by Z or a UTC offset of at most 18 hours.
ZONED_TIME = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    r"(?:Z|[+-](?:(?:0[0-9]|1[0-7]):[0-5][0-9]|18:00))"
)


def timestamp_literal(value: datetime.date) -> Column:
    """Convert a date or naive datetime to a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def seconds_since_epoch(timestamp: datetime.datetime) -> int:
    """Convert a naive UTC datetime to epoch seconds."""
    return (timestamp - EPOCH) // datetime.timedelta(seconds=1)


def duration_to_micros(duration: datetime.timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // datetime.timedelta(microseconds=1)


def duration_to_millis(duration: datetime.timedelta) -> int:
    """Convert a duration to milliseconds."""
    return duration // datetime.timedelta(milliseconds=1)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or null outside the years 1 to 9999."""
    in_range = seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
    return timestamp_add("SECOND", when(in_range, seconds), timestamp_literal(EPOCH))


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null outside the years 1 to 9999."""
    in_range = millis.between(MIN_EPOCH_SECONDS * 1000, MAX_EPOCH_SECONDS * 1000 + 999)
    return timestamp_add(
        "MILLISECOND", when(in_range, millis), timestamp_literal(EPOCH)
    )


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp. Inverse of :func:`to_epoch_micros`."""
    return timestamp_add("MICROSECOND", micros, timestamp_literal(EPOCH))


def to_epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to epoch microseconds."""
    return call_function(
        "div", timestamp - timestamp_literal(EPOCH), expr("INTERVAL '0.000001' SECOND")
    )


def millis_to_seconds(millis: Column) -> Column:
    """Convert milliseconds to seconds, truncating toward zero."""
    return call_function("div", millis, lit(1000))


def calendar_date(year: Column, month: Column, day: Column) -> Column:
    """Build a date from its parts, returning null for invalid dates such as 30 February."""
    zero = lit(0)
    return try_make_timestamp_ntz(year, month, day, zero, zero, zero).cast("date")


def date_parts(timestamp: Column) -> dict[str, Column]:
    """Extract the ``year``, ``month`` and ``day`` from a date or timestamp."""
    return {
        "year": F.year(timestamp),
        "month": F.month(timestamp),
        "day": dayofmonth(timestamp),
    }


def week_start(timestamp: Column) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return trunc(timestamp.cast("date"), "week")


def month_start(timestamp: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(timestamp.cast("date"), "month")


def format_year_month(date: Column) -> Column:
    """Format a date as a year-month string, such as ``2016-03``."""
    return substring_index(date.cast("string"), "-", 2)


def day_of_week(timestamp: Column) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(timestamp) - 1


def parse_zoned_time(text: Column) -> Column:
    """Text like ``2016-03-04T23:30:00-05:00`` as a UTC time; null for any other form."""
    valid_text = when(matches_pattern(text, ZONED_TIME), text)
    local_time = substring(valid_text, 1, 19).try_cast("timestamp_ntz")
    return convert_timezone(substring(valid_text, 20, 6), lit("UTC"), local_time)
