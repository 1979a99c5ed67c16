"""Date and time arithmetic in the exchange's wall-clock time.

Market timestamps have no time zone. Spark's `date_trunc` and `date_format` would convert them through the
session time zone and shift them around daylight-saving transitions, so these helpers count seconds instead.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwright.functions import ColumnOrName, as_column

SECONDS_PER_DAY = 24 * 60 * 60

# Continuous trading starts at 09:15.
SESSION_START_MINUTE = 9 * 60 + 15


def session_minute(
    second_of_day: ColumnOrName, session_start: int = SESSION_START_MINUTE
) -> Column:
    """Return whole minutes since the session start (negative before it). The lunch break is not subtracted."""
    return (F.floor(as_column(second_of_day) / 60) - session_start).cast("int")


def to_epoch_seconds(day: ColumnOrName, second_of_day: ColumnOrName) -> Column:
    """Convert a date and second of day to wall-clock seconds since 1970-01-01 00:00."""
    return F.unix_date(day).cast("bigint") * SECONDS_PER_DAY + as_column(second_of_day)


def minute_of_day(timestamp: ColumnOrName) -> Column:
    """Return whole minutes since midnight for a `timestamp_ntz`."""
    return F.hour(timestamp) * 60 + F.minute(timestamp)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a `timestamp_ntz` literal from a wall-clock time; `F.lit` alone would apply the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def epoch_seconds_to_timestamp(epoch_seconds: ColumnOrName) -> Column:
    """Convert wall-clock epoch seconds, as returned by `to_epoch_seconds`, to a `timestamp_ntz`."""
    return timestamp_ntz_literal(datetime(1970, 1, 1)) + seconds(
        as_column(epoch_seconds)
    )


def seconds(count: Column | int) -> Column:
    """Convert a whole number of seconds to an interval."""
    return F.lit(count).cast("interval second")


def floor_to(value: ColumnOrName, step: Column | int) -> Column:
    """Round an integer down (toward negative infinity) to a multiple of `step`."""
    value = as_column(value)
    return value - F.pmod(value, F.lit(step))


def format_to_second(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss, truncating fractional seconds and preserving nulls."""
    return F.substring_index(as_column(timestamp).cast("string"), ".", 1)


def format_time_of_day(second_of_day: ColumnOrName) -> Column:
    """Format seconds since midnight as HH:mm:ss."""
    return F.substring_index(
        epoch_seconds_to_timestamp(second_of_day).cast("string"), " ", -1
    )


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday of the week containing `day`."""
    return F.date_sub(day, F.weekday(day))


def week_range(
    today: date, days_back: int = 0, days_long: int = 0
) -> tuple[date, date]:
    """Return the inclusive start and end dates of a range starting `days_back` days before this week's Monday.

    The range ends `days_long` days after it starts, so the defaults cover only that Monday.
    """
    start_date = today - timedelta(days=today.weekday() + days_back)
    return start_date, start_date + timedelta(days=days_long)
