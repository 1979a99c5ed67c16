"""Strict parsers for vendor strings. Values that don't match the expected format become null.

Spark's casts are too lenient (accepting "2024-1-2", "12d" and "inf") and, for volumes, too strict
(rejecting "1200.0"), so each cast is guarded by a regex.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwright.functions import ColumnOrName, as_column

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_NUMBER_PATTERN = r"(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"


def parse_date(text: ColumnOrName) -> Column:
    """Parse a date in strict yyyy-MM-dd format."""
    text = as_column(text)
    return F.when(_full_match(text, _DATE_PATTERN), text.try_cast("date"))


def parse_timestamp_day(text: ColumnOrName) -> Column:
    """Extract the date from a yyyy-MM-ddTHH:mm:ss.f string with one to six fractional digits and no time zone."""
    date_text = F.regexp_extract(
        text, rf"\A({_DATE_PATTERN})T{_TIME_PATTERN}\.\d{{1,6}}\z", 1
    )
    return date_text.try_cast("date")


def is_time_of_day(text: ColumnOrName) -> Column:
    """Check whether a string is exactly HH:mm:ss, from 00:00:00 to 23:59:59. Null input returns null."""
    return _full_match(as_column(text), _TIME_PATTERN)


def second_of_day(time_text: ColumnOrName) -> Column:
    """Convert a string already validated by `is_time_of_day` to seconds since midnight."""
    hour, minute, second = (
        F.substring(time_text, start, 2).try_cast("int") for start in (1, 4, 7)
    )
    return hour * 3600 + minute * 60 + second


def parse_price(text: ColumnOrName) -> Column:
    """Parse a decimal string as a double, allowing surrounding whitespace, signs, exponents, NaN and Infinity."""
    text = as_column(text)
    return F.when(
        _full_match(text, rf"\s*[+-]?(?:{_NUMBER_PATTERN}|NaN|Infinity)\s*"),
        text.try_cast("double"),
    )


def parse_volume(text: ColumnOrName) -> Column:
    """Parse the integer part of a trimmed decimal string with no exponent, or return null if it overflows 64 bits.

    The value is never cast to a double, so volumes above 2^53 do not lose precision.
    """
    text = as_column(text)
    integer_part = F.substring_index(text, ".", 1).try_cast("bigint")
    has_integer_part = _full_match(text, r"\s*[+-]?\d++(?:\.\d*+)?\s*")
    return F.when(has_integer_part, integer_part).when(
        _full_match(text, r"\s*[+-]?\.\d++\s*"), 0
    )


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")
