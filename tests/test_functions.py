"""Tests for string parsing, date/time arithmetic and price arithmetic, with ANSI mode on and off."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.compare import is_close
from tickwright.functions import clock, parsing, prices


@pytest.fixture(params=[True, False], ids=["ansi", "lenient"])
def check(request, spark, setting):
    """Return a function that checks a column expression against a mapping of inputs to expected outputs."""
    setting("spark.sql.ansi.enabled", request.param)

    def check_cases(expression, cases: dict, input_type: str = "string") -> None:
        input_df = spark.createDataFrame(
            [(value,) for value in cases], f"x {input_type}"
        )
        for (value, expected), (actual,) in zip(
            cases.items(), input_df.select(expression).collect(), strict=True
        ):
            assert is_close(actual, expected), f"{value!r} gave {actual!r}"

    return check_cases


def test_parse_date_requires_valid_zero_padded_iso_date(check):
    invalid = [
        "2023-02-29",
        "2024-1-2",
        "2024-01-02 ",
        "2024-01-02\n",
        "2024-01-02T00",
        "0000-01-01",
        "２０２４-01-02",
        "",
        None,
    ]
    check(
        parsing.parse_date("x"),
        {
            "2024-02-29": date(2024, 2, 29),
            "0001-01-01": date.min,
            **dict.fromkeys(invalid),
        },
    )


def test_parse_timestamp_day_requires_fractional_seconds_and_no_time_zone(check):
    valid = ["2024-01-02T23:59:59.5", "2024-01-02T00:00:00.123456"]
    invalid = [
        "2024-01-02T23:59:59",
        "2024-01-02T23:59:59.000Z",
        "2024-01-02T24:00:00.0",
        "2024-01-02T00:00:00.1234567",
    ]
    cases = {
        **dict.fromkeys(valid, date(2024, 1, 2)),
        **dict.fromkeys([*invalid, "2024-02-30T00:00:00.0", None]),
    }
    check(parsing.parse_timestamp_day("x"), cases)


def test_parse_price_accepts_decimal_strings_and_rejects_java_specific_formats(check):
    valid = {
        "1.5": 1.5,
        " -2\t": -2.0,
        "+.5": 0.5,
        "7.": 7.0,
        "4.381e+01": 43.81,
        "NaN": math.nan,
        "-Infinity": -math.inf,
    }
    invalid = [
        "",
        ".",
        "null",
        "1,5",
        "12d",
        "0x1p3",
        "inf",
        "nan",
        "1e",
        "1 2",
        "\u00a01",
        "\x011",
        "٣",
        None,
    ]
    check(
        parsing.parse_price("x"), {**valid, "1e999": math.inf, **dict.fromkeys(invalid)}
    )


def test_parse_volume_truncates_without_precision_loss(check):
    valid = {
        "1200.0": 1200,
        "12.9": 12,
        "-12.9": -12,
        " +7.\n": 7,
        "\x0b8\f": 8,
        "-.5": 0,
        "0" * 50 + "3": 3,
        "1." + "9" * 50: 1,
    }
    large = {
        "9007199254740993.0": 2**53 + 1,
        "9223372036854775807.9": 2**63 - 1,
        "-9223372036854775808": -(2**63),
    }
    invalid = [
        "9223372036854775808",
        "1.2e3",
        "1,200",
        "1.2.3",
        ".",
        "-",
        "NaN",
        "",
        None,
    ]
    check(parsing.parse_volume("x"), {**valid, **large, **dict.fromkeys(invalid)})


def test_session_minute_counts_from_0915_including_lunch_break(check):
    minute = F.when(
        parsing.is_time_of_day("x"), clock.session_minute(parsing.second_of_day("x"))
    )
    valid = {
        "09:14:59": -1,
        "09:15:00": 0,
        "13:00:00": 225,
        "00:00:00": -555,
        "23:59:59": 884,
    }
    check(
        minute,
        {
            **valid,
            **dict.fromkeys(
                ["24:00:00", "9:15:00", "09:60:00", "09:15", "09:15:00.2", None]
            ),
        },
    )


def test_time_conversions_ignore_daylight_saving(check):
    new_york_dst_gap_time = datetime(2023, 3, 12, 2, 30)
    check(
        clock.epoch_seconds_to_timestamp(clock.to_epoch_seconds("x", F.lit(9000))),
        {date(2023, 3, 12): new_york_dst_gap_time},
        "date",
    )
    format_cases = {
        "2023-03-12 02:30:00.999999": "2023-03-12 02:30:00",
        "2023-11-05 01:30:00": "2023-11-05 01:30:00",
        None: None,
    }
    check(clock.format_to_second(F.col("x").cast("timestamp_ntz")), format_cases)
    check(clock.format_time_of_day("x"), {0: "00:00:00", 86_399: "23:59:59"}, "int")


def test_floor_to_rounds_toward_negative_infinity(check):
    check(clock.floor_to("x", 15), {-16: -30, -1: -15, 0: 0, 14: 0, 15: 15}, "int")


def test_percent_change_is_null_for_zero_or_null_start_price(check):
    cases = {
        (100.0, 125.0): 25.0,
        (0.0, 1.0): None,
        (0.0, math.nan): None,
        (None, 1.0): None,
        (math.nan, 1.0): math.nan,
    }
    check(prices.percent_change("x.a", "x.b"), cases, "struct<a: double, b: double>")


def test_weeks_run_from_monday_to_sunday():
    monday = date(2024, 1, 1)
    assert (
        clock.week_range(date(2024, 1, 7))
        == clock.week_range(monday)
        == (monday, monday)
    )
    assert clock.week_range(date(2024, 1, 10), days_back=7, days_long=4) == (
        monday,
        date(2024, 1, 5),
    )
