"""Check reports against hand-calculated results on a small synthetic dataset."""

import math
from datetime import date, datetime, timedelta

import pytest

from tests.archives import write_archive
from tests.compare import is_close, collect_sorted_tuples
from tickwright.plans.catalog import all_plans

DAY = date(2023, 12, 11)
TEN = datetime(2023, 12, 11, 10)

EXPECTED = {
    "watchlist_performance": [(1, DAY, 2, 5.0, -10.0, "A")],
    "watchlist_unknown_entries": [
        ("coin", "A", 1, None),
        ("stock", " b", 2, "B"),
        ("stock", "GONE", 1, None),
    ],
    "quotes_restated_since": [("A", DAY, 110.0, 120.0, 1000, 1200)],
    "session_realized_volatility": [
        ("A", DAY, 2, 100 * math.sqrt(2) * math.log(1.25)),
        ("BARS", DAY, 0, None),
    ],
    "tick_delay_coverage": [
        (DAY, limit, covered, 2, covered / 2)
        for limit, covered in [(5, 1), (60, 1), (600, 2), (3600, 2), (86_400, 2)]
    ],
    "bar_quote_reconcile": [
        ("A", DAY, 150.0, 300, 120.0, 1200, 25.0, 0.25),
        ("BARS", DAY, 1.0, 100, None, None, None, None),
    ],
    "tick_bar_reconcile": [
        ("A", DAY, 0, 0, 3, 0, 300, 0.0),
        ("BARS", DAY, 0, 0, 1, 0, 100, 0.0),
        ("TICKS", DAY, 0, 1, 0, None, 0, None),
    ],
}


@pytest.fixture(scope="module")
def small_dir(tmp_path_factory):
    quotes = [
        ("A", "110", "1000", 0),
        ("A", "120", "1200", 5),
        ("B", "90", "1", 0),
        ("C", "135", "1", 0),
    ]
    bars = [("A", 0, 96.0), ("A", 5, 120.0), ("A", 10, 150.0), ("BARS", 0, 1.0)]
    stock_entries = [
        (1, "A"),
        (1, "B"),
        (1, " b"),
        (2, " b"),
        (2, "GONE"),
        (2, "TICKS"),
        (2, "BARS"),
    ]
    return write_archive(
        tmp_path_factory.mktemp("small"),
        companies=[("A", None, None)],
        watchlists=[
            *((list_id, "stock", symbol) for list_id, symbol in stock_entries),
            (3, "coin", "A"),
        ],
        stock_quotes=[
            (
                quote_id,
                company,
                str(DAY),
                "100",
                None,
                None,
                close,
                close,
                volume,
                TEN + timedelta(days=days_late),
            )
            for quote_id, (company, close, volume, days_late) in enumerate(quotes)
        ],
        minute_bars=[
            (
                bar_id,
                ticker,
                DAY,
                TEN + timedelta(minutes=minute),
                *[price] * 4,
                100,
                TEN,
            )
            for bar_id, (ticker, minute, price) in enumerate(bars)
        ],
        stock_ticks=[
            (
                delay,
                "TICKS",
                DAY,
                "10:00:00",
                None,
                None,
                2**62,
                1.0,
                None,
                None,
                TEN + timedelta(seconds=delay),
            )
            for delay in (5, 61)
        ],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_result(spark, small_dir, name):
    actual = collect_sorted_tuples(all_plans()[name](spark, small_dir))
    assert is_close(actual, EXPECTED[name]), actual
