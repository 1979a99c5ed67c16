"""Cleaning and deduplication of vendor minute bars, which may be resent with corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.functions.prices import valid_price_or_null
from tickwright.operators.latest import keep_latest
from tickwright.schemas import BAR_PRICE_COLUMNS

BAR_KEY = ("ticker", "bar_time")


def clean_bars(bars: DataFrame) -> DataFrame:
    """Drop bars missing a ticker or time, and null out prices that aren't positive and finite."""
    has_key = F.col("ticker").isNotNull() & F.col("bar_time").isNotNull()
    return bars.where(has_key).withColumns(
        {name: valid_price_or_null(name) for name in BAR_PRICE_COLUMNS}
    )


def get_latest_bars(bars: DataFrame) -> DataFrame:
    """Return the most recently received cleaned bar per ticker and time, without merging in earlier versions."""
    return keep_latest(clean_bars(bars), BAR_KEY, ["bar_id"])
