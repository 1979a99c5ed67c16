"""Summary statistics for an instrument over a period: volume, high and low, price range and growth.

Summaries are mergeable, so stored partial aggregates can be used instead of rescanning the underlying bars.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.feeds.bars import get_latest_bars
from tickwright.feeds.directory import get_company_types
from tickwright.functions.prices import percent_change


def summarize(time_col: str) -> list[Column]:
    """Return aggregate expressions that summarize bars or quotes.

    Times must be unique within each group, and invalid prices must already be null.
    """
    open_time = F.when(F.col("open_price").isNotNull(), F.col(time_col))
    return [
        F.count("*").alias("bar_count"),
        F.try_sum("volume").alias("total_volume"),
        F.max("high_price").alias("max_high"),
        F.min("low_price").alias("min_low"),
        F.min(time_col).alias("first_time"),
        F.max(time_col).alias("end_time"),
        F.min(open_time).alias("first_open_time"),
        F.min_by("open_price", open_time).alias("first_open_value"),
        F.max(open_time).alias("end_open_time"),
        F.max_by("open_price", open_time).alias("end_open_value"),
    ]


def merge_summaries() -> list[Column]:
    """Return aggregate expressions that merge the summaries of disjoint sets of bars."""
    return [
        F.sum("bar_count").alias("bar_count"),
        F.try_sum("total_volume").alias("total_volume"),
        *(
            F.max(name).alias(name)
            for name in ("max_high", "end_time", "end_open_time")
        ),
        *(
            F.min(name).alias(name)
            for name in ("min_low", "first_time", "first_open_time")
        ),
        F.min_by("first_open_value", "first_open_time").alias("first_open_value"),
        F.max_by("end_open_value", "end_open_time").alias("end_open_value"),
    ]


def with_percentages(summaries: DataFrame) -> DataFrame:
    """Add `price_range_percent` (lowest low to highest high) and `growth` (first open to last open)."""
    return summaries.withColumns(
        {
            "price_range_percent": percent_change("min_low", "max_high"),
            "growth": percent_change("first_open_value", "end_open_value"),
        }
    )


def compute_ticker_summaries(bars: DataFrame, companies: DataFrame) -> DataFrame:
    """Summarize all minute bars for each ticker and add its company type where available."""
    summaries = get_latest_bars(bars).groupBy("ticker").agg(*summarize("bar_time"))
    return with_percentages(summaries).join(
        get_company_types(companies), "ticker", "left"
    )
