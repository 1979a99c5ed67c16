"""Reports on the daily quote history: coverage, gaps, previews and weekly bars."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwright.feeds.directory import get_watchlist_entries
from tickwright.feeds.quotes import (
    QUOTE_KEY,
    current_quotes,
    clean_quotes,
    open_to_close_change,
    cast_quotes,
    filter_valid_prices,
)
from tickwright.functions.clock import week_start
from tickwright.functions.parsing import parse_date
from tickwright.functions.prices import sum_where
from tickwright.schemas import BAR_PRICE_COLUMNS, QUOTE_VALUE_COLUMNS


def compute_quote_coverage(raw_quotes: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the row and day counts, valid date range and listing status per company, including the null company."""
    listed_companies = companies.select(
        F.col("ticker").alias("company"), F.lit(True).alias("is_listed")
    )
    return (
        cast_quotes(raw_quotes)
        .groupBy(*QUOTE_KEY)
        .count()
        .groupBy("company")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("quote_date").alias("day_count"),
            F.min("quote_date").alias("first_date"),
            F.max("quote_date").alias("last_date"),
        )
        .join(listed_companies, "company", "left")
        .fillna({"is_listed": False})
    )


def preview_quotes(raw_quotes: DataFrame, row_count: int = 35) -> DataFrame:
    """Return the latest quotes with typed columns and row numbers that are independent of file read order."""
    sort_order = [
        F.desc_nulls_last("day"),
        F.asc_nulls_last("company"),
        F.asc("quote_id"),
    ]
    latest_quotes = cast_quotes(
        raw_quotes.withColumn("day", parse_date("quote_date"))
        .orderBy(*sort_order)
        .limit(row_count)
    )
    row_no = F.row_number().over(Window.orderBy(*sort_order))
    return latest_quotes.select(
        row_no.alias("row_no"), "quote_id", *QUOTE_KEY, *QUOTE_VALUE_COLUMNS
    )


def get_quotes_by_watchlist(
    raw_quotes: DataFrame, watchlists: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the current quotes for each stock watchlist from `start_date` to `end_date`, inclusive."""
    # Valid ISO dates sort lexicographically, and a string predicate is pushed down to the file scan.
    quotes_in_range = raw_quotes.where(
        F.col("quote_date").between(start_date.isoformat(), end_date.isoformat())
    )
    return (
        get_watchlist_entries(watchlists, "stock", "company")
        .join(current_quotes(quotes_in_range), "company")
        .select("list_id", *QUOTE_KEY, "open_price", "close_price", "volume")
    )


def missing_days(raw_quotes: DataFrame) -> DataFrame:
    """Find each company's gaps of consecutive missing trading days; any date with a quote is a trading day."""
    quote_keys = clean_quotes(raw_quotes).select(*QUOTE_KEY).distinct()
    date_window = Window.orderBy("quote_date")
    # One row per date, so the calendar is small enough for an unpartitioned window and a broadcast.
    calendar = (
        quote_keys.select("quote_date")
        .distinct()
        .select(
            "quote_date",
            F.row_number().over(date_window).alias("day_no"),
            F.lag("quote_date").over(date_window).alias("day_before"),
            F.lead("quote_date").over(date_window).alias("day_after"),
        )
    )
    company_window = Window.partitionBy("company").orderBy("quote_date")
    gaps = quote_keys.join(F.broadcast(calendar), "quote_date").select(
        "company",
        F.lag("day_after").over(company_window).alias("gap_start"),
        F.col("day_before").alias("gap_end"),
        (F.col("day_no") - F.lag("day_no").over(company_window) - 1).alias(
            "missing_days"
        ),
    )
    return gaps.where(F.col("missing_days") > 0)


def build_weekly_bars(quotes: DataFrame) -> DataFrame:
    """Aggregate current quotes into one OHLCV bar per company and Monday-to-Sunday week."""
    return (
        filter_valid_prices(quotes, *BAR_PRICE_COLUMNS)
        .groupBy("company", week_start("quote_date").alias("week_start"))
        .agg(
            F.min_by("open_price", "quote_date").alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            F.max_by("close_price", "quote_date").alias("close_price"),
            sum_where("volume", F.col("volume") >= 0).alias("volume"),
            F.count("*").cast("int").alias("day_count"),
        )
        .withColumn("percentage_change", open_to_close_change())
    )
