"""Validation, deduplication and event-time ordering of intraday ticks."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.functions.clock import to_epoch_seconds
from tickwright.functions.parsing import is_time_of_day, second_of_day
from tickwright.functions.prices import is_valid_price
from tickwright.operators.ordered import OrderedGroups

SESSION_KEY = ("ticker", "trade_date")
TRADING_ORDER = ("second", "tick_id")
TRADE_COLUMNS = ("tick_id", *SESSION_KEY, "second", "volume", "average_price")


def timed_ticks(ticks: DataFrame) -> DataFrame:
    """Keep ticks with a ticker and a valid time, and add their `second` of the day. Does not deduplicate."""
    has_ticker_and_time = F.col("ticker").isNotNull() & is_time_of_day("tick_time")
    return ticks.where(has_ticker_and_time).withColumn(
        "second", second_of_day("tick_time")
    )


def filter_valid_ticks(ticks: DataFrame) -> DataFrame:
    """Return the `timed_ticks` with a positive volume and a valid price. Does not deduplicate."""
    return timed_ticks(
        ticks.where((F.col("volume") > 0) & is_valid_price("average_price"))
    )


def trades(ticks: DataFrame, *extra_columns: str) -> DataFrame:
    """Return deduplicated valid ticks with `TRADE_COLUMNS` and any `extra_columns`.

    Rows that share a tick_id are exact duplicates, so a distinct over the selected columns is enough.
    It deduplicates within each task first and shuffles only those columns.
    """
    return filter_valid_ticks(ticks).select(*TRADE_COLUMNS, *extra_columns).distinct()


def group_trades_by_session(ticks: DataFrame) -> OrderedGroups:
    """Group deduplicated valid ticks by ticker and day, in trading order."""
    valid_ticks = filter_valid_ticks(ticks).select(*TRADE_COLUMNS)
    return OrderedGroups.of(
        valid_ticks, SESSION_KEY, TRADING_ORDER, sized_by=ticks, drop_copies=True
    )


def event_second() -> Column:
    """Return the event time of a `timed_ticks` row in wall-clock epoch seconds."""
    return to_epoch_seconds("trade_date", "second")


def trading_position() -> Column:
    """Encode `TRADING_ORDER` as one number. Unlike a struct, it lets `min_by` and `max_by` use a hash aggregate."""
    return F.col("second").cast("decimal(5, 0)") * F.lit(Decimal(2**64)) + F.col(
        "tick_id"
    )


def turnover() -> Column:
    """Return a tick's traded value: average price times volume."""
    return F.col("average_price") * F.col("volume")


def bar_aggregates(order_column: str | None = None) -> list[Column]:
    """Return the OHLCV and tick count aggregate expressions for trades within one session.

    For faster aggregation, set `order_column` to an integer column that increases with trading order.
    """
    sort_key = order_column or trading_position()
    return [
        F.min_by("average_price", sort_key).alias("open_price"),
        F.max("average_price").alias("high_price"),
        F.min("average_price").alias("low_price"),
        F.max_by("average_price", sort_key).alias("close_price"),
        F.try_sum("volume").alias("volume"),
        F.count("*").alias("tick_count"),
    ]
