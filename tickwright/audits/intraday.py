"""Data quality audits for captured ticks and vendor minute bars, including cross-feed reconciliation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.feeds.bars import get_latest_bars
from tickwright.feeds.ticks import SESSION_KEY, trades
from tickwright.functions.clock import (
    to_epoch_seconds,
    epoch_seconds_to_timestamp,
    floor_to,
    minute_of_day,
    seconds,
)
from tickwright.functions.parsing import is_time_of_day, second_of_day
from tickwright.functions.prices import (
    is_valid_price,
    last_non_null,
    percent_change,
    valid_price_or_null,
)


def audit_tick_quality(ticks: DataFrame, late_after_seconds: int = 600) -> DataFrame:
    """Count total, distinct, invalid and late ticks per ticker and day."""
    deduplicated = ticks.groupBy(
        *SESSION_KEY,
        "tick_id",
        _arrival_delay().alias("delay"),
        is_valid_price("average_price").eqNullSafe(True).alias("has_price"),
        (F.col("volume") > 0).eqNullSafe(True).alias("has_volume"),
    ).count()
    return deduplicated.groupBy(*SESSION_KEY).agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("tick_count"),
        F.count_if(F.col("delay").isNull()).alias("bad_time_count"),
        F.count_if(~F.col("has_price")).alias("bad_price_count"),
        F.count_if(~F.col("has_volume")).alias("bad_volume_count"),
        F.count_if(F.col("delay") > seconds(late_after_seconds)).alias("late_count"),
        F.max("delay").cast("decimal(20, 6)").cast("double").alias("max_delay_seconds"),
    )


def compute_delay_coverage(
    ticks: DataFrame, limits: Sequence[int] = (5, 60, 600, 3600, 86_400)
) -> DataFrame:
    """Compute the daily fraction of ticks with a valid time that fall within each delay limit, in seconds.

    Use this to choose a stream's delay limit: a longer one retains more ticks but requires more state.
    """
    delays = (
        ticks.select("tick_id", "trade_date", F.abs(_arrival_delay()).alias("delay"))
        .dropna()
        .distinct()
    )
    counts_by_limit = [
        F.struct(
            F.lit(limit).alias("limit_seconds"),
            F.count_if(F.col("delay") <= seconds(limit)).alias("kept_count"),
        )
        for limit in limits
    ]
    return (
        delays.groupBy("trade_date")
        .agg(
            F.array(*counts_by_limit).alias("limits"), F.count("*").alias("tick_count")
        )
        .select("trade_date", F.inline("limits"), "tick_count")
        .withColumn("kept_share", F.col("kept_count") / F.col("tick_count"))
    )


def reconcile_ticks_with_bars(ticks: DataFrame, bars: DataFrame) -> DataFrame:
    """Compare minute coverage and volume between ticks and bars, per ticker and day."""
    tick_volumes = trades(ticks).select(
        "ticker",
        F.col("trade_date").alias("session_date"),
        floor_to("second", 60).alias("minute_start"),
        F.lit(True).alias("is_tick"),
        "volume",
    )
    bar_volumes = get_latest_bars(bars).select(
        "ticker",
        F.col("bar_time").cast("date").alias("session_date"),
        (minute_of_day("bar_time") * 60).alias("minute_start"),
        F.lit(False).alias("is_tick"),
        F.coalesce("volume", F.lit(0)).alias("volume"),
    )
    is_tick = F.col("is_tick")
    volume = F.col("volume").cast("decimal(19, 0)")
    minute_volumes = (
        tick_volumes.unionByName(bar_volumes)
        .groupBy("ticker", "session_date", "minute_start")
        .agg(
            F.sum(F.when(is_tick, volume)).alias("of_ticks"),
            F.sum(F.when(~is_tick, volume)).alias("of_bars"),
        )
    )
    has_ticks = F.col("of_ticks").isNotNull()
    has_bars = F.col("of_bars").isNotNull()
    return (
        minute_volumes.groupBy("ticker", "session_date")
        .agg(
            F.count_if(has_ticks & has_bars).alias("shared_minutes"),
            F.count_if(~has_bars).alias("tick_only_minutes"),
            F.count_if(~has_ticks).alias("bar_only_minutes"),
            F.coalesce(F.sum("of_ticks"), F.lit(0))
            .try_cast("bigint")
            .alias("tick_volume"),
            F.coalesce(F.sum("of_bars"), F.lit(0))
            .try_cast("bigint")
            .alias("bar_volume"),
        )
        .withColumn("capture_ratio", F.try_divide("tick_volume", "bar_volume"))
    )


def reconcile_bars_with_quotes(bars: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compare each ticker's daily bar aggregates with its current daily quote to detect drift between the feeds."""
    daily_bars = (
        get_latest_bars(bars)
        .groupBy("ticker", F.col("bar_time").cast("date").alias("session_date"))
        .agg(
            last_non_null("close_price", "bar_time").alias("bar_close"),
            F.try_sum("volume").alias("bar_volume"),
        )
    )
    daily_quotes = quotes.select(
        F.col("company").alias("ticker"),
        F.col("quote_date").alias("session_date"),
        valid_price_or_null("close_price").alias("quote_close"),
        F.col("volume").alias("quote_volume"),
    )
    return daily_bars.join(
        daily_quotes, ["ticker", "session_date"], "left"
    ).withColumns(
        {
            "close_gap_percent": percent_change("quote_close", "bar_close"),
            "volume_ratio": F.try_divide("bar_volume", "quote_volume"),
        }
    )


def _arrival_delay() -> Column:
    """Return the interval from a tick's event time to its arrival, or null if its time is invalid."""
    traded_at = epoch_seconds_to_timestamp(
        to_epoch_seconds("trade_date", second_of_day("tick_time"))
    )
    return F.when(is_time_of_day("tick_time"), F.col("received_at") - traded_at)
