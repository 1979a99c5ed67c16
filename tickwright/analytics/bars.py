"""Build price bars from ticks, and resample, forward-fill and screen the vendor's minute bars."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwright.feeds.bars import BAR_KEY, get_latest_bars
from tickwright.feeds.ticks import (
    SESSION_KEY,
    bar_aggregates,
    trades,
    group_trades_by_session,
)
from tickwright.functions.clock import (
    to_epoch_seconds,
    epoch_seconds_to_timestamp,
    floor_to,
    format_time_of_day,
    minute_of_day,
)
from tickwright.functions.prices import earliest, last_non_null
from tickwright.operators.ordered import OrderedGroups
from tickwright.operators.segments import number_segments


def build_time_bars(ticks: DataFrame, interval_minutes: int = 1) -> DataFrame:
    """Aggregate ticks into OHLCV bars per ticker, with intervals aligned to midnight."""
    bar_time = epoch_seconds_to_timestamp(
        to_epoch_seconds("trade_date", "start")
    ).alias("bar_time")
    grouped_trades = trades(ticks).groupBy(
        *SESSION_KEY, floor_to("second", 60 * interval_minutes).alias("start")
    )
    bars = grouped_trades.agg(F.struct(*bar_aggregates()).alias("bar"))
    return bars.select("ticker", bar_time, "bar.*")


def build_volume_bars(ticks: DataFrame, bar_volume: int = 50_000) -> DataFrame:
    """Split each ticker's daily trades into bars that close once they reach `bar_volume` shares."""
    first_time = format_time_of_day(F.min("second"))
    last_time = format_time_of_day(F.max("second"))
    return (
        number_segments(group_trades_by_session(ticks), "volume", bar_volume)
        .groupBy(*SESSION_KEY, F.col("segment_no").cast("int").alias("bar_no"))
        .agg(
            first_time.alias("first_time"),
            last_time.alias("last_time"),
            *bar_aggregates("fill_before"),
        )
        .withColumn("is_full", F.col("volume") >= bar_volume)
    )


def resample(
    bars: DataFrame, resolutions: Sequence[int] = (5, 15, 60, 1440)
) -> DataFrame:
    """Resample minute bars to each of `resolutions` (in minutes), with intervals aligned to midnight.

    Bars are pre-aggregated to the greatest common divisor of the resolutions, so only that
    smaller DataFrame is exploded per resolution.
    """
    base_start = floor_to(minute_of_day("bar_time"), math.gcd(*resolutions))
    base_bars = (
        get_latest_bars(bars)
        .groupBy(
            "ticker",
            F.col("bar_time").cast("date").alias("day"),
            base_start.alias("minute"),
        )
        .agg(*_rollup_aggregates(order="bar_time"), F.count("*").alias("bar_count"))
    )
    period_start = _minute_to_timestamp(
        "day", floor_to("minute", F.col("resolution_minutes"))
    )
    return (
        base_bars.withColumn(
            "resolution_minutes", F.explode(F.lit(sorted(set(resolutions))))
        )
        .groupBy("ticker", "resolution_minutes", period_start.alias("period_start"))
        .agg(*_rollup_aggregates(order="minute"), F.sum("bar_count").alias("bar_count"))
    )


def forward_fill_minutes(bars: DataFrame) -> DataFrame:
    """Return one row per minute from each ticker's first to last bar of the day, forward-filling the close."""
    traded_minutes = (
        get_latest_bars(bars)
        .where(F.col("close_price").isNotNull())
        .groupBy(
            "ticker",
            F.col("bar_time").cast("date").alias("day"),
            minute_of_day("bar_time").alias("minute"),
        )
        .agg(
            F.max_by("close_price", "bar_time").alias("close_price"),
            F.try_sum(F.coalesce("volume", F.lit(0))).alias("volume"),
        )
    )
    minute = F.col("minute")
    stale_minutes = F.col("stale_minutes")
    gap_minutes = (
        F.lead(minute).over(Window.partitionBy("ticker", "day").orderBy(minute))
        - minute
        - 1
    )
    return (
        traded_minutes.withColumn("quiet_after", F.coalesce(gap_minutes, F.lit(0)))
        .withColumn("stale_minutes", F.explode(F.sequence(F.lit(0), "quiet_after")))
        .select(
            "ticker",
            _minute_to_timestamp("day", minute + stale_minutes).alias("minute_time"),
            "close_price",
            F.when(stale_minutes == 0, F.col("volume")).otherwise(0).alias("volume"),
            stale_minutes,
        )
    )


def compute_realized_volatility(
    bars: DataFrame, interval_minutes: int = 5
) -> DataFrame:
    """Compute daily realized volatility per ticker, in percent: the square root of summed squared log returns.

    Returns are computed between the closes of intervals with trades. The intervals are long enough
    to remove most bid-ask bounce.
    """
    session_window = Window.partitionBy("ticker", "session_date").orderBy("period")
    log_return = F.log("close") - F.log(F.lag("close").over(session_window))
    return (
        get_latest_bars(bars)
        .where(F.col("close_price").isNotNull())
        .withColumn("period", floor_to(minute_of_day("bar_time"), interval_minutes))
        .groupBy(
            "ticker", F.col("bar_time").cast("date").alias("session_date"), "period"
        )
        .agg(F.max_by("close_price", "bar_time").alias("close"))
        .withColumn("square", log_return**2)
        .groupBy("ticker", "session_date")
        .agg(
            F.count("square").alias("return_count"),
            (F.sqrt(F.sum("square")) * 100).alias("volatility_percent"),
        )
    )


def volume_spikes(bars: DataFrame, factor: int = 5, lookback: int = 20) -> DataFrame:
    """Return bars with more than `factor` times the mean volume of their ticker's previous `lookback` bars."""
    valid_bars = (
        get_latest_bars(bars).where(F.col("volume") >= 0).select(*BAR_KEY, "volume")
    )
    # Decimals keep the sum and the comparison exact for any 64-bit volumes.
    volume = F.col("volume").cast("decimal(19, 0)")
    recent_volume = F.col("recent_volume")
    ticker_groups = OrderedGroups.of(
        valid_bars, ["ticker"], ["bar_time"], sized_by=bars
    )
    return (
        ticker_groups.preceding_sum("recent_volume", volume, lookback)
        .result()
        .where((recent_volume > 0) & (volume * lookback > recent_volume * factor))
        .select(
            *BAR_KEY,
            "volume",
            (recent_volume.cast("double") / lookback).alias("baseline_volume"),
        )
        .withColumn("spike_ratio", F.col("volume") / F.col("baseline_volume"))
    )


def _rollup_aggregates(order: str) -> list[Column]:
    return [
        earliest("open_price", order).alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        last_non_null("close_price", order).alias("close_price"),
        F.try_sum("volume").alias("volume"),
    ]


def _minute_to_timestamp(date_col: str, minute: Column) -> Column:
    return epoch_seconds_to_timestamp(to_epoch_seconds(date_col, minute * 60))
