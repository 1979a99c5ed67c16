"""Approximate aggregations over the tick feed using mergeable, bounded-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.feeds.ticks import timed_ticks
from tickwright.functions.clock import (
    to_epoch_seconds,
    epoch_seconds_to_timestamp,
    floor_to,
    week_start,
)

_QUANTILES = {"volume_p50": 0.5, "volume_p90": 0.9, "volume_p99": 0.99}
_LARGEST_EXACT_DOUBLE = 2**53


def estimate_trade_size_quantiles(
    ticks: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate each ticker's p50, p90 and p99 volume with a relative rank error of at most `rank_error`."""
    valid_ticks = ticks.where(
        F.col("ticker").isNotNull() & (F.col("volume") > 0)
    ).select("tick_id", "ticker", "volume")
    estimates = F.percentile_approx(
        "volume", list(_QUANTILES.values()), math.ceil(1 / rank_error)
    )
    quantiles = (
        valid_ticks.distinct()
        .groupBy("ticker")
        .agg(F.count("*").alias("tick_count"), estimates.alias("estimates"))
        .select(
            "ticker", "tick_count", F.posexplode("estimates").alias("which", "estimate")
        )
    )
    # The sketch stores doubles, which lose precision above 2^53, so map those estimates back to observed volumes.
    large_volumes = (
        valid_ticks.where(F.col("volume") >= _LARGEST_EXACT_DOUBLE)
        .groupBy(
            "ticker",
            F.col("volume").cast("double").try_cast("bigint").alias("estimate"),
        )
        .agg(F.min("volume").alias("exact"))
    )
    volume = F.coalesce("exact", "estimate")
    return (
        quantiles.join(large_volumes, ["ticker", "estimate"], "left")
        .groupBy("ticker", "tick_count")
        .agg(
            *(
                F.max(F.when(F.col("which") == i, volume)).alias(name)
                for i, name in enumerate(_QUANTILES)
            )
        )
    )


def build_hourly_ticker_sketches(ticks: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Build an exact row count and a HyperLogLog sketch of tickers per hour; the default error is under 1%."""
    sketch = F.hll_sketch_agg(F.xxhash64("ticker"), lg_config_k)
    return (
        timed_ticks(ticks)
        .groupBy("trade_date", floor_to("second", 3600).alias("start"))
        .agg(F.count("*").alias("row_count"), sketch.alias("tickers"))
        .select(
            epoch_seconds_to_timestamp(to_epoch_seconds("trade_date", "start")).alias(
                "hour_start"
            ),
            "row_count",
            "tickers",
        )
    )


def active_tickers(hourly_sketches: DataFrame) -> DataFrame:
    """Estimate the distinct ticker count per hour, day and week by merging the hourly sketches."""
    day = F.col("hour_start").cast("date")
    period_starts = {"hour": F.col("hour_start"), "day": day, "week": week_start(day)}
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            start.cast("timestamp_ntz").alias("period_start"),
        )
        for grain, start in period_starts.items()
    ]
    return (
        hourly_sketches.select(F.inline(F.array(*periods)), "row_count", "tickers")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("tickers")).alias("ticker_estimate"),
        )
    )


def estimate_busiest_tickers(ticks: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find tickers with at least `min_share` of a day's rows, using one frequent-items sketch per day.

    The sketch overcounts by at most a fifth of `min_share` and never undercounts, so there are no
    false negatives.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(20 / min_share)
    daily_top_k = (
        ticks.where(F.col("ticker").isNotNull())
        .groupBy("trade_date")
        .agg(
            F.count("*").alias("day_rows"),
            F.expr(f"approx_top_k(ticker, {top_k}, {max_items_tracked})").alias(
                "busiest"
            ),
        )
    )
    estimates = daily_top_k.select(
        "trade_date", F.inline("busiest").alias("ticker", "row_estimate"), "day_rows"
    )
    return estimates.where(F.col("row_estimate") / F.col("day_rows") >= min_share)
