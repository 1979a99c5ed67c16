"""Technical indicators over each company's time series of current quotes. Calendar gaps are ignored."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickwright.feeds.quotes import QUOTE_KEY, filter_valid_prices
from tickwright.functions.prices import percent_change
from tickwright.operators.series import (
    to_padded_matrix,
    collect_series,
    split_into_blocks,
)


def compute_rolling_volatility(quotes: DataFrame, window_size: int = 20) -> DataFrame:
    """Compute adjusted returns and their rolling sample standard deviation, which is null until the window is full."""
    daily_return = percent_change(
        F.lag("adj_close").over(_company_window()), "adj_close"
    )
    returns = filter_valid_prices(quotes, "adj_close").select(
        *QUOTE_KEY, daily_return.alias("return_percent")
    )
    is_full_window = (
        F.count("return_percent").over(_trailing_window(window_size)) == window_size
    )
    return returns.withColumn(
        "volatility",
        F.when(
            is_full_window,
            F.stddev_samp("return_percent").over(_trailing_window(window_size)),
        ),
    )


def find_moving_average_crossovers(
    quotes: DataFrame,
    short_period: int = 5,
    long_period: int = 20,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Find the days on which the short moving average of the close crosses the long moving average.

    Averages within the relative `tolerance` of each other have a null direction, so rounding errors
    on a flat price never trigger a crossover.
    """
    spread = F.col("short_average") - F.col("long_average")
    threshold = tolerance * F.col("long_average")
    previous_direction = F.last("direction", ignorenulls=True).over(
        _company_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        filter_valid_prices(quotes, "close_price")
        .withColumns(
            {
                "short_average": _simple_moving_average(short_period),
                "long_average": _simple_moving_average(long_period),
            }
        )
        .withColumn(
            "direction",
            F.when(spread > threshold, "up").when(spread < -threshold, "down"),
        )
        .withColumn("earlier_direction", previous_direction)
        .where(F.col("direction") != F.col("earlier_direction"))
        .select(*QUOTE_KEY, "direction", "short_average", "long_average")
    )


def compute_max_drawdown(quotes: DataFrame) -> DataFrame:
    """Compute each company's maximum drawdown in adjusted close, with its peak, trough and recovery dates."""
    price = F.col("adj_close")
    peak = F.col("peak")
    day = F.col("quote_date")
    drawdown = F.try_divide(peak - price, peak) * 100
    trough_sort_key = F.struct(
        (-drawdown).alias("depth"), day.alias("day"), peak.alias("peak")
    )
    quotes_with_trough = (
        filter_valid_prices(quotes, "adj_close")
        .withColumn("peak", F.max(price).over(_company_window()))
        .withColumn(
            "trough", F.min(trough_sort_key).over(Window.partitionBy("company"))
        )
    )
    trough = F.col("trough")
    has_drawdown = trough["depth"] < 0
    return quotes_with_trough.groupBy("company").agg(
        F.max(drawdown).alias("drawdown_percent"),
        F.min(F.when(has_drawdown & (price == trough["peak"]), day)).alias("peak_date"),
        F.min(F.when(has_drawdown, trough["day"])).alias("trough_date"),
        F.min(
            F.when(
                has_drawdown & (day > trough["day"]) & (price >= trough["peak"]), day
            )
        ).alias("recovery_date"),
    )


def detect_adjustment_events(
    quotes: DataFrame, tolerance: float = 0.001, min_split_ratio: float = 1.25
) -> DataFrame:
    """Detect dividends and splits from changes in the adjustment factor (adjusted close / close)."""
    factor = F.try_divide("adj_close", "close_price")
    ratio = F.col("factor_ratio")
    factor_ratios = filter_valid_prices(quotes, "close_price", "adj_close").select(
        *QUOTE_KEY,
        F.lag("quote_date").over(_company_window()).alias("previous_date"),
        F.try_divide(factor, F.lag(factor).over(_company_window())).alias(
            "factor_ratio"
        ),
    )
    event_kind = (
        F.when(ratio >= min_split_ratio, "split")
        .when(ratio > 1, "dividend")
        .otherwise("reverse")
    )
    return factor_ratios.where(F.abs(ratio - 1) > tolerance).withColumn(
        "event_kind", event_kind
    )


def macd(
    quotes: DataFrame, fast_span: int = 12, slow_span: int = 26, signal_span: int = 9
) -> DataFrame:
    """Compute the fast and slow exponential moving averages (EMAs) of the close, the MACD and its signal line.

    An EMA is recursive, so it cannot be expressed as a window frame. Each task instead iterates over
    time steps, vectorized across a batch of companies.
    """

    def compute_macd_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_into_blocks(batches):
            closes, valid_mask = to_padded_matrix(batch)
            fast_ema = _exponential_moving_average(closes, fast_span)
            slow_ema = _exponential_moving_average(closes, slow_span)
            yield pa.record_batch(
                {
                    "company": batch["company"].take(np.nonzero(valid_mask)[0]),
                    "quote_date": batch["days"].flatten().cast(pa.date32()),
                    "fast_average": fast_ema[valid_mask],
                    "slow_average": slow_ema[valid_mask],
                    "macd": (fast_ema - slow_ema)[valid_mask],
                    "signal_line": _exponential_moving_average(
                        fast_ema - slow_ema, signal_span
                    )[valid_mask],
                }
            )

    series = collect_series(
        filter_valid_prices(quotes, "close_price"), *QUOTE_KEY, "close_price"
    )
    return series.mapInArrow(
        compute_macd_batches,
        "company string, quote_date date, fast_average double, slow_average double, macd double, signal_line double",
    )


def _exponential_moving_average(values: np.ndarray, span: int) -> np.ndarray:
    ema = values.copy()
    for step in range(1, values.shape[1]):
        previous_ema = ema[:, step - 1]
        ema[:, step] = previous_ema + (values[:, step] - previous_ema) * 2 / (span + 1)
    return ema


def _company_window() -> WindowSpec:
    return Window.partitionBy("company").orderBy("quote_date")


def _trailing_window(window_size: int) -> WindowSpec:
    return _company_window().rowsBetween(1 - window_size, Window.currentRow)


def _simple_moving_average(window_size: int) -> Column:
    return F.when(
        F.row_number().over(_company_window()) >= window_size,
        F.avg("close_price").over(_trailing_window(window_size)),
    )
