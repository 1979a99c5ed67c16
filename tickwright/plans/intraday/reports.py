"""Reports and audits on ticks and minute bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwright.analytics import bars, sketches, ticks
from tickwright.audits import intraday as audits
from tickwright.feeds.quotes import current_quotes
from tickwright.sinks.table import Table
from tickwright.sources.archive import Archive
from tickwright.storage import create_work_folder


def latest_ticks_page(
    spark: SparkSession, data_dir: str, page_size: int = 1
) -> DataFrame:
    """Return the first page of ticks per ticker and day, newest first."""
    return ticks.get_first_page(_read_ticks(spark, data_dir), page_size)


def running_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative volume and running VWAP at each trade, per ticker and day."""
    return ticks.running_vwap(_read_ticks(spark, data_dir))


def compute_investor_order_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute buy and sell order flow by investor type, per ticker and day."""
    return ticks.compute_order_flow(_read_ticks(spark, data_dir))


def session_volume_profile(
    spark: SparkSession, data_dir: str, slot_minutes: int = 15
) -> DataFrame:
    """Compute each ticker's volume distribution over an average trading session."""
    return ticks.compute_volume_profile(_read_ticks(spark, data_dir), slot_minutes)


def ticks_asof_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trade's price change since its ticker's last completed minute bar."""
    return ticks.compute_moves_since_last_bar(
        _read_ticks(spark, data_dir), _bars(spark, data_dir)
    )


def tick_minute_bars(spark: SparkSession, data_dir: str, minutes: int = 1) -> DataFrame:
    """Aggregate ticks into OHLCV bars."""
    return bars.build_time_bars(_read_ticks(spark, data_dir), minutes)


def volume_bars(
    spark: SparkSession, data_dir: str, bar_volume: int = 50_000
) -> DataFrame:
    """Aggregate ticks into bars of approximately equal volume, per ticker and day."""
    return bars.build_volume_bars(_read_ticks(spark, data_dir), bar_volume)


def bars_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample minute bars to 5-minute, 15-minute, hourly and daily intervals."""
    return bars.resample(_bars(spark, data_dir))


def forward_fill_minute_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing minutes between bars with the last close."""
    return bars.forward_fill_minutes(_bars(spark, data_dir))


def volume_spikes(spark: SparkSession, data_dir: str, factor: int = 5) -> DataFrame:
    """Flag minute bars whose volume spikes relative to the ticker's recent volume."""
    return bars.volume_spikes(_bars(spark, data_dir), factor)


def session_realized_volatility(
    spark: SparkSession, data_dir: str, minutes: int = 5
) -> DataFrame:
    """Compute realized volatility from minute bars, per ticker and day."""
    return bars.compute_realized_volatility(_bars(spark, data_dir), minutes)


def tick_delay_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each day's ticks the live streams would retain under different watermark delays."""
    return audits.compute_delay_coverage(_read_ticks(spark, data_dir))


def bar_quote_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile minute bars with daily quotes, per company and day."""
    quotes = current_quotes(Archive(spark, data_dir).table("stock_quotes"))
    return audits.reconcile_bars_with_quotes(_bars(spark, data_dir), quotes)


def tick_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, invalid and late ticks per ticker and day."""
    return audits.audit_tick_quality(_read_ticks(spark, data_dir))


def tick_bar_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the captured ticks with the vendor's bars, per ticker and day."""
    return audits.reconcile_ticks_with_bars(
        _read_ticks(spark, data_dir), _bars(spark, data_dir)
    )


def approx_trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trade size quantiles for each ticker."""
    return sketches.estimate_trade_size_quantiles(_read_ticks(spark, data_dir))


def estimate_active_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store hourly ticker sketches and use them to estimate distinct tickers traded per hour, day and week."""
    sketch_table = Table(spark, create_work_folder(spark, "active-tickers") / "hourly")
    sketch_table.replace(
        sketches.build_hourly_ticker_sketches(_read_ticks(spark, data_dir))
    )
    return sketches.active_tickers(sketch_table.read())


def approx_busiest_tickers(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Estimate which tickers account for a large share of each day's feed traffic (heavy hitters)."""
    return sketches.estimate_busiest_tickers(_read_ticks(spark, data_dir), min_share)


def _read_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return Archive(spark, data_dir).table("stock_ticks")


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return Archive(spark, data_dir).table("minute_bars")
