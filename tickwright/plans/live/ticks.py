"""Stateful streaming queries over recorded ticks, replayed in arrival order as bounded micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwright.feeds.quotes import current_quotes
from tickwright.sources.archive import Archive
from tickwright.sources.replay import stream_in_order, create_aligned_streams
from tickwright.storage import create_work_folder
from tickwright.streaming.alerts import PriceAlertTable
from tickwright.streaming.bursts import TradeBurstTable
from tickwright.streaming.ticks import (
    FLAGGED_TICK_SCHEMA,
    DOWNSAMPLED_TICK_SCHEMA,
    start_bar_check,
    start_downsampling,
)
from tickwright.streaming.windows import (
    WindowTable,
    aggregate_price_bars,
    aggregate_sector_flow,
)

_TICK_COLUMNS = (
    "tick_id",
    "ticker",
    "trade_date",
    "tick_time",
    "volume",
    "average_price",
    "received_at",
)
_BAR_COLUMNS = (
    "bar_id",
    "ticker",
    "bar_time",
    "low_price",
    "high_price",
    "received_at",
)


def deduplicate_tick_stream_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the tick stream to one tick per ticker and session minute."""
    work_dir = create_work_folder(spark, "minute-ticks")
    start_downsampling(
        _read_tick_stream(spark, data_dir), work_dir / "ticks", work_dir / "checkpoint"
    ).awaitTermination()
    return spark.read.schema(DOWNSAMPLED_TICK_SCHEMA).parquet(work_dir / "ticks")


def stream_ohlcv_bars(
    spark: SparkSession, data_dir: str, minutes: int = 5
) -> DataFrame:
    """Aggregate the tick stream into OHLCV bars, handling duplicate and out-of-order ticks."""
    work_dir = create_work_folder(spark, "live-bars")
    bars = WindowTable(spark, work_dir / "bars", key="ticker", minutes=minutes)
    bars.start(
        aggregate_price_bars(_read_tick_stream(spark, data_dir), minutes),
        work_dir / "checkpoint",
    ).awaitTermination()
    return bars.read()


def stream_sliding_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate buy and sell order flow per company type over a 15-minute sliding window."""
    archive = Archive(spark, data_dir)
    work_dir = create_work_folder(spark, "live-flow")
    flows = WindowTable(spark, work_dir / "flows", key="company_type")
    ticks = _read_tick_stream(spark, data_dir, "order_type")
    windows = aggregate_sector_flow(
        ticks, archive.table("companies"), sized_by=archive.table("stock_ticks")
    )
    flows.start(windows, work_dir / "checkpoint").awaitTermination()
    return flows.read()


def stream_trade_bursts(
    spark: SparkSession, data_dir: str, max_gap_seconds: int = 120
) -> DataFrame:
    """Sessionize each ticker's live ticks into bursts separated by inactivity gaps."""
    work_dir = create_work_folder(spark, "trade-bursts")
    bursts = TradeBurstTable(
        spark, work_dir / "bursts", work_dir / "checkpoint", max_gap_seconds
    )
    bursts.start(_read_tick_stream(spark, data_dir)).awaitTermination()
    return bursts.read()


def stream_tick_bar_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the tick and bar streams and flag trades priced outside their bar's low-high range."""
    archive = Archive(spark, data_dir)
    work_dir = create_work_folder(spark, "bar-check")
    feeds = archive.table("stock_ticks").select(*_TICK_COLUMNS), archive.table(
        "minute_bars"
    ).select(*_BAR_COLUMNS)
    start_bar_check(
        *create_aligned_streams(*feeds), work_dir / "flagged", work_dir / "checkpoint"
    ).awaitTermination()
    return spark.read.schema(FLAGGED_TICK_SCHEMA).parquet(work_dir / "flagged")


def stream_price_alerts(
    spark: SparkSession, data_dir: str, min_move_percent: float = 5.0
) -> DataFrame:
    """Emit an alert for each trade priced far from its company's previous close. Input order does not matter."""
    archive = Archive(spark, data_dir)
    work_dir = create_work_folder(spark, "price-alerts")
    alerts = PriceAlertTable(spark, work_dir / "alerts", min_move_percent)
    quotes = current_quotes(archive.table("stock_quotes"))
    alerts.start(
        archive.stream("stock_ticks"), quotes, work_dir / "checkpoint"
    ).awaitTermination()
    return alerts.read()


def _read_tick_stream(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return stream_in_order(
        Archive(spark, data_dir)
        .table("stock_ticks")
        .select(*_TICK_COLUMNS, *extra_columns)
    )
