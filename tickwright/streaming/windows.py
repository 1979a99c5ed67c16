"""Windowed aggregations over the live tick feed, maintained incrementally in a table.

The queries run in update mode: a window is written on its first tick and updated as more arrive,
so the day's last windows never wait for a later tick to advance the watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwright.feeds.directory import UNKNOWN_TYPE, get_company_types
from tickwright.feeds.ticks import bar_aggregates
from tickwright.functions.clock import SECONDS_PER_DAY, timestamp_ntz_literal, seconds
from tickwright.functions.prices import sum_where
from tickwright.operators.joins import lookup_join
from tickwright.operators.latest import keep_latest
from tickwright.session import cached
from tickwright.sinks.table import Table
from tickwright.streaming.event_time import (
    MAX_DISORDER_SECONDS,
    get_deduplicated_live_trades,
    to_clock_time,
)
from tickwright.streaming.launch import SKIP_EMPTY_BATCHES, stream_to_batches


def aggregate_price_bars(ticks: DataFrame, minutes: int = 5) -> DataFrame:
    """Aggregate a tick stream into OHLCV bars per ticker and tumbling window."""
    bars = (
        get_deduplicated_live_trades(ticks)
        .groupBy("ticker", F.window("event_time", _format_duration(minutes)))
        .agg(*bar_aggregates())
    )
    return _with_window_start(bars)


def aggregate_sector_flow(
    ticks: DataFrame,
    companies: DataFrame,
    minutes: int = 15,
    slide_minutes: int = 5,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Aggregate a tick stream into tick counts and buy and sell volumes per company type and sliding window.

    `sized_by` optionally supplies historical ticks to detect skewed tickers if `companies` is too large to broadcast.
    """
    enriched_trades = lookup_join(
        get_deduplicated_live_trades(ticks, "order_type"),
        get_company_types(companies),
        ["ticker"],
        "left",
        sized_by,
    )
    flows = enriched_trades.groupBy(
        F.coalesce("company_type", F.lit(UNKNOWN_TYPE)).alias("company_type"),
        F.window("event_time", f"{minutes} minutes", _format_duration(slide_minutes)),
    ).agg(
        F.count("*").alias("tick_count"),
        sum_where("volume", F.col("order_type") == "Buy").alias("buy_volume"),
        sum_where("volume", F.col("order_type") == "Sell").alias("sell_volume"),
    )
    return _with_window_start(flows)


class WindowTable:
    """A table of windowed aggregates, with one row per `key` and `window_start`.

    A window is closed once no live tick can update it, and is never rewritten. Only the few open
    windows are overwritten with each batch. `minutes` must be at least the window duration.
    """

    _OPEN = "open"

    def __init__(self, spark: SparkSession, path: str, key: str, minutes: int = 15):
        self._table = Table(spark, path, partition_by="closed_by")
        self._keys = [key, "window_start"]
        self._open_seconds = 60 * minutes + MAX_DISORDER_SECONDS + 1

    def start(
        self, windows: DataFrame, checkpoint: str, every: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that upserts each window whenever it changes."""
        self._table.create(windows.withColumn("closed_by", F.lit(self._OPEN)).schema)
        return stream_to_batches(
            windows, self._store, checkpoint, every, "update", SKIP_EMPTY_BATCHES
        )

    def read(self) -> DataFrame:
        """Return all stored windows, including open ones."""
        return self._table.read().drop("closed_by")

    def _store(self, updated_windows: DataFrame, batch_name: str) -> None:
        """Merge a batch of updated windows into the table.

        A retry also reprocesses the windows closed by its earlier attempt. `tick_count` increases
        monotonically, so it identifies the latest version of each window.
        """
        open_windows = (
            self._table.read()
            .where(F.col("closed_by").isin(self._OPEN, batch_name))
            .drop("closed_by")
        )
        with cached(updated_windows):
            windows = open_windows.unionByName(updated_windows)
            if latest_start := windows.agg(F.max("window_start")).first()[0]:
                is_open = F.col("window_start") >= timestamp_ntz_literal(
                    latest_start
                ) - seconds(self._open_seconds)
                closed_by = F.when(is_open, self._OPEN).otherwise(batch_name)
                merged_windows = keep_latest(windows, self._keys, ["tick_count"])
                self._table.replace_partitions(
                    merged_windows.withColumn("closed_by", closed_by)
                )


def _format_duration(minutes: int) -> str:
    if minutes < 1 or SECONDS_PER_DAY % (60 * minutes):
        raise ValueError(
            f"windows are counted from midnight, so {minutes} minutes must divide a day"
        )
    return f"{minutes} minutes"


def _with_window_start(windows: DataFrame) -> DataFrame:
    return windows.withColumn(
        "window", to_clock_time("window.start")
    ).withColumnRenamed("window", "window_start")
