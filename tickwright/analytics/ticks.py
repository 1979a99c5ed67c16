"""Reports over raw intraday ticks: samples, running prices and order flow."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwright.feeds.bars import get_latest_bars
from tickwright.feeds.ticks import (
    SESSION_KEY,
    TRADING_ORDER,
    event_second,
    filter_valid_ticks,
    timed_ticks,
    trades,
    group_trades_by_session,
    turnover,
)
from tickwright.functions.clock import (
    SESSION_START_MINUTE,
    epoch_seconds_to_timestamp,
    floor_to,
    seconds,
    session_minute,
)
from tickwright.functions.prices import percent_change, sum_where
from tickwright.operators.joins import asof_join
from tickwright.operators.latest import keep_latest

_VENDOR_COLUMNS = (
    "tick_time",
    "order_type",
    "investor_type",
    "volume",
    "average_price",
    "order_count",
)


def get_last_tick_per_minute(
    ticks: DataFrame, session_start: int = SESSION_START_MINUTE
) -> DataFrame:
    """Return the last tick per ticker, day and session minute, with its values unchanged."""
    key_cols = [*SESSION_KEY, "total_minutes"]
    value_cols = [*_VENDOR_COLUMNS, "prev_price_change"]
    ticks_with_minute = timed_ticks(ticks).withColumn(
        "total_minutes", session_minute("second", session_start)
    )
    # XOR the minute in after hashing so that a session's minutes stay clustered in the sort output.
    key_code = F.xxhash64(*SESSION_KEY).bitwiseXOR(F.col("total_minutes"))
    latest_ticks = keep_latest(
        ticks_with_minute.select(*key_cols, *value_cols, *TRADING_ORDER),
        key_cols,
        TRADING_ORDER,
        key_code=key_code,
    )
    return latest_ticks.drop("second")


def get_first_page(ticks: DataFrame, page_size: int = 1) -> DataFrame:
    """Return the latest `page_size` ticks per ticker and day, with the total page count."""
    deduped_ticks = (
        timed_ticks(ticks).select(*SESSION_KEY, "tick_id", *_VENDOR_COLUMNS).distinct()
    )
    if page_size == 1:
        return keep_latest(
            deduped_ticks,
            SESSION_KEY,
            ["tick_time", "tick_id"],
            page_count=F.count("*"),
        )
    rank_window = Window.partitionBy(*SESSION_KEY).orderBy(
        F.desc("tick_time"), F.desc("tick_id")
    )
    page = deduped_ticks.withColumn("place", F.row_number().over(rank_window)).where(
        F.col("place") <= page_size
    )
    page_counts = deduped_ticks.groupBy(*SESSION_KEY).agg(
        F.ceil(F.count("*") / page_size).alias("page_count")
    )
    return page.drop("place").join(page_counts, list(SESSION_KEY))


def total_volume(ticks: DataFrame) -> DataFrame:
    """Sum each ticker's positive volumes after deduplicating ticks."""
    deduped_ticks = (
        ticks.where(F.col("ticker").isNotNull())
        .select("tick_id", "ticker", "volume")
        .distinct()
    )
    return deduped_ticks.groupBy("ticker").agg(
        sum_where("volume", F.col("volume") > 0).alias("total_volume")
    )


def running_vwap(ticks: DataFrame) -> DataFrame:
    """Compute the cumulative volume and volume-weighted average price (VWAP) at each trade, per ticker and day."""
    running_totals = (
        group_trades_by_session(ticks)
        .running_sum(cumulative_volume=F.col("volume"), turnover=turnover())
        .result()
    )
    vwap = F.try_divide("turnover", "cumulative_volume")
    return running_totals.select(
        "tick_id", *SESSION_KEY, "cumulative_volume", vwap.alias("vwap")
    )


def compute_order_flow(ticks: DataFrame) -> DataFrame:
    """Compute buy and sell volumes and turnover share per ticker, day and investor type."""
    side = F.coalesce("order_type", F.lit(""))
    buy_volume = sum_where("volume", side == "Buy")
    sell_volume = sum_where("volume", side == "Sell")
    session_turnover = F.sum("turnover").over(Window.partitionBy(*SESSION_KEY))
    return (
        trades(ticks, "order_type", "investor_type")
        .groupBy(
            *SESSION_KEY,
            F.coalesce("investor_type", F.lit("unknown")).alias("investor_type"),
        )
        .agg(
            F.count("*").alias("tick_count"),
            buy_volume.alias("buy_volume"),
            sell_volume.alias("sell_volume"),
            sum_where("volume", ~side.isin("Buy", "Sell")).alias("other_volume"),
            (buy_volume - sell_volume).alias("net_volume"),
            F.sum(turnover()).alias("turnover"),
        )
        .withColumn("turnover_share", F.try_divide("turnover", session_turnover))
    )


def compute_volume_profile(
    ticks: DataFrame, slot_minutes: int = 15, session_start: int = SESSION_START_MINUTE
) -> DataFrame:
    """Compute each ticker's intraday volume distribution, averaged over the days on which it traded."""
    slot = floor_to(session_minute("second", session_start), slot_minutes).alias(
        "slot_minute"
    )
    session_window = Window.partitionBy(*SESSION_KEY)
    daily_slots = (
        trades(ticks)
        .groupBy(*SESSION_KEY, slot)
        .agg(F.try_sum("volume").alias("volume"))
        .repartition("ticker")
        .withColumn(
            "share",
            F.try_divide(
                "volume", F.sum(F.col("volume").cast("double")).over(session_window)
            ),
        )
        .withColumn(
            "opens_day",
            F.col("slot_minute") == F.min("slot_minute").over(session_window),
        )
    )
    slot_totals = daily_slots.groupBy("ticker", "slot_minute").agg(
        F.try_sum("volume").alias("total_volume"),
        F.count("*").alias("active_days"),
        F.sum("share").alias("share"),
        F.count_if("opens_day").alias("days_opened"),
    )
    ticker_window = Window.partitionBy("ticker")
    return (
        slot_totals.withColumn(
            "mean_share", F.col("share") / F.sum("days_opened").over(ticker_window)
        )
        .withColumn(
            "cumulative_share",
            F.sum("mean_share").over(ticker_window.orderBy("slot_minute")),
        )
        .drop("share", "days_opened")
    )


def compute_moves_since_last_bar(ticks: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute each trade's percent change from the close of its ticker's last completed minute bar that day."""
    trade_time = epoch_seconds_to_timestamp(event_second()).alias("time")
    valid_trades = filter_valid_ticks(ticks).select(
        "tick_id", *SESSION_KEY, "average_price", trade_time
    )
    completed_bars = (
        get_latest_bars(bars)
        .where(F.col("close_price").isNotNull())
        .select(
            "ticker",
            F.col("bar_time").cast("date").alias("trade_date"),
            (F.col("bar_time") + seconds(60)).alias("time"),
            "bar_time",
            F.col("close_price").alias("bar_close"),
        )
    )
    feed_keys = ticks.select(*SESSION_KEY).union(
        bars.select("ticker", F.col("bar_time").cast("date"))
    )
    joined = asof_join(
        valid_trades, completed_bars, SESSION_KEY, "time", "tick_id", sized_by=feed_keys
    )
    move_percent = percent_change("bar_close", "average_price")
    return joined.select(
        "tick_id", "ticker", "bar_time", "bar_close", move_percent.alias("move_percent")
    )
