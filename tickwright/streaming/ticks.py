"""Streaming jobs that downsample and flag live ticks. The input must be in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwright.feeds.ticks import (
    SESSION_KEY,
    event_second,
    filter_valid_ticks,
    timed_ticks,
)
from tickwright.functions.clock import (
    to_epoch_seconds,
    epoch_seconds_to_timestamp,
    floor_to,
    minute_of_day,
    session_minute,
)
from tickwright.functions.prices import is_valid_price
from tickwright.operators.copies import drop_duplicates_within_batches
from tickwright.streaming.event_time import is_live, filter_live_ticks, with_watermark
from tickwright.streaming.launch import SKIP_EMPTY_BATCHES, stream_to_files
from tickwright.streaming.matching import MATCH_SCHEMA, find_ticks_outside_bars

DOWNSAMPLED_TICK_SCHEMA = (
    "ticker string, trade_date date, total_minutes int, tick_id bigint, tick_time string,"
    " volume bigint, average_price double"
)

FLAGGED_TICK_SCHEMA = MATCH_SCHEMA


def start_downsampling(
    ticks: DataFrame, path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append the first live tick seen per ticker and minute to `path` as `DOWNSAMPLED_TICK_SCHEMA` rows."""
    minute = session_minute("second").alias("total_minutes")
    minute_start = floor_to(event_second(), 60).alias("start")
    live_ticks = filter_live_ticks(timed_ticks(ticks)).select(
        *SESSION_KEY,
        minute,
        "tick_id",
        "tick_time",
        "volume",
        "average_price",
        minute_start,
    )
    deduplicated = drop_duplicates_within_batches(live_ticks, ["ticker", "start"])
    watermarked = with_watermark(deduplicated, "minute", F.col("start"), coarseness=60)
    downsampled = watermarked.dropDuplicates(["ticker", "minute"]).drop(
        "start", "minute"
    )
    return stream_to_files(
        downsampled, path, checkpoint, every, settings=SKIP_EMPTY_BATCHES
    )


def start_bar_check(
    ticks: DataFrame,
    bars: DataFrame,
    path: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append a `FLAGGED_TICK_SCHEMA` row for each live trade priced outside a live bar that covers it.

    The join key is ticker and calendar minute. This spreads a hot ticker across state store partitions,
    compares each tick only with bars overlapping its minute, and lets the watermark evict whole minutes.
    """
    live_ticks = filter_live_ticks(filter_valid_ticks(ticks)).select(
        "tick_id", "ticker", event_second().alias("second"), "average_price"
    )

    whole_second = to_epoch_seconds(
        F.col("bar_time").cast("date"),
        minute_of_day("bar_time") * 60 + F.second("bar_time"),
    )
    # Ticks have one-second precision, so a bar covers 60 whole seconds from its start time, rounded up.
    first_second = whole_second + (
        F.col("bar_time") > epoch_seconds_to_timestamp(whole_second)
    ).cast("int")
    live_bars = bars.where(
        is_valid_price("low_price") & is_valid_price("high_price") & is_live("bar_time")
    )
    bar_ranges = live_bars.where(F.col("ticker").isNotNull()).withColumn(
        "second", first_second
    )

    flagged_ticks = find_ticks_outside_bars(
        drop_duplicates_within_batches(live_ticks, ["tick_id"]), bar_ranges
    )
    return stream_to_files(
        flagged_ticks, path, checkpoint, every, settings=SKIP_EMPTY_BATCHES
    )
