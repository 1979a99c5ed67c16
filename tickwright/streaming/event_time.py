"""Event time and watermarks for the live tick and bar feeds.

A row is live if it arrives within `MAX_DELAY_SECONDS` of its event time, early or late. The check
depends only on the row itself, so results are independent of micro-batch boundaries. It also bounds
out-of-order arrival: a live row never lags the latest event time seen by more than twice that
delay, so a slightly longer watermark delay drops no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.feeds.ticks import TRADE_COLUMNS, event_second, filter_valid_ticks
from tickwright.functions import ColumnOrName, as_column
from tickwright.functions.clock import (
    SECONDS_PER_DAY,
    epoch_seconds_to_timestamp,
    seconds,
)
from tickwright.operators.copies import drop_duplicates_within_batches

MAX_DELAY_SECONDS = 600
MAX_DISORDER_SECONDS = 2 * MAX_DELAY_SECONDS

# Spark treats event times before 1970 as late. A whole-day offset avoids that and preserves window alignment.
_EPOCH_SHIFT_SECONDS = 1_000_000 * SECONDS_PER_DAY


def is_live(event_time: ColumnOrName) -> Column:
    """Return whether `received_at` is within `MAX_DELAY_SECONDS` of the row's timezone-naive event time."""
    return F.abs(F.col("received_at") - as_column(event_time)) <= seconds(
        MAX_DELAY_SECONDS
    )


def filter_live_ticks(ticks: DataFrame) -> DataFrame:
    """Filter ticks with parsed event times to those that are live."""
    return ticks.where(is_live(epoch_seconds_to_timestamp(event_second())))


def with_watermark(
    df: DataFrame, column_name: str, epoch_seconds: Column, coarseness: int = 0
) -> DataFrame:
    """Add a watermarked column from wall-clock seconds within `coarseness` of each live row's event time.

    Watermarks require a timezone-aware timestamp, so the wall-clock time is shifted and interpreted
    as UTC; `to_clock_time` reverses this.
    """
    delay = MAX_DISORDER_SECONDS + coarseness + 1
    event_time = F.timestamp_seconds(epoch_seconds + _EPOCH_SHIFT_SECONDS)
    return df.withColumn(column_name, event_time).withWatermark(
        column_name, f"{delay} seconds"
    )


def to_clock_time(event_time: ColumnOrName) -> Column:
    """Convert a shifted event time back to a timezone-naive timestamp."""
    return epoch_seconds_to_timestamp(F.unix_seconds(event_time) - _EPOCH_SHIFT_SECONDS)


def get_deduplicated_live_trades(ticks: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate valid live ticks and add a watermarked `event_time`; IDs are evicted as the watermark advances."""
    trades = drop_duplicates_within_batches(
        filter_live_ticks(filter_valid_ticks(ticks)).select(
            *TRADE_COLUMNS, *extra_columns
        ),
        ["tick_id"],
    )
    return with_watermark(trades, "event_time", event_second()).dropDuplicates(
        ["tick_id", "event_time"]
    )
