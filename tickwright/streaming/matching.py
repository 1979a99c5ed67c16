"""Stateful matching of a tick stream against a bar stream.

A stream-stream join reads and writes the state store several times per row. This module instead
shards rows by ticker and minute and serializes each shard's buffered rows into a single state
value, which is read and written once per batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickwright.functions.clock import SECONDS_PER_DAY, floor_to
from tickwright.streaming.event_time import MAX_DISORDER_SECONDS

MATCH_SCHEMA = "tick_id bigint, bar_id bigint, ticker string, average_price double, low_price double, high_price double"

# State is keyed by shard, so the shard count can't change for an existing checkpoint.
SHARDS_PER_HOUR = 64
PAIRS_AT_ONCE = 100_000

_HOUR = 3600
_STATE_COLUMNS = (
    "is_bar",
    "id",
    "has_id",
    "ticker",
    "first",
    "end",
    "low",
    "high",
    "event_second",
)

# Spark treats pre-1970 event times as late and pandas timestamps end in 2262. Clamping only delays eviction.
_EARLIEST_EVENT = SECONDS_PER_DAY
_LATEST_EVENT = 100_000 * SECONDS_PER_DAY

_ColumnArrays = dict[str, np.ndarray]


def find_ticks_outside_bars(ticks: DataFrame, bars: DataFrame) -> DataFrame:
    """Emit a `MATCH_SCHEMA` row for each tick priced outside a bar of the same ticker, once both have arrived.

    Both streams contain live rows with a wall-clock `second`; a bar covers that second and the next 59.
    Ticks are deduplicated. Rows are evicted from state once the watermark passes their minute.
    """
    tick_intervals = _explode_by_minute(
        ticks, "tick_id", "average_price", "average_price", is_bar=False
    )
    intervals = tick_intervals.union(
        _explode_by_minute(bars, "bar_id", "low_price", "high_price", is_bar=True)
    )
    timeout = GroupStateTimeout.EventTimeTimeout
    return intervals.groupBy("shard").applyInPandasWithState(
        _match_shard, MATCH_SCHEMA, "rows binary", "append", timeout
    )


def _explode_by_minute(
    rows: DataFrame, row_id: str, low_column: str, high_column: str, is_bar: bool
) -> DataFrame:
    """Explode each row into one row per minute it overlaps, with its [`first`, `end`) interval in that minute."""
    second = F.col("second")
    minute = F.col("minute")
    duration = 60 if is_bar else 1
    minutes = F.sequence(
        floor_to(second, 60), floor_to(second + duration - 1, 60), F.lit(60)
    )
    shard = floor_to(minute, _HOUR) * SHARDS_PER_HOUR + F.pmod(
        F.xxhash64("ticker", minute), F.lit(SHARDS_PER_HOUR)
    )
    intervals = rows.withColumn("minute", F.explode(minutes)).select(
        shard.alias("shard"),
        F.lit(is_bar).alias("is_bar"),
        # A single null would make pandas cast all IDs to float64 and lose precision.
        F.coalesce(row_id, F.lit(0)).cast("bigint").alias("id"),
        F.col(row_id).isNotNull().alias("has_id"),
        "ticker",
        F.greatest(second, minute).alias("first"),
        F.least(second + duration, minute + 60).alias("end"),
        F.col(low_column).alias("low"),
        F.col(high_column).alias("high"),
        F.least(F.greatest(minute, F.lit(_EARLIEST_EVENT)), F.lit(_LATEST_EVENT)).alias(
            "event_second"
        ),
    )
    delay = f"{MAX_DISORDER_SECONDS + 2 * 60 + 1} seconds"
    return intervals.withColumn(
        "event_time", F.timestamp_seconds("event_second")
    ).withWatermark("event_time", delay)


def _match_shard(
    _: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    if state.hasTimedOut:
        state.remove()
        return
    buffered = [pa.ipc.open_stream(state.get[0]).read_all()] if state.exists else []
    chunks = [*buffered, *arrivals]
    rows = {
        name: np.concatenate([chunk[name].to_numpy() for chunk in chunks])
        for name in _STATE_COLUMNS
    }
    is_new = np.arange(len(rows["id"])) >= sum(map(len, buffered))
    is_bar = rows["is_bar"]
    is_tick = _mask_first_tick_occurrences(rows)

    # Encode ticker and second as one sort key, so the ticks covered by a bar are contiguous when sorted.
    ticker_codes = (
        pa.array(rows["ticker"]).dictionary_encode().indices.to_numpy().astype(np.int64)
    )
    sort_keys = ticker_codes * _HOUR + rows["first"] % _HOUR
    for tick_mask, bar_mask in (
        (is_tick & is_new, is_bar),
        (is_tick & ~is_new, is_bar & is_new),
    ):
        if tick_mask.any() and bar_mask.any():
            yield from _find_out_of_range_pairs(
                rows, sort_keys, np.flatnonzero(tick_mask), np.flatnonzero(bar_mask)
            )

    retain_mask = (is_tick | is_bar) & (
        rows["event_second"] * 1000 > state.getCurrentWatermarkMs()
    )
    if retain_mask.any():
        state.update(
            (
                _serialize_state(
                    {name: values[retain_mask] for name, values in rows.items()}
                ),
            )
        )
        state.setTimeoutTimestamp(int(rows["event_second"].max()) * 1000)
    elif state.exists:
        state.remove()


def _mask_first_tick_occurrences(rows: _ColumnArrays) -> np.ndarray:
    """Return a boolean mask selecting the first occurrence of each tick ID."""
    is_first = np.zeros_like(rows["is_bar"])
    for id_mask in (rows["has_id"], ~rows["has_id"]):
        tick_indices = np.flatnonzero(id_mask & ~rows["is_bar"])
        is_first[
            tick_indices[np.unique(rows["id"][tick_indices], return_index=True)[1]]
        ] = True
    return is_first


def _find_out_of_range_pairs(
    rows: _ColumnArrays,
    sort_keys: np.ndarray,
    tick_indices: np.ndarray,
    bar_indices: np.ndarray,
) -> Iterator[pd.DataFrame]:
    """Yield the tick-bar pairs at the given indices whose tick is priced outside the bar, in bounded chunks."""
    tick_indices = tick_indices[np.argsort(sort_keys[tick_indices])]
    starts = np.searchsorted(sort_keys[tick_indices], sort_keys[bar_indices])
    ends = np.searchsorted(
        sort_keys[tick_indices],
        sort_keys[bar_indices] + rows["end"][bar_indices] - rows["first"][bar_indices],
    )
    cumulative_pairs = np.cumsum(ends - starts)
    for chunk_start in range(0, cumulative_pairs[-1], PAIRS_AT_ONCE):
        pair_indices = np.arange(
            chunk_start, min(chunk_start + PAIRS_AT_ONCE, cumulative_pairs[-1])
        )
        bar_pos = np.searchsorted(cumulative_pairs, pair_indices, side="right")
        pair_ticks = tick_indices[
            ends[bar_pos] - cumulative_pairs[bar_pos] + pair_indices
        ]
        pair_bars = bar_indices[bar_pos]
        is_outside = (rows["low"][pair_ticks] < rows["low"][pair_bars]) | (
            rows["high"][pair_ticks] > rows["high"][pair_bars]
        )
        pair_ticks = pair_ticks[is_outside]
        pair_bars = pair_bars[is_outside]
        if len(pair_ticks):
            yield pd.DataFrame(
                {
                    "tick_id": pd.arrays.IntegerArray(
                        rows["id"][pair_ticks], ~rows["has_id"][pair_ticks]
                    ),
                    "bar_id": pd.arrays.IntegerArray(
                        rows["id"][pair_bars], ~rows["has_id"][pair_bars]
                    ),
                    "ticker": rows["ticker"][pair_ticks],
                    "average_price": rows["low"][pair_ticks],
                    "low_price": rows["low"][pair_bars],
                    "high_price": rows["high"][pair_bars],
                }
            )


def _serialize_state(rows: _ColumnArrays) -> bytes:
    table = pa.table(rows)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()
