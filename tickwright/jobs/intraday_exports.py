"""Exports of ticks and minute bars to files and topics as JSON arrays."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwright.analytics.ticks import get_last_tick_per_minute
from tickwright.feeds.bars import BAR_KEY
from tickwright.feeds.directory import get_watched_symbols
from tickwright.feeds.ticks import SESSION_KEY
from tickwright.functions.clock import format_to_second, week_range
from tickwright.functions.payloads import LOSSLESS_JSON_OPTIONS
from tickwright.operators.joins import lookup_join
from tickwright.operators.latest import keep_latest
from tickwright.operators.ordered import OrderedGroups
from tickwright.operators.packing import json_array_agg, number_chunks, unpack_records
from tickwright.schemas import (
    BAR_FIELDS,
    BAR_RECORD_SCHEMA,
    TICK_FIELDS,
    TICK_RECORD_SCHEMA,
    from_wire_names,
)
from tickwright.sinks.table import Table
from tickwright.sources.topics import Topic, to_messages

_CHUNK_HEADERS = {
    "trade_date": "date",
    "chunk_no": "int",
    "record_count": "int",
    "first_tick_id": "bigint",
    "last_tick_id": "bigint",
}


class TickSnapshot:
    """A snapshot of the last tick per minute, partitioned by day. Each line is one ticker's JSON array."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path, partition_by="trade_date", file_format="text")

    def save(self, ticks: DataFrame) -> None:
        """Overwrite the snapshot. Each array is sorted newest first and bounded by the number of minutes in a day."""
        sorted_ticks_json = json_array_agg(TICK_FIELDS, -F.col("total_minutes"))
        sessions = (
            get_last_tick_per_minute(ticks)
            .groupBy(*SESSION_KEY)
            .agg(sorted_ticks_json.alias("value"))
        )
        self._table.replace(sessions.select("value", "trade_date"))

    def read(self, record_schema: str = TICK_RECORD_SCHEMA) -> DataFrame:
        """Return one row per ticker, day and minute. Spark parses every field in `record_schema`, even unselected ones."""
        return from_wire_names(
            unpack_records(self._table.read(), "value", record_schema), TICK_FIELDS
        )


class BarExport:
    """An export of minute bars with one time-ordered JSON array per watched ticker.

    Each record is on its own line, so arrays are written and read without being loaded fully into memory.
    Each file contains the complete arrays of a subset of tickers, in sequence.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path, file_format="text")

    def save(
        self,
        bars: DataFrame,
        watchlists: DataFrame,
        today: date,
        days_back: int = 0,
        days_long: int = 0,
    ) -> None:
        """Overwrite the export with the sessions in a `week_range`, which defaults to this week's Monday.

        A corrected bar replaces the earlier one. Bars without a timestamp can't be deduplicated, so
        they are all kept and sorted first.
        """
        bars_in_range = bars.where(
            F.col("trade_date").between(*week_range(today, days_back, days_long))
        )
        watched_bars = lookup_join(
            bars_in_range,
            get_watched_symbols(watchlists, "stock", "ticker"),
            ["ticker"],
        )
        keyed_bars = watched_bars.withColumn(
            "untimed_id", F.when(F.col("bar_time").isNull(), F.col("bar_id"))
        )
        latest_bars = keep_latest(keyed_bars, [*BAR_KEY, "untimed_id"], ["bar_id"])
        ticker_window = Window.partitionBy("ticker").orderBy("bar_time", "bar_id")
        values = {name: F.col(name) for name in BAR_FIELDS} | {
            "bar_time": format_to_second("bar_time")
        }
        record_json = F.to_json(
            F.struct(
                *(values[name].alias(field) for name, field in BAR_FIELDS.items())
            ),
            LOSSLESS_JSON_OPTIONS,
        )
        prefix = F.lag(F.lit(""), 1, "[").over(ticker_window)
        suffix = F.lead(F.lit(","), 1, "]").over(ticker_window)
        lines = latest_bars.withColumn("value", F.concat(prefix, record_json, suffix))
        self._table.replace(
            lines.sortWithinPartitions("ticker", "bar_time", "bar_id").select("value")
        )

    def read(self) -> DataFrame:
        """Return one row per exported bar, with `bar_time` as a string."""
        record = F.from_json(
            F.btrim("value", F.lit("[,]")), BAR_RECORD_SCHEMA, LOSSLESS_JSON_OPTIONS
        )
        return from_wire_names(
            self._table.read().select(F.inline(F.array(record))), BAR_FIELDS
        )


def publish_tick_messages(
    ticks: DataFrame, topic: Topic, ticks_per_message: int = 500
) -> None:
    """Publish deduplicated ticks with all columns, chunked per ticker and day in ID order and keyed by ticker."""
    sessions = OrderedGroups.of(
        ticks.where(F.col("ticker").isNotNull()),
        SESSION_KEY,
        ["tick_id"],
        drop_copies=True,
    )
    chunks = (
        number_chunks(sessions, ticks_per_message)
        .groupBy(*SESSION_KEY, "chunk_no")
        .agg(
            F.count("*").alias("record_count"),
            F.min("tick_id").alias("first_tick_id"),
            F.max("tick_id").alias("last_tick_id"),
            json_array_agg({name: name for name in ticks.columns}, "position").alias(
                "records"
            ),
        )
    )
    topic.publish(
        to_messages(chunks, "first_tick_id", "ticker", "records", *_CHUNK_HEADERS)
    )


def describe_tick_messages(messages: DataFrame) -> DataFrame:
    """Decode published tick messages and extract their headers as typed columns."""
    return messages.select(
        F.col("key").cast("string").alias("msg_key"),
        *(
            F.col("headers")[name].cast(data_type).alias(name)
            for name, data_type in _CHUNK_HEADERS.items()
        ),
        F.col("value").cast("string").alias("msg_value"),
    )
