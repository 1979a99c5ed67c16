"""Alerts for live trades whose price deviates from the company's previous close."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickwright.feeds.quotes import filter_valid_prices
from tickwright.feeds.ticks import SESSION_KEY, filter_valid_ticks
from tickwright.functions.prices import percent_change
from tickwright.operators.joins import lookup_join
from tickwright.session import cached
from tickwright.sinks.table import Table
from tickwright.storage import materialize
from tickwright.streaming.launch import stream_to_batches

_ALERT_SCHEMA = "tick_id bigint, ticker string, trade_date date, reference_date date, reference_close double, move_percent double"


class PriceAlertTable:
    """A table of price alerts, partitioned by trade date.

    Ticks are accepted however late they arrive, so a watermark cannot bound the deduplication state.
    Instead, each batch's few alerts are anti-joined against those stored for the same dates, which
    also makes batch retries idempotent.
    """

    def __init__(self, spark: SparkSession, path: str, min_move_percent: float = 5.0):
        self._table = Table(spark, path, partition_by="trade_date")
        self._min_move_percent = min_move_percent

    def start(
        self,
        ticks: DataFrame,
        quotes: DataFrame,
        checkpoint: str,
        every: str | None = None,
    ) -> StreamingQuery:
        """Compare each trade with the last close before its trade date, using a startup snapshot of `quotes`."""
        closes = materialize(_build_close_validity_ranges(quotes), "closes")
        trades = filter_valid_ticks(ticks).select(
            "tick_id", *SESSION_KEY, "average_price"
        )
        self._table.create(StructType.fromDDL(_ALERT_SCHEMA))
        return stream_to_batches(
            trades,
            lambda batch_df, _: self._raise_alerts(batch_df, closes),
            checkpoint,
            every,
        )

    def read(self) -> DataFrame:
        """Return one row per tick that triggered an alert."""
        return self._table.read()

    def _raise_alerts(self, trades: DataFrame, closes: DataFrame) -> None:
        with cached(trades):
            trade_dates = [
                row.trade_date
                for row in trades.select("trade_date").distinct().collect()
            ]
            if not trade_dates:
                return
            existing_alerts = self._table.read().where(
                F.col("trade_date").isin(trade_dates)
            )
            self._table.append(
                lookup_join(
                    trades, _get_reference_closes(closes, trade_dates), SESSION_KEY
                )
                .withColumn(
                    "move_percent", percent_change("reference_close", "average_price")
                )
                .where(F.abs("move_percent") >= self._min_move_percent)
                .select(*existing_alerts.columns)
                .distinct()
                .join(existing_alerts, "tick_id", "left_anti")
            )


def _build_close_validity_ranges(quotes: DataFrame) -> DataFrame:
    """Return each close with the last date it is valid as the previous close (null if there is no later quote)."""
    next_date = F.lead("quote_date").over(
        Window.partitionBy("company").orderBy("quote_date")
    )
    return filter_valid_prices(quotes, "close_price").select(
        F.col("company").alias("ticker"),
        F.col("quote_date").alias("reference_date"),
        F.col("close_price").alias("reference_close"),
        next_date.alias("last_day"),
    )


def _get_reference_closes(closes: DataFrame, trade_dates: list[date]) -> DataFrame:
    """Return one reference close per ticker and trade date, so ticks can look it up with an equi-join."""
    covered_dates = F.filter(
        F.lit(trade_dates).cast("array<date>"),
        lambda day: (day > F.col("reference_date"))
        & (day <= F.coalesce("last_day", day)),
    )
    recent_closes = closes.where(
        F.col("last_day").isNull() | (F.col("last_day") >= min(trade_dates))
    )
    return recent_closes.withColumn("trade_date", F.explode(covered_dates)).drop(
        "last_day"
    )
