"""Sessionization of the live tick feed into bursts: per-ticker runs of trades separated by inactivity gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickwright.feeds.ticks import event_second, turnover
from tickwright.functions.clock import epoch_seconds_to_timestamp
from tickwright.session import cached
from tickwright.sinks.table import Table
from tickwright.streaming.event_time import (
    MAX_DISORDER_SECONDS,
    get_deduplicated_live_trades,
)
from tickwright.streaming.launch import SKIP_EMPTY_BATCHES, stream_to_batches

_BURST_TOTALS_SCHEMA = (
    "ticker string, first_second bigint, last_second bigint, tick_count bigint, volume decimal(38, 0),"
    " turnover double, written_by string, closed_by string"
)


class TradeBurstTable:
    """A table of the trade bursts from a single stream.

    A burst is closed once no live tick can extend it or merge it with the next, and is never rewritten.
    Only the few open bursts are merged with each batch and overwritten, so the table is always complete
    and can be read while the stream runs.
    """

    _OPEN = "open"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        checkpoint: str,
        max_gap_seconds: int = 120,
    ):
        self._table = Table(spark, path, partition_by="closed_by")
        self._checkpoint = checkpoint
        self._max_gap_seconds = max_gap_seconds

    def start(self, ticks: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query that updates the table."""
        self._table.create(StructType.fromDDL(_BURST_TOTALS_SCHEMA))
        return stream_to_batches(
            get_deduplicated_live_trades(ticks),
            self._store,
            self._checkpoint,
            every,
            settings=SKIP_EMPTY_BATCHES,
        )

    def read_finished(self) -> DataFrame:
        """Return the closed bursts, which can no longer change."""
        return _format_bursts(
            self._table.read().where(F.col("closed_by") != self._OPEN)
        )

    def read(self) -> DataFrame:
        """Return all bursts, open and closed, as of the last batch."""
        return _format_bursts(self._table.read())

    def _store(self, trades: DataFrame, batch_name: str) -> None:
        """Merge a batch into the open bursts unless it has already been committed.

        The latest burst is always open, so the open partition identifies the last committed batch.
        """
        open_bursts = self._table.read().where(F.col("closed_by") == self._OPEN)
        if not open_bursts.where(F.col("written_by") == batch_name).isEmpty():
            # A retried batch must still be evaluated so its tick IDs are added to the deduplication state.
            trades.write.format("noop").mode("append").save()
            return
        partial_bursts = self._short_runs(trades).unionByName(
            open_bursts.drop("written_by", "closed_by")
        )
        with cached(self._joined(partial_bursts)) as bursts:
            latest_second = bursts.agg(F.max("last_second")).first()[0]
            if latest_second is not None:
                is_closed = (
                    F.col("last_second") + self._max_gap_seconds + MAX_DISORDER_SECONDS
                    < latest_second
                )
                closed_by = F.when(is_closed, batch_name).otherwise(self._OPEN)
                updated_bursts = bursts.withColumns(
                    {"written_by": F.lit(batch_name), "closed_by": closed_by}
                )
                self._table.replace_partitions(updated_bursts)

    def _short_runs(self, trades: DataFrame) -> DataFrame:
        """Pre-aggregate trades into time buckets too short to contain an inactivity gap.

        This limits skew, since a hot ticker's row count is bounded by elapsed time.
        """
        tick_totals = trades.select(
            "ticker",
            event_second().alias("first_second"),
            event_second().alias("last_second"),
            F.lit(1).alias("tick_count"),
            F.col("volume").cast("decimal(38, 0)").alias("volume"),
            turnover().alias("turnover"),
        )
        time_bucket = F.floor(F.col("first_second") / (self._max_gap_seconds + 1))
        return _aggregate_burst_totals(
            tick_totals.groupBy("ticker", time_bucket.alias("span"))
        ).drop("span")

    def _joined(self, partial_bursts: DataFrame) -> DataFrame:
        """Merge each ticker's partial bursts that overlap or are at most `max_gap_seconds` apart."""
        window_spec = Window.partitionBy("ticker").orderBy("first_second")
        previous_end = F.max("last_second").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged = partial_bursts.withColumn(
            "after_gap", F.col("first_second") - previous_end > self._max_gap_seconds
        )
        numbered = flagged.withColumn(
            "burst_no", F.count_if("after_gap").over(window_spec)
        )
        return _aggregate_burst_totals(numbered.groupBy("ticker", "burst_no")).drop(
            "burst_no"
        )


def _aggregate_burst_totals(grouped: GroupedData) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("tick_count", "volume", "turnover"))
    return grouped.agg(
        F.min("first_second").alias("first_second"),
        F.max("last_second").alias("last_second"),
        *sums,
    )


def _format_bursts(totals: DataFrame) -> DataFrame:
    return totals.select(
        "ticker",
        epoch_seconds_to_timestamp("first_second").alias("burst_start"),
        epoch_seconds_to_timestamp("last_second").alias("burst_end"),
        "tick_count",
        F.col("volume").try_cast("bigint").alias("volume"),
        (F.col("turnover") / F.col("volume")).alias("vwap"),
    )
