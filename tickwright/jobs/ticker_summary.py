"""Ticker summaries, either published to a search index or stored and updated incrementally."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwright.analytics.summaries import (
    merge_summaries,
    summarize,
    compute_ticker_summaries,
    with_percentages,
)
from tickwright.analytics.ticks import total_volume
from tickwright.feeds.bars import BAR_KEY, clean_bars
from tickwright.operators.latest import keep_latest
from tickwright.session import scoped_settings
from tickwright.sinks.mapping import TIMESTAMP_MAPPING
from tickwright.sinks.search import SearchIndex
from tickwright.sinks.table import PrepartitionedTable
from tickwright.storage import materialize

# Field mappings that consumers of the two indexes depend on.
SUMMARY_MAPPING = {
    "ticker": {"type": "keyword"},
    "companyType": {"type": "keyword"},
    "total_volume": {"type": "long"},
    "max_high": {"type": "double"},
    "min_low": {"type": "double"},
    "first_time": TIMESTAMP_MAPPING,
    "first_open_value": {"type": "double"},
    "end_time": TIMESTAMP_MAPPING,
    "end_open_value": {"type": "double"},
    "price_range_percent": {"type": "double"},
    "growth": {"type": "double"},
}
VOLUME_MAPPING = {"ticker": {"type": "keyword"}, "total_volume": {"type": "long"}}

_VERSION_KEY = (*BAR_KEY, "load_date")
_BAR_VALUE_COLUMNS = ("open_price", "high_price", "low_price", "volume")

# Let Spark prefilter a join input with a Bloom filter of the other side's keys, which unlike a broadcast
# has a fixed size. The default thresholds use each side's file size, regardless of filter selectivity.
_RUNTIME_BLOOM_FILTER_CONF = {
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": str(2**63 - 1),
}

# Up to this many sessions, each task keeps one file open per session, so writes need no shuffle or sort.
_MAX_OPEN_SESSIONS = 16
_CONCURRENT_WRITERS_CONF = {
    "spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_SESSIONS + 1)
}

# Target task size. Fewer bars don't justify the overhead of a separate task and its output files.
_BARS_PER_TASK = 250_000


def publish_summaries(
    bars: DataFrame, companies: DataFrame, index: SearchIndex
) -> None:
    """Overwrite the index with one summary document per ticker."""
    summaries = compute_ticker_summaries(bars, companies).withColumnRenamed(
        "company_type", "companyType"
    )
    index.replace(summaries, SUMMARY_MAPPING, ["ticker"])


def publish_total_volumes(ticks: DataFrame, index: SearchIndex) -> None:
    """Overwrite the index with each ticker's total traded volume."""
    index.replace(total_volume(ticks), VOLUME_MAPPING, ["ticker"])


class SummaryStore:
    """Stores each ticker's summary after every daily load of new, late-arriving and corrected bars.

    A correction can lower a maximum, so a summary can't be updated from the new bars alone. The
    store keeps the bars, plus partial summaries per ticker and session with the load date range in
    which they were valid. A load recomputes the partials of each affected ticker and session, then
    merges the partials of the affected tickers. It never rereads bars from other sessions.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._bars = PrepartitionedTable(spark, f"{path}/bars", partition_by="session")
        self._partials = PrepartitionedTable(
            spark, f"{path}/partials", partition_by="session"
        )
        self._summaries = PrepartitionedTable(
            spark, f"{path}/summaries", partition_by="load_date"
        )

    def load(self, bars: DataFrame) -> None:
        """Ingest bars as one load per received date, in chronological order.

        Loads are idempotent, so an interrupted load can be completed by rerunning it.
        """
        incoming_bars = clean_bars(bars).select(
            *BAR_KEY,
            "bar_id",
            "open_price",
            "high_price",
            "low_price",
            "volume",
            F.col("received_at").cast("date").alias("load_date"),
            F.col("bar_time").cast("date").alias("session"),
        )
        versions = materialize(_latest_daily_versions(incoming_bars), "loads")
        counts = versions.groupBy("load_date", "session").count()
        sessions_by_day = defaultdict(set)
        bars_per_day = defaultdict(int)
        for day, session, n_bars in counts.select(
            "load_date", F.col("session").cast("string"), "count"
        ).collect():
            sessions_by_day[day].add(session)
            bars_per_day[day] += n_bars
        # An empty load still initializes the store.
        for day in sorted(sessions_by_day) or [date.today()]:
            n_tasks = max(1, math.ceil(bars_per_day[day] / _BARS_PER_TASK))
            self._load_day(
                versions.where(F.col("load_date") == day).coalesce(n_tasks),
                day,
                sessions_by_day[day],
            )

    def history(self) -> DataFrame:
        """Return each ticker's summary as of every load date on which it received bars."""
        return self._summaries.read()

    def current(self) -> DataFrame:
        """Return the latest summary for each ticker."""
        return keep_latest(self.history(), ["ticker"], ["load_date"])

    def _load_day(
        self, incoming_bars: DataFrame, day: date, sessions: set[str]
    ) -> None:
        existing_sessions = sessions & self._bars.partition_values()
        with scoped_settings(incoming_bars.sparkSession, _CONCURRENT_WRITERS_CONF):
            bars = _repartition_by_session(incoming_bars, sessions)
            versions = self._bars.upsert(
                bars, _VERSION_KEY, ["bar_id"], may_clash=F.col("load_date") == day
            )
        self._refresh_partials(versions, day, sessions, existing_sessions)
        is_active = (F.col("load_date") <= day) & (
            F.col("replaced_on").isNull() | (F.col("replaced_on") > day)
        )
        # Both sides grow with the number of tickers, and a broadcast join would collect one of them on every load.
        affected = incoming_bars.select("ticker").distinct().hint("shuffle_hash")
        # Aggregate before the join, so each task shuffles one row per ticker instead of one per session.
        partials = self._partials.read().where(is_active)
        merged = partials.groupBy("ticker", F.lit(day).alias("load_date")).agg(
            *merge_summaries()
        )
        self._summaries.upsert(
            with_percentages(merged.join(affected, "ticker", "left_semi")),
            ["ticker", "load_date"],
        )

    def _refresh_partials(
        self, versions: DataFrame, day: date, sessions: set[str], existing: set[str]
    ) -> None:
        """Recompute a load's partials. In `existing` sessions, tickers with no bars loaded on `day` are unchanged."""
        is_existing = F.col("session").cast("string").isin(*existing)
        key = F.struct("ticker", "session")
        # Bars in a new session have only one version, so ranking can be skipped.
        partials = _partial_summaries(
            versions.where(~is_existing).withColumn(
                "replaced_on", F.lit(None).cast("date")
            )
        )
        affected_keys = versions.where(
            is_existing & (F.col("load_date") == day)
        ).select(key.alias("touched"))
        affected_keys = affected_keys.hint("shuffle_hash")
        join_condition = key == F.col("touched")
        # Join last, so no single task gets all of a ticker's bars. The Bloom filter is still pushed down to the scan.
        recomputed = _partial_summaries(
            _with_replacement_dates(versions.where(is_existing))
        )
        partials = partials.unionByName(
            recomputed.join(affected_keys, join_condition, "left_semi")
        )
        if self._partials.exists():
            unchanged = (
                self._partials.read()
                .where(is_existing)
                .join(affected_keys, join_condition, "left_anti")
            )
            partials = partials.unionByName(unchanged)
        with scoped_settings(
            versions.sparkSession, _RUNTIME_BLOOM_FILTER_CONF | _CONCURRENT_WRITERS_CONF
        ):
            self._partials.replace_partitions(
                _repartition_by_session(partials, sessions)
            )


def _repartition_by_session(rows: DataFrame, sessions: Collection[str]) -> DataFrame:
    """Rebalance by session if there are many, as in a backfill, to avoid one file per task and session."""
    return (
        rows.hint("rebalance", "session")
        if len(sessions) > _MAX_OPEN_SESSIONS
        else rows
    )


def _latest_daily_versions(incoming_bars: DataFrame) -> DataFrame:
    """Return each bar's latest version per load date. Bars with a null id are kept, with their values set to null.

    Ranking sorts each task's rows by load date, so a load can skip the data pages of other dates.
    """
    latest = keep_latest(
        incoming_bars, _VERSION_KEY, ["bar_id"], key_code=F.unix_date("load_date")
    )
    return latest.withColumns(
        {
            name: F.when(F.col("bar_id").isNotNull(), F.col(name))
            for name in _BAR_VALUE_COLUMNS
        }
    )


def _with_replacement_dates(versions: DataFrame) -> DataFrame:
    """Add `replaced_on`, the earliest load date of any version that supersedes this one.

    A bar has at most one version per load date, so the window size is bounded by the number of dates.
    """
    by_id_desc = Window.partitionBy(*BAR_KEY, "session").orderBy(F.desc("bar_id"))
    higher_ids = by_id_desc.rowsBetween(Window.unboundedPreceding, -1)
    return versions.withColumn("replaced_on", F.min("load_date").over(higher_ids))


def _partial_summaries(versions: DataFrame) -> DataFrame:
    """Aggregate bars by ticker, session and validity interval (`load_date` to `replaced_on`, null if current)."""
    return versions.groupBy("ticker", "session", "load_date", "replaced_on").agg(
        *summarize("bar_time")
    )
