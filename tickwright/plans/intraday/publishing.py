"""Snapshots, exports and summaries of ticks and bars."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickwright.jobs.end_of_day import Destinations, run_end_of_day
from tickwright.jobs.intraday_exports import (
    BarExport,
    TickSnapshot,
    describe_tick_messages,
    publish_tick_messages,
)
from tickwright.jobs.ticker_summary import (
    SummaryStore,
    publish_summaries,
    publish_total_volumes,
)
from tickwright.plans import TODAY
from tickwright.schemas import BAR_PRICE_COLUMNS
from tickwright.sinks.search import FolderIndex
from tickwright.sources.archive import Archive
from tickwright.sources.topics import FolderTopic
from tickwright.storage import create_work_folder


def tick_minute_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the last tick of each session minute as a JSON snapshot."""
    snapshot = TickSnapshot(
        spark, create_work_folder(spark, "tick-snapshot") / "snapshot"
    )
    snapshot.save(Archive(spark, data_dir).table("stock_ticks"))
    key_cols = ["ticker", "trade_date", "total_minutes"]
    snapshot_df = snapshot.read()
    return snapshot_df.select(*key_cols, *snapshot_df.drop(*key_cols).columns)


def monday_bars_export(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    days_back: int = 0,
    days_long: int = 0,
) -> DataFrame:
    """Export the watchlist tickers' minute bars for Monday of the current week as JSON arrays."""
    archive = Archive(spark, data_dir)
    export = BarExport(spark, create_work_folder(spark, "bar-export") / "export")
    export.save(
        archive.table("minute_bars"),
        archive.table("watchlists"),
        today,
        days_back,
        days_long,
    )
    return export.read().select("ticker", "bar_time", *BAR_PRICE_COLUMNS, "volume")


def tick_message_packing(
    spark: SparkSession, data_dir: str, ticks_per_message: int = 500
) -> DataFrame:
    """Publish each ticker's ticks to a topic as JSON arrays of bounded length."""
    topic = FolderTopic(
        spark, "ticks", create_work_folder(spark, "tick-messages") / "topic"
    )
    publish_tick_messages(
        Archive(spark, data_dir).table("stock_ticks"), topic, ticks_per_message
    )
    return describe_tick_messages(topic.read())


def publish_ticker_total_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each ticker's traded volume to a search index."""
    index = FolderIndex(spark, create_work_folder(spark, "ticker-volume") / "index")
    publish_total_volumes(Archive(spark, data_dir).table("stock_ticks"), index)
    return index.read().drop("doc_id")


def ticker_summary_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each ticker's volume, high and low, price range and growth to an index with typed fields."""
    archive = Archive(spark, data_dir)
    index = FolderIndex(spark, create_work_folder(spark, "ticker-summary") / "index")
    publish_summaries(archive.table("minute_bars"), archive.table("companies"), index)
    return index.read().drop("doc_id").withColumnRenamed("companyType", "company_type")


def refresh_ticker_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored ticker summaries as each day's bars, late-arriving bars and corrections are loaded."""
    store = SummaryStore(spark, create_work_folder(spark, "summary-refresh") / "store")
    store.load(Archive(spark, data_dir).table("minute_bars"))
    return store.history().select(
        "ticker",
        "load_date",
        "bar_count",
        "total_volume",
        "max_high",
        "min_low",
        "growth",
    )


def end_of_day_exports(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Run the five export and publishing jobs and count records per destination and instrument."""
    work_dir = create_work_folder(spark, "end-of-day")
    indexes = FolderIndex(spark, work_dir / "quotes"), FolderIndex(
        spark, work_dir / "summaries"
    )
    destinations = Destinations(
        work_dir / "companies", work_dir / "snapshot", work_dir / "bars", *indexes
    )
    run_end_of_day(Archive(spark, data_dir), destinations, today)
    return destinations.record_counts(spark)
