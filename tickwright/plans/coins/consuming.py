"""Streaming plans that consume the recorded topics."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.functions.clock import timestamp_ntz_literal
from tickwright.jobs.coin_compaction import CoinHistory
from tickwright.jobs.market_app import run_market_app, count_written_rows
from tickwright.plans import TODAY
from tickwright.schemas import HISTORY_TOPIC, LIVE_TOPIC
from tickwright.sinks.monitor import Monitor
from tickwright.sinks.search import FolderIndex
from tickwright.sources.archive import Archive
from tickwright.sources.topics import FolderTopic, to_messages
from tickwright.storage import create_work_folder
from tickwright.streaming.coins import (
    RECORDS_FIELD,
    LatestQuoteTable,
    extract_document_records,
    parse_live_documents,
    read_landed_quotes,
    start_fan_out,
    start_landing,
)
from tickwright.streaming.traffic import TrafficMonitor


def ingest_coin_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the coin topic as flat JSON files, one quote per line."""
    work_dir = create_work_folder(spark, "coin-ingest")
    messages_df = Archive(spark, data_dir).message_stream(HISTORY_TOPIC)
    start_landing(
        messages_df, work_dir / "landed", work_dir / "checkpoint"
    ).awaitTermination()
    return read_landed_quotes(spark, work_dir / "landed")


def simulate_coin_ingest_restart(
    spark: SparkSession, data_dir: str, stop_at: datetime = datetime(2023, 12, 13, 12)
) -> DataFrame:
    """Simulate an outage: stop the coin stream, build a backlog, resume, then restart with no new messages."""
    work_dir = create_work_folder(spark, "coin-restart")
    messages_df = Archive(spark, data_dir).messages(HISTORY_TOPIC)
    topic = FolderTopic(spark, HISTORY_TOPIC, work_dir / HISTORY_TOPIC)
    before_outage = F.col("published_at") < timestamp_ntz_literal(stop_at)
    for run_no, publish_filter in enumerate(
        [before_outage, ~before_outage, None], start=1
    ):
        if publish_filter is not None:
            topic.publish(
                to_messages(
                    messages_df.where(publish_filter), "message_id", "key", "value"
                )
            )
        start_landing(
            topic.stream(), work_dir / "landed", work_dir / "checkpoint", run_no=run_no
        ).awaitTermination()
    landed_df = read_landed_quotes(spark, work_dir / "landed", with_origin=True)
    return landed_df.select(
        "message_id", "record_no", "run_no", "symbol", "quote_date", "close_price"
    )


def compact_landed_coin_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the coin topic and compact the files into a table with one quote per symbol and day."""
    work_dir = create_work_folder(spark, "coin-compaction")
    messages_df = Archive(spark, data_dir).message_stream(HISTORY_TOPIC)
    start_landing(
        messages_df, work_dir / "landed", work_dir / "checkpoint", run_no=1
    ).awaitTermination()
    history = CoinHistory(spark, work_dir / "history")
    history.compact(read_landed_quotes(spark, work_dir / "landed", with_origin=True))
    return history.read()


def fan_out_realtime_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send each live message, parsed but not flattened, to both a monitor and a search index."""
    work_dir = create_work_folder(spark, "live-fan-out")
    documents_df = parse_live_documents(
        Archive(spark, data_dir).message_stream(LIVE_TOPIC)
    )
    index = FolderIndex(spark, work_dir / "index")
    monitor = Monitor(spark, work_dir / "monitor", documents_df.schema)
    start_fan_out(
        documents_df, index, monitor, work_dir / "checkpoint"
    ).awaitTermination()
    columns = [
        "message_id",
        F.array_size(RECORDS_FIELD).alias("record_count"),
        extract_document_records().alias("json_data"),
    ]
    monitor_df = monitor.read().select(F.lit("monitor").alias("sink"), *columns)
    return monitor_df.union(index.read().select(F.lit("index").alias("sink"), *columns))


def stream_coin_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of the latest quote per coin from both topics."""
    work_dir = create_work_folder(spark, "coin-latest")
    latest_quotes = LatestQuoteTable(spark, work_dir / "quotes")
    messages_df = Archive(spark, data_dir).message_stream(HISTORY_TOPIC, LIVE_TOPIC)
    latest_quotes.start(messages_df, work_dir / "checkpoint").awaitTermination()
    return latest_quotes.read()


def stream_topic_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor all topics on the console, with running counts per topic and hour."""
    monitor = TrafficMonitor(spark)
    monitor.start(Archive(spark, data_dir).message_stream()).awaitTermination()
    return monitor.figures()


def market_app_run(spark: SparkSession, data_dir: str, day: date = TODAY) -> DataFrame:
    """Run the coin stream and the daily change job concurrently and count the rows written by each."""
    archive = Archive(spark, data_dir)
    work_dir = create_work_folder(spark, "market-app")
    index = FolderIndex(spark, work_dir / "index")
    messages_df = archive.message_stream(HISTORY_TOPIC)
    run_market_app(
        messages_df,
        work_dir / "landed",
        work_dir / "checkpoint",
        archive.delivery_folder(),
        day,
        index,
    )
    return count_written_rows(spark, work_dir / "landed", index)
