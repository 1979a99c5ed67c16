"""Ingestion from the price service to topics and downstream sinks. Recorded responses simulate the service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.jobs.collector import (
    Receipts,
    backfill_histories,
    count_deliveries,
    describe_messages,
    run_collector,
    start_page_feed,
)
from tickwright.jobs.log_restore import FolderBroker, restore_log
from tickwright.jobs.resumed_crawl import Crawl
from tickwright.schemas import HISTORY_TOPIC, LIVE_TOPIC
from tickwright.sinks.search import FolderIndex
from tickwright.sinks.table import Table
from tickwright.sources.archive import Archive
from tickwright.sources.price_service import RecordedPriceService
from tickwright.sources.topics import FolderTopic, Topic
from tickwright.storage import Folder, create_work_folder
from tickwright.streaming.coins import (
    RECORDS_FIELD,
    extract_document_records,
    parse_live_documents,
    read_landed_quotes,
    start_fan_out,
    start_landing,
)


def coin_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each watchlist coin's history as one message, with timestamps truncated to dates."""
    topic = _publish_histories(
        Archive(spark, data_dir), create_work_folder(spark, "history-backfill")
    )
    return describe_messages(topic.read()).drop("response_id", "page_no")


def realtime_page_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each coin's paginated responses to the live topic as keyed messages."""
    topic = _publish_pages(
        Archive(spark, data_dir), create_work_folder(spark, "page-feed")
    )
    summary_df = describe_messages(topic.read())
    return summary_df.select(
        "response_id",
        "page_no",
        "topic",
        "msg_key",
        "msg_value",
        "record_count",
        "dated_count",
    )


def crawler_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the history backfill and the page feed concurrently and count deliveries per topic and coin."""
    archive = Archive(spark, data_dir)
    work_dir = create_work_folder(spark, "collector")
    history_topic, live_topic = (
        FolderTopic(spark, name, work_dir / name)
        for name in (HISTORY_TOPIC, LIVE_TOPIC)
    )
    service = RecordedPriceService(archive)
    receipts = Receipts(spark, work_dir / "receipts")
    run_collector(
        service,
        archive.table("watchlists"),
        history_topic,
        live_topic,
        receipts,
        work_dir / "checkpoint",
    )
    return count_deliveries(history_topic.read().union(live_topic.read()), receipts)


def coin_fetch_to_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch watchlist coin histories from the price service, publish them to the topic and land them as JSON."""
    work_dir = create_work_folder(spark, "fetch-to-files")
    topic = _publish_histories(Archive(spark, data_dir), work_dir)
    start_landing(
        topic.stream(), work_dir / "landed", work_dir / "landing-checkpoint"
    ).awaitTermination()
    return read_landed_quotes(spark, work_dir / "landed")


def live_pages_to_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch live pages from the price service, publish them to the topic and index them as search documents."""
    work_dir = create_work_folder(spark, "pages-to-index")
    topic = _publish_pages(Archive(spark, data_dir), work_dir)
    index = FolderIndex(spark, work_dir / "index")
    valid_df = parse_live_documents(topic.stream()).where(
        F.col(RECORDS_FIELD).isNotNull()
    )
    start_fan_out(
        valid_df, index, None, work_dir / "index-checkpoint"
    ).awaitTermination()
    return index.read().select(
        F.col("message_id").alias("response_id"),
        "coin",
        "page_no",
        extract_document_records().alias("json_data"),
    )


def resumed_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch only a crawl's new and failed requests, publish the responses and report outstanding requests."""
    archive = Archive(spark, data_dir)
    work_dir = create_work_folder(spark, "resumed-crawl")
    history_topic, live_topic = (
        FolderTopic(spark, name, work_dir / name)
        for name in (HISTORY_TOPIC, LIVE_TOPIC)
    )
    crawl = Crawl(
        "resumed", history_topic, live_topic, Table(spark, work_dir / "open-requests")
    )
    service = RecordedPriceService(archive, "resumed_responses")
    return crawl.resume(
        service, archive.table("watchlists"), archive.table("api_responses")
    )


def topic_replay_receipts(
    spark: SparkSession, data_dir: str, max_message_bytes: int = 20_000
) -> DataFrame:
    """Replay the message log to a new broker and return a receipt per message, including rejected messages."""
    work_dir = create_work_folder(spark, "log-restore")
    broker = FolderBroker(
        spark, work_dir / "broker", [HISTORY_TOPIC, LIVE_TOPIC], max_message_bytes
    )
    receipts = Table(spark, work_dir / "receipts")
    restore_log(Archive(spark, data_dir).messages(), broker, receipts)
    return receipts.read().drop("key", "error")


def _publish_histories(archive: Archive, work_dir: Folder) -> Topic:
    topic = FolderTopic(archive.spark, HISTORY_TOPIC, work_dir / HISTORY_TOPIC)
    receipts = Receipts(archive.spark, work_dir / "receipts")
    backfill_histories(
        RecordedPriceService(archive), archive.table("watchlists"), topic, receipts
    )
    return topic


def _publish_pages(archive: Archive, work_dir: Folder) -> Topic:
    topic = FolderTopic(archive.spark, LIVE_TOPIC, work_dir / LIVE_TOPIC)
    receipts = Receipts(archive.spark, work_dir / "receipts")
    start_page_feed(
        RecordedPriceService(archive), topic, receipts, work_dir / "feed-checkpoint"
    ).awaitTermination()
    return topic
