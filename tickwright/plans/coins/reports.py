"""Reports on the coin market, and audits of the price service and the topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwright.analytics import coins
from tickwright.audits import fetches, topics
from tickwright.schemas import HISTORY_TOPIC, LIVE_TOPIC
from tickwright.sinks.table import Table
from tickwright.sources.archive import Archive
from tickwright.storage import create_work_folder


def coin_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly summaries for each coin."""
    return coins.compute_monthly_summaries(
        Archive(spark, data_dir).messages(HISTORY_TOPIC)
    )


def compute_coin_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's daily market cap rank and market share."""
    return coins.compute_market_shares(Archive(spark, data_dir).messages(HISTORY_TOPIC))


def coin_cap_weighted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily index of the coin market, weighted by market cap."""
    return coins.compute_cap_weighted_index(
        Archive(spark, data_dir).messages(HISTORY_TOPIC)
    )


def coin_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each coin's historical names and symbols to a single identity."""
    return coins.resolve_coin_identities(
        Archive(spark, data_dir).messages(HISTORY_TOPIC, LIVE_TOPIC)
    )


def message_first_record_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the time of day and session minute of each live message's first record."""
    return topics.extract_first_record_times(
        Archive(spark, data_dir).messages(LIVE_TOPIC)
    )


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the messages that ingestion would skip, with their raw bytes and a rejection reason."""
    quarantine = Table(
        spark, create_work_folder(spark, "rejected-messages") / "quarantine"
    )
    quarantine.replace(
        topics.find_unreadable_messages(
            Archive(spark, data_dir).messages(HISTORY_TOPIC, LIVE_TOPIC)
        )
    )
    return quarantine.read().select(
        "message_id", "topic", "partition_no", "offset_no", "reason", "byte_count"
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing offset ranges in each topic partition."""
    return topics.find_offset_gaps(Archive(spark, data_dir).messages())


def plan_fetch_requests(
    spark: SparkSession, data_dir: str, base_url: str = "http://prices.invalid/"
) -> DataFrame:
    """List the request URLs for all watchlist coins and flag those that a resumed crawl must still fetch."""
    archive = Archive(spark, data_dir)
    return fetches.build_request_plan(
        archive.table("watchlists"), archive.table("api_responses"), base_url
    )


def list_fetch_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List failed fetches and their successful retries."""
    return fetches.find_failed_fetches(Archive(spark, data_dir).table("api_responses"))


def response_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each coin's fetched records with a valid, missing or malformed date."""
    return fetches.audit_date_quality(Archive(spark, data_dir).table("api_responses"))


def reconcile_fetches_with_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile newly fetched histories with the published ones to find missing and restated days."""
    archive = Archive(spark, data_dir)
    return fetches.reconcile_with_topic(
        archive.table("api_responses"), archive.messages(HISTORY_TOPIC)
    )
