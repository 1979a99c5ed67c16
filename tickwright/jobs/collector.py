"""Collector that fetches coin histories and live pages from the price service and publishes them to topics."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwright.feeds.directory import get_watched_symbols
from tickwright.feeds.responses import (
    truncate_timestamps_to_dates,
    extract_element_dates,
    failure_reason,
)
from tickwright.jobs.side_by_side import run_concurrently
from tickwright.session import cached
from tickwright.sinks.journal import BatchLog
from tickwright.sources.price_service import PriceService
from tickwright.sources.topics import Topic, to_messages
from tickwright.storage import materialize
from tickwright.streaming.launch import stream_to_batches

DELIVERED = "delivered"
SEND_FAILED = "send_failed"

_RECEIPT_SCHEMA = (
    "topic string, coin string, page_no int, response_id bigint, http_status int, outcome string,"
    " record_count int, undated_count int"
)

_log = logging.getLogger(__name__)


class Receipts(BatchLog):
    """A log of each request's delivery outcome and its number of records without a valid date."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, _RECEIPT_SCHEMA)


def backfill_histories(
    service: PriceService, watchlists: DataFrame, topic: Topic, receipts: Receipts
) -> None:
    """Fetch each watched coin's history once and publish it as one message keyed by coin."""
    responses = service.fetch_histories(get_watched_symbols(watchlists, "coin", "coin"))
    # Materialize first so that publishing and reporting don't each call the service again.
    _publish_messages(
        materialize(_prepare_messages(responses), "histories"), topic, receipts
    )


def start_page_feed(
    service: PriceService,
    topic: Topic,
    receipts: Receipts,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that publishes each live page as one message keyed by coin, in fetch order."""

    def publish_batch(batch: DataFrame, batch_name: str) -> None:
        with cached(batch):
            _publish_messages(
                batch, topic, receipts, in_key_order=True, batch_name=batch_name
            )

    responses = service.page_stream(f"{checkpoint}/pages")
    return stream_to_batches(
        _prepare_messages(responses), publish_batch, checkpoint, trigger_interval
    )


def run_collector(
    service: PriceService,
    watchlists: DataFrame,
    history_topic: Topic,
    live_topic: Topic,
    receipts: Receipts,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> None:
    """Run the history backfill and the page feed concurrently, and wait for both."""
    run_concurrently(
        watchlists.sparkSession,
        history_backfill=lambda: backfill_histories(
            service, watchlists, history_topic, receipts
        ),
        page_feed=lambda: start_page_feed(
            service, live_topic, receipts, checkpoint, trigger_interval
        ).awaitTermination(),
    )


def describe_messages(messages: DataFrame) -> DataFrame:
    """Decode published messages and add the element counts and date range of each."""
    decoded = messages.select(
        "topic",
        F.col("message_id").alias("response_id"),
        F.col("headers")["page_no"].try_cast("int").alias("page_no"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
    )
    return (
        decoded.withColumn("dates", extract_element_dates("msg_value"))
        .withColumns(
            {
                "record_count": F.array_size("dates"),
                "dated_count": F.array_size(F.array_compact("dates")),
                "first_date": F.array_min("dates"),
                "last_date": F.array_max("dates"),
            }
        )
        .drop("dates")
    )


def count_deliveries(messages: DataFrame, receipts: Receipts) -> DataFrame:
    """Count published messages, published records and failed requests per topic and coin."""
    delivered = describe_messages(messages).select(
        "topic", F.col("msg_key").alias("coin"), "record_count"
    )
    failed = (
        receipts.read()
        .where(F.col("outcome") != DELIVERED)
        .select("topic", "coin", "outcome")
    )
    return (
        delivered.unionByName(failed, allowMissingColumns=True)
        .groupBy("topic", "coin")
        .agg(
            F.count_if(F.col("outcome").isNull()).alias("delivered_count"),
            F.count("outcome").alias("failed_count"),
            F.coalesce(F.sum("record_count"), F.lit(0)).alias("record_count"),
        )
    )


def _prepare_messages(responses: DataFrame) -> DataFrame:
    """Add an `outcome` to each response, plus a `payload` and record counts for those to be published."""
    return (
        responses.withColumn("outcome", F.coalesce(failure_reason(), F.lit(DELIVERED)))
        .withColumn(
            "payload",
            F.when(F.col("outcome") == DELIVERED, truncate_timestamps_to_dates("body")),
        )
        .withColumn("dates", extract_element_dates("payload"))
        .withColumn("record_count", F.array_size("dates"))
        .withColumn("undated_count", F.array_size(F.filter("dates", F.isnull)))
        .drop("body", "dates")
    )


def _publish_messages(
    prepared_responses: DataFrame,
    topic: Topic,
    receipts: Receipts,
    in_key_order: bool = False,
    batch_name: str | None = None,
) -> None:
    valid_responses = prepared_responses.where(F.col("outcome") == DELIVERED)
    receipt_rows = prepared_responses.drop("payload").withColumn(
        "topic", F.lit(topic.name)
    )
    try:
        topic.publish(
            to_messages(valid_responses, "response_id", "coin", "payload", "page_no"),
            in_key_order,
            batch_name,
        )
    except Exception:
        # The topic doesn't report which messages in a failed batch were written, so mark them all as failed.
        receipts.append(
            receipt_rows.replace(DELIVERED, SEND_FAILED, "outcome"),
            batch_name and f"{batch_name}-failed",
        )
        raise
    receipts.append(receipt_rows, batch_name)
    _log_outcomes(topic.name, receipt_rows)


def _log_outcomes(topic: str, receipt_rows: DataFrame) -> None:
    totals = receipt_rows.groupBy("outcome").agg(
        F.count("*"), F.sum("undated_count"), F.min("coin")
    )
    for outcome, request_count, undated_count, sample_coin in totals.collect():
        if outcome == DELIVERED:
            _log.info("%s: %d messages delivered", topic, request_count)
        else:
            _log.warning(
                "%s: %d requests failed with %s, among them one for %r",
                topic,
                request_count,
                outcome,
                sample_coin,
            )
        if undated_count:
            _log.warning(
                "%s: %d delivered records have no usable Date", topic, undated_count
            )
