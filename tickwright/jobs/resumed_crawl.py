"""Recovery of an interrupted crawl: fetch only new or failed requests and report those still open."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwright.audits.fetches import build_request_plan
from tickwright.feeds.responses import (
    HTTP_OK,
    truncate_timestamps_to_dates,
    failure_reason,
    request_key,
)
from tickwright.jobs.collector import describe_messages
from tickwright.sinks.table import Table
from tickwright.sources.price_service import PriceService
from tickwright.sources.topics import Topic, to_messages
from tickwright.storage import materialize


@dataclass(frozen=True)
class Crawl:
    """A crawl's topics and report table. Messages are tagged with its `name` so a resumed run can identify them."""

    name: str
    history_topic: Topic
    live_topic: Topic
    open_requests: Table

    def resume(
        self,
        service: PriceService,
        watchlists: DataFrame,
        previous_responses: DataFrame,
    ) -> DataFrame:
        """Fetch each watchlist request that is neither done nor published once, and publish the valid responses.

        Returns every request not completed by the previous responses, marked as published or open, with
        the record counts of its published message. Overwrites `open_requests` with those still open.
        """
        plan = build_request_plan(watchlists, previous_responses, base_url="").where(
            F.col("fetch_state") != "done"
        )
        pending_requests = materialize(
            plan.select(request_key(), "coin", "page_no", "fetch_state"),
            "undone-requests",
        )
        responses = materialize(
            service.fetch(
                pending_requests.join(self._published(), "request", "left_anti")
            ),
            "answers",
        )
        self._publish(responses.where(failure_reason().isNull()))

        is_published = F.col("record_count").isNotNull()
        topic = F.when(F.col("page_no").isNull(), self.history_topic.name).otherwise(
            self.live_topic.name
        )
        requests_with_status = pending_requests.join(
            responses.select(request_key(), "http_status"), "request", "left"
        )
        outcomes = requests_with_status.join(
            self._published(), "request", "left"
        ).select(
            "coin",
            "page_no",
            "fetch_state",
            F.when(is_published, HTTP_OK)
            .otherwise(F.col("http_status"))
            .alias("http_status"),
            F.when(is_published, "published").otherwise("open").alias("outcome"),
            topic.alias("topic"),
            "record_count",
            "dated_count",
            "last_date",
        )
        outcomes = materialize(outcomes, "crawl-outcomes")
        self.open_requests.replace(
            outcomes.where(~is_published).drop(
                "record_count", "dated_count", "last_date"
            )
        )
        return outcomes

    def _publish(self, responses: DataFrame) -> None:
        def build_messages(df: DataFrame) -> DataFrame:
            tagged_responses = df.withColumn("crawl", F.lit(self.name))
            return to_messages(
                tagged_responses,
                "response_id",
                "coin",
                truncate_timestamps_to_dates("body"),
                "page_no",
                "crawl",
            )

        self.history_topic.publish(
            build_messages(responses.where(F.col("page_no").isNull()))
        )
        # Topics order messages by ID, but a coin's few pages may arrive in any order, so reassign IDs in page order.
        page_ordered_id = F.max("response_id").over(Window.partitionBy("coin")) + F.col(
            "page_no"
        )
        pages = responses.where(F.col("page_no").isNotNull()).withColumn(
            "response_id", page_ordered_id
        )
        self.live_topic.publish(build_messages(pages), in_key_order=True)

    def _published(self) -> DataFrame:
        messages = self.history_topic.read().unionByName(
            self.live_topic.read(), allowMissingColumns=True
        )
        crawl_messages = describe_messages(
            messages.where(F.col("headers")["crawl"] == self.name)
        )
        return crawl_messages.withColumn("coin", crawl_messages.msg_key).select(
            request_key(), "record_count", "dated_count", "last_date"
        )
