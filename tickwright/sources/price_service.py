"""Coin price service clients, backed by live HTTP requests or recorded responses.

Both return responses as rows of `response_id`, `coin`, `page_no`, `http_status` and `body`. Failed
requests also produce a row, so a failure for one coin never blocks the others.
"""

from __future__ import annotations

import time
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from tickwright.feeds.responses import LIVE_PAGES, request_key
from tickwright.operators.latest import keep_latest
from tickwright.schemas import RESPONSE_SCHEMA
from tickwright.sources.archive import Archive
from tickwright.sources.replay import stream_in_order
from tickwright.storage import generate_unique_name
from tickwright.web import HttpClient

_PAGES_PER_TASK_AND_BATCH = 50_000

_RESPONSE_ARROW_SCHEMA = pa.schema(
    {
        "response_id": pa.int64(),
        "coin": pa.string(),
        "page_no": pa.int32(),
        "http_status": pa.int32(),
        "body": pa.string(),
    }
)


class PriceService(ABC):
    """Interface for fetching coin price histories and live pages."""

    @abstractmethod
    def fetch_histories(self, coins: DataFrame) -> DataFrame:
        """Fetch one full-history response for each distinct `coin`."""

    @abstractmethod
    def fetch(self, requests: DataFrame) -> DataFrame:
        """Fetch one response per (`coin`, `page_no`) row, such as the pending rows of a request plan."""

    @abstractmethod
    def page_stream(self, staging_path: str | None = None) -> DataFrame:
        """Stream responses for the numbered live pages. Files may be kept in `staging_path` to support resuming."""


class RecordedPriceService(PriceService):
    """Serves responses from an archive table, for reruns and offline use."""

    def __init__(self, archive: Archive, table: str = "api_responses"):
        self._recorded = archive.table(table).select(*_RESPONSE_ARROW_SCHEMA.names)

    def fetch_histories(self, coins: DataFrame) -> DataFrame:
        latest_df = keep_latest(
            self._recorded.where(F.col("page_no").isNull()), ["coin"], ["response_id"]
        )
        return coins.join(latest_df, "coin", "left").select(
            *_RESPONSE_ARROW_SCHEMA.names
        )

    def fetch(self, requests: DataFrame) -> DataFrame:
        latest_df = keep_latest(self._recorded, ["coin", "page_no"], ["response_id"])
        responses = latest_df.select(
            request_key(), "response_id", "http_status", "body"
        )
        return (
            requests.select(request_key(), "coin", "page_no")
            .join(responses, "request", "left")
            .select(*_RESPONSE_ARROW_SCHEMA.names)
        )

    def page_stream(self, staging_path: str | None = None) -> DataFrame:
        pages = self._recorded.where(
            F.col("page_no").between(LIVE_PAGES[0], LIVE_PAGES[-1])
        )
        return stream_in_order(
            pages, "response_id", _PAGES_PER_TASK_AND_BATCH, staging_path
        )


class HttpPriceService(PriceService):
    """Calls the live service from the executors, using at most `connections` concurrent tasks.

    `live_coins` lists the coins to stream. A streamed response's ID is its page number plus the crawl ID,
    so it is stable across retries. Other responses use their arrival time in epoch microseconds.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_url: str,
        live_coins: Sequence[str] = (),
        pages: range = LIVE_PAGES,
        connections: int = 64,
        client: HttpClient | None = None,
    ):
        self._spark = spark
        self._base_url = base_url
        self._connections = connections
        self._client = client or HttpClient()
        self._pages = _PageReader(
            self._client, base_url, list(live_coins), pages, connections
        )

    def fetch_histories(self, coins: DataFrame) -> DataFrame:
        return self.fetch(coins.withColumn("page_no", F.lit(None).cast("int")))

    def fetch(self, requests: DataFrame) -> DataFrame:
        client, base_url = self._client, self._base_url

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for request in batch.to_pylist():
                    yield _fetch_page(client, base_url, **request)

        return (
            requests.select("coin", "page_no")
            .repartition(self._connections, "coin")
            .mapInArrow(fetch_partition, RESPONSE_SCHEMA)
        )

    def page_stream(self, staging_path: str | None = None) -> DataFrame:
        reader = self._pages
        source_name = generate_unique_name("price-pages")

        class PageSource(DataSource):
            @classmethod
            def name(cls) -> str:
                return source_name

            def schema(self) -> str:
                return RESPONSE_SCHEMA

            def streamReader(self, schema) -> DataSourceStreamReader:
                return reader

        self._spark.dataSource.register(PageSource)
        return self._spark.readStream.format(source_name).load()


class _PageReader(DataSourceStreamReader):
    """Stream reader that partitions coins across tasks and fetches each coin's new pages in order.

    The offset holds the last page read and the crawl ID, which is the crawl's start time in epoch microseconds.
    """

    def __init__(
        self,
        client: HttpClient,
        base_url: str,
        coins: list[str],
        pages: range,
        task_count: int,
    ):
        self._client = client
        self._base_url = base_url
        self._shares = [
            coins[i::task_count] for i in range(max(1, min(task_count, len(coins))))
        ]
        self._pages = pages
        self._crawl = _now_micros()

    def initialOffset(self) -> dict:
        return {"page": self._pages[0] - 1}

    def latestOffset(self) -> dict:
        return {"page": self._pages[-1], "crawl": self._crawl}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        pages = range(start["page"] + 1, end["page"] + 1)
        return [InputPartition((coins, pages, end["crawl"])) for coins in self._shares]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        coins, pages, crawl_id = partition.value
        for coin in coins:
            for page_no in pages:
                yield _fetch_page(
                    self._client, self._base_url, coin, page_no, crawl_id + page_no
                )


def _now_micros() -> int:
    return time.time_ns() // 1000


def _fetch_page(
    client: HttpClient,
    base_url: str,
    coin: str,
    page_no: int | None,
    response_id: int | None = None,
) -> pa.RecordBatch:
    resource = coin if page_no is None else f"{coin}{page_no}"
    status, body = client.send("GET", base_url + quote(resource, safe=""))
    return pa.record_batch(
        [[response_id or _now_micros()], [coin], [page_no], [status], [body]],
        schema=_RESPONSE_ARROW_SCHEMA,
    )
