"""An Elasticsearch or OpenSearch index that executors read and write through the REST API."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from http import HTTPStatus

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.sinks.mapping import FieldMapping
from tickwright.sinks.search import SearchIndex
from tickwright.storage import generate_unique_name
from tickwright.web import HttpClient

BULK_BYTES = 5 * 1024 * 1024

_PAGE_SIZE = 5000
_SCROLL_TIME = "10m"


class ElasticsearchIndex(SearchIndex):
    """A search index accessed through the alias `name`.

    Replacing the contents loads a new backing index and then atomically swaps the alias. Cleanup of
    the previous index is left to the cluster's retention policy. At most `connections` tasks access
    the cluster concurrently.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        name: str,
        connections: int = 32,
        client: HttpClient | None = None,
    ):
        self.name = name
        self._spark = spark
        self._connections = connections
        self._cluster = _ElasticsearchClient(url.rstrip("/"), client or HttpClient())

    def mapping(self) -> FieldMapping:
        (index,) = self._cluster.call("GET", f"{self.name}/_mapping").values()
        return index["mappings"]["properties"]

    def _create(self, mapping: FieldMapping) -> None:
        if not self._backing_indexes():
            self._move_alias(self._new_index(mapping))

    def _replace(self, documents: DataFrame, mapping: FieldMapping) -> None:
        if self.name in self._backing_indexes():
            raise ValueError(
                f"{self.name} is an index, not an alias, and can't be replaced in one step"
            )
        index = self._new_index(mapping)
        self._load(documents, index)
        self._move_alias(index)

    def _upsert(self, documents: DataFrame) -> None:
        self._load(documents, self.name)

    def _sources(self) -> DataFrame:
        cluster = self._cluster
        name = self.name
        slice_count = self._connections

        def read_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for slice_id in batch["id"].to_pylist():
                    for hits in cluster.scroll(name, slice_id, slice_count):
                        sources = [json.dumps(hit["_source"]) for hit in hits]
                        yield pa.record_batch(
                            {"doc_id": [hit["_id"] for hit in hits], "source": sources}
                        )

        return self._spark.range(slice_count, numPartitions=slice_count).mapInArrow(
            read_slices, "doc_id string, source string"
        )

    def _backing_indexes(self) -> list[str]:
        return list(
            self._cluster.call("GET", f"{self.name}/_mapping?ignore_unavailable=true")
        )

    def _new_index(self, mapping: FieldMapping) -> str:
        index = generate_unique_name(self.name)
        self._cluster.call(
            "PUT", index, {"mappings": {"dynamic": "strict", "properties": mapping}}
        )
        return index

    def _move_alias(self, index: str) -> None:
        remove_actions = [
            {"remove": {"index": old_index, "alias": self.name}}
            for old_index in self._backing_indexes()
        ]
        self._cluster.call(
            "POST",
            "_aliases",
            {
                "actions": [
                    *remove_actions,
                    {"add": {"index": index, "alias": self.name}},
                ]
            },
        )

    def _load(self, documents: DataFrame, index: str) -> None:
        cluster = self._cluster

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            entries = (
                entry for batch in batches for entry in batch["entry"].to_pylist()
            )
            for chunk in _chunk_bulk_requests(entries):
                cluster.bulk(index, chunk)
                yield pa.record_batch({"sent": [len(chunk)]})

        version_type = F.when(F.col("version").isNotNull(), "external_gte").alias(
            "version_type"
        )
        action = F.struct(
            F.struct(F.col("doc_id").alias("_id"), "version", version_type).alias(
                "index"
            )
        )
        entry = F.format_string(
            "%s\n%s\n", F.to_json(action, {"ignoreNullFields": "true"}), "source"
        )
        entries = documents.repartition(self._connections, "doc_id").select(
            entry.cast("binary").alias("entry")
        )
        entries.mapInArrow(write_partition, "sent bigint").write.format("noop").mode(
            "append"
        ).save()
        cluster.call("POST", f"{index}/_refresh")


@dataclass(frozen=True)
class _ElasticsearchClient:
    url: str
    client: HttpClient

    def call(self, method: str, path: str, body: dict | None = None) -> dict:
        return self._send(
            method,
            path,
            None if body is None else json.dumps(body).encode(),
            "application/json",
        )

    def bulk(self, index: str, entries: list[bytes]) -> None:
        """Bulk index documents, retrying throttled items (HTTP 429). Raise on rejected items or exhausted retries."""
        for attempt in range(self.client.attempts):
            self.client.pause_before(attempt)
            response = self._send(
                "POST", f"{index}/_bulk", b"".join(entries), "application/x-ndjson"
            )
            results = [item["index"] for item in response["items"]]
            # A version conflict is safe to ignore: the index already has a newer version of the document.
            nonfatal_statuses = (HTTPStatus.CONFLICT, HTTPStatus.TOO_MANY_REQUESTS)
            rejected = [
                item
                for item in results
                if "error" in item and item["status"] not in nonfatal_statuses
            ]
            if rejected:
                raise OSError(
                    f"{len(rejected)} documents were refused, the first with {rejected[0]}"
                )
            entries = [
                e
                for e, item in zip(entries, results)
                if item["status"] == HTTPStatus.TOO_MANY_REQUESTS
            ]
            if not entries:
                return
        raise OSError(f"the cluster stayed too busy for {len(entries)} documents")

    def scroll(
        self, index: str, slice_id: int, slice_count: int
    ) -> Iterator[list[dict]]:
        """Yield pages of hits from one of `slice_count` disjoint scroll slices of an index."""
        slice_clause = (
            {"slice": {"id": slice_id, "max": slice_count}} if slice_count > 1 else {}
        )
        search_path = (
            f"{index}/_search?scroll={_SCROLL_TIME}&allow_partial_search_results=false"
        )
        page = self.call(
            "POST", search_path, {"size": _PAGE_SIZE, "sort": ["_doc"], **slice_clause}
        )
        while page["hits"]["hits"]:
            yield page["hits"]["hits"]
            page = self.call(
                "POST",
                "_search/scroll",
                {"scroll": _SCROLL_TIME, "scroll_id": page["_scroll_id"]},
            )

    def _send(
        self, method: str, path: str, body: bytes | None, content_type: str
    ) -> dict:
        status, response_body = self.client.send(
            method, f"{self.url}/{path}", body, content_type
        )
        if status != HTTPStatus.OK:
            raise OSError(f"{method} {path} answered {status}: {response_body}")
        return json.loads(response_body)


def _chunk_bulk_requests(entries: Iterable[bytes]) -> Iterator[list[bytes]]:
    chunk, chunk_bytes = [], 0
    for entry in entries:
        if chunk and chunk_bytes + len(entry) > BULK_BYTES:
            yield chunk
            chunk, chunk_bytes = [], 0
        chunk.append(entry)
        chunk_bytes += len(entry)
    if chunk:
        yield chunk
