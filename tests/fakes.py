"""Fakes for external services. State is stored in files so Spark tasks can share it without opening a port."""

from __future__ import annotations

import fcntl
import json
import pickle
import sys
import urllib.request
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from pathlib import Path
from urllib.parse import unquote, urlsplit

from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from tickwright.sources.topics import KafkaTopic
from tickwright.web import HttpResponse

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@contextmanager
def shared_state(path: Path) -> Iterator[dict]:
    """Yield a file-backed dict under an exclusive file lock, then persist any changes."""
    with open(path, "ab+") as file:
        fcntl.flock(file, fcntl.LOCK_EX)
        file.seek(0)
        state = pickle.loads(file.read() or pickle.dumps({}))
        yield state
        file.truncate(0)
        file.write(pickle.dumps(state))


@dataclass
class FakePriceService:
    """HTTP transport that returns each resource's scripted responses in order; None simulates a connection reset."""

    state_file: Path
    script: dict[str, list[HttpResponse | None]]

    def __call__(self, request: urllib.request.Request, timeout: float) -> HttpResponse:
        assert request.full_url.isascii() and " " not in request.full_url
        resource = unquote(urlsplit(request.full_url).path[1:])
        with shared_state(self.state_file) as call_counts:
            call_counts[resource] = call_counts.get(resource, 0) + 1
        responses = self.script.get(resource, [HttpResponse(404, "{}")])
        response = responses[min(call_counts[resource], len(responses)) - 1]
        if response is None:
            raise ConnectionResetError
        return response

    def calls(self) -> dict[str, int]:
        with shared_state(self.state_file) as call_counts:
            return call_counts


@dataclass
class FakeSearchCluster:
    """HTTP transport that implements the subset of the search API used by the library.

    Documents with a field equal to "refused" get a 400. The first write with a field equal to "busy" gets a 429.
    """

    state_file: Path

    def __call__(self, request: urllib.request.Request, timeout: float) -> HttpResponse:
        name, _, endpoint = urlsplit(request.full_url).path[1:].partition("/")
        payloads = [json.loads(line) for line in (request.data or b"").splitlines()]
        with shared_state(self.state_file) as state:
            indexes = state.setdefault("indexes", {})
            aliases = state.setdefault("aliases", {})
            index = aliases.get(name, name)
            response_body = {}
            if request.method == "PUT":
                indexes[name] = {"mappings": payloads[0]["mappings"], "documents": {}}
            elif name == "_aliases":
                for action in payloads[0]["actions"]:
                    if "remove" in action:
                        assert (
                            aliases.pop(action["remove"]["alias"])
                            == action["remove"]["index"]
                        )
                    else:
                        assert (
                            aliases.setdefault(
                                action["add"]["alias"], action["add"]["index"]
                            )
                            == action["add"]["index"]
                        )
            elif endpoint == "_mapping" and index in indexes:
                response_body = {index: {"mappings": indexes[index]["mappings"]}}
            elif endpoint == "_bulk":
                operations = zip(payloads[::2], payloads[1::2])
                response_body = {
                    "items": [
                        {"index": self._store(state, index, action["index"], source)}
                        for action, source in operations
                    ]
                }
            elif endpoint == "_search":
                slice_spec = payloads[0]["slice"]
                hits = [
                    {"_id": doc_id, "_source": source}
                    for doc_id, (_, source) in indexes[index]["documents"].items()
                ]
                response_body = {
                    "_scroll_id": "last",
                    "hits": {"hits": hits[slice_spec["id"] :: slice_spec["max"]]},
                }
            elif endpoint == "scroll":
                response_body = {"_scroll_id": "last", "hits": {"hits": []}}
        return HttpResponse(200, json.dumps(response_body))

    @staticmethod
    def _store(state: dict, index: str, metadata: dict, source: dict) -> dict:
        documents = state["indexes"][index]["documents"]
        if "refused" in source.values():
            return {"status": 400, "error": {"type": "mapper_parsing_exception"}}
        if "busy" in source.values() and not state.get("was busy"):
            state["was busy"] = True
            return {"status": 429, "error": {"type": "rejected_execution_exception"}}
        if (
            metadata.get("version_type") == "external_gte"
            and documents.get(metadata["_id"], (0,))[0] > metadata["version"]
        ):
            return {
                "status": 409,
                "error": {"type": "version_conflict_engine_exception"},
            }
        documents[metadata["_id"]] = (metadata.get("version", 0), source)
        return {"status": 201}


class FakeKafkaTopic(KafkaTopic):
    """Kafka topic backed by the fake connector. The bootstrap servers option holds the state file path."""

    connector = "fake-kafka"

    def __init__(self, spark, name: str, state_file: Path):
        spark.dataSource.register(_KafkaConnector)
        super().__init__(spark, name, str(state_file))


class _KafkaConnector(DataSource):
    """Fake source and sink with the options and schema of Spark's Kafka connector."""

    @classmethod
    def name(cls) -> str:
        return FakeKafkaTopic.connector

    def schema(self) -> str:
        return (
            "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp,"
            " headers array<struct<key: string, value: binary>>"
        )

    def writer(self, schema, overwrite):
        return _KafkaLog(self.options["kafka.bootstrap.servers"], self.options["topic"])

    def reader(self, schema):
        assert (
            self.options["includeHeaders"] == "true"
            and self.options["failOnDataLoss"] == "false"
        )
        return _KafkaLog(
            self.options["kafka.bootstrap.servers"], self.options["subscribe"]
        )

    def simpleStreamReader(self, schema):
        return _KafkaStream(self.reader(schema), self.options["startingOffsets"])


@dataclass
class _KafkaLog(DataSourceReader, DataSourceWriter):
    state_file: str
    topic: str

    def write(self, rows):
        with shared_state(self.state_file) as topics:
            log = topics.setdefault(self.topic, [])
            for row in rows:
                headers = row.headers and [tuple(header) for header in row.headers]
                log.append(
                    (
                        row.key,
                        row.value,
                        self.topic,
                        0,
                        len(log),
                        datetime(2024, 1, 1),
                        headers,
                    )
                )
        return WriterCommitMessage()

    def read(self, partition):
        with shared_state(self.state_file) as topics:
            return iter(topics.get(self.topic, []))


@dataclass
class _KafkaStream(SimpleDataSourceStreamReader):
    log: _KafkaLog
    starting_offsets: str

    def initialOffset(self):
        return {
            "offset": (
                0
                if self.starting_offsets == "earliest"
                else len(list(self.log.read(None)))
            )
        }

    def read(self, start):
        end = {"offset": len(list(self.log.read(None)))}
        return self.readBetweenOffsets(start, end), end

    def readBetweenOffsets(self, start, end):
        return iter(list(self.log.read(None))[start["offset"] : end["offset"]])
