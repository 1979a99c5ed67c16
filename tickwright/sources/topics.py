"""Keyed message topics, backed by Kafka or a folder.

Each message has a binary `key` and `value`, string `headers`, and a `message_id` that increases in
publish order within each key.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.functions import ColumnOrName, as_column
from tickwright.schemas import MESSAGE_SCHEMA
from tickwright.sinks.journal import BatchLog

_ID_HEADER = "message_id"
_PARTITION_BITS = 16


def to_messages(
    df: DataFrame,
    message_id: ColumnOrName,
    key: ColumnOrName,
    value: ColumnOrName,
    *headers: str,
) -> DataFrame:
    """Convert rows to messages with UTF-8 keys and values, casting the `headers` columns to strings."""
    header_entries = [
        expr for name in headers for expr in (F.lit(name), F.col(name).cast("string"))
    ]
    return df.select(
        as_column(message_id).alias("message_id"),
        as_column(key).cast("binary").alias("key"),
        as_column(value).cast("binary").alias("value"),
        F.create_map(*header_entries).cast("map<string, string>").alias("headers"),
    )


class Topic(ABC):
    """A named message log that supports publishing, batch reads and streaming reads."""

    name: str

    @abstractmethod
    def publish(
        self,
        messages: DataFrame,
        in_key_order: bool = False,
        batch_name: str | None = None,
    ) -> None:
        """Publish messages, raising an error unless all are accepted.

        `in_key_order` sends each key's messages in ascending ID order, at the cost of a shuffle.
        `batch_name` is an idempotency key for topics that can deduplicate retried batches.
        """

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""

    @abstractmethod
    def stream(self) -> DataFrame:
        """Read the topic as a stream."""


class FolderTopic(Topic):
    """A topic backed by Parquet files in a shared folder. A retried batch is stored only once."""

    def __init__(self, spark: SparkSession, name: str, path: str):
        self.name = name
        self._journal = BatchLog(spark, path, MESSAGE_SCHEMA)

    def publish(
        self,
        messages: DataFrame,
        in_key_order: bool = False,
        batch_name: str | None = None,
    ) -> None:
        if in_key_order:
            # Range partitioning lets a hot key span several files and stay ordered when read in filename order.
            messages = messages.repartitionByRange(
                "key", "message_id"
            ).sortWithinPartitions("key", "message_id")
        self._journal.append(messages, batch_name)

    def read(self) -> DataFrame:
        return self._journal.read().withColumn("topic", F.lit(self.name))

    def stream(self) -> DataFrame:
        return self._journal.stream().withColumn("topic", F.lit(self.name))


class KafkaTopic(Topic):
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    Delivery is at-least-once; the message ID is sent as a header so consumers can deduplicate.
    `options` are passed to the connector and override the defaults, which are to start from the
    earliest offset and not fail on data loss.
    """

    connector = "kafka"

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        bootstrap_servers: str,
        options: Mapping[str, str] | None = None,
    ):
        self.name = name
        self._spark = spark
        self._options = {
            "kafka.bootstrap.servers": bootstrap_servers,
            **(options or {}),
        }

    def publish(
        self,
        messages: DataFrame,
        in_key_order: bool = False,
        batch_name: str | None = None,
    ) -> None:
        if in_key_order:
            # Kafka preserves order only per producer, so one task must send all of a key's messages in the batch.
            messages = messages.repartition("key").sortWithinPartitions("message_id")
        id_header = F.create_map(F.lit(_ID_HEADER), F.col("message_id").cast("string"))
        other_headers = F.map_filter("headers", lambda name, _: name != _ID_HEADER)
        headers = F.map_entries(
            F.coalesce(F.map_concat(id_header, other_headers), id_header)
        )
        records = messages.select(
            "key",
            "value",
            headers.cast("array<struct<key: string, value: binary>>").alias("headers"),
        )
        records.write.format(self.connector).options(
            topic=self.name, **self._options
        ).mode("append").save()

    def read(self) -> DataFrame:
        options = {**self._read_options(), "startingOffsets": "earliest"}
        return self._from_kafka(
            self._spark.read.format(self.connector).options(**options).load()
        )

    def stream(self) -> DataFrame:
        return self._from_kafka(
            self._spark.readStream.format(self.connector)
            .options(**self._read_options())
            .load()
        )

    def _read_options(self) -> dict[str, str]:
        defaults = {"startingOffsets": "earliest", "failOnDataLoss": "false"}
        return {
            **defaults,
            **self._options,
            "subscribe": self.name,
            "includeHeaders": "true",
        }

    @staticmethod
    def _from_kafka(records: DataFrame) -> DataFrame:
        # Kafka allows duplicate header names but Spark maps don't, so keep the first occurrence of each.
        unique_headers = F.filter(
            "headers",
            lambda entry, i: F.array_position(F.col("headers.key"), entry.key) == i + 1,
        )
        headers = F.map_from_entries(unique_headers).cast("map<string, string>")
        fallback_id = F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")
        message_id = F.coalesce(headers[_ID_HEADER].try_cast("bigint"), fallback_id)
        return records.select(
            message_id.alias("message_id"),
            "key",
            "value",
            headers.alias("headers"),
            "topic",
            F.col("partition").alias("partition_no"),
            F.col("offset").alias("offset_no"),
            F.col("timestamp").cast("timestamp_ntz").alias("published_at"),
        )
