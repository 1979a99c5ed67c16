"""Replay of an archived message log to a new broker, with a delivery receipt for every message."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.operators.ordered import OrderedGroups
from tickwright.sinks.table import Table

_PARTITION = ("topic", "partition_no")

_log = logging.getLogger(__name__)


class FolderBroker:
    """A simulated broker backed by a new folder, with the given topics and message size limit."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        topics: Sequence[str],
        max_message_bytes: int,
    ):
        self._spark = spark
        self._path = path
        self._topics = list(topics)
        self._max_message_bytes = max_message_bytes

    def offer(self, messages: DataFrame, order: Sequence[str]) -> DataFrame:
        """Store valid messages in the given `order` within each partition, and return a receipt for every message.

        A receipt has the message's `outcome` and either its `delivery_no` within its partition or an `error`.
        """
        byte_count = sum(
            F.coalesce(F.octet_length(name), F.lit(0)).cast("bigint")
            for name in ("key", "value")
        )
        rejection = F.when(
            ~F.col("topic").isin(self._topics),
            F.lit(["unknown_topic", "the broker has no such topic"]),
        )
        rejection = rejection.when(
            byte_count > self._max_message_bytes,
            F.lit(["too_large", "the message exceeds the limit"]),
        )
        outcome = F.coalesce(rejection[0], F.lit("delivered"))
        validated = messages.withColumns(
            {"byte_count": byte_count, "outcome": outcome, "error": rejection[1]}
        )

        accepted = OrderedGroups.of(
            validated.where(F.col("error").isNull()),
            _PARTITION,
            order,
            sized_by=messages,
        )
        accepted.row_number("delivery_no").result().write.parquet(self._path)
        return (
            self.read()
            .unionByName(
                validated.where(F.col("error").isNotNull()), allowMissingColumns=True
            )
            .drop("value")
        )

    def read(self) -> DataFrame:
        """Return the messages stored in the broker."""
        return self._spark.read.parquet(self._path)


def restore_log(messages: DataFrame, broker: FolderBroker, receipts: Table) -> None:
    """Replay each message to its original topic and partition, and store the delivery receipts."""
    receipt_rows = broker.offer(messages, order=["offset_no", "message_id"])
    receipts.replace(
        receipt_rows.select(
            "message_id",
            *_PARTITION,
            "byte_count",
            "outcome",
            "delivery_no",
            "key",
            "error",
        )
    )
    for error, count in receipts.read().groupBy("error").count().dropna().collect():
        _log.warning("%d messages were refused: %s", count, error)
