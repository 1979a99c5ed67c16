"""Data quality audits for the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.feeds.coins import parse_message_records
from tickwright.functions.clock import SESSION_START_MINUTE, session_minute
from tickwright.functions.parsing import is_time_of_day, second_of_day
from tickwright.functions.payloads import decode_utf8, is_json
from tickwright.operators.ordered import OrderedGroups
from tickwright.schemas import build_coin_schema


def find_unreadable_messages(messages: DataFrame) -> DataFrame:
    """Return messages that cannot be parsed into records, with the failure `reason` and `byte_count`."""
    byte_count = F.octet_length("value").cast("bigint")
    text = decode_utf8("value")
    reason = (
        F.when(F.coalesce(byte_count, F.lit(0)) == 0, "no_value")
        .when(text.isNull(), "not_utf8")
        .when(~is_json(text), "not_json")
        .otherwise("wrong_shape")
    )
    unreadable = messages.where(
        parse_message_records(build_coin_schema(["symbol"])).isNull()
    )
    return unreadable.withColumns({"reason": reason, "byte_count": byte_count})


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the missing offset ranges between consecutive messages in each topic partition."""
    keys = ["topic", "partition_no"]
    offsets = messages.select(*keys, "offset_no", "message_id", "published_at")
    with_previous = OrderedGroups.of(
        offsets, keys, ["offset_no", "message_id"]
    ).previous("before", F.struct("offset_no", "published_at"))
    offset = F.col("offset_no")
    previous_offset = F.col("before.offset_no")
    return (
        with_previous.result()
        .where(offset - previous_offset > 1)
        .select(
            *keys,
            (previous_offset + 1).alias("first_missing"),
            (offset - 1).alias("last_missing"),
            (offset - previous_offset - 1).alias("missing_count"),
            F.col("before.published_at").alias("before_at"),
            F.col("published_at").alias("after_at"),
        )
    )


def extract_first_record_times(
    messages: DataFrame, session_start: int = SESSION_START_MINUTE
) -> DataFrame:
    """Extract the symbol, time of day and session minute of each message's first record; null where unavailable."""
    first_record = F.slice(
        parse_message_records(build_coin_schema(["symbol"]).add("time", "string")), 1, 1
    )
    records = messages.select(
        "message_id", F.inline_outer(first_record).alias("symbol", "time")
    )
    times = records.select(
        "message_id",
        "symbol",
        F.when(is_time_of_day("time"), F.col("time")).alias("first_time"),
    )
    return times.withColumn(
        "total_minutes", session_minute(second_of_day("first_time"), session_start)
    )
