"""Parsing and deduplication of coin quotes from topic messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickwright.functions.parsing import parse_date
from tickwright.functions.payloads import decode_utf8, parse_records
from tickwright.operators.latest import keep_latest
from tickwright.schemas import COIN_FIELDS, build_coin_schema, from_wire_names

COIN_KEY = ("symbol", "quote_date")
PUBLISHING_ORDER = ("message_id", "record_no")


def parse_message_records(record_schema: StructType) -> Column:
    """Parse the records in a message's `value`, returning null unless it is UTF-8 JSON containing records."""
    return parse_records(decode_utf8("value"), record_schema)


def parse_coin_quotes(
    messages: DataFrame,
    columns: Sequence[str] = tuple(COIN_FIELDS),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Explode messages into one row per record, with `message_id`, a 1-based `record_no` and the date as a string.

    Only the requested quote `columns` are parsed; `carry` lists message columns to pass through.
    Unparseable messages produce no rows, and a null record produces a row with null quote columns.
    """
    records = F.posexplode(parse_message_records(build_coin_schema(columns))).alias(
        "position", "record"
    )
    exploded = messages.select("message_id", *carry, records)
    flattened = exploded.select(
        "message_id", (F.col("position") + 1).alias("record_no"), *carry, "record.*"
    )
    return from_wire_names(flattened, COIN_FIELDS)


def has_coin_key() -> Column:
    """Check whether a coin quote has a non-null symbol and a valid date string."""
    return F.col("symbol").isNotNull() & parse_date("quote_date").isNotNull()


def filter_valid_coin_quotes(quotes: DataFrame) -> DataFrame:
    """Keep coin quotes with a valid key and parse `quote_date` as a date."""
    return quotes.where(has_coin_key()).withColumn(
        "quote_date", parse_date("quote_date")
    )


def get_latest_coin_quotes(messages: DataFrame, *value_columns: str) -> DataFrame:
    """Return the most recently published quote per symbol and day, with the given value columns."""
    quotes = filter_valid_coin_quotes(
        parse_coin_quotes(messages, [*COIN_KEY, *value_columns])
    )
    return keep_latest(quotes, COIN_KEY, PUBLISHING_ORDER).drop(*PUBLISHING_ORDER)
