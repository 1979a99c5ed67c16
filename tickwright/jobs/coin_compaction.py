"""Compaction of small landed coin files into one typed, columnar table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.feeds.coins import (
    COIN_KEY,
    PUBLISHING_ORDER,
    has_coin_key,
    filter_valid_coin_quotes,
)
from tickwright.operators.latest import keep_latest
from tickwright.schemas import COIN_FIELDS
from tickwright.sinks.table import Table

_VALUE_COLUMNS = [name for name in COIN_FIELDS if name not in COIN_KEY]


class CoinHistory:
    """A month-partitioned table with one quote per symbol and day, plus a quarantine table for records without a key."""

    def __init__(self, spark: SparkSession, path: str):
        self._quotes = Table(spark, f"{path}/quotes", partition_by="month")
        self._set_aside = Table(spark, f"{path}/set-aside")

    def compact(self, landed_quotes: DataFrame) -> None:
        """Rebuild both tables from landed quotes with source metadata, keeping the last published row per key."""
        quotes = filter_valid_coin_quotes(landed_quotes).select(
            *COIN_KEY, *_VALUE_COLUMNS, *PUBLISHING_ORDER
        )
        latest_quotes = keep_latest(
            quotes, COIN_KEY, PUBLISHING_ORDER, copy_count=F.count("*")
        ).drop(*PUBLISHING_ORDER)
        self._set_aside.replace(landed_quotes.where(~has_coin_key()))
        self._quotes.replace(
            latest_quotes.withColumn("month", F.trunc("quote_date", "month"))
        )

    def read(self) -> DataFrame:
        """Return the deduplicated quotes. `copy_count` is the number of landed records for each key."""
        return self._quotes.read().drop("month")

    def read_set_aside(self) -> DataFrame:
        """Return the quarantined records, which lack a symbol or a valid date."""
        return self._set_aside.read()
