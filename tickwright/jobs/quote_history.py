"""Typed quote history, maintained by upserting records from incoming files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.feeds.quotes import (
    QUOTE_KEY,
    current_quotes,
    clean_quotes,
    parse_quote_files,
)
from tickwright.operators.latest import keep_latest
from tickwright.schemas import QUOTE_VALUE_COLUMNS
from tickwright.sinks.table import Table

_DELIVERY_ORDER = ("file_id", "record_no")


class QuoteHistory:
    """A table with one typed quote per company and date, partitioned by date.

    Each quote records its source file, so merges are idempotent and order-independent.
    A merge rewrites only the partitions for dates present in the files.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path, partition_by="quote_date")

    def load(self, raw_quotes: DataFrame) -> None:
        """Rebuild the table from raw historical quotes. Any record merged from a file takes precedence over them."""
        lineage_columns = {
            "file_id": F.lit(None).cast("bigint"),
            "record_no": F.lit(0),
            "in_history": F.lit(True),
        }
        self._table.replace(
            current_quotes(raw_quotes)
            .select(*QUOTE_KEY, *QUOTE_VALUE_COLUMNS)
            .withColumns(lineage_columns)
        )

    def merge(self, files: DataFrame) -> None:
        """Upsert quotes from files. For each key, the last record with the highest `file_id` replaces the entire row."""
        delivered = clean_quotes(parse_quote_files(files)).select(
            *QUOTE_KEY, *QUOTE_VALUE_COLUMNS, *_DELIVERY_ORDER
        )
        latest_quotes = keep_latest(delivered, QUOTE_KEY, _DELIVERY_ORDER)
        self._table.merge(
            latest_quotes.withColumn("in_history", F.lit(False)), _resolve_upserts
        )

    def read(self) -> DataFrame:
        """Return the quotes with their `origin`: kept from the initial load, or replaced or inserted by a merge."""
        origin = (
            F.when(F.col("file_id").isNull(), "kept")
            .when(F.col("in_history"), "replaced")
            .otherwise("inserted")
        )
        return self._table.read().select(
            *QUOTE_KEY, *QUOTE_VALUE_COLUMNS, origin.alias("origin")
        )


def _resolve_upserts(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    quotes = stored.unionByName(delivered)
    latest_quotes = keep_latest(
        quotes, QUOTE_KEY, _DELIVERY_ORDER, ever_in_history=F.bool_or("in_history")
    )
    return latest_quotes.drop("in_history").withColumnRenamed(
        "ever_in_history", "in_history"
    )
