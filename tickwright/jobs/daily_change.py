"""Open-to-close percentage change per quote, published for a single day or stored for all days."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.feeds.quotes import open_to_close_change, parse_quote_files, cast_quotes
from tickwright.schemas import CHANGE_FIELDS, to_wire_names
from tickwright.sinks.mapping import LENIENT_DOUBLE_MAPPING
from tickwright.sinks.search import SearchIndex
from tickwright.sinks.table import Table

CHANGE_MAPPING = {
    "company": {"type": "keyword"},
    "PercentageChange": LENIENT_DOUBLE_MAPPING,
}


def publish_daily_change(files: DataFrame, day: date, index: SearchIndex) -> None:
    """Overwrite the index with one document per input record for the given day, including duplicates."""
    publish_quote_changes(parse_quote_files(files), day, index)


def publish_quote_changes(raw_quotes: DataFrame, day: date, index: SearchIndex) -> None:
    """Like `publish_daily_change`, but for raw quotes with `file_path` and `record_no`, e.g. from a large file."""
    quotes = cast_quotes(_filter_by_date(raw_quotes, day))
    changes = quotes.select(
        "file_path",
        "record_no",
        "company",
        open_to_close_change().alias("percentage_change"),
    )
    index.replace(
        to_wire_names(changes, CHANGE_FIELDS),
        CHANGE_MAPPING,
        ["file_path", "record_no"],
    )


class DailyChangeTable:
    """A table of percentage changes per dated quote, partitioned by date so that individual days can be rerun."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path, partition_by="quote_date")

    def backfill(self, raw_quotes: DataFrame) -> None:
        """Recompute all days and overwrite the table."""
        self._table.replace(_compute_changes(raw_quotes))

    def rerun(self, raw_quotes: DataFrame, day: date) -> None:
        """Recompute one day and overwrite only its partition."""
        self._table.replace_partitions(
            _compute_changes(_filter_by_date(raw_quotes, day)), even_if_empty=[day]
        )

    def read(self) -> DataFrame:
        """Return one row per quote with a valid date."""
        return self._table.read()


def _filter_by_date(raw_quotes: DataFrame, day: date) -> DataFrame:
    # Dates have only one valid format, so a string comparison is exact and allows predicate pushdown.
    return raw_quotes.where(F.col("quote_date") == day.isoformat())


def _compute_changes(raw_quotes: DataFrame) -> DataFrame:
    dated_quotes = cast_quotes(raw_quotes).where(F.col("quote_date").isNotNull())
    return dated_quotes.select(
        "quote_id",
        "quote_date",
        "company",
        open_to_close_change().alias("percentage_change"),
    )
