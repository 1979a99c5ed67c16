"""Parsing and deduplication of daily stock quotes into one typed row per company and day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.functions.parsing import parse_date, parse_price, parse_volume
from tickwright.functions.payloads import parse_records, quote_numbers
from tickwright.functions.prices import is_valid_price, percent_change
from tickwright.operators.latest import keep_latest
from tickwright.schemas import (
    QUOTE_FIELDS,
    QUOTE_PRICE_COLUMNS,
    RAW_QUOTE_SCHEMA,
    from_wire_names,
)

QUOTE_KEY = ("company", "quote_date")


def typed_columns() -> dict[str, Column]:
    """Return the parsing expressions for a raw quote's date, price and volume columns, keyed by column name."""
    prices = {name: parse_price(name) for name in QUOTE_PRICE_COLUMNS}
    return {
        "quote_date": parse_date("quote_date"),
        **prices,
        "volume": parse_volume("volume"),
    }


def cast_quotes(raw_quotes: DataFrame) -> DataFrame:
    """Cast the date, price and volume columns. Malformed values become null and no rows are dropped."""
    return raw_quotes.withColumns(typed_columns())


def clean_quotes(raw_quotes: DataFrame) -> DataFrame:
    """Cast raw quotes and keep those with a non-null company and a valid date."""
    return cast_quotes(raw_quotes).where(
        F.col("company").isNotNull() & F.col("quote_date").isNotNull()
    )


def current_quotes(raw_quotes: DataFrame) -> DataFrame:
    """Return the most recently loaded typed quote per company and date, so corrections take precedence."""
    return keep_latest(clean_quotes(raw_quotes), QUOTE_KEY, ["quote_id"])


def filter_valid_prices(quotes: DataFrame, *price_columns: str) -> DataFrame:
    """Keep quotes where all the given price columns are positive and finite."""
    for name in price_columns:
        quotes = quotes.where(is_valid_price(name))
    return quotes


def open_to_close_change() -> Column:
    """Return a typed quote's percentage change from open to unadjusted close."""
    return percent_change("open_price", "close_price")


def daily_changes(quotes: DataFrame) -> DataFrame:
    """Return `company`, `quote_date` and open-to-close `change` for current quotes with a valid open and close."""
    return filter_valid_prices(quotes, "open_price", "close_price").select(
        *QUOTE_KEY, open_to_close_change().alias("change")
    )


def parse_quote_files(files: DataFrame) -> DataFrame:
    """Parse each `file_text` into one raw quote per record, with a 1-based `record_no`.

    A file that is neither a JSON array of records nor a single record produces no rows.
    """
    records = parse_records(
        quote_numbers("file_text", RAW_QUOTE_SCHEMA.names), RAW_QUOTE_SCHEMA
    )
    metadata_columns = [name for name in files.columns if name != "file_text"]
    exploded = files.select(
        *metadata_columns, F.posexplode(records).alias("position", "record")
    )
    flattened = exploded.select(
        *metadata_columns, (F.col("position") + 1).alias("record_no"), "record.*"
    )
    return from_wire_names(flattened, QUOTE_FIELDS)
