"""Jobs that index raw stock quotes, export them per company, or quarantine invalid ones."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.audits.quotes import validate_quotes
from tickwright.feeds.quotes import QUOTE_KEY, cast_quotes
from tickwright.schemas import (
    QUOTE_FIELDS,
    QUOTE_VALUE_COLUMNS,
    from_wire_names,
    to_wire_names,
)
from tickwright.sinks.mapping import schema_to_mapping
from tickwright.sinks.search import SearchIndex
from tickwright.sinks.table import KeyedJsonTable, Table
from tickwright.sources.quote_files import read_large_quote_file

_log = logging.getLogger(__name__)


class QuarantineCounts(NamedTuple):
    """Counts of accepted and quarantined quotes."""

    accepted: int
    quarantined: int


def publish_quotes(raw_quotes: DataFrame, index: SearchIndex) -> None:
    """Overwrite the index with one typed document per quote, keyed by `quote_id`."""
    documents = to_wire_names(
        cast_quotes(raw_quotes).select("quote_id", *QUOTE_FIELDS), QUOTE_FIELDS
    )
    index.replace(
        documents, schema_to_mapping(documents.drop("quote_id").schema), ["quote_id"]
    )


def export_by_company(raw_quotes: DataFrame, path: str) -> None:
    """Overwrite the export in a single pass, writing typed quotes as JSON in one folder per company.

    Quotes with a null company are dropped. Company names that aren't just uppercase letters and
    digits get a hash in their folder name to avoid collisions on any file system. The original
    name is preserved in the records.
    """
    quotes_with_company = raw_quotes.where(F.col("company").isNotNull())
    quotes = cast_quotes(quotes_with_company).select(
        *QUOTE_FIELDS, _safe_folder_name(F.col("company")).alias("dataset")
    )
    _get_company_export_table(raw_quotes.sparkSession, path).replace(
        to_wire_names(quotes, QUOTE_FIELDS)
    )


def read_company_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the typed quotes from a per-company export."""
    return from_wire_names(_get_company_export_table(spark, path).read(), QUOTE_FIELDS)


def load_large_delivery(spark: SparkSession, path: str, table: Table) -> None:
    """Overwrite the table with typed quotes from a JSON array file of any size, keeping duplicates."""
    table.replace(
        cast_quotes(read_large_quote_file(spark, path)).select(
            "record_no", *QUOTE_KEY, *QUOTE_VALUE_COLUMNS
        )
    )


def quarantine_bad_quotes(
    raw_quotes: DataFrame, accepted_table: Table, quarantine_table: Table
) -> QuarantineCounts:
    """Store valid quotes as typed rows, quarantine the rest as raw text with a reason, and return both counts."""
    validated = validate_quotes(raw_quotes)
    passthrough_columns = [
        name
        for name in raw_quotes.columns
        if name not in validated.schema["typed"].dataType.names
    ]
    accepted_table.replace(
        validated.where(F.col("reason").isNull()).select(
            *passthrough_columns, "typed.*"
        )
    )
    quarantine_table.replace(validated.where(F.col("reason").isNotNull()).drop("typed"))
    counts = QuarantineCounts(
        accepted_table.read().count(), quarantine_table.read().count()
    )
    _log.info("%d quotes accepted, %d quarantined", *counts)
    return counts


def _get_company_export_table(spark: SparkSession, path: str) -> Table:
    return KeyedJsonTable(spark, path, "dataset")


def _safe_folder_name(company: Column) -> Column:
    sanitized_name = F.when(
        F.length(company) <= 64, F.regexp_replace(company, "[^A-Za-z0-9]", "_")
    )
    is_safe = company.rlike(r"\A[A-Z0-9]{1,64}\z")
    return F.when(is_safe, company).otherwise(
        F.concat_ws("-", sanitized_name, F.sha2(company, 224))
    )
