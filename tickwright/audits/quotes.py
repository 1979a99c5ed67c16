"""Data quality audits for delivered quote files and raw quotes."""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.feeds.quotes import typed_columns
from tickwright.functions.payloads import (
    evaluate_once,
    parse_records,
    infer_record_fields,
)
from tickwright.functions.prices import is_valid_price
from tickwright.operators.joins import lookup_join
from tickwright.schemas import QUOTE_PRICE_COLUMNS, RAW_QUOTE_SCHEMA
from tickwright.storage import materialize


def audit_quote_files(files: DataFrame) -> DataFrame:
    """Classify each file as ok, empty or corrupt, count its total and incomplete records, and flag duplicate files."""

    def count_records(records: Column) -> Column:
        incomplete_records = F.filter(
            records,
            lambda record: reduce(
                or_, (record[field].isNull() for field in RAW_QUOTE_SCHEMA.names)
            ),
        )
        return F.struct(
            F.array_size(records).alias("records"),
            F.array_size(incomplete_records).alias("incomplete"),
        )

    # Detect duplicates by a SHA-256 digest of the full text to avoid shuffling file contents.
    file_stats = materialize(
        files.select(
            "file_id",
            "file_name",
            F.coalesce(~F.col("file_text").rlike(r"\S"), F.lit(True)).alias("is_blank"),
            evaluate_once(
                parse_records("file_text", RAW_QUOTE_SCHEMA), count_records
            ).alias("counts"),
            F.unhex(F.sha2("file_text", 256)).alias("digest"),
        ),
        "files",
    )
    record_count = F.col("counts.records")
    originals = (
        file_stats.where(record_count > 0)
        .groupBy("digest")
        .agg(F.when(F.count("*") > 1, F.min("file_id")).alias("original"))
        .dropna()
    )
    state = (
        F.when(F.col("is_blank") | (record_count == 0), "empty")
        .when(record_count > 0, "ok")
        .otherwise("corrupt")
    )
    return lookup_join(file_stats, originals, ["digest"], "left").select(
        "file_id",
        "file_name",
        state.alias("file_state"),
        F.coalesce(record_count, F.lit(0)).cast("bigint").alias("record_count"),
        F.coalesce("counts.incomplete", F.lit(0))
        .cast("bigint")
        .alias("incomplete_count"),
        F.when(F.col("original") < F.col("file_id"), F.col("original")).alias(
            "copy_of"
        ),
    )


def infer_fields(files: DataFrame) -> DataFrame:
    """List each top-level record field with its inferred type and whether the schema declares it."""
    fields = files.select(
        F.inline(infer_record_fields("file_text")).alias("field_name", "kind")
    )
    type_counts = fields.groupBy("field_name", "kind").count()
    value_type = F.col("kind")
    field_type = (
        F.when(F.count(value_type) == 1, F.max(value_type))
        .when(F.every(value_type.isin("bigint", "double")), "double")
        .otherwise("string")
    )
    return type_counts.groupBy("field_name").agg(
        field_type.alias("field_type"),
        F.sum(F.when(value_type.isNotNull(), F.col("count")).otherwise(0)).alias(
            "filled_count"
        ),
        F.col("field_name").isin(RAW_QUOTE_SCHEMA.names).alias("is_declared"),
    )


def validate_quotes(raw_quotes: DataFrame) -> DataFrame:
    """Add a `typed` struct of parsed values and a `reason` naming the first failed validation rule, if any."""
    typed = F.col("typed")
    low = typed["low_price"]
    high = typed["high_price"]
    rules = {
        "no_company": F.trim("company") != "",
        "bad_date": typed["quote_date"].isNotNull(),
        "bad_price": reduce(
            and_, (is_valid_price(typed[name]) for name in QUOTE_PRICE_COLUMNS)
        ),
        "bad_volume": typed["volume"] >= 0,
        "bad_range": typed["open_price"].between(low, high)
        & typed["close_price"].between(low, high),
    }
    reason = F.coalesce(
        *(
            F.when(~is_valid.eqNullSafe(True), error_code)
            for error_code, is_valid in rules.items()
        )
    )
    typed_values = F.struct(
        *(value.alias(name) for name, value in typed_columns().items())
    )
    # A generator blocks predicate pushdown, so the strings are parsed once regardless of downstream filters.
    return raw_quotes.withColumn("typed", F.explode(F.array(typed_values))).withColumn(
        "reason", reason
    )
