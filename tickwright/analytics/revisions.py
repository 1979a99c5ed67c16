"""Revision history of daily quotes, used to reproduce reports as of a past point in time."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.feeds.quotes import QUOTE_KEY, clean_quotes
from tickwright.functions.clock import timestamp_ntz_literal
from tickwright.operators.ordered import OrderedGroups


def build_quote_versions(raw_quotes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 quote history, collapsing consecutive loads with the same close and volume."""
    is_new_version = ~F.col("values").eqNullSafe(F.col("values_before"))
    is_last_load = F.col("next_id").isNull()
    # Exclusive upper bound for a version's load count: the next version's first load, or one past the last load.
    version_end = F.struct(
        F.when(is_new_version, F.col("loaded_at")).alias("valid_to"),
        (F.col("load_no") + F.when(is_new_version, 0).otherwise(1)).alias("load_no"),
    )
    versions = (
        OrderedGroups.of(_get_quote_loads(raw_quotes), QUOTE_KEY, ["quote_id"])
        .row_number("load_no")
        .previous("values_before", F.col("values"))
        .following("next_id", F.col("quote_id"))
        .where(is_new_version | is_last_load)
        .following("end", version_end)
        .where(is_new_version)
        .row_number("version_no")
    )
    return versions.result().select(
        *QUOTE_KEY,
        F.col("version_no").cast("int"),
        "values.*",
        F.col("loaded_at").alias("valid_from"),
        "end.valid_to",
        F.coalesce(F.col("end.load_no") - F.col("load_no"), F.lit(1)).alias(
            "load_count"
        ),
    )


def find_restated_quotes(raw_quotes: DataFrame, as_of: datetime) -> DataFrame:
    """Return quotes restated since `as_of`, with both their values at that time and their current values."""
    as_of_quote_id = F.when(
        F.col("loaded_at") <= timestamp_ntz_literal(as_of), F.col("quote_id")
    )
    return (
        _get_quote_loads(raw_quotes)
        .groupBy(*QUOTE_KEY)
        .agg(
            F.max_by("values", as_of_quote_id).alias("known"),
            F.max_by("values", "quote_id").alias("current"),
        )
        .where(
            F.col("known").isNotNull() & ~F.col("known").eqNullSafe(F.col("current"))
        )
        .select(
            *QUOTE_KEY,
            F.col("known.close_price").alias("known_close"),
            F.col("current.close_price").alias("current_close"),
            F.col("known.volume").alias("known_volume"),
            F.col("current.volume").alias("current_volume"),
        )
    )


def _get_quote_loads(raw_quotes: DataFrame) -> DataFrame:
    """Return each load of a quote with a `values` struct used for change detection."""
    close = F.col("close_price")
    tracked_values = F.struct(
        F.when(F.abs(close) < math.inf, close).alias("close_price"), "volume"
    )
    return clean_quotes(raw_quotes).select(
        *QUOTE_KEY, "quote_id", "loaded_at", tracked_values.alias("values")
    )
