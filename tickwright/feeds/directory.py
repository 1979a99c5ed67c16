"""Lookups on the company directory and user watchlists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN_TYPE = "unknown"


def get_company_types(companies: DataFrame, key_column: str = "ticker") -> DataFrame:
    """Return each listed ticker, aliased as `key_column`, with its `company_type`."""
    return companies.select(F.col("ticker").alias(key_column), "company_type")


def get_watchlist_entries(
    watchlists: DataFrame, asset_kind: str, key_column: str
) -> DataFrame:
    """Return distinct (`list_id`, symbol) pairs for an asset kind, with the symbol aliased as `key_column`."""
    return (
        _filter_entries(watchlists, asset_kind)
        .select("list_id", F.col("symbol").alias(key_column))
        .distinct()
    )


def get_watched_symbols(
    watchlists: DataFrame, asset_kind: str, key_column: str
) -> DataFrame:
    """Return the distinct symbols of an asset kind across all watchlists, aliased as `key_column`."""
    return (
        _filter_entries(watchlists, asset_kind)
        .select(F.col("symbol").alias(key_column))
        .distinct()
    )


def _filter_entries(watchlists: DataFrame, asset_kind: str) -> DataFrame:
    return watchlists.where(
        (F.col("asset_kind") == asset_kind) & F.col("symbol").isNotNull()
    )
