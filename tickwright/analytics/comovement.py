"""Pairwise correlations and co-movement groups for companies on watchlists."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.feeds.directory import get_watchlist_entries, get_watched_symbols
from tickwright.feeds.quotes import QUOTE_KEY
from tickwright.operators.components import connected_components, with_component_size
from tickwright.operators.series import to_day_matrix, collect_series
from tickwright.operators.tiles import match_within_groups
from tickwright.storage import materialize

_CELLS_PER_BATCH = 1_000_000


def compute_watchlist_correlations(
    changes: DataFrame, watchlists: DataFrame, min_days: int = 20
) -> DataFrame:
    """Compute the correlation of each company pair that shares a stock watchlist and at least `min_days` dates."""
    return (
        _correlate_within_watchlists(
            _materialize_watched_series(changes, watchlists), watchlists, min_days
        )
        .groupBy("company_a", "company_b")
        .agg(
            F.count("*").alias("list_count"),
            F.max("day_count").alias("day_count"),
            F.max("correlation").alias("correlation"),
        )
    )


def find_comoving_groups(
    changes: DataFrame,
    watchlists: DataFrame,
    min_correlation: float = 0.6,
    min_days: int = 30,
) -> DataFrame:
    """Find connected components of strongly correlated pairs within watchlists, labeled by their minimum member."""
    series = _materialize_watched_series(changes, watchlists)
    edges = _correlate_within_watchlists(
        series, watchlists, min_days, min_correlation
    ).select("company_a", "company_b")
    components = connected_components(edges).withColumnRenamed("node", "company")
    members = series.join(components, "company", "left").select(
        "company", F.coalesce("root", "company").alias("group_company")
    )
    return with_component_size(members, "group_company", "group_size")


def _materialize_watched_series(changes: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Materialize watched companies' series so AQE can handle join skew from a company on most watchlists."""
    watched_changes = changes.join(
        get_watched_symbols(watchlists, "stock", "company"), "company"
    )
    return materialize(collect_series(watched_changes, *QUOTE_KEY, "change"), "series")


def _correlate_within_watchlists(
    series: DataFrame,
    watchlists: DataFrame,
    min_days: int,
    min_correlation: float | None = None,
) -> DataFrame:
    """Return one row per watchlist and qualifying pair. Each series is shuffled once per list, not once per pair."""

    def correlate(members: pa.Table, pair_mask: np.ndarray) -> pa.Table:
        values = to_day_matrix(members, absent=np.nan)[1]
        present = (~np.isnan(values)).astype(float)
        common_days = present @ present.T
        a, b = np.nonzero(pair_mask & (common_days >= min_days))
        batches = np.array_split(
            np.arange(len(a)), 1 + len(a) * values.shape[1] // _CELLS_PER_BATCH
        )
        correlation = np.concatenate(
            [_pearson(values[a[batch]], values[b[batch]]) for batch in batches]
        )
        pairs = pa.table(
            {
                "company_a": members["company"].take(a),
                "company_b": members["company"].take(b),
                "day_count": common_days[a, b].astype(np.int64),
                "correlation": pa.array(correlation, mask=np.isnan(correlation)),
            }
        )
        return (
            pairs
            if min_correlation is None
            else pairs.filter(correlation >= min_correlation)
        )

    entries = get_watchlist_entries(watchlists, "stock", "company")
    return match_within_groups(
        entries.join(series.where(F.size("days") >= min_days), "company"),
        group=["list_id"],
        member="company",
        matcher=correlate,
        schema="company_a string, company_b string, day_count bigint, correlation double",
        sized_by=entries,
    )


def _pearson(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise Pearson correlation over shared non-NaN columns; NaN if either row is constant over them."""
    valid_mask = ~(np.isnan(left) | np.isnan(right))

    def center(values: np.ndarray) -> np.ndarray:
        # Shift each series by its first valid value so a constant series becomes exactly zero.
        offset = np.take_along_axis(
            values, valid_mask.argmax(axis=1, keepdims=True), axis=1
        )
        shifted = np.where(valid_mask, values - offset, 0.0)
        return np.where(
            valid_mask,
            shifted - (shifted.sum(axis=1) / valid_mask.sum(axis=1))[:, None],
            0.0,
        )

    with np.errstate(all="ignore"):
        x, y = center(left), center(right)
        return np.clip(
            (x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1)),
            -1,
            1,
        )
