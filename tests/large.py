"""Helpers for exercising large-input code paths with small test data."""

import pytest

from tickwright.operators import joins, ordered, tiles


def force_large_input_paths(monkeypatch: pytest.MonkeyPatch) -> None:
    """Split the largest half of the groups as skewed, disable lookup broadcasts, and tile all but the smallest groups."""
    monkeypatch.setattr(ordered, "_heavy_buckets", _get_largest_half_of_buckets)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    monkeypatch.setattr(joins, "MIN_ROWS_TO_SPREAD", 0)
    monkeypatch.setattr(tiles, "TILE_SIZE", 3)


def _get_largest_half_of_buckets(rows, bucket, tasks) -> dict[int, int]:
    bucket_counts = sorted(
        rows.groupBy(bucket).count().collect(), key=lambda row: -row[1]
    )
    return dict(bucket_counts[: (len(bucket_counts) + 1) // 2])
