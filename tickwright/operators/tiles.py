"""Pairwise matching within groups, without materializing a row for every pair.

Members are compared as matrices inside a task and only matches are emitted. A group too large for
one task is hash-partitioned into tiles, and each pair of tiles is processed separately, so no group
is truncated and no task holds more than about two tiles in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.operators.joins import lookup_join

TILE_SIZE = 512

Matcher = Callable[[pa.Table, np.ndarray], pa.Table]


def match_within_groups(
    members: DataFrame,
    group: Sequence[str],
    member: str,
    matcher: Matcher,
    schema: str,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Apply `matcher` so that each pair of members in a group is compared exactly once.

    `matcher` receives a table of members, sorted by the `member` column, and a strictly upper-triangular
    boolean mask of the pairs to compare. It must return rows that conform to `schema`.
    `sized_by` is an optional DataFrame that is cheaper to count and has at least as many rows per group.
    """
    large_groups_df = (
        (members if sized_by is None else sized_by)
        .groupBy(*group)
        .agg(F.ceil(F.count("*") / TILE_SIZE).cast("int").alias("tiles"))
        .where(F.col("tiles") > 1)
    )
    num_tiles = F.coalesce("tiles", F.lit(1))
    tiled_df = (
        lookup_join(members, large_groups_df, group, "left")
        .withColumn("tile", F.pmod(F.hash(member), num_tiles))
        .withColumn("other_tile", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
        .withColumns(
            {
                "low_tile": F.least("tile", "other_tile"),
                "high_tile": F.greatest("tile", "other_tile"),
            }
        )
        .drop("tiles", "other_tile")
    )

    def match_tiles(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by(member)
        tile_ids = table["tile"].to_numpy()
        row_indices = np.arange(len(table))
        pair_mask = row_indices[:, None] < row_indices
        if key[-2].as_py() != key[-1].as_py():
            pair_mask &= tile_ids[:, None] != tile_ids
        return matcher(table, pair_mask)

    return tiled_df.groupBy(*group, "low_tile", "high_tile").applyInArrow(
        match_tiles, schema
    )
