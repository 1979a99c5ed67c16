"""URL equivalence classes, computed as connected components using only DataFrame operations.

Each iteration links every node to its minimum neighbour, flattens the resulting trees by pointer jumping,
and contracts each tree to its root. Any two iterations eliminate at least half of the nodes, and each
jump halves the tree depth, so both long redirect chains and high-degree nodes converge quickly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.operators.joins import lookup_join
from tickwright.storage import materialize


def alias_classes(edges: DataFrame) -> DataFrame:
    """Map each connected `node` to its `root`, the minimum node in its component.

    `edges` must have two columns of the same type. Self-loops and edges with a null endpoint are ignored.
    """
    links = materialize(_orient_edges(edges.dropna()), "alias-links")
    nodes = links.select(F.explode(F.array("node", "root")).alias("node")).distinct()
    components = nodes.withColumn("root", F.col("node"))
    while not links.isEmpty():
        roots = _compress_paths(links.groupBy("node").agg(F.min("root").alias("root")))
        components = materialize(
            _remap_to_roots(components, "root", roots), "alias-classes"
        )
        links = materialize(
            _orient_edges(
                _remap_to_roots(
                    _remap_to_roots(links, "node", roots), "root", roots, links
                )
            ),
            "alias-links",
        )
    return components


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Direct each edge from its larger `node` to its smaller `root`, dropping self-loops and duplicates."""
    oriented = edges.select(
        F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias("root")
    )
    return oriented.where(F.col("node") != F.col("root")).distinct()


def _compress_paths(forest: DataFrame) -> DataFrame:
    """Map every `node` in a forest directly to the `root` of its tree by pointer jumping."""
    forest = materialize(forest, "alias-forest")
    while True:
        compressed = materialize(
            _remap_to_roots(forest.withColumn("parent", F.col("root")), "root", forest),
            "alias-forest",
        )
        if compressed.where(F.col("parent") != F.col("root")).isEmpty():
            return forest
        forest = compressed.select("node", "root")


def _remap_to_roots(
    df: DataFrame, column: str, roots: DataFrame, sized_by: DataFrame | None = None
) -> DataFrame:
    """Replace each value in `column` that matches a `node` in `roots` with that node's `root`."""
    targets = roots.select(F.col("node").alias(column), F.col("root").alias("target"))
    joined = lookup_join(df, targets, [column], "left", sized_by)
    return joined.withColumn(column, F.coalesce("target", column)).select(*df.columns)
