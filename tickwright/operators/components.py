"""Connected components of a graph given as a table of edges.

This is the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). The number of iterations is polylogarithmic in the node count rather than linear
in the graph's diameter. Between iterations the edges are counted and coalesced into tasks of bounded
size, each of which contracts its edges locally. This makes most components converge early.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.operators.joins import lookup_join
from tickwright.storage import materialize

EDGES_PER_TASK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label nodes with the minimum node of their component.

    `edges` has two non-null columns of the same type. The result has `node` and `root` for each connected
    node that is not its component's minimum; every other node is its own root.
    """
    contracted = _contract(_orient_edges(edges))
    while not _has_converged(contracted):
        contracted = _contract(
            _small_star(materialize(_large_star(contracted), "links"))
        )
    return contracted


def with_component_size(members: DataFrame, component_col: str, name: str) -> DataFrame:
    """Add column `name` with each row's component size, without shuffling a giant component to one task."""
    component_sizes = (
        members.groupBy(component_col)
        .agg(F.count("*").alias(name))
        .where(F.col(name) > 1)
    )
    joined = lookup_join(members, component_sizes, [component_col], "left")
    return joined.select(*members.columns, F.coalesce(name, F.lit(1)).alias(name))


def build_star_edges(left: pa.Array, right: pa.Array) -> pa.RecordBatch:
    """Compute components locally within a task, returning edges from each `node` to its minimum `root`."""
    nodes = pc.unique(pa.concat_arrays([left, right])).sort()
    left, right = (
        pc.index_in(endpoints, nodes).to_numpy() for endpoints in (left, right)
    )
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root[root] != root).any():
            root = root[root]
    non_roots = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch(
        {"node": nodes.take(non_roots), "root": nodes.take(root[non_roots])}
    )


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger `node` to the smaller `root`, dropping self-loops and duplicates."""
    oriented = edges.select(
        F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias("root")
    )
    return oriented.where(F.col("node") != F.col("root")).distinct()


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    # Materializing the minimums makes both join inputs plain shuffles, which lets adaptive query
    # execution split the skewed partition of a high-degree node.
    min_neighbours = materialize(
        edges.groupBy("node").agg(F.min("root").alias("least")), "least-neighbours"
    )
    return edges.join(min_neighbours, "node")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node of its neighbourhood."""
    symmetric_edges = edges.union(edges.select("root", "node"))
    larger_neighbours = _with_min_neighbour(symmetric_edges).where(
        F.col("root") > F.col("node")
    )
    return _orient_edges(
        larger_neighbours.select("root", F.least("node", "least").alias("least"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    endpoints = F.explode(F.array("node", "root")).alias("node")
    return _orient_edges(_with_min_neighbour(edges).select(endpoints, "least"))


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every component is a star, meaning that every non-root node has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), F.count("*").alias("degree")
    )
    return degrees.where((F.col("points") == 1) & (F.col("degree") > 1)).isEmpty()


def _contract(edges: DataFrame) -> DataFrame:
    edges = materialize(edges, "links")
    task_count = max(1, math.ceil(edges.count() / EDGES_PER_TASK))
    contracted = edges.coalesce(task_count).mapInArrow(
        partial(_contract_batches, EDGES_PER_TASK), edges.schema
    )
    return materialize(contracted, "links")


def _contract_batches(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Contract edges into stars, about `limit` edges at a time, preserving connectivity."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= limit:
            yield build_star_edges(*pa.concat_batches(buffer).columns)
            buffer = []
    if buffer:
        yield build_star_edges(*pa.concat_batches(buffer).columns)
