"""Tests for the latest-row, lookup join, deduplication, tiled matching and connected components operators."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import get_physical_plan, collect_sorted_tuples
from tickwright.operators import components, joins, tiles
from tickwright.operators.components import connected_components
from tickwright.operators.copies import drop_duplicates_within_batches
from tickwright.operators.latest import keep_latest


@pytest.mark.parametrize("order", [["id"], ["batch", "id"]])
def test_keep_latest_returns_entire_row_including_nulls(spark, order):
    rows = [
        ("a", 1, 1, 5.0, "x"),
        ("a", 2, 3, None, "y"),
        ("a", 2, 2, 6.0, None),
        (None, 1, 4, 7.0, None),
    ]
    df = spark.createDataFrame(
        rows, "key string, batch int, id int, price double, note string"
    )
    assert collect_sorted_tuples(
        keep_latest(df, ["key"], order, copies=F.count("*"))
    ) == [(*rows[3], 1), (*rows[1], 3)]


@pytest.mark.parametrize(
    "limit, strategy", [(10_000, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_lookup_join_broadcasts_only_below_size_limit(
    spark, monkeypatch, setting, limit, strategy
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    df = spark.range(60).withColumn("key", F.greatest(F.col("id") - 57, F.lit(0)))
    joined_df = joins.lookup_join(
        df,
        spark.createDataFrame([(0, "x" * 200), (1, "y")], "key long, name string"),
        ["key"],
        "left",
    )
    assert strategy in get_physical_plan(joined_df)
    assert collect_sorted_tuples(joined_df, "id", "name") == [
        *((n, "x" * 200) for n in range(58)),
        (58, "y"),
        (59, None),
    ]


@pytest.mark.parametrize("tasks", [6, 30])
def test_salts_only_hot_keys_in_proportion_to_shuffle_partitions(
    spark, as_if_large, setting, tasks
):
    setting("spark.sql.shuffle.partitions", tasks)
    df = spark.range(900).withColumn(
        "key", F.when(F.col("id") < 300, 0).otherwise(F.col("id")).cast("int")
    )
    hot_key_hash = df.select(F.xxhash64("key")).first()[0]
    assert joins.get_hot_key_salt_counts(df, ["key"]) == {hot_key_hash: tasks // 3}
    lookup_df = spark.range(899).select(
        F.col("id").alias("key"), (-F.col("id")).alias("name")
    )
    expected = [(n, 0 if n < 300 else -n if n < 899 else None) for n in range(900)]
    assert (
        collect_sorted_tuples(
            joins.lookup_join(df, lookup_df, ["key"], "left"), "id", "name"
        )
        == expected
    )


def test_deduplicates_within_each_batch_without_losing_keys(spark):
    df = spark.range(30_000, numPartitions=1).withColumn(
        "key", F.when(F.col("id") % 3000 == 1, F.col("id"))
    )
    deduplicated = collect_sorted_tuples(drop_duplicates_within_batches(df, ["key"]))
    assert [row_id for row_id, key in deduplicated if key is None] == [
        0,
        10_000,
        20_000,
    ]
    assert [key for _, key in deduplicated if key is not None] == list(
        range(1, 30_000, 3000)
    )


def test_tiling_matches_each_pair_once_and_splits_large_groups(spark, monkeypatch):
    monkeypatch.setattr(tiles, "TILE_SIZE", 8)

    def match_all_pairs(members, pair_mask):
        a, b = np.nonzero(pair_mask)
        return pa.table(
            {
                "a": members["id"].take(a),
                "b": members["id"].take(b),
                "seen": np.full(len(a), len(members)),
            }
        )

    members_df = spark.range(64).withColumn(
        "group", F.when(F.col("id") < 60, 0).when(F.col("id") < 63, 1).otherwise(2)
    )
    pairs = collect_sorted_tuples(
        tiles.match_within_groups(
            members_df, ["group"], "id", match_all_pairs, "a long, b long, seen long"
        )
    )
    assert [pair[:2] for pair in pairs] == [
        *combinations(range(60), 2),
        *combinations(range(60, 63), 2),
    ]
    assert max(pair[2] for pair in pairs) < 30


@pytest.mark.parametrize("edges_per_batch", [10, 10_000])
def test_connected_components_handles_chain_star_and_isolated_edges(
    spark, setting, monkeypatch, edges_per_batch
):
    monkeypatch.setattr(components, "EDGES_PER_TASK", edges_per_batch)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", edges_per_batch)
    nodes = [f"n{number}" for number in random.Random(3).sample(range(1000), 304)]
    chain, (hub, *spokes), other_nodes = nodes[:200], nodes[200:300], nodes[300:]
    edges = [
        *zip(chain, chain[1:]),
        *((hub, spoke) for spoke in spokes * 2),
        tuple(other_nodes[:2]),
        (other_nodes[2], other_nodes[2]),
    ]
    roots_df = connected_components(spark.createDataFrame(edges, "a string, b string"))
    groups = [chain, [hub, *spokes], other_nodes[:2]]
    assert collect_sorted_tuples(roots_df) == sorted(
        (node, min(group)) for group in groups for node in group if node != min(group)
    )
