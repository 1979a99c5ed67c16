"""Near-duplicate detection using SimHash fingerprints and exact, tiled Hamming distance comparison.

A tile is a bounded array of distinct fingerprints with the same Hamming weight (number of set bits).
The Hamming distance between two fingerprints is at least the difference of their weights, so tile pairs
whose weights differ by more than the radius are pruned. The rest are compared exhaustively with XOR and popcount.

That alone would still be quadratic in the corpus size, so tiles are built within shards. Fingerprints
within radius r match on at least one of r + 1 bit bands, and each band's value is hashed to a shard.
Every matching pair therefore shares a shard, and shards grow in number rather than in size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tickwright.llm.text.blocks import (
    apply_block_udf,
    temp_column_name,
    text_digest,
    utf8,
)
from tickwright.operators.components import connected_components, build_star_edges
from tickwright.operators.joins import lookup_join
from tickwright.storage import materialize

BITS = 64
HASH_SEED = 42

FINGERPRINTS_PER_SHARD = 8192
FINGERPRINTS_PER_TILE = 1024

_SHINGLES_AT_ONCE = 1 << 16
_MAX_BUFFERED_EDGES = 1 << 20


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` (a signed 64-bit integer) and `component_id`.

    Documents are connected if their fingerprints differ in at most `radius` bits, and `component_id`
    is the minimum id in the document's connected component.

    Null, empty and blank texts have fingerprint 0 and are matched like any other; long texts are not
    truncated. Rows that share an id, including duplicate rows, are compared like any others. A row
    with a null id adds no edges and has a null component. Other columns are ignored.
    """
    return _assign_components(documents, shingle_words, radius).drop("digest")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep one row with the minimum id per `near_duplicate_groups` component, plus all rows with a null id."""
    groups = _assign_components(documents, shingle_words, radius)
    digest_col = temp_column_name()
    row_number_col = temp_column_name()
    representatives = (
        groups.where("doc_id = component_id")
        .groupBy("doc_id")
        .agg(F.min("digest").alias(digest_col))
    )
    dedup_window = Window.partitionBy("doc_id").orderBy(
        text_digest() != F.col(digest_col)
    )
    ranked = documents.join(representatives, "doc_id").withColumn(
        row_number_col, F.row_number().over(dedup_window)
    )
    return documents.where(F.col("doc_id").isNull()).unionByName(
        ranked.where(F.col(row_number_col) == 1).drop(digest_col, row_number_col)
    )


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute a text's unsigned SimHash: a bit is set if it is set in over half of the shingles' XXH64 hashes.

    The text is split on ASCII whitespace, with A to Z lowercased. Every occurrence of a shingle counts,
    and a text with fewer than `shingle_words` words is treated as a single shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_AT_ONCE):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_AT_ONCE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)))


def build_tile_pairs(distinct_fingerprints: DataFrame, radius: int) -> DataFrame:
    """Build candidate tile pairs, as array columns `left` and `right`, from distinct `fingerprint` values."""
    tiles = materialize(_build_tiles(distinct_fingerprints, radius), "tiles")
    tile_keys = tiles.drop("members")
    right_renames = {"weight": "right_weight", "slice": "right_slice"}
    # Equi-join on the weights within the radius, so other tile pairs are never generated.
    probe_keys = tile_keys.withColumn(
        "right_weight", F.explode(F.sequence("weight", F.col("weight") + radius))
    )
    pairs = probe_keys.join(
        tile_keys.withColumnsRenamed(right_renames), ["shard", "right_weight"]
    )
    pairs = pairs.where(
        (F.col("weight") < F.col("right_weight"))
        | (F.col("slice") <= F.col("right_slice"))
    )
    return (
        pairs.join(tiles.withColumnRenamed("members", "left"), tile_keys.columns)
        .join(
            tiles.withColumnsRenamed({**right_renames, "members": "right"}),
            ["shard", *right_renames.values()],
        )
        .select("left", "right")
    )


def _assign_components(
    documents: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    if shingle_words < 1 or not 0 <= radius < BITS:
        raise ValueError(
            f"shingles need a word, and the radius must be between 0 and {BITS - 1}"
        )
    simhash = apply_block_udf(
        partial(_compute_fingerprints, shingle_words), "fingerprint bigint", utf8()
    )["fingerprint"]
    fingerprints = documents.select(
        "doc_id", text_digest().alias("digest"), simhash.alias("fingerprint")
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    # Deduplicate fingerprints so that exact duplicates add no comparisons.
    distinct_fingerprints = (
        fingerprints.dropna()
        .groupBy("fingerprint")
        .agg(F.min("doc_id").cast("bigint").alias("least"))
    )
    distinct_fingerprints = materialize(distinct_fingerprints, "distinct-fingerprints")

    pairs = build_tile_pairs(distinct_fingerprints.select("fingerprint"), radius)
    roots = connected_components(
        pairs.mapInArrow(partial(_compare_tiles, radius), "node bigint, root bigint")
    )
    roots = roots.withColumnRenamed("node", "fingerprint")

    def with_root(df: DataFrame) -> DataFrame:
        return lookup_join(df, roots, ["fingerprint"], "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )

    components = materialize(
        with_root(distinct_fingerprints)
        .groupBy("root")
        .agg(F.min("least").alias("least")),
        "components",
    )
    component_id = F.when(F.col("doc_id").isNotNull(), F.col("least")).alias(
        "component_id"
    )
    return lookup_join(with_root(fingerprints), components, ["root"], "left").select(
        "doc_id", "digest", "fingerprint", component_id
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> dict[str, np.ndarray]:
    unsigned = np.array(
        [fingerprint(text, shingle_words) for text in texts.to_pylist()], np.uint64
    )
    return {"fingerprint": unsigned.view(np.int64)}


def _build_tiles(distinct_fingerprints: DataFrame, radius: int) -> DataFrame:
    """Group fingerprints by `shard` and Hamming `weight`, salting skewed groups into slices."""
    shards_per_band = max(
        1, math.ceil(distinct_fingerprints.count() / FINGERPRINTS_PER_SHARD)
    )
    shards = []
    for band in range(radius + 1):
        mask = int(
            np.uint64(sum(1 << bit for bit in range(band, BITS, radius + 1))).view(
                np.int64
            )
        )
        band_value = F.col("fingerprint").bitwiseAND(F.lit(mask))
        shards.append(
            band * shards_per_band
            + F.pmod(F.xxhash64(band_value), F.lit(shards_per_band))
        )
    group_keys = ["shard", "weight"]
    sharded = distinct_fingerprints.withColumns(
        {"shard": F.explode(F.array(*shards)), "weight": F.bit_count("fingerprint")}
    )
    slice_counts = sharded.groupBy(*group_keys).agg(
        F.ceil(F.count("*") / FINGERPRINTS_PER_TILE).alias("slices")
    )
    skewed_groups = materialize(
        slice_counts.where(F.col("slices") > 1), "crowded-cells"
    )
    slice_id = F.pmod(F.xxhash64("fingerprint"), F.coalesce("slices", F.lit(1))).alias(
        "slice"
    )
    members = F.collect_list("fingerprint").alias("members")
    return (
        lookup_join(sharded, skewed_groups, group_keys, "left")
        .groupBy(*group_keys, slice_id)
        .agg(members)
    )


def _compare_tiles(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find all fingerprint pairs within `radius` and emit only a forest with the same connectivity."""
    edge_buffer, edge_count = [], 0
    for batch in batches:
        for tile_pair in zip(batch["left"], batch["right"]):
            left, right = (tile.values.to_numpy() for tile in tile_pair)
            matches = np.flatnonzero(
                np.bitwise_count((left[:, None] ^ right).view(np.uint64)) <= radius
            )
            edge_buffer.append(
                np.stack([left[matches // len(right)], right[matches % len(right)]])
            )
            edge_count += len(matches)
            if edge_count >= _MAX_BUFFERED_EDGES:
                yield build_star_edges(*map(pa.array, np.hstack(edge_buffer)))
                edge_buffer, edge_count = [], 0
    if edge_buffer:
        yield build_star_edges(*map(pa.array, np.hstack(edge_buffer)))
