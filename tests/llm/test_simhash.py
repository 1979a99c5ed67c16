"""Tests for SimHash clustering against a brute-force pairwise fingerprint comparison."""

import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.compare import collect_sorted_tuples
from tests.llm.corpora import documents, sort_rows, lower, make_edge_case_rows, prose
from tickwright.llm.dedup import simhash


def reference_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_clusters(rows, radius):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    rows_with_id = [row for row in fingerprints if row[0] is not None]
    clusters = {x: {x} for _, x in rows_with_id}
    for x, y in combinations(list(clusters), 2):
        if (x ^ y).bit_count() <= radius:
            clusters.update(
                dict.fromkeys(clusters[x] | clusters[y], clusters[x] | clusters[y])
            )
    component_ids = {
        x: min(doc_id for doc_id, y in rows_with_id if y in members)
        for x, members in clusters.items()
    }
    return [
        (doc_id, x - (x >> 63 << 64), None if doc_id is None else component_ids[x])
        for doc_id, x in fingerprints
    ]


def generate_near_duplicate_chain(count):
    words = prose(99, 300).split()
    rng = random.Random(0)
    for doc_id in rng.sample(range(100, 999), count):
        words[rng.randrange(len(words))] = f"edit{doc_id}"
        yield doc_id, " ".join(words)


@pytest.mark.parametrize("radius, shard, tile", [(2, 8192, 1024), (3, 40, 2)])
def test_clusters_match_pairwise_reference(
    spark, monkeypatch, small_blocks, radius, shard, tile
):
    monkeypatch.setattr(simhash, "FINGERPRINTS_PER_SHARD", shard)
    monkeypatch.setattr(simhash, "FINGERPRINTS_PER_TILE", tile)
    monkeypatch.setattr(simhash, "_SHINGLES_AT_ONCE", 1000)
    rows = [
        *make_edge_case_rows(),
        *generate_near_duplicate_chain(120),
        (30, "ONE"),
        (31, "two words"),
        (32, "Two\n\nwords "),
    ]
    df = documents(spark, rows, clashing="fingerprint component_id node root")
    expected = sort_rows(reference_clusters(rows, radius))
    assert (
        collect_sorted_tuples(simhash.near_duplicate_groups(df, radius=radius))
        == expected
    )
    assert (
        len({x for _, x, _ in expected})
        > len({component_id for _, _, component_id in expected}) + 20
    )


def test_tiles_with_distant_bit_counts_are_never_paired(spark):
    fingerprints = spark.createDataFrame(
        [((1 << bits) - 1,) for bits in (10, 12, 13, 30)], "fingerprint long"
    )
    pairs = simhash.build_tile_pairs(fingerprints, 2).select(
        *(F.bit_count(F.col(side)[0]) for side in ("left", "right"))
    )
    assert collect_sorted_tuples(pairs.distinct()) == [
        (10, 10),
        (10, 12),
        (12, 12),
        (12, 13),
        (13, 13),
        (30, 30),
    ]


def test_dedup_keeps_one_row_per_cluster_and_rows_with_null_id(spark):
    rows = [
        (3, prose(1)),
        (2, prose(1)),
        (2, prose(1)),
        (9, prose(1).replace(" ", "\n")),
        (None, prose(1)),
        (5, "b"),
    ]
    df = documents(spark, rows, clashing="component_id")
    deduped_df = simhash.drop_near_duplicates(df)
    assert deduped_df.columns == df.columns and collect_sorted_tuples(
        deduped_df, "doc_id"
    ) == [(None,), (2,), (5,)]


def test_handles_empty_input(spark):
    assert (
        collect_sorted_tuples(simhash.near_duplicate_groups(documents(spark, []))) == []
    )
