"""Cosine similarity search over companies' daily changes using locality-sensitive hashing (LSH).

An all-pairs comparison is too expensive, so series are hashed with random hyperplanes (Charikar, 2002),
each of which separates two series with probability angle / pi. Two companies are compared only if they
share a bucket in at least one band. That comparison uses a 64-byte sketch from additional hyperplanes,
regardless of history length, and exact similarity is computed only for pairs whose sketches are close
in Hamming distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.feeds.quotes import QUOTE_KEY
from tickwright.operators.series import to_day_matrix, collect_series, split_into_blocks
from tickwright.operators.tiles import match_within_groups
from tickwright.storage import materialize

_COMPANIES_PER_BUCKET = 128
_MIN_BAND_BITS = 5
_SKETCH_BITS = 512


class LshParams(NamedTuple):
    """Number of bands, hyperplanes per band and maximum Hamming distance between a candidate pair's sketches."""

    bands: int
    band_bits: int
    max_distance: int


def find_similar_companies(
    changes: DataFrame,
    min_similarity: float = 0.9,
    min_days: int = 60,
    miss_rate: float = 0.005,
    seed: int = 1,
) -> DataFrame:
    """Find company pairs whose change vectors have a cosine similarity of at least `min_similarity`.

    Missing days are treated as 0. The false negative rate is `miss_rate` at the threshold and lower
    for more similar pairs. There are no false positives.
    """
    is_eligible = (F.size("days") >= min_days) & F.exists(
        "values", lambda change: change != 0
    )
    series = materialize(
        collect_series(changes, *QUOTE_KEY, "change").where(is_eligible), "series"
    )
    company_count = series.count()
    lsh_params = choose_lsh_params(
        company_count, min_similarity, miss_rate, _mean_cosine(series, company_count)
    )
    pairs = _find_candidate_pairs(
        materialize(_compute_lsh_hashes(series, lsh_params, seed), "hashes"), lsh_params
    )
    for side in "ab":
        vectors = series.select(
            "company",
            F.map_from_arrays("days", "values"),
            F.sqrt(_array_sum(_square_elements("values"))),
        )
        pairs = pairs.join(
            vectors.toDF(f"company_{side}", f"vector_{side}", f"length_{side}"),
            f"company_{side}",
        )
    products = F.map_zip_with(
        "vector_a", "vector_b", lambda _, a, b: F.coalesce(a * b, F.lit(0.0))
    )
    cosine = F.try_divide(
        _array_sum(F.map_values(products)), F.col("length_a") * F.col("length_b")
    )
    similarity = F.least(F.nanvl(cosine, F.lit(0.0)), F.lit(1.0)).alias("similarity")
    return pairs.select("company_a", "company_b", similarity).where(
        F.col("similarity") >= min_similarity
    )


def choose_lsh_params(
    company_count: int,
    min_similarity: float,
    miss_rate: float,
    mean_cosine: float = 0.0,
) -> LshParams:
    """Choose LSH parameters that keep buckets small, splitting `miss_rate` between banding and the sketch filter.

    Market-wide moves make even unrelated companies similar. The higher their `mean_cosine`, the
    more hyperplanes are needed to separate them.
    """
    if not (0 < min_similarity < 1 and 0 < miss_rate < 1):
        raise ValueError("min_similarity and miss_rate must lie between 0 and 1")
    separation_prob = math.acos(min_similarity) / math.pi
    baseline_collision_prob = (
        1 - math.acos(min(max(mean_cosine, 0.0), min_similarity / 2)) / math.pi
    )
    required_bits = math.log(
        _COMPANIES_PER_BUCKET / max(company_count, 1), baseline_collision_prob
    )
    band_bits = max(_MIN_BAND_BITS, math.ceil(required_bits))
    bands = math.log(0.9 * miss_rate) / math.log1p(
        -((1 - separation_prob) ** band_bits)
    )
    hamming_distribution = NormalDist(
        _SKETCH_BITS * separation_prob,
        math.sqrt(_SKETCH_BITS * separation_prob * (1 - separation_prob)),
    )
    return LshParams(
        math.ceil(bands),
        band_bits,
        math.ceil(hamming_distribution.inv_cdf(1 - 0.1 * miss_rate)),
    )


def _mean_cosine(series: DataFrame, company_count: int) -> float:
    """Compute mean pairwise cosine similarity, including self-pairs, as the squared norm of the mean unit vector."""
    series_with_norm = series.withColumn(
        "length", F.sqrt(_array_sum(_square_elements("values")))
    )
    points = series_with_norm.select("length", F.inline(F.arrays_zip("days", "values")))
    daily_totals = points.groupBy("days").agg(
        F.sum(F.nanvl(F.try_divide("values", "length"), F.lit(0.0))).alias("total")
    )
    return (daily_totals.agg(F.sum(F.col("total") ** 2)).first()[0] or 0.0) / max(
        company_count, 1
    ) ** 2


def _compute_lsh_hashes(
    series: DataFrame, lsh_params: LshParams, seed: int
) -> DataFrame:
    """Compute each company's `sketch` and its bucket in each band."""
    bands, band_bits, _ = lsh_params

    def hash_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_into_blocks(batches, max_series=1000):
            days, vectors = to_day_matrix(block, absent=0.0)
            # Seeding by day gives every task the same hyperplanes without a shared calendar.
            rngs = (np.random.default_rng([seed, int(day) % 2**32]) for day in days)
            hyperplanes = np.array(
                [rng.normal(size=_SKETCH_BITS + bands * band_bits) for rng in rngs]
            )
            sign_bits = vectors @ hyperplanes > 0
            buckets = sign_bits[:, _SKETCH_BITS:].reshape(-1, bands, band_bits) @ (
                1 << np.arange(band_bits)
            )
            sketches = [
                bits.tobytes()
                for bits in np.packbits(sign_bits[:, :_SKETCH_BITS], axis=1)
            ]
            yield pa.record_batch(
                {
                    "company": block["company"],
                    "sketch": sketches,
                    "buckets": list(buckets),
                }
            )

    return series.mapInArrow(
        hash_blocks, "company string, sketch binary, buckets array<bigint>"
    )


def _find_candidate_pairs(hashes: DataFrame, lsh_params: LshParams) -> DataFrame:
    """Return the distinct pairs that share a bucket and have sketches within the maximum Hamming distance."""
    min_dot_product = _SKETCH_BITS - 2 * lsh_params.max_distance

    def match_sketches(members: pa.Table, pair_mask: np.ndarray) -> pa.Table:
        bits = np.unpackbits(
            np.frombuffer(b"".join(members["sketch"].to_pylist()), np.uint8)
        )
        signs = bits.reshape(-1, _SKETCH_BITS).astype(np.float32) * 2 - 1
        a, b = np.nonzero(pair_mask & (signs @ signs.T >= min_dot_product))
        return pa.table(
            {
                "company_a": members["company"].take(a),
                "company_b": members["company"].take(b),
            }
        )

    members = hashes.select(
        "company", "sketch", F.posexplode("buckets").alias("band", "bucket")
    )
    schema = "company_a string, company_b string"
    return match_within_groups(
        members, ["band", "bucket"], "company", match_sketches, schema
    ).distinct()


def _square_elements(values: str) -> Column:
    return F.transform(values, lambda x: x * x)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
