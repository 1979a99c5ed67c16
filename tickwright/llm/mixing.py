"""Mix corpus sources to target weights using Poisson resampling.

A source's repeat rate is its target size divided by its actual size. Each document's copy count is
drawn independently from a Poisson distribution with that mean, which handles both downsampling large
sources and upsampling small ones. Every random draw is a hash of the seed and the document, so the
mixture is deterministic across reruns, task retries and repartitioning.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.llm.text.blocks import temp_column_name, utf8
from tickwright.operators.joins import lookup_join
from tickwright.session import get_task_count
from tickwright.storage import materialize

# Copies of a document are generated in chunks of this size, which are spread across tasks at high repeat rates.
COPIES_PER_CHUNK = 64


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    size_exponent: float = 0.5,
    target_size: float | None = None,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Resample and shuffle documents so that each `source` has its target share in expectation.

    Shares are proportional to `weights`, and unlisted sources are excluded. Without weights, they are
    proportional to source size raised to `size_exponent`: 1 preserves the input proportions and 0
    weights all sources equally. `size` is the size of a document (default: UTF-8 bytes), and
    `target_size` is the expected output size (default: the input size).

    Returns one row per copy: the input columns with `repeat_rate`, `copy_no` (zero-based) and
    `shuffle_key` added or overwritten. The output is range-partitioned and sorted by `shuffle_key`.

    A null source is treated as a separate source. Null or negative sizes count as 0, so null and empty
    texts are resampled but add no size, and a source of size 0 gets no share. Duplicate rows get the
    same copy count, and rows with a null id are hashed by text. Empty input produces empty output.
    """
    source_col, rate_col, copies_col, chunk_col = (temp_column_name() for _ in range(4))
    rates = compute_repeat_rates(documents, weights, size_exponent, target_size, size)
    keyed_rates = rates.select(
        _source_key().alias(source_col), F.col("repeat_rate").alias(rate_col)
    )
    with_rates = lookup_join(
        documents.withColumn(source_col, _source_key()), keyed_rates, [source_col]
    )

    doc_hash = F.xxhash64(
        F.lit(seed),
        F.col("doc_id").cast("bigint"),
        F.when(F.col("doc_id").isNull(), utf8()),
    )
    # Use a generator (explode) because a plain column would be recomputed for the downstream filter.
    with_counts = with_rates.withColumn(
        copies_col,
        F.explode(
            F.array(poisson_quantile(F.col(rate_col), _hash_to_uniform(doc_hash)))
        ),
    )
    chunk_starts = F.sequence(F.lit(0), F.col(copies_col) - 1, F.lit(COPIES_PER_CHUNK))
    chunks = with_counts.where(F.col(copies_col) > 0).withColumn(
        chunk_col, F.explode(chunk_starts)
    )
    num_partitions = get_task_count(documents.sparkSession)
    if not rates.where(F.col("repeat_rate") > COPIES_PER_CHUNK).isEmpty():
        chunks = chunks.repartition(num_partitions, doc_hash, chunk_col)

    copy_numbers = F.sequence(
        chunk_col, F.least(F.col(chunk_col) + COPIES_PER_CHUNK, copies_col) - 1
    )
    mixture = (
        chunks.withColumn("repeat_rate", F.col(rate_col))
        .withColumn("copy_no", F.explode(copy_numbers))
        .withColumn("shuffle_key", _hash_to_uniform(F.xxhash64(doc_hash, "copy_no")))
        .drop(source_col, rate_col, copies_col, chunk_col)
    )
    # The keys are uniform, so equal-width ranges give balanced partitions without a sampling pass.
    partition_id = F.floor(F.col("shuffle_key") * num_partitions).cast("int")
    return mixture.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )


def compute_repeat_rates(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    size_exponent: float = 0.5,
    target_size: float | None = None,
    size: Column | None = None,
) -> DataFrame:
    """Return each `source` with the `size`, target `share` and `repeat_rate` used by `mix_sources`."""
    if not all(
        0 <= number < math.inf
        for number in (*(weights or {}).values(), target_size or 0)
    ):
        raise ValueError("weights and the target size must be finite and not negative")
    size = F.greatest(
        (F.octet_length(utf8()) if size is None else size).cast("bigint"), F.lit(0)
    )
    sources = documents.groupBy(F.col("source").cast("string").alias("source")).agg(
        F.sum(size).alias("size")
    )
    weight = (
        F.pow("size", size_exponent) if weights is None else _source_weight(weights)
    )
    weighted = materialize(
        sources.withColumn("weight", F.when(F.col("size") > 0, weight)), "source-sizes"
    )

    total_size, total_weight = weighted.agg(F.sum("size"), F.sum("weight")).first()
    share = F.coalesce(F.col("weight") / (total_weight or 1), F.lit(0.0))
    target = float((total_size or 0) if target_size is None else target_size)
    rate = F.coalesce(F.try_divide(share * target, F.col("size")), F.lit(0.0))
    return weighted.select(
        "source", "size", share.alias("share"), rate.alias("repeat_rate")
    )


def poisson_quantile(mean: Column, probability: Column) -> Column:
    """Return the smallest count whose Poisson CDF exceeds `probability`.

    Terms are kept in log space to avoid underflow for large means. The sum is truncated ten standard
    deviations above the mean, where the remaining tail mass is below double precision.
    """

    def make_state(log_term: Column, cumulative: Column, count: Column) -> Column:
        return F.struct(
            log_term.alias("log_term"),
            cumulative.alias("cumulative"),
            count.alias("count"),
        )

    def add_term(acc: Column, next_count: Column) -> Column:
        cumulative = acc["cumulative"] + F.exp(acc["log_term"])
        count = F.when(cumulative <= probability, next_count).otherwise(acc["count"])
        return make_state(acc["log_term"] + F.log(mean / next_count), cumulative, count)

    counts = F.sequence(F.lit(1), F.ceil(mean + 10 * F.sqrt(mean) + 10))
    zero = F.lit(0).cast("bigint")
    return F.when(
        mean > 0,
        F.aggregate(counts, make_state(-mean, F.lit(0.0), zero), add_term)["count"],
    ).otherwise(zero)


def _source_weight(weights: Mapping[str | None, float]) -> Column:
    map_args = [
        F.lit(item)
        for name, weight in weights.items()
        if name is not None
        for item in (name, float(weight))
    ]
    mapped_weight = F.try_element_at(
        F.create_map(*map_args).cast("map<string, double>"), F.col("source")
    )
    return F.when(F.col("source").isNull(), float(weights.get(None, 0))).otherwise(
        mapped_weight
    )


def _source_key() -> Column:
    """Encode `source` as a non-null join key."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def _hash_to_uniform(hash_value: Column) -> Column:
    """Map a 64-bit hash to a uniform value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(hash_value, 12) + 0.5) / float(1 << 52)
