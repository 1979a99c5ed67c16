"""Joins that are robust to key skew."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from tickwright.operators.ordered import OrderedGroups
from tickwright.session import get_task_count

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024

# Salting a key with fewer rows than this costs more than it saves.
MIN_ROWS_TO_SPREAD = 20_000

_BYTES_PER_FIELD = 16
_BUCKETS_PER_TASK = 16


def lookup_join(
    rows: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Inner- or left-join batch or streaming rows to a flat, static dimension table with few rows per key.

    The dimension is scanned first to estimate its size, so it should be cheap to read twice. It is
    broadcast if small. Otherwise the keys of `rows` are counted: each hot key is salted in proportion
    to its row count, and other keys are joined normally. `sized_by` is an optional DataFrame with the same
    key columns and similar skew that is cheaper to count; it is the only way to detect skew in a stream.
    """
    size_bytes = _size_in_bytes(dimension)
    if size_bytes <= BROADCAST_LIMIT_BYTES:
        # limit(0) tells the optimizer that the table is empty, so it can eliminate the join.
        return rows.join(
            F.broadcast(dimension if size_bytes else dimension.limit(0)),
            list(keys),
            how,
        )
    sizing_df = rows if sized_by is None else sized_by
    salt_counts = (
        {} if sizing_df.isStreaming else get_hot_key_salt_counts(sizing_df, keys)
    )
    if not salt_counts:
        return rows.join(dimension, list(keys), how)
    return _salted_join(rows, dimension, keys, how, salt_counts)


def get_hot_key_salt_counts(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return the salt count, by key hash, for each key that exceeds the target row count per task.

    There are fewer hot keys than tasks. Keys are counted only within oversized hash buckets,
    which avoids shuffling the many cold keys.
    """
    task_count = get_task_count(rows.sparkSession)
    hashes = rows.select(F.xxhash64(*keys).alias("hash"))
    bucket = F.pmod("hash", F.lit(task_count * _BUCKETS_PER_TASK))
    bucket_sizes = dict(hashes.groupBy(bucket).count().collect())
    rows_per_task = max(sum(bucket_sizes.values()) / task_count, MIN_ROWS_TO_SPREAD)
    hot_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > rows_per_task
    ]
    if not hot_buckets:
        return {}
    hot_keys = (
        hashes.where(bucket.isin(hot_buckets))
        .groupBy("hash")
        .count()
        .where(F.col("count") > rows_per_task)
    )
    return {
        key_hash: math.ceil(count / rows_per_task)
        for key_hash, count in hot_keys.collect()
    }


def asof_join(
    rows: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time: str,
    row_id: str,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Join each row to the latest `history` row with the same keys at or before its `time`.

    Unmatched rows get nulls. `history` must be unique on keys and time. Rows that share a `row_id`
    must be exact duplicates and are deduplicated. Both sides are unioned into one timeline, so each
    row is paired with at most one history row and there is no fan-out.
    """
    value_cols = [name for name in history.columns if name not in (*keys, time)]
    entries = history.select(*keys, time, F.struct(*value_cols).alias("_entry"))
    timeline = rows.unionByName(entries, allowMissingColumns=True)
    # History rows have a null ID and nulls sort first, so they precede input rows with the same timestamp.
    ordered_groups = OrderedGroups.of(
        timeline, keys, [time, row_id], sized_by, drop_copies=True
    )
    matched = ordered_groups.previous("_match", F.col("_entry")).result()
    return matched.where(F.col("_entry").isNull()).select(*rows.columns, "_match.*")


def _salted_join(
    rows: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str,
    salt_counts: dict[int, int],
) -> DataFrame:
    """Join with hot keys salted. The salt is a row hash, so partitioning is deterministic across task retries."""
    key_hash = F.xxhash64(*(F.col(key).cast(rows.schema[key].dataType) for key in keys))
    salt_count_by_hash = F.create_map(
        *(
            F.lit(value).cast("bigint")
            for entry in salt_counts.items()
            for value in entry
        )
    )
    salt_count = F.coalesce(F.try_element_at(salt_count_by_hash, key_hash), F.lit(1))
    salted = rows.withColumn("_salt", F.pmod(_row_hash(rows), salt_count))
    replicated_dimension = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted.join(replicated_dimension, [*keys, "_salt"], how).drop("_salt")


def _row_hash(rows: DataFrame) -> Column:
    atomic_cols = (
        field.name.replace("`", "``")
        for field in rows.schema
        if isinstance(field.dataType, AtomicType)
    )
    return F.hash(*(f"`{name}`" for name in atomic_cols))


def _size_in_bytes(table: DataFrame) -> int:
    row_size = F.lit(_BYTES_PER_FIELD * len(table.columns)).cast("bigint")
    for field in table.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_size += F.coalesce(F.octet_length(field.name), F.lit(0))
    return table.agg(F.sum(row_size)).first()[0] or 0
