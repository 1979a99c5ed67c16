"""Exact medians of groups that don't fit in memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.operators.joins import lookup_join
from tickwright.operators.ordered import OrderedGroups


def aggregate_with_median(
    df: DataFrame, keys: Sequence[str], value: str, row_id: str, **aggregates: Column
) -> DataFrame:
    """Return one row per non-null key with `row_count`, the `aggregates` and the exact `median` of `value`.

    Spark's built-in `median` holds a group's values in one task's memory. This instead ranks rows
    by value and selects each group's middle one or two by position. The input is scanned
    several times, so it should be cheap to read.
    """
    ranked = OrderedGroups.of(df, keys, [value, row_id]).row_number("position").result()
    group_stats = df.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    median_positions = F.array(
        F.shiftright(F.col("row_count") + 1, 1), F.shiftright(F.col("row_count") + 2, 1)
    )
    median_lookup = group_stats.withColumn("position", F.explode(median_positions))
    return (
        lookup_join(
            ranked.select(*keys, "position", value), median_lookup, [*keys, "position"]
        )
        .groupBy(*keys)
        .agg(
            *(F.max(name).alias(name) for name in ("row_count", *aggregates)),
            F.avg(value).alias("median"),
        )
    )
