"""Deduplicating to the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_latest(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    key_code: Column | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Return the latest row per key according to `order_by`, preserving its null values.

    `aggregates` are additional aggregates over all rows of the key. Using an aggregation instead of a
    window reduces a hot key to one row per task before the shuffle.

    Rows with string columns require a sort-based aggregate. For those, `key_code` may be an integer
    derived only from the keys, so that the sort compares numbers; collisions are allowed. With `key_code`
    and no `aggregates`, a ranking window is used, and Spark still shuffles one row per key and task.
    """
    if key_code is not None and not aggregates:
        window = Window.partitionBy(key_code, *keys).orderBy(*map(F.desc, order_by))
        return (
            df.withColumn("_place", F.row_number().over(window))
            .where(F.col("_place") == 1)
            .drop("_place")
        )
    value_cols = [name for name in df.columns if name not in keys]
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    grouped = df.groupBy(*keys)
    if len(order_by) == 1:
        # Separate aggregates let Spark prune unused columns and use a hash aggregate for numeric ones.
        latest = grouped.agg(
            *(F.max_by(name, order_by[0]).alias(name) for name in value_cols),
            *agg_exprs,
        )
    else:
        latest_struct = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias(
            "winner"
        )
        latest = grouped.agg(latest_struct, *agg_exprs).select(
            *keys, "winner.*", *aggregates
        )
    return latest.select(*df.columns, *aggregates)
