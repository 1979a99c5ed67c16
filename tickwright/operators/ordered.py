"""Skew-tolerant window calculations over ordered groups.

A plain window sends each group to one task, which creates a straggler when one ticker holds a third
of the rows. `OrderedGroups` first estimates group sizes. Groups within the average task size use
ordinary windows. Skewed groups are range-partitioned into slices; each slice is computed independently
and then combined with a small aggregate of the preceding slices. The results are the same either way.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickwright.session import get_task_count
from tickwright.storage import materialize

SLICE = "_slice"
WHOLE_GROUP = -1

# Below this row count, the overhead of slicing a group outweighs the benefit.
MIN_ROWS_TO_SLICE = 20_000

# Some calculations load a whole slice into memory, so scale the slice count rather than the slice size.
ROWS_PER_SLICE = 2_000_000

_CARRY = "_carry"
_BUCKETS_PER_TASK = 16


@dataclass(frozen=True)
class OrderedGroups:
    """Totally ordered groups of rows, split into window partitions (pieces) that each fit one task.

    A piece is a whole group (`SLICE` is `WHOLE_GROUP`) or one of a skewed group's consecutive slices
    (`SLICE` increases in sort order). `sliced_rows` holds the rows of sliced groups, if there are any.
    """

    rows: DataFrame
    sliced_rows: DataFrame | None
    keys: tuple[str, ...]
    order: tuple[str, ...]

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        sized_by: DataFrame | None = None,
        drop_copies: bool = False,
    ) -> OrderedGroups:
        """Estimate group sizes and range-partition the skewed groups into slices.

        The `order` columns sort ascending and must be unique within a group. Exact duplicates are
        allowed if `drop_copies` is set, which deduplicates using the window's existing shuffle.
        `sized_by` is an optional DataFrame with the same key columns and similar group sizes that
        is cheaper to count, such as the input before cleaning.
        """
        num_tasks = get_task_count(rows.sparkSession)
        bucket = F.pmod(F.xxhash64(*keys), F.lit(num_tasks * _BUCKETS_PER_TASK))
        skewed_buckets = _heavy_buckets(
            rows if sized_by is None else sized_by, bucket, num_tasks
        )
        pieces_df = rows.withColumn(SLICE, F.lit(WHOLE_GROUP))
        slices_df = None
        if skewed_buckets:
            skewed_df = rows.where(bucket.isin(*skewed_buckets))
            num_slices = max(
                num_tasks, math.ceil(sum(skewed_buckets.values()) / ROWS_PER_SLICE)
            )
            # Deduplicate first: duplicates land in the same range partition and may be the cause of the skew.
            ranged_df = (
                skewed_df.distinct() if drop_copies else skewed_df
            ).repartitionByRange(num_slices, *keys, *order)
            # Range boundaries are resampled on every evaluation, so materialize to keep the slices stable.
            slices_df = materialize(
                ranged_df.withColumn(SLICE, F.spark_partition_id()), "slices"
            )
            pieces_df = pieces_df.where(~bucket.isin(*skewed_buckets)).unionByName(
                slices_df
            )
        groups = cls(pieces_df, slices_df, tuple(keys), tuple(order))
        return groups._without_copies() if drop_copies else groups

    @property
    def piece(self) -> tuple[str, ...]:
        """The window partition columns: the group keys and the slice ID."""
        return (*self.keys, SLICE)

    def within_piece(self, backwards: bool = False) -> WindowSpec:
        """Return a window partitioned by piece and sorted by the order columns."""
        direction = F.desc if backwards else F.asc
        return Window.partitionBy(*self.piece).orderBy(*map(direction, self.order))

    def result(self) -> DataFrame:
        """Return the rows with all computed columns, without the slice ID."""
        return self.rows.drop(SLICE)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter the rows; subsequent calculations see only those that match."""
        return self._transform(lambda df: df.where(condition))

    def row_number(self, name: str) -> OrderedGroups:
        """Add the 1-based row number within each group, as a 64-bit integer."""
        return self.running_sum(**{name: F.lit(1)})

    def running_sum(self, **values: Column) -> OrderedGroups:
        """Add the per-group cumulative sum of each non-null expression, including the current row."""
        running_window = self.within_piece().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        local_sums = {
            name: F.try_sum(value).over(running_window)
            for name, value in values.items()
        }
        if self.sliced_rows is None:
            return self._with_columns(local_sums)

        def sum_preceding_slices(window: WindowSpec) -> Column:
            return F.struct(
                *(F.try_sum(name).over(window).alias(name) for name in values)
            )

        slice_totals = [F.try_sum(value).alias(name) for name, value in values.items()]
        with_carry = self._carry(
            self.sliced_rows.groupBy(*self.piece).agg(*slice_totals),
            sum_preceding_slices,
        )
        offsets = {
            name: F.when(F.col(_CARRY).isNull(), 0).otherwise(F.col(_CARRY)[name])
            for name in values
        }
        return with_carry._with_columns(
            {name: F.try_add(local_sums[name], offsets[name]) for name in values}
        )

    def previous(self, name: str, value: Column) -> OrderedGroups:
        """Add the last non-null `value` before the current row (lag, ignoring nulls)."""
        return self._nearest(name, value, backwards=False)

    def following(self, name: str, value: Column) -> OrderedGroups:
        """Add the first non-null `value` after the current row (lead, ignoring nulls)."""
        return self._nearest(name, value, backwards=True)

    def preceding_sum(self, name: str, value: Column, length: int) -> OrderedGroups:
        """Add the rolling sum of a non-null `value` over the previous `length` rows, or null if there are fewer."""
        local_sum = F.sum(value).over(self.within_piece().rowsBetween(-length, -1))
        missing_count = length + 1 - F.row_number().over(self.within_piece())
        if self.sliced_rows is None:
            return self._with_columns({name: F.when(missing_count <= 0, local_sum)})

        def collect_latest_values(window: WindowSpec) -> Column:
            recent_tails = F.collect_list("tail").over(window.rowsBetween(-length, -1))
            return F.slice(F.flatten(F.reverse(recent_tails)), 1, length)

        def add_rolling_sum(df: DataFrame) -> DataFrame:
            df = df.withColumns(
                {name: F.coalesce(local_sum, F.lit(0)), "_lacking": missing_count}
            )
            partial_sum = F.col(name)
            count = F.col("_lacking")
            sum_type = df.schema[name].dataType
            full_sum = F.aggregate(
                F.slice(_CARRY, 1, count),
                partial_sum,
                lambda acc, x: (acc + x).cast(sum_type),
            )
            rolling_sum = F.when(count <= 0, partial_sum).when(
                F.array_size(_CARRY) >= count, full_sum
            )
            return df.withColumn(name, rolling_sum).drop(_CARRY, "_lacking")

        reverse_row_number = F.row_number().over(self.within_piece(backwards=True))
        tails_df = (
            self.sliced_rows.select(
                *self.piece, reverse_row_number.alias("_age"), value.alias("_value")
            )
            .where(F.col("_age") <= length)
            .groupBy(*self.piece)
            .agg(
                F.sort_array(F.collect_list(F.struct("_age", "_value")))[
                    "_value"
                ].alias("tail")
            )
        )
        return self._carry(tails_df, collect_latest_values)._transform(add_rolling_sum)

    def with_carried(self, carried_df: DataFrame) -> OrderedGroups:
        """Left-join the carry-over values for each slice; they are null for a group's first piece.

        `carried_df` has one row per slice that continues a group. Only one group can cross each
        range boundary, so there are fewer such rows than slices and they are safe to broadcast.
        """
        aliases = {name: f"_carried_{name}" for name in self.piece}
        join_condition = [
            F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
        ]
        broadcast_df = F.broadcast(carried_df.withColumnsRenamed(aliases))
        return self._transform(
            lambda df: df.join(broadcast_df, join_condition, "left").drop(
                *aliases.values()
            )
        )

    def _nearest(self, name: str, value: Column, backwards: bool) -> OrderedGroups:
        preceding_window = self.within_piece(backwards).rowsBetween(
            Window.unboundedPreceding, -1
        )
        local_value = F.last(value, ignorenulls=True).over(preceding_window)
        if self.sliced_rows is None:
            return self._with_columns({name: local_value})
        edge_value = (F.min_by if backwards else F.max_by)(
            value, F.when(value.isNotNull(), F.struct(*self.order))
        )
        edges_df = self.sliced_rows.groupBy(*self.piece).agg(edge_value.alias("_edge"))
        with_carry = self._carry(
            edges_df,
            lambda window: F.last("_edge", ignorenulls=True).over(window),
            backwards,
        )
        return with_carry._with_columns({name: F.coalesce(local_value, F.col(_CARRY))})

    def _carry(
        self,
        summaries_df: DataFrame,
        agg_func: Callable[[WindowSpec], Column],
        backwards: bool = False,
    ) -> OrderedGroups:
        """Aggregate the summaries of each slice's predecessors in its group and join the result as `_CARRY`."""
        group_window = Window.partitionBy(*self.keys).orderBy(
            F.desc(SLICE) if backwards else SLICE
        )
        carry = agg_func(group_window.rowsBetween(Window.unboundedPreceding, -1))
        carried_df = summaries_df.withColumns(
            {_CARRY: carry, "_slice_no": F.row_number().over(group_window)}
        )
        return self.with_carried(
            carried_df.where(F.col("_slice_no") > 1).select(*self.piece, _CARRY)
        )

    def _without_copies(self) -> OrderedGroups:
        is_first = F.rank().over(self.within_piece()) == F.row_number().over(
            self.within_piece()
        )
        return replace(
            self,
            rows=self.rows.withColumn("_is_first", is_first)
            .where("_is_first")
            .drop("_is_first"),
        )

    def _with_columns(self, columns: dict[str, Column]) -> OrderedGroups:
        return self._transform(lambda df: df.withColumns(columns).drop(_CARRY))

    def _transform(self, step: Callable[[DataFrame], DataFrame]) -> OrderedGroups:
        sliced_rows = None if self.sliced_rows is None else step(self.sliced_rows)
        return replace(self, rows=step(self.rows), sliced_rows=sliced_rows)


def _heavy_buckets(rows: DataFrame, bucket: Column, num_tasks: int) -> dict[int, int]:
    """Return the row count of each skewed hash bucket. The task count bounds the number of buckets collected."""
    bucket_sizes = dict(rows.groupBy(bucket.alias("bucket")).count().collect())
    skew_threshold = max(sum(bucket_sizes.values()) / num_tasks, MIN_ROWS_TO_SLICE)
    return {
        bucket_id: size
        for bucket_id, size in bucket_sizes.items()
        if size > skew_threshold
    }
