"""Split ordered rows into segments of a target cumulative size.

A segment closes when its running total (its fill) reaches the target, and the total resets to zero.
Each boundary depends on all earlier ones, so no window function can express this. Sliced groups are
still processed in parallel: each slice builds a small transition table from every possible initial
fill to its end state, and the tables are applied in order to get each slice's start state.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tickwright.operators.ordered import SLICE, OrderedGroups

_HELPER_COLUMNS = ("_size", "_opens_piece", "_closed", "_fill")


def number_segments(groups: OrderedGroups, size_col: str, target: int) -> DataFrame:
    """Add `segment_no` (1-based within each group) and `fill_before` (the segment's total before the row).

    Sizes must be positive integers. A row is never split across segments.
    """
    if target < 1:
        raise ValueError("target must be at least 1")
    # A row at or above the target always closes its segment, so capping sizes leaves the boundaries
    # unchanged and keeps the running sums from overflowing.
    capped_size = F.least(F.col(size_col), F.lit(target)).cast("bigint").alias("_size")
    if groups.sliced_rows is None:
        df = groups.rows.withColumns({"_closed": F.lit(0), "_fill": F.lit(0)})
    else:
        slices_df = groups.sliced_rows.select(*groups.piece, *groups.order, capped_size)
        df = groups.with_carried(
            _slice_start_states(groups, slices_df, target)
        ).rows.fillna(0, ["_closed", "_fill"])
    input_schema = groups.result().schema
    sorted_df = (
        df.withColumn("_opens_piece", F.row_number().over(groups.within_piece()) == 1)
        .sortWithinPartitions(*groups.piece, *groups.order)
        .select(*input_schema.names, capped_size, "_opens_piece", "_closed", "_fill")
    )

    def assign_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        closed_count = fill = 0
        for batch in batches:
            sizes, is_first, initial_closed, initial_fill = (
                batch[name].to_numpy(False) for name in _HELPER_COLUMNS
            )
            segment_nos, fills = np.empty((2, len(sizes)), dtype=np.int64)
            bounds = np.union1d(np.flatnonzero(is_first), [0, len(sizes)])
            for start, end in zip(bounds[:-1], bounds[1:]):
                if is_first[start]:
                    closed_count = int(initial_closed[start])
                    fill = int(initial_fill[start])
                levels = _fill_levels(sizes[start:end], fill, target)
                cumulative_closed = closed_count + np.append(
                    0, np.cumsum(levels[1:] == 0)
                )
                segment_nos[start:end], fills[start:end] = (
                    cumulative_closed[:-1] + 1,
                    levels[:-1],
                )
                closed_count = cumulative_closed[-1]
                fill = levels[-1]
            output_batch = batch.drop_columns(list(_HELPER_COLUMNS)).append_column(
                "segment_no", pa.array(segment_nos)
            )
            yield output_batch.append_column("fill_before", pa.array(fills))

    return sorted_df.mapInArrow(
        assign_segments, _with_long_fields(input_schema, "segment_no", "fill_before")
    )


def _slice_start_states(
    groups: OrderedGroups, slices_df: DataFrame, target: int
) -> DataFrame:
    """Return the initial `_closed` segment count and open segment `_fill` for each slice after a group's first."""
    piece_cols = list(groups.piece)
    sort_keys = [(name, "ascending") for name in groups.order]
    piece_schema = slices_df.select(*piece_cols).schema

    def build_transition_table(slice_table: pa.Table) -> pa.Table:
        transitions = _slice_transitions(
            slice_table.sort_by(sort_keys)["_size"].to_numpy(), target
        )
        key_table = slice_table.select(piece_cols).take(
            np.zeros(len(transitions["from_fill"]), dtype=int)
        )
        return pa.table({**dict(zip(piece_cols, key_table.columns)), **transitions})

    def apply_transitions(transitions: pa.Table) -> pa.Table:
        transitions = transitions.sort_by(
            [(SLICE, "ascending"), ("from_fill", "ascending")]
        )
        from_fill, close_counts, remainders = (
            transitions[name].to_numpy() for name in ("from_fill", "closes", "rest")
        )
        offsets = np.unique(transitions[SLICE].to_numpy(), return_index=True)[1]
        total_closed, fill = np.zeros((2, len(offsets)), dtype=np.int64)
        for i, (start, end) in enumerate(zip(offsets[:-1], offsets[1:])):
            transition_idx = (
                start + np.searchsorted(from_fill[start:end], fill[i], side="right") - 1
            )
            total_closed[i + 1] = total_closed[i] + close_counts[transition_idx]
            fill[i + 1] = remainders[transition_idx] + (
                0 if close_counts[transition_idx] else fill[i]
            )
        states = transitions.select(piece_cols).take(offsets)
        return states.append_column("_closed", pa.array(total_closed)).append_column(
            "_fill", pa.array(fill)
        )[1:]

    return (
        slices_df.groupBy(*piece_cols)
        .applyInArrow(
            build_transition_table,
            _with_long_fields(piece_schema, "from_fill", "closes", "rest"),
        )
        .groupBy(*groups.keys)
        .applyInArrow(
            apply_transitions, _with_long_fields(piece_schema, "_closed", "_fill")
        )
    )


def _fill_levels(sizes: np.ndarray, initial_fill: int, target: int) -> np.ndarray:
    """Return the open segment's fill before each row and after the last, starting from `initial_fill`."""
    prefix_sums = np.cumsum(np.append(initial_fill, sizes))
    next_boundary = np.searchsorted(prefix_sums, prefix_sums + target)
    reset_offsets = np.zeros_like(prefix_sums)
    boundary = np.searchsorted(prefix_sums, target)
    while boundary < len(prefix_sums):
        reset_offsets[boundary] = prefix_sums[boundary]
        boundary = next_boundary[boundary]
    return prefix_sums - np.maximum.accumulate(reset_offsets)


def _slice_transitions(sizes: np.ndarray, target: int) -> dict[str, np.ndarray]:
    """Compute a slice's end state for each range of initial fills, keyed by its lower bound `from_fill`.

    `closes` is the number of segments closed and `rest` is the remainder after the last one. Initial
    fills that close the first segment on the same row share an entry, so there are at most `target` entries.
    """
    prefix_sums = np.cumsum(sizes)
    from_fill = np.append(0, target - prefix_sums[prefix_sums < target][::-1])
    first_boundary = np.searchsorted(prefix_sums, target - from_fill)

    # Use pointer jumping to find the last segment boundary reachable from each row.
    last_boundary = np.searchsorted(prefix_sums, prefix_sums + target)
    jump_counts = (last_boundary < len(sizes)).astype(np.int64)
    last_boundary = np.where(jump_counts, last_boundary, np.arange(len(sizes)))
    while jump_counts[last_boundary].any():
        jump_counts = jump_counts + jump_counts[last_boundary]
        last_boundary = last_boundary[last_boundary]

    has_boundary = first_boundary < len(sizes)
    first_boundary = np.minimum(first_boundary, len(sizes) - 1)
    return {
        "from_fill": from_fill,
        "closes": np.where(has_boundary, 1 + jump_counts[first_boundary], 0),
        "rest": prefix_sums[-1]
        - np.where(has_boundary, prefix_sums[last_boundary[first_boundary]], 0),
    }


def _with_long_fields(schema: StructType, *names: str) -> StructType:
    return StructType(
        [*schema.toNullable(), *(StructField(name, LongType()) for name in names)]
    )
