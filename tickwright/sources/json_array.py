"""Parallel reader for a single JSON array file of any size.

Spark's multi-line JSON reader processes each file in one task. This module reads the file as text
and splits it into pieces at every closing brace, so each task can scan its own byte range. Running
counts of quotes and braces distinguish record boundaries from splits inside a string or nested
object, and split records are reassembled. This works regardless of how the file is formatted.

The file is scanned once and the counts need no sort: each piece stores counts relative to the start
of its range, then a prefix sum over the range totals gives the offsets to add to them.
Each task holds one batch of pieces in memory at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tickwright.functions.payloads import quote_numbers
from tickwright.session import scoped_settings, get_task_count
from tickwright.storage import materialize

_END_OF_ARRAY = r"^\s*(\[\s*)?\]\s*$"

# Parser state after a piece. Depths are relative to the range start; `least_depth` is the running minimum of `depth_before`.
_PARSER_STATE_TYPE = pa.struct(
    {
        "in_string": pa.bool_(),
        **dict.fromkeys(
            ("depth_before", "depth", "least_depth", "pieces_at_least"), pa.int64()
        ),
    }
)
# A range may start `outside` or `inside` a string. Its last piece is repeated as a summary row, with `ends_array` set.
_RANGE_SUMMARY_SCHEMA = pa.schema(
    {
        "start": pa.int64(),
        "value": pa.binary(),
        "piece_no": pa.int64(),
        "outside": _PARSER_STATE_TYPE,
        "inside": _PARSER_STATE_TYPE,
        "ends_array": pa.bool_(),
    }
)


def read_json_array(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a JSON array as one row per object, with a 1-based `record_no` and the string fields in `schema`.

    Raises an error if the file is truncated or the array contains anything but well-formed objects.
    """
    pieces = spark.read.text(path, lineSep="}").select(
        F.col("_metadata.file_block_start").alias("start"),
        F.col("value").cast("binary"),
    )
    observation = Observation()
    is_summary = F.col("ends_array").isNotNull()
    summaries = F.collect_list(
        F.when(
            is_summary, F.struct("start", "piece_no", "ends_array", "outside", "inside")
        )
    )
    scanned_df = pieces.mapInArrow(
        _summarize_ranges, from_arrow_schema(_RANGE_SUMMARY_SCHEMA)
    ).observe(observation, summaries.alias("ranges"))
    with scoped_settings(
        spark, {"spark.sql.files.minPartitionNum": str(get_task_count(spark))}
    ):
        scanned_df = materialize(
            scanned_df.where(~is_summary).drop("ends_array"), "json-pieces"
        )
    start_states, fragmented_ranges = _resolve_range_start_states(
        observation.get["ranges"], path
    )

    numbered_df = _assign_record_numbers(
        scanned_df, spark.createDataFrame(start_states)
    )
    records_df = numbered_df.where("is_whole").select("record_no", "text")
    if fragmented_ranges:
        fragments_df = numbered_df.where(
            F.col("start").isin(fragmented_ranges) & ~F.col("is_whole")
        )
        sorted_fragments = F.sort_array(
            F.collect_list(F.struct("start", "piece_no", "text"))
        )["text"]
        reassembled_df = fragments_df.groupBy("record_no").agg(
            F.array_join(sorted_fragments, "}").alias("text")
        )
        records_df = records_df.union(
            reassembled_df.where(~F.col("text").rlike(_END_OF_ARRAY))
        )
    record_json = F.concat(F.regexp_replace("text", r"\A\s*[\[,]", ""), F.lit("}"))
    parsed = F.from_json(
        quote_numbers(record_json, schema.names), schema, {"mode": "FAILFAST"}
    )
    return records_df.select("record_no", F.inline(F.array(parsed)))


def _resolve_range_start_states(
    summaries: list[Row], path: str
) -> tuple[pa.Table, list[int]]:
    """Compute each range's start state: in-string flag, nesting depth and number of records already started.

    Also returns the start offsets of the ranges containing record fragments that need reassembly.
    """
    # Deduplicate, since a retried task may report its summary twice.
    summaries = sorted(set(summaries))
    if not (summaries and summaries[-1].ends_array):
        raise ValueError(f"{path} doesn't end like a JSON array of objects")
    start_states = []
    fragmented_ranges = []
    in_string = False
    depth = 0
    record_count = 0
    for start, piece_count, _, outside, inside in summaries:
        start_states.append(
            {
                "start": start,
                "in_string": in_string,
                "depth": depth,
                "records": record_count,
            }
        )
        state = inside if in_string else outside
        if depth + state.least_depth < 0:
            raise ValueError(f"{path} closes an object that it never opened")
        records_started = state.pieces_at_least if depth + state.least_depth == 0 else 0
        in_string = state.in_string
        depth = depth + state.depth
        record_count = record_count + records_started
        if records_started < piece_count or depth > 0:
            fragmented_ranges.append(start)
    return pa.Table.from_pylist(start_states), fragmented_ranges


def _summarize_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, range_batches in groupby(_split_by_range(batches), itemgetter(0)):
        zero_counts = {"depth": 0, "least_depth": 0, "pieces_at_least": 0}
        last_row = {
            "piece_no": 0,
            "outside": zero_counts | {"in_string": False},
            "inside": zero_counts | {"in_string": True},
        }
        for _, batch in range_batches:
            delimiters = _find_delimiter_positions(batch["value"])
            piece_no = last_row["piece_no"] + np.arange(1, len(batch) + 1)
            states = [
                _compute_parser_states(delimiters, last_row[case])
                for case in ("outside", "inside")
            ]
            output_batch = pa.record_batch(
                [*batch.columns, piece_no, *states, pa.nulls(len(batch), pa.bool_())],
                _RANGE_SUMMARY_SCHEMA,
            )
            yield output_batch
            last_row = output_batch[-1:].to_pylist()[0]
        last_row["ends_array"] = bool(
            re.match(_END_OF_ARRAY.encode(), last_row["value"])
        )
        yield pa.RecordBatch.from_pylist([last_row], _RANGE_SUMMARY_SCHEMA)


def _compute_parser_states(
    delimiters: tuple[np.ndarray, np.ndarray, np.ndarray], prev_state: dict
) -> pa.StructArray:
    """Compute a `_PARSER_STATE_TYPE` value for each piece, continuing from `prev_state`."""
    in_string, depths = _track_string_state_and_depth(
        *delimiters, prev_state["in_string"], prev_state["depth"]
    )
    min_depths = np.minimum.accumulate(
        np.append(prev_state["least_depth"], depths[:-1])
    )
    counts_at_min = prev_state["pieces_at_least"] + np.cumsum(
        depths[:-1] == min_depths[1:]
    )
    # Restart the count whenever the minimum depth decreases.
    counts_at_min -= np.maximum.accumulate(
        np.where(np.diff(min_depths) < 0, counts_at_min - 1, 0)
    )
    return pa.StructArray.from_arrays(
        [in_string, depths[:-1], depths[1:], min_depths[1:], counts_at_min],
        fields=list(_PARSER_STATE_TYPE),
    )


def _assign_record_numbers(pieces: DataFrame, start_states: DataFrame) -> DataFrame:
    """Assign each piece a `record_no` and flag complete records. `start_states` has one row per scan task."""
    state = F.when(F.col("in_string"), F.col("inside")).otherwise(F.col("outside"))
    root_depth = -F.col("depth")
    record_no = F.col("records") + F.when(
        state["least_depth"] == root_depth, state["pieces_at_least"]
    ).otherwise(0)
    is_whole = (state["depth_before"] == root_depth) & (state["depth"] == root_depth)
    new_columns = {
        "record_no": record_no,
        "is_whole": is_whole,
        "text": F.col("value").cast("string"),
    }
    return pieces.join(F.broadcast(start_states), "start").withColumns(new_columns)


def _split_by_range(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        range_starts = batch["start"].to_numpy()
        for start_idx, end_idx in pairwise(
            [*np.flatnonzero(np.diff(range_starts, prepend=-1)), len(range_starts)]
        ):
            yield int(range_starts[start_idx]), batch.slice(
                start_idx, end_idx - start_idx
            )


def _find_delimiter_positions(
    pieces: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the offsets of quotes, opening braces and piece ends after stripping escape sequences."""
    stripped = pc.replace_substring_regex(pieces, r"\\.", "")
    text = np.frombuffer(b"".join(stripped.to_numpy(zero_copy_only=False)), np.uint8)
    return (
        np.flatnonzero(text == ord('"')),
        np.flatnonzero(text == ord("{")),
        np.cumsum(pc.binary_length(stripped)),
    )


def _track_string_state_and_depth(
    quote_offsets: np.ndarray,
    brace_offsets: np.ndarray,
    end_offsets: np.ndarray,
    in_string: bool,
    depth: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of pieces that end inside a string, and the nesting depth before each piece and after the last."""
    object_starts = brace_offsets[
        np.searchsorted(quote_offsets, brace_offsets) % 2 == in_string
    ]
    closes_object = np.searchsorted(quote_offsets, end_offsets) % 2 == in_string
    return ~closes_object, depth + np.append(
        0, np.searchsorted(object_starts, end_offsets) - np.cumsum(closes_object)
    )
