"""Utilities for merging and removing byte spans of a text, stored as arrays of `start` and exclusive `end`."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwright.llm.text.blocks import utf8

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

# Larger than any text, so offsetting each text by this stride keeps spans of different texts from merging.
_TEXT_STRIDE = 1 << 32


def merge_spans(
    text_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray, n_texts: int
) -> pa.Array:
    """Merge overlapping or adjacent spans, returning a sorted list for each of the `n_texts` texts."""
    offsets = text_indices.astype(np.int64) * _TEXT_STRIDE
    starts = np.sort(offsets + starts)
    ends = np.sort(offsets + ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    starts = starts[is_gap[:-1]]
    ends = ends[is_gap[1:]]
    merged = pa.StructArray.from_arrays(
        [starts % _TEXT_STRIDE, ends % _TEXT_STRIDE], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, np.arange(n_texts + 1) * _TEXT_STRIDE), merged
    )


def flatten_spans(span_lists: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten a column of span lists into arrays of row indices, starts and ends."""
    starts, ends = (field.to_numpy() for field in span_lists.flatten().flatten())
    return (
        np.repeat(np.arange(len(span_lists)), span_lists.value_lengths()),
        starts,
        ends,
    )


def merge_span_column(spans: Column) -> Column:
    """Merge each row's overlapping or adjacent spans and sort them by start."""

    def merge(span_lists: pa.Array) -> pa.Array:
        return merge_spans(*flatten_spans(span_lists), len(span_lists))

    return F.arrow_udf(merge, SPANS_TYPE)(spans)


def empty_spans() -> Column:
    """Return an empty array of spans."""
    return F.array().cast(SPANS_TYPE)


def covered_bytes(spans: Column) -> Column:
    """Count the bytes covered by `spans`, which must already be merged."""
    return F.aggregate(
        spans,
        F.lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )


def bytes_outside(spans: Column) -> Column:
    """Return the bytes of `text` with the already merged `spans` removed."""
    return _remove_spans(spans, whole_characters=False).cast("binary")


def text_outside(spans: Column) -> Column:
    """Remove the already merged `spans` from `text`, including partially covered characters. Null stays null."""
    return F.when(
        F.size(spans) > 0, _remove_spans(spans, whole_characters=True)
    ).otherwise(F.col("text"))


def _remove_spans(spans: Column, whole_characters: bool) -> Column:
    def concat_remaining_segments(text: Column) -> Column:
        def extract_segment(start: Column, end: Column) -> Column:
            if whole_characters:
                start = _snap_to_char_boundary(text, start, step=1)
                end = _snap_to_char_boundary(text, end, step=-1)
            return F.substring(text, start + 1, end - start).cast("string")

        starts = F.array_prepend(spans["end"].cast("array<int>"), 0)
        ends = F.array_append(spans["start"].cast("array<int>"), F.octet_length(text))
        return F.array_join(F.zip_with(starts, ends, extract_segment), "")

    # Bind the text as a lambda argument so it is encoded once rather than once per segment.
    return F.transform(F.array(utf8()), concat_remaining_segments)[0]


def _snap_to_char_boundary(text: Column, offset: Column, step: int) -> Column:
    """Return the UTF-8 character boundary nearest to `offset` in the direction of `step`."""
    candidates = [offset + step * distance for distance in range(4)]
    boundaries = (
        F.when(~F.substring(text, pos + 1, 1).between(b"\x80", b"\xbf"), pos)
        for pos in candidates[:-1]
    )
    return F.coalesce(*boundaries, candidates[-1])
