"""Minimizer-based suffix sampling, and duplicate substring detection within a bucket of suffixes.

Sorting a suffix for every byte would shuffle fifty times the corpus size. Instead, each window (a substring
of the target length) selects an anchor: its minimizer, the position where the hash of the next bytes is
smallest. Identical windows select the same offset, and adjacent windows usually share an anchor. Only
suffixes at anchors are sorted, each stored with the windows that selected it, so no duplicate is missed.
The hash is only used to select positions; windows are compared byte for byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tickwright.llm.dedup.multikey import multikey_quicksort
from tickwright.llm.text.blocks import binary_array, flatten_bytes, run_start_mask

# 2^64 divided by the golden ratio: the Fibonacci hashing multiplier.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_POSITION_BITS = 20
_WINDOWS_AT_ONCE = 1 << (_POSITION_BITS - 1)
_MAX_ANCHOR_OFFSET = 255
_SUFFIX_EXPANSION_BATCH_SIZE = 8192


@dataclass(frozen=True)
class SuffixLayout:
    """Binary layout of the suffix records used to find duplicate substrings of `length` bytes."""

    length: int

    @property
    def reach(self) -> int:
        """The maximum offset of an anchor from the start of its window."""
        return min(self.length // 2 + 1, self.length - 1, _MAX_ANCHOR_OFFSET)

    @property
    def lead(self) -> int:
        """The prefix length: the number of leading bytes of a suffix contained in all of its windows."""
        return self.length - self.reach

    @property
    def record(self) -> np.dtype:
        """The suffix record dtype: leading bytes, preceding bytes, anchor offset range and source location.

        Bytes outside a suffix's windows are zeroed, so suffixes with the same windows have the same `content`.
        """
        size = self.length + self.reach + 2
        return np.dtype(
            [
                ("content", "u1", size),
                ("doc_id", "<i8"),
                ("digest", "<i4"),
                ("position", "<i4"),
            ]
        )

    @property
    def range_key(self) -> np.dtype:
        """The range partitioning key dtype. The source location lets equal prefixes be split across partitions."""
        return np.dtype(
            [("lead", "u1", (self.lead,)), ("doc_id", ">i8"), ("position", ">i4")]
        )

    def keys(
        self, prefixes: np.ndarray, doc_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Encode prefixes, document ids and positions as byte-string range keys."""
        keys = np.empty(len(prefixes), self.range_key)
        keys["lead"], keys["doc_id"], keys["position"] = prefixes, doc_ids, positions
        return keys.view(f"S{keys.itemsize}")

    def sorted_keys(self, keys: list[bytes]) -> np.ndarray:
        """Deduplicate and sort a list of range keys."""
        return np.unique(np.array(keys, f"S{self.range_key.itemsize}"))


class Anchors(NamedTuple):
    """Suffixes sampled from a chunk of text but not yet copied into records."""

    surroundings: np.ndarray
    """For each position in the chunk, the bytes from `reach` before it to `length` after it."""
    place: np.ndarray
    nearest: np.ndarray
    """A suffix's windows start between `nearest` and `farthest` bytes before its anchor."""
    farthest: np.ndarray
    doc_id: np.ndarray
    digest: np.ndarray
    position: np.ndarray

    def take(self, selection: np.ndarray) -> Anchors:
        """Return the selected subset of suffixes."""
        return Anchors(self.surroundings, *(values[selection] for values in self[1:]))

    def range_keys(self, layout: SuffixLayout) -> np.ndarray:
        """Return the suffixes' range keys as byte strings."""
        return layout.keys(
            self.surroundings[self.place, layout.reach : layout.length],
            self.doc_id,
            self.position,
        )

    def records(self, layout: SuffixLayout) -> np.ndarray:
        """Copy the suffixes into a structured array of records."""
        reach, length = layout.reach, layout.length
        context = self.surroundings[self.place]
        offsets = np.arange(reach + 1)[:, None]
        records = np.empty(len(self.place), layout.record)
        content = records["content"]
        content[:, :length] = (
            context[:, reach:] * (np.arange(length) < length - offsets)[self.nearest]
        )
        content[:, length:-2] = (
            context[:, :reach] * (np.arange(reach) >= reach - offsets)[self.farthest]
        )
        content[:, -2], content[:, -1] = self.nearest, self.farthest
        records["doc_id"], records["digest"], records["position"] = (
            self.doc_id,
            self.digest,
            self.position,
        )
        return records


def find_anchors(batch: pa.RecordBatch, layout: SuffixLayout) -> Iterator[Anchors]:
    """Yield the anchors of all windows in a batch of `doc_id`, `digest` and `text`, in bounded chunks."""
    data, bounds = flatten_bytes(batch["text"])
    doc_ids = batch["doc_id"].to_numpy()
    digests = batch["digest"].to_numpy()
    reach, length = layout.reach, layout.length
    for offset in range(0, len(data) - length + 1, _WINDOWS_AT_ONCE):
        chunk = data[offset : offset + _WINDOWS_AT_ONCE + length - 1]
        padded = np.pad(chunk, (reach, length + 8))
        anchors = _find_minimizer_positions(
            padded[reach:], len(chunk) - length + 1, layout
        )

        text_ends = bounds[(bounds > offset) & (bounds < offset + len(chunk))] - offset
        cross_doc_windows = (text_ends[:, None] - np.arange(1, length)).ravel()
        anchors[
            cross_doc_windows[
                (cross_doc_windows >= 0) & (cross_doc_windows < len(anchors))
            ]
        ] = -1

        run_starts = np.flatnonzero(run_start_mask(anchors))
        run_ends = np.append(run_starts[1:], len(anchors)) - 1
        is_valid = anchors[run_starts] >= 0
        run_starts = run_starts[is_valid]
        run_ends = run_ends[is_valid]
        positions = anchors[run_starts]
        doc_indices = np.searchsorted(bounds, offset + positions, "right") - 1
        source = (
            doc_ids[doc_indices],
            digests[doc_indices],
            offset + positions - bounds[doc_indices],
        )
        yield Anchors(
            sliding_window_view(padded, reach + length),
            positions,
            positions - run_ends,
            positions - run_starts,
            *source,
        )


def find_repeats(
    records: np.ndarray, boundary_prefixes: list[bytes], layout: SuffixLayout
) -> Iterator[pa.RecordBatch]:
    """Sort a bucket's suffixes and yield the spans that also occur in a document with a smaller id.

    Suffixes that start with one of `boundary_prefixes` may have duplicates in other buckets. Their windows that
    aren't duplicates locally are also emitted, with their bytes in `window`, for comparison across buckets.
    """
    order, is_run_start = multikey_quicksort(records["content"])
    run_starts = np.flatnonzero(is_run_start)
    run_ids = np.cumsum(is_run_start) - 1
    min_doc_ids = np.minimum.reduceat(records["doc_id"][order], run_starts)
    is_duplicate = records["doc_id"][order] > min_doc_ids[run_ids]
    duplicates = order[is_duplicate]
    yield _build_span_batch(
        records, duplicates, *records["content"][duplicates, -2:].T, layout
    )

    prefixes = (
        np.ascontiguousarray(records["content"][order[run_starts], : layout.lead])
        .view(f"S{layout.lead}")
        .ravel()
    )
    is_repeated = _flag_repeated_windows(
        records["content"],
        order[run_starts],
        min_doc_ids,
        run_start_mask(prefixes),
        layout,
    )
    originals = order[~is_duplicate]
    run_ids = run_ids[~is_duplicate]
    has_repeats = is_repeated.any(axis=1)[run_ids]
    repeat_mask = is_repeated[run_ids[has_repeats]]
    yield _build_span_batch(
        records,
        originals[has_repeats],
        repeat_mask.argmax(axis=1),
        layout.reach - repeat_mask[:, ::-1].argmax(axis=1),
        layout,
    )

    boundary_indices = np.flatnonzero(
        np.isin(prefixes, np.array(boundary_prefixes, prefixes.dtype))[run_ids]
    )
    for start in range(0, len(boundary_indices), _SUFFIX_EXPANSION_BATCH_SIZE):
        batch_indices = boundary_indices[start : start + _SUFFIX_EXPANSION_BATCH_SIZE]
        yield _unresolved_windows(
            records[originals[batch_indices]],
            is_repeated[run_ids[batch_indices]],
            layout,
        )


def _find_minimizer_positions(
    data: np.ndarray, num_windows: int, layout: SuffixLayout
) -> np.ndarray:
    """Return each window's leftmost minimum-hash position among its first `reach` + 1 positions."""
    num_candidates = layout.reach + 1
    ranks = np.ndarray(num_windows + layout.reach, "<u8", data, strides=1) << (
        8 * max(0, 8 - layout.lead)
    )
    ranks *= GOLDEN_RATIO_64
    ranks &= ~np.uint64((1 << _POSITION_BITS) - 1)
    ranks |= np.arange(len(ranks), dtype=np.uint64)
    covered = 1
    while covered < num_candidates:
        step = min(covered, num_candidates - covered)
        ranks = np.minimum(ranks[:-step], ranks[step:])
        covered += step
    ranks &= (1 << _POSITION_BITS) - 1
    return ranks.view(np.int64)


def _flag_repeated_windows(
    content: np.ndarray,
    distinct_rows: np.ndarray,
    min_doc_ids: np.ndarray,
    is_group_start: np.ndarray,
    layout: SuffixLayout,
) -> np.ndarray:
    """Return a mask of duplicate windows, indexed by suffix (in sorted `distinct_rows` order) and anchor offset.

    Identical windows have the same anchor offset and belong to suffixes with the same prefix,
    so each prefix group is sorted once per offset.
    """
    group_starts = np.flatnonzero(is_group_start)
    group_ids = np.cumsum(is_group_start) - 1
    is_shared = np.minimum.reduceat(min_doc_ids, group_starts) < np.maximum.reduceat(
        min_doc_ids, group_starts
    )
    candidates = np.flatnonzero(is_shared[group_ids])
    content = content[distinct_rows[candidates]]
    text = _to_text_order(content, layout)

    is_repeated = np.zeros((len(distinct_rows), layout.reach + 1), bool)
    for offset in range(layout.reach + 1):
        active_rows = np.flatnonzero(
            (content[:, -2] <= offset) & (offset <= content[:, -1])
        )
        windows = text[
            active_rows, layout.reach - offset : layout.reach - offset + layout.length
        ]
        order, is_run_start = multikey_quicksort(
            windows, run_start_mask(group_ids[candidates[active_rows]])
        )
        suffixes = candidates[active_rows[order]]
        window_min_ids = np.minimum.reduceat(
            min_doc_ids[suffixes], np.flatnonzero(is_run_start)
        )[np.cumsum(is_run_start) - 1]
        is_repeated[suffixes, offset] = min_doc_ids[suffixes] > window_min_ids
    return is_repeated


def _unresolved_windows(
    records: np.ndarray, is_repeated: np.ndarray, layout: SuffixLayout
) -> pa.RecordBatch:
    min_offsets = records["content"][:, [-2]]
    max_offsets = records["content"][:, [-1]]
    all_offsets = np.arange(layout.reach + 1)
    rows, offsets = np.nonzero(
        (min_offsets <= all_offsets) & (all_offsets <= max_offsets) & ~is_repeated
    )
    text = _to_text_order(records["content"], layout)
    windows = sliding_window_view(text, layout.length, axis=1)[
        rows, layout.reach - offsets
    ]
    window_bytes = binary_array(
        windows.ravel(), np.arange(len(rows) + 1) * layout.length
    )
    return _build_span_batch(records, rows, offsets, offsets, layout, window_bytes)


def _to_text_order(content: np.ndarray, layout: SuffixLayout) -> np.ndarray:
    return np.hstack([content[:, layout.length : -2], content[:, : layout.length]])


def _build_span_batch(
    records: np.ndarray,
    rows: np.ndarray,
    min_offsets: np.ndarray,
    max_offsets: np.ndarray,
    layout: SuffixLayout,
    windows: pa.Array | None = None,
) -> pa.RecordBatch:
    """Build one span per entry in `rows`. A suffix's windows all overlap, so any subset merges into a single span."""
    position = records["position"][rows].astype(np.int64)
    return pa.record_batch(
        {
            "doc_id": records["doc_id"][rows],
            "digest": records["digest"][rows],
            "start": position - max_offsets,
            "end": position - min_offsets + layout.length,
            "window": pa.nulls(len(rows), pa.binary()) if windows is None else windows,
        }
    )
