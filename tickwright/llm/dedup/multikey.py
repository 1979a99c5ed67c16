"""Multikey quicksort (Bentley and Sedgewick, 1997) for fixed-length byte strings."""

from __future__ import annotations

import numpy as np

from tickwright.llm.text.blocks import ranges

_KEY_BYTES = 8


def multikey_quicksort(
    strings: np.ndarray, is_group_start: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort a byte matrix's rows, and a mask of where each sorted run of equal rows starts.

    Each segment is partitioned three ways around a pivot on one 8-byte key, and only the equal
    partition advances to the next key. Instead of recursing, each iteration partitions all active
    segments at once. If `is_group_start` marks each group's first row, groups are sorted independently.
    """
    keys = _to_uint64_keys(strings)
    n_rows, keys_per_row = keys.shape
    keys, rng = keys.ravel(), np.random.default_rng(0)
    order = np.empty(n_rows, np.int64)
    is_run_start = np.zeros(n_rows, bool)

    # For each active row, in segment order, `cursors` holds the index in `keys` of the next key to compare.
    cursors = np.arange(n_rows) * keys_per_row
    starts = (
        np.arange(min(n_rows, 1))
        if is_group_start is None
        else np.flatnonzero(is_group_start)
    )
    sizes = np.diff(starts, append=n_rows)
    keys_left = np.full(len(starts), keys_per_row)
    while True:
        done = (sizes == 1) | (keys_left == 0)
        if done.any():
            row_done = np.repeat(done, sizes)
            keys_exhausted = np.repeat(keys_left[done] == 0, sizes[done])
            order[ranges(starts[done], sizes[done])] = (
                cursors[row_done] - keys_exhausted
            ) // keys_per_row
            is_run_start[starts[done]] = True
            cursors = cursors[~row_done]
            starts = starts[~done]
            sizes = sizes[~done]
            keys_left = keys_left[~done]
        if not len(cursors):
            return order, is_run_start

        offsets = np.cumsum(sizes) - sizes
        current_keys = keys[cursors]
        a, b, c = current_keys[
            offsets + (rng.random((3, len(sizes))) * sizes).astype(np.int64)
        ]
        pivots = np.repeat(
            np.maximum(np.minimum(a, b), np.minimum(np.maximum(a, b), c)), sizes
        )
        below, above = current_keys < pivots, current_keys > pivots
        n_below, n_above = (
            np.add.reduceat(mask, offsets, dtype=np.int64) for mask in (below, above)
        )

        equal = ~(below | above)
        cursors = np.concatenate(
            [
                cursors.compress(below),
                cursors.compress(equal) + 1,
                cursors.compress(above),
            ]
        )
        starts = np.concatenate([starts, starts + n_below, starts + sizes - n_above])
        sizes = np.concatenate([n_below, sizes - n_below - n_above, n_above])
        keys_left = np.concatenate([keys_left, keys_left - 1, keys_left])
        non_empty = np.flatnonzero(sizes)
        starts = starts[non_empty]
        sizes = sizes[non_empty]
        keys_left = keys_left[non_empty]


def _to_uint64_keys(strings: np.ndarray) -> np.ndarray:
    n_rows, length = strings.shape
    padded = np.zeros((n_rows, length + -length % _KEY_BYTES), np.uint8)
    padded[:, :length] = strings
    return padded.view(">u8").byteswap(inplace=True).view("<u8")
