"""An FM-index (Ferragina and Manzini, 2000) over a sequence of integers, such as a shard's word ids.

The index stores the Burrows-Wheeler transform in a wavelet tree, plus a sampled suffix array. It does
not store the text or the full suffix array. All operations are vectorized over arrays of queries.
"""

from __future__ import annotations

import numpy as np

from tickwright.llm.text.blocks import run_start_mask


class FmIndex:
    """Counts and locates phrases in a text of positive integers."""

    def __init__(self, text: np.ndarray, sample_rate: int = 16):
        symbols = np.append(text, 0).astype(np.int32)
        suffixes = suffix_array(symbols)
        self._transform = WaveletTree(symbols[suffixes - 1])
        counts = np.bincount(symbols)
        self._first_row = np.cumsum(counts) - counts
        self._rows = len(symbols)
        is_sampled = suffixes % sample_rate == 0
        self._is_sampled = RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first row and occurrence count of each phrase `symbols[start:end]`, using backward search.

        Symbols must be positive and must not exceed the largest symbol in the text.
        """
        rows = np.zeros((2, len(starts)), np.int64)
        rows[1] = self._rows
        active = np.flatnonzero(ends > starts)
        cursors = ends - 1
        while len(active):
            symbol = symbols[cursors[active]]
            rows[:, active] = self._first_row[symbol] + self._transform.rank(
                symbol, rows[:, active]
            )
            cursors[active] -= 1
            active = active[
                (rows[0, active] < rows[1, active])
                & (cursors[active] >= starts[active])
            ]
        return rows[0], rows[1] - rows[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row by following the LF mapping back to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        active = np.arange(len(rows))
        steps = 0
        while len(active):
            is_sampled = self._is_sampled.at(rows)
            positions[active[is_sampled]] = (
                self._samples[self._is_sampled.ones_before(rows[is_sampled])] + steps
            )
            symbol, rank = self._transform.symbol_and_rank(rows[~is_sampled])
            active = active[~is_sampled]
            rows = self._first_row[symbol] + rank
            steps = steps + 1
        return positions


class WaveletTree:
    """A symbol sequence that supports rank queries in one step per bit of the symbol.

    Each level's nodes are concatenated into one bit vector, with 0-branches before 1-branches.
    This layout, known as a wavelet matrix, avoids per-node pointers for large alphabets.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = (symbols & (1 << level)) != 0
            zero_branch = symbols.compress(~bits)
            self._levels.append((RankBitVector(bits), len(zero_branch)))
            symbols = np.concatenate([zero_branch, symbols.compress(bits)])
        leaves = np.flatnonzero(run_start_mask(symbols))
        self._leaf_start = np.zeros(symbols.max() + 1, np.int64)
        self._leaf_start[symbols[leaves]] = leaves
        missing_symbols = np.setdiff1d(
            np.arange(len(self._leaf_start)), symbols[leaves], assume_unique=True
        )
        self._leaf_start[missing_symbols] = self.rank(
            missing_symbols, np.zeros(len(missing_symbols), np.int64)
        )

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        for level, (bits, n_zeros) in enumerate(self._levels):
            n_ones = bits.ones_before(positions)
            positions = np.where(
                (symbols >> level) & 1, n_zeros + n_ones, positions - n_ones
            )
        return positions - self._leaf_start[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros(len(positions), np.int64)
        for level, (bits, n_zeros) in enumerate(self._levels):
            is_one = bits.at(positions)
            n_ones = bits.ones_before(positions)
            symbols |= is_one.astype(np.int64) << level
            positions = np.where(is_one, n_zeros + n_ones, positions - n_ones)
        return symbols, positions - self._leaf_start[symbols]


class RankBitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        popcounts = np.bitwise_count(self._words).astype(np.int64)
        self._before = np.cumsum(popcounts) - popcounts

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position. A position may equal the vector's length."""
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text that ends with a unique smallest symbol.

    Uses prefix doubling: each iteration sorts the still-tied suffixes by a prefix twice as long.
    """
    ranks = symbols.astype(np.int64)
    order = np.arange(len(symbols))
    tied = np.arange(len(symbols))
    radix = max(len(symbols), int(symbols.max()) + 1)
    prefix_length = 1
    while len(tied):
        suffixes = order[tied]
        keys = ranks[suffixes] * radix + ranks.take(
            suffixes + prefix_length, mode="clip"
        )
        key_order = np.argsort(keys)
        is_run_start = run_start_mask(keys[key_order])
        order[tied] = suffixes = suffixes[key_order]
        ranks[suffixes] = np.maximum.accumulate(tied * is_run_start)
        tied = tied.compress(~(is_run_start & np.append(is_run_start[1:], True)))
        prefix_length *= 2
    return order
