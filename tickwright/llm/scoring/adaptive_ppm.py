"""Adaptive prediction by partial matching (PPM), fitted to each text independently as in a compressor.

Every text starts with an empty trie. Each byte is encoded using the counts of the preceding bytes,
with the same escape and exclusion rules as the pretrained model, and then updates all its contexts.
The code length measures how repetitive a text is, and requires neither training nor a shuffle.

Trie updates are vectorized. A node's count at a given position is that position's rank among the
node's visits, so sorting the visits gives the trie state at every position of a block at once.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickwright.llm.scoring.ppm import ALPHABET, BOUNDARY
from tickwright.llm.text.blocks import (
    flatten_bytes,
    apply_block_udf,
    run_start_mask,
    utf8,
    with_fields,
)


def score_adaptively(documents: DataFrame, order: int = 4) -> DataFrame:
    """Add `code_bits` and `bits_per_byte` for each ASCII-lowercased text, including its end marker.

    Existing columns with those names are replaced. Null texts are treated as empty, costing 8 bits for
    the end marker. Long texts are not truncated and use about 150 bytes of memory per input byte. Scores
    depend only on the row's text, so null ids and duplicates have no effect. Empty input gives an empty result.
    """
    if order < 0:
        raise ValueError("the order must not be negative")
    lengths = apply_block_udf(
        partial(code_lengths, order), "code_bits double, bits_per_byte double", utf8()
    )
    return with_fields(documents, lengths)


def code_lengths(order: int, texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the `score_adaptively` metrics for a block of texts."""
    data, offsets = flatten_bytes(texts)
    sizes = np.diff(offsets) + 1
    symbols = np.insert(
        np.frombuffer(data.tobytes().lower(), np.uint8), offsets[1:], BOUNDARY[0]
    )
    text_indices = np.repeat(np.arange(len(texts)), sizes)

    level = _TrieLevel(text_indices, symbols)
    context_bytes = symbols
    bits = np.zeros(len(symbols))
    bits[level.novel] = np.log2(ALPHABET - level.kinds[level.novel])
    for _ in range(order):
        context_bytes = np.roll(context_bytes, 1)
        context_bytes[np.cumsum(sizes) - sizes] = BOUNDARY[0]
        next_level = _TrieLevel(
            np.unique(level.contexts * ALPHABET + context_bytes, return_inverse=True)[
                1
            ],
            symbols,
        )
        bits[next_level.novel] += level.bits(
            next_level.novel, level.excluded_by(next_level)
        )
        level = next_level
    bits += level.bits(np.arange(len(symbols)), excluded=0)

    total_bits = np.bincount(text_indices, bits)
    return {"code_bits": total_bits, "bits_per_byte": total_bits / sizes}


class _TrieLevel:
    """Context statistics for one trie depth, taken just before each byte is encoded.

    At each position, `seen` counts the bytes that previously followed the context, `kinds` the distinct
    ones, and `same` those equal to the current byte. `novel` holds the positions of bytes that are new
    to their context, sorted by context and then by position.
    """

    def __init__(self, contexts: np.ndarray, symbols: np.ndarray):
        n_symbols = len(symbols)
        ones = np.ones(len(symbols), bool)
        self.contexts = contexts
        self._nodes = (contexts * ALPHABET + symbols) * n_symbols
        self._visits = np.sort(self._nodes + np.arange(n_symbols))
        self.same, self.seen, self.kinds = np.empty((3, n_symbols), np.int32)
        self.same[self._visits % n_symbols] = _count_preceding_marks(
            self._visits // n_symbols, ones
        )

        by_context = np.argsort(contexts, kind="stable")
        is_novel = self.same[by_context] == 0
        self.seen[by_context] = _count_preceding_marks(contexts[by_context], ones)
        self.kinds[by_context] = _count_preceding_marks(contexts[by_context], is_novel)
        self.novel = by_context[is_novel]

    def bits(self, positions: np.ndarray, excluded: np.ndarray | int) -> np.ndarray:
        """Return the prediction or escape cost in bits at each position. Escaping an unseen context costs zero."""
        n_matches = self.same[positions]
        n_total = self.seen[positions]
        n_distinct = self.kinds[positions]
        return np.log2(
            np.maximum(n_total - excluded + n_distinct, 1)
            / np.maximum(np.where(n_matches > 0, n_matches, n_distinct), 1)
        )

    def excluded_by(self, next_level: _TrieLevel) -> np.ndarray:
        """For each escape from `next_level`, sum this level's counts of the bytes seen in the longer context."""
        escapes = next_level.novel
        n_distinct = next_level.kinds[escapes]
        excluded = np.zeros(len(escapes), np.int64)
        active = np.arange(len(escapes))
        for lag in range(1, n_distinct.max() + 1):
            active = active[n_distinct[active] >= lag]
            nodes = self._nodes[escapes[active - lag]]
            excluded[active] += self._visits.searchsorted(
                nodes + escapes[active]
            ) - self._visits.searchsorted(nodes)
        return excluded


def _count_preceding_marks(group_ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Return the exclusive cumulative sum of `mask` within each group. `group_ids` must be sorted."""
    prefix_sums = np.cumsum(mask) - mask
    return prefix_sums - np.maximum.accumulate(prefix_sums * run_start_mask(group_ids))
