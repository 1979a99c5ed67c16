"""Tokenising a batch of texts into dictionary-encoded words."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tickwright.llm.text.blocks import binary_array, flatten_bytes

WHITE_SPACE = b" \t\n\v\f\r"


class Words(NamedTuple):
    """The dictionary-encoded words of a batch of texts, in order."""

    vocabulary: pa.Array
    """The distinct words, as bytes."""
    ids: np.ndarray
    """Each word's index in the vocabulary."""
    owners: np.ndarray
    """The index of each word's source text within the batch."""
    starts: np.ndarray
    """Each word's byte offset from the start of the batch."""
    ends: np.ndarray
    counts: np.ndarray
    """The number of words in each text."""


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
) -> Words:
    """Split texts into non-empty words on any byte in `separators`, lowercasing ASCII first if `lower` is set."""
    data, text_offsets = flatten_bytes(texts)
    raw = data.tobytes().lower() if lower else data.tobytes()
    in_word = np.frombuffer(
        raw.translate(bytes(byte not in separators for byte in range(256))), bool
    )

    is_continuation = np.zeros(len(raw) + 1, bool)
    is_continuation[1:-1] = in_word[1:] & in_word[:-1]
    is_continuation[text_offsets] = False
    starts = np.flatnonzero(in_word & ~is_continuation[:-1])
    ends = np.flatnonzero(in_word & ~is_continuation[1:]) + 1

    word_offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    word_bytes = np.frombuffer(raw.translate(None, separators), np.uint8)
    encoded = binary_array(word_bytes, word_offsets).dictionary_encode()
    counts = np.diff(np.searchsorted(starts, text_offsets))
    text_indices = np.repeat(np.arange(len(texts)), counts)
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        text_indices,
        starts,
        ends,
        counts,
    )
