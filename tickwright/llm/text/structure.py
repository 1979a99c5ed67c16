"""Structural text statistics: counts of words, lines, repetitions and character classes."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from tickwright.llm.text.blocks import flatten_bytes
from tickwright.llm.text.words import WHITE_SPACE, Words, split_words

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW_WORDS = 5

_CONTINUATION_BYTES = range(0x80, 0xC0)
_BYTES_COUNTED = {
    "word_chars": [
        byte
        for byte in range(256)
        if byte not in WHITE_SPACE and byte not in _CONTINUATION_BYTES
    ],
    "n_symbols": list(SYMBOLS),
    "n_capitals": list(string.ascii_uppercase.encode()),
    "n_digits": list(string.digits.encode()),
    "n_punctuation": list(string.punctuation.encode()),
}

COUNTS = (
    "n_words",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_echo_words",
    *_BYTES_COUNTED,
)

# Ratios that signal low-quality text, each defined by its (numerator, denominator) counts.
SHARES = {
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "echo_share": ("n_echo_words", "n_words"),
}


def structure_counts(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    """Compute the `COUNTS` for each text in a block, given the block's whitespace-delimited words.

    `word_chars` counts the code points in words. `n_lines` counts non-blank lines, and `n_dup_lines`
    those that duplicate an earlier line. `n_repeat_words` counts the words inside any five-word window
    that occurs more than once in the text, and `n_echo_words` the words that equal the previous word.
    """
    data, offsets = flatten_bytes(texts)
    bin_indices = np.repeat(np.arange(len(texts)) * 256, np.diff(offsets)) + data
    byte_counts = np.bincount(bin_indices, minlength=256 * len(texts)).reshape(-1, 256)
    repeats_previous = (words.ids[1:] == words.ids[:-1]) & (
        words.owners[1:] == words.owners[:-1]
    )
    return {
        "n_words": words.counts,
        "n_repeat_words": np.bincount(
            words.owners[_in_repeated_window(words)], minlength=len(texts)
        ),
        "n_echo_words": np.bincount(
            words.owners[1:][repeats_previous], minlength=len(texts)
        ),
        **_line_counts(texts, words),
        **{
            name: byte_counts[:, byte_values].sum(axis=1)
            for name, byte_values in _BYTES_COUNTED.items()
        },
    }


def _line_counts(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    lines = split_words(texts, separators=b"\n")
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    text_indices = lines.owners[has_word]
    _, first_indices = np.unique(
        text_indices * len(lines.vocabulary) + lines.ids[has_word], return_index=True
    )
    n_lines = np.bincount(text_indices, minlength=len(texts))
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines
        - np.bincount(text_indices[first_indices], minlength=len(texts)),
    }


def _in_repeated_window(words: Words) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that repeats within its text.

    N-grams are extended one word at a time and pruned as soon as they become unique in their text.
    """
    last_offset = REPEAT_WINDOW_WORDS - 1
    starts = np.flatnonzero(words.owners[last_offset:] == words.owners[:-last_offset])
    ngram_ids = words.owners[starts]
    for offset in range(REPEAT_WINDOW_WORDS):
        ngram_keys = (
            ngram_ids.astype(np.int64) * len(words.vocabulary)
            + words.ids[starts + offset]
        )
        ngram_ids = pa.array(ngram_keys).dictionary_encode().indices.to_numpy()
        repeated = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
        starts = starts[repeated]
        ngram_ids = ngram_ids[repeated]
    is_covered = np.zeros(len(words.ids), bool)
    for offset in range(REPEAT_WINDOW_WORDS):
        is_covered[starts + offset] = True
    return is_covered
