"""Pre-tokenization matching the steps that the `tokenizers` library runs before the tokenizer model."""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tickwright.llm.text.blocks import binary_array, flatten_bytes
from tickwright.llm.text.terms import Terms

# English contraction suffixes that the byte-level pre-tokenizer keeps with their apostrophe.
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")

# A letter, a digit and a symbol. A character that forms a single pre-token with none of them is whitespace.
_CHAR_CLASS_EXAMPLES = "a0!"
_WHITESPACE_CLASS = len(_CHAR_CLASS_EXAMPLES)


def split_texts(texts: pa.Array, split_fn: Callable[[str], list[str]]) -> Terms:
    """Apply `split_fn` to each text in a block and dictionary-encode the resulting terms."""
    term_lists = pa.array(
        [split_fn(text.decode(errors="replace")) for text in texts.to_pylist()],
        pa.list_(pa.binary()),
    )
    encoded = term_lists.values.dictionary_encode()
    text_indices = np.repeat(np.arange(len(texts)), term_lists.value_lengths())
    return Terms(encoded.dictionary, encoded.indices.to_numpy(), text_indices)


class PreTokenizer:
    """Generic pre-tokenization pipeline: special token handling, normalization and splitting."""

    def __init__(self, tokenizer: Tokenizer):
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        if any(
            token.normalized or token.lstrip or token.rstrip or token.single_word
            for token in added_tokens
        ):
            raise ValueError("added tokens must match exactly as they are written")
        if tokenizer.pre_tokenizer is None:
            raise ValueError("the tokenizer has no pre-tokens")
        self.specials = frozenset(token.content for token in added_tokens)
        self._special_pattern = (
            "|".join(map(re.escape, sorted(self.specials, reverse=True))) or "(?!)"
        )
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer

    @staticmethod
    def of(tokenizer: Tokenizer) -> PreTokenizer:
        """Return the fastest pre-tokenizer that matches this tokenizer exactly."""
        splitter = tokenizer.pre_tokenizer
        is_byte_level = (
            isinstance(splitter, ByteLevel)
            and splitter.use_regex
            and not splitter.add_prefix_space
        )
        return (
            ByteLevelPreTokenizer
            if is_byte_level and tokenizer.normalizer is None
            else PreTokenizer
        )(tokenizer)

    def split(self, text: str) -> list[str]:
        """Split one text into pre-tokens, in the representation the tokenizer model expects."""
        pre_tokens = []
        for part in re.split(f"({self._special_pattern})", text):
            if part in self.specials:
                pre_tokens.append(part)
            elif part:
                normalized = (
                    part
                    if self._normalizer is None
                    else self._normalizer.normalize_str(part)
                )
                pre_tokens += [
                    pre_token
                    for pre_token, _ in self._splitter.pre_tokenize_str(normalized)
                ]
        return pre_tokens

    def split_block(self, texts: pa.Array) -> Terms:
        """Split a block of texts into pre-tokens."""
        return split_texts(texts, self.split)

    def spelling(self, term: str) -> str:
        """Return a `split_block` term in the representation the tokenizer model expects."""
        return term


class ByteLevelPreTokenizer(PreTokenizer):
    """Standard byte-level pre-tokenization, vectorized over a block of texts.

    A pre-token is a contraction or a run of letters, digits, other symbols or whitespace. The last
    space before a run belongs to that run. Character classes are derived by probing the library, so
    the results match it regardless of which Unicode version it supports.
    """

    def split_block(self, texts: pa.Array) -> Terms:
        """Split a block of texts into pre-tokens, represented as raw bytes."""
        data, offsets = flatten_bytes(texts)
        raw = data.tobytes()
        special_regex = re.compile(self._special_pattern.encode())
        special_spans = [
            match.span()
            for bounds in zip(offsets, offsets[1:])
            for match in special_regex.finditer(raw, *bounds)
        ]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[np.array(special_spans, np.int64)] = True

        classes = self._kinds(data)
        is_split = is_boundary.copy()
        is_split[1:-1] |= classes[1:] != classes[:-1]
        after_space = (
            np.flatnonzero(
                (classes[:-1] == _WHITESPACE_CLASS)
                & (classes[1:] != _WHITESPACE_CLASS)
                & ~is_boundary[1:-1]
            )
            + 1
        )
        space_widths = np.where(
            data[after_space - 1] < 0x80,
            1,
            np.where(data[after_space - 2] >= 0xC0, 2, 3),
        )
        is_split[after_space - space_widths] = True
        is_split[after_space] = data[after_space - 1] != ord(" ")
        for start, end in special_spans:
            is_split[start + 1 : end] = False
        for start, end in (match.span() for match in _CONTRACTION.finditer(raw)):
            if is_split[start] and not is_boundary[start + 1 : end].any():
                is_split[start + 1], is_split[end] = False, True

        split_offsets = np.flatnonzero(is_split)
        encoded = binary_array(data, split_offsets).dictionary_encode()
        text_indices = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(split_offsets, offsets))
        )
        return Terms(encoded.dictionary, encoded.indices.to_numpy(), text_indices)

    def spelling(self, term: str) -> str:
        """Map each byte of the term to its printable character in the byte-level alphabet."""
        return "".join(
            pre_token for pre_token, _ in self._splitter.pre_tokenize_str(term)
        )

    def _kinds(self, data: np.ndarray) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        padded = data.tobytes() + bytes(4)
        ascii_classes = bytes(self._kind(chr(byte)) for byte in range(128)).ljust(
            256, b"\0"
        )
        classes = np.frombuffer(bytearray(padded.translate(ascii_classes)), np.uint8)

        lead_positions = np.flatnonzero(data >= 0xC0)
        widths = 2 + (data[lead_positions] >= 0xE0) + (data[lead_positions] >= 0xF0)
        encodings = np.ndarray(len(data), ">u4", padded, strides=1)[lead_positions] >> (
            8 * (4 - widths)
        )
        unique_encodings, inverse = np.unique(encodings, return_inverse=True)
        characters = (
            int(encoding).to_bytes(4).decode(errors="replace")[-1]
            for encoding in unique_encodings
        )
        lead_classes = np.array(
            [self._kind(character) for character in characters], np.uint8
        )[inverse]
        for offset in range(4):
            classes[lead_positions[widths > offset] + offset] = lead_classes[
                widths > offset
            ]
        return classes[: len(data)]

    def _kind(self, character: str) -> int:
        matches = (
            len(self._splitter.pre_tokenize_str(example + character)) == 1
            for example in _CHAR_CLASS_EXAMPLES
        )
        return next(
            (char_class for char_class, is_match in enumerate(matches) if is_match),
            _WHITESPACE_CLASS,
        )
