"""Adapters that give `tokenizers`, `tiktoken` and SentencePiece files a common two-step interface.

`split_block` splits texts into pre-tokens, and `piece_counter` returns a function that counts the subword
pieces in one pre-token. The second step needs the whole file, so each task initializes it from the file's bytes.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable

import pyarrow as pa
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from tickwright.llm.scoring.pre_tokens import PreTokenizer, split_texts
from tickwright.llm.text.terms import Terms

# SentencePiece represents a space with this character.
_SPACE = "▁"
_SPACES_AND_WORD = re.compile(f"{_SPACE}*+[^{_SPACE}]+|{_SPACE}+")


class JsonVocabulary:
    """Adapter for a `tokenizers` JSON file. A special token that appears in a text counts as one token."""

    def __init__(self, content: bytes):
        self._pre_tokenizer = PreTokenizer.of(Tokenizer.from_buffer(content))

    def split_block(self, texts: pa.Array) -> Terms:
        """Split a block of texts into pre-tokens."""
        return self._pre_tokenizer.split_block(texts)

    def piece_counter(self, content: bytes) -> Callable[[str], int]:
        """Return a function that counts the subword pieces in a pre-token."""
        model = Tokenizer.from_buffer(content).model
        pre_tokenizer = self._pre_tokenizer
        return lambda term: (
            1
            if term in pre_tokenizer.specials
            else len(model.tokenize(pre_tokenizer.spelling(term)))
        )


class TiktokenVocabulary:
    """Adapter for a `tiktoken` file. It has only ranks, so use standard byte-level splitting and no special tokens."""

    def __init__(self, content: bytes):
        tokenizer = Tokenizer(BPE())
        tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False)
        self._pre_tokenizer = PreTokenizer.of(tokenizer)

    def split_block(self, texts: pa.Array) -> Terms:
        """Split a block of texts into pre-tokens."""
        return self._pre_tokenizer.split_block(texts)

    def piece_counter(self, content: bytes) -> Callable[[str], int]:
        """Return a function that counts the subword pieces in a pre-token."""
        ranks = {
            base64.b64decode(piece): int(rank)
            for piece, rank in map(bytes.split, content.splitlines())
        }
        encoding = tiktoken.Encoding(
            "pre-token", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
        )
        return lambda term: len(encoding.encode_ordinary(term))


class SentencePieceVocabulary:
    """Adapter for a SentencePiece model. Pre-tokens are the words of the normalized text with their leading spaces.

    SentencePiece itself doesn't pre-tokenize, so counts are exact only if no piece crosses a word
    boundary. Models with such pieces are rejected.
    """

    def __init__(self, content: bytes):
        self._model = SentencePieceProcessor(model_proto=content)
        self._added_space = self._model.normalize("a").removesuffix("a")
        pieces = self._model.id_to_piece(list(range(self._model.vocab_size())))
        has_cross_word_pieces = any(_SPACE in piece.lstrip(_SPACE) for piece in pieces)
        preserves_space = (
            self._model.normalize(f"{_SPACE}a".removeprefix(self._added_space))
            == f"{_SPACE}a"
        )
        if has_cross_word_pieces or not preserves_space:
            raise ValueError("the tokenizer has no pre-tokens")

    def split_block(self, texts: pa.Array) -> Terms:
        """Split a block of texts into pre-tokens."""
        return split_texts(
            texts, lambda text: _SPACES_AND_WORD.findall(self._model.normalize(text))
        )

    def piece_counter(self, content: bytes) -> Callable[[str], int]:
        """Return a function that counts the subword pieces in a pre-token."""
        # The model re-adds the leading space (its dummy prefix), unless the remaining input is empty.
        return lambda term: max(
            1, len(self._model.encode(term.removeprefix(self._added_space)))
        )


Vocabulary = JsonVocabulary | TiktokenVocabulary | SentencePieceVocabulary

VOCABULARY_BY_SUFFIX = {
    ".json": JsonVocabulary,
    ".model": SentencePieceVocabulary,
    ".tiktoken": TiktokenVocabulary,
}
