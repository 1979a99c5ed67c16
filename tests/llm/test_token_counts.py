"""Tests for token counting, using each tokenizer's own library as the reference."""

import base64
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from tests.compare import collect_sorted_tuples
from tests.llm.corpora import (
    documents,
    sort_rows,
    generate_low_quality_text,
    make_edge_case_rows,
)
from tickwright.llm.scoring.pre_tokens import ByteLevelPreTokenizer, PreTokenizer
from tickwright.llm.scoring.token_counts import count_tokens, tokenizer_path
from tickwright.llm.scoring.vocabularies import VOCABULARY_BY_SUFFIX

BYTE_LEVEL = tokenizer_path("byte_bpe_50k.json")
PRE_TOKENIZER = ByteLevelPreTokenizer(Tokenizer.from_file(BYTE_LEVEL))

PARTS = [
    " ",
    " ",
    "\n",
    " ",
    " ",
    "　",
    "\x1c",
    "a",
    "é",
    "7",
    "'",
    "s",
    "ll",
    "!",
    "<",
    "<|endoftext|>",
]
OTHER_PARTS = ["▁", "<s>", "</s>", "<unk>", "<0x41>", "\x00", "語", "😀"]

# Standard pre-tokenization regex for byte-level BPE.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@cache
def library_count(name):
    path = tokenizer_path(name)
    if name.endswith(".model"):
        model = SentencePieceProcessor(model_file=path)
        return lambda text: len(model.encode(text))
    if name.endswith(".tiktoken"):
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        encoding = tiktoken.Encoding(
            name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        return lambda text: len(encoding.encode_ordinary(text))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@cache
def two_steps(name):
    path = Path(tokenizer_path(name))
    vocabulary = VOCABULARY_BY_SUFFIX[path.suffix](path.read_bytes())
    return vocabulary.split_block, vocabulary.piece_counter(path.read_bytes())


@given(
    st.lists(
        st.lists(st.sampled_from(PARTS), max_size=12).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
@settings(deadline=None, max_examples=300)
def test_split_block_matches_library_pre_tokenization(texts):
    terms = PRE_TOKENIZER.split_block(pa.array([text.encode() for text in texts]))
    expected = [
        (i, pre_token)
        for i, text in enumerate(texts)
        for pre_token in PRE_TOKENIZER.split(text)
    ]
    pre_tokens = [
        PRE_TOKENIZER.spelling(term.decode())
        for term in terms.vocabulary.take(terms.ids).to_pylist()
    ]
    assert list(zip(terms.owners, pre_tokens)) == expected


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "byte_bpe_50k.tiktoken"])
@given(
    st.lists(
        st.lists(st.sampled_from(PARTS + OTHER_PARTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
@settings(deadline=None, max_examples=300)
def test_token_counts_per_pre_token_sum_to_full_text_count(name, texts):
    split_block, count_pieces = two_steps(name)
    terms = split_block(pa.array([text.encode() for text in texts]))
    counts = [
        count_pieces(term.decode())
        for term in terms.vocabulary.take(terms.ids).to_pylist()
    ]
    assert list(np.bincount(terms.owners, counts, len(texts))) == list(
        map(library_count(name), texts)
    )


@pytest.mark.parametrize(
    "name",
    [
        "byte_bpe_50k.json",
        "word_bpe_49k.json",
        "piece_bpe_32k.model",
        "byte_bpe_multi_50k.tiktoken",
    ],
)
def test_edge_case_token_counts_match_library(spark, small_blocks, name):
    rows = [
        *make_edge_case_rows(),
        (20, generate_low_quality_text(1)),
        (21, "It's  <|endoftext|>'ll\n\n <|endoftext|><|ENDOFTEXT|> <|endof 12 345  "),
    ]
    expected = [
        (doc_id, len((text or "").encode()), library_count(name)(text or ""))
        for doc_id, text in rows
    ]
    df = documents(spark, rows, clashing="n_tokens term pieces digest")
    assert collect_sorted_tuples(count_tokens(df, tokenizer_path(name))) == sort_rows(
        expected
    )


def test_handles_empty_input(spark):
    assert collect_sorted_tuples(count_tokens(documents(spark, []), BYTE_LEVEL)) == []


def test_rejects_tokenizer_without_pre_tokenizer():
    with pytest.raises(ValueError, match="no pre-tokens"):
        PreTokenizer.of(Tokenizer(models.BPE()))


def test_rejects_unsupported_file_extension(spark):
    with pytest.raises(ValueError, match="must end in"):
        count_tokens(documents(spark, []), "vocabulary.txt")
