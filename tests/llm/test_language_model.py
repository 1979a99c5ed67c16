"""Test byte-level PPM and unigram scores against dictionary-based reference models."""

import math
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import is_close, collect_sorted_tuples
from tests.llm.corpora import (
    documents,
    sort_rows,
    generate_low_quality_text,
    lower,
    make_edge_case_rows,
    prose,
)
from tickwright.llm.scoring.adaptive_ppm import code_lengths, score_adaptively
from tickwright.llm.scoring.ppm import score_documents

COLUMNS = "doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"


def extract_ngrams(text, order):
    padded = b"\xff" * order + lower(text).encode() + b"\xff"
    return [
        (padded[end - order : end], padded[end]) for end in range(order, len(padded))
    ]


def build_reference_trie(texts, order):
    counts_by_context = defaultdict(Counter)
    for context, byte in (
        ngram for text in texts for ngram in extract_ngrams(text, order)
    ):
        for backoff in range(order + 1):
            counts_by_context[context[backoff:]][byte] += 1
    return dict(counts_by_context)


def probability(counts_by_context, context, byte):
    escape_prob, excluded = 1.0, set()
    for backoff in range(len(context) + 1):
        if counts := counts_by_context.get(context[backoff:]):
            denominator = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            if byte in counts:
                return escape_prob * counts[byte] / denominator
            escape_prob *= len(counts) / denominator
            excluded |= counts.keys()
    return escape_prob / (256 - len(excluded))


def compute_adaptive_bits(text, order):
    counts_by_context = defaultdict(Counter)
    bits = 0.0
    for context, byte in extract_ngrams(text, order):
        bits -= math.log2(probability(counts_by_context, context, byte))
        for backoff in range(order + 1):
            counts_by_context[context[backoff:]][byte] += 1
    return bits


def tokenize(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower(text)), None]


def reference_scores(rows, train_rows, order):
    counts_by_context = build_reference_trie([text for _, text in train_rows], order)
    token_counts = Counter(token for _, text in train_rows for token in tokenize(text))
    total_tokens = token_counts.total()
    for doc_id, text in rows:
        tokens = tokenize(text)
        base_score = sum(
            math.log10(
                (token_counts[token] + 1) / (total_tokens + len(token_counts) + 1)
            )
            for token in tokens
        )
        ngram_counts = Counter(extract_ngrams(text, order))
        score = sum(
            count * math.log10(probability(counts_by_context, *ngram))
            for ngram, count in ngram_counts.items()
        )
        yield doc_id, len(tokens), sum(
            token in token_counts for token in tokens
        ), total_tokens, base_score, score


@pytest.mark.parametrize("context", [b" ka", b"zzz", b"\xff\xff\xff", b"xka"])
def test_reference_probabilities_sum_to_one(context):
    counts_by_context = build_reference_trie([prose(seed) for seed in range(5)], 3)
    assert sum(
        probability(counts_by_context, context, byte) for byte in range(256)
    ) == pytest.approx(1)


@pytest.mark.parametrize("order", [0, 4])
def test_scores_match_reference_on_edge_cases_and_unseen_text(
    spark, small_blocks, order
):
    train_rows = [
        *((100 + n, prose(100 + n)) for n in range(30)),
        *make_edge_case_rows()[:4],
        *make_edge_case_rows()[6:8],
    ]
    rows = [
        *train_rows[:5],
        *make_edge_case_rows(),
        (50, generate_low_quality_text(1)),
        (51, generate_low_quality_text(2)),
    ]
    docs = documents(spark, rows, clashing="score term digest copies id")
    scores_df = score_documents(docs, documents(spark, train_rows), order)
    assert is_close(
        collect_sorted_tuples(scores_df, *COLUMNS),
        sort_rows(reference_scores(rows, train_rows, order)),
    )


def test_unseen_prose_has_fewer_bits_per_byte_than_low_quality_text_at_max_order(spark):
    train_rows = [(n, prose(n)) for n in range(40)]
    rows = [(1, prose(1000)), (2, generate_low_quality_text(1001))]
    result = collect_sorted_tuples(
        score_documents(documents(spark, rows), documents(spark, train_rows), 6),
        *COLUMNS,
        "bits_per_byte",
    )
    assert is_close(
        [row[:-1] for row in result], list(reference_scores(rows, train_rows, 6))
    )
    assert result[0][-1] < 4 < result[1][-1]


def test_empty_training_set_yields_eight_bits_per_byte(spark):
    empty_df = documents(spark, [])
    scores_df = score_documents(documents(spark, [(1, "abc"), (2, None)]), empty_df)
    assert is_close(
        collect_sorted_tuples(scores_df, "doc_id", "base_score", "code_bits"),
        [(1, 0.0, 32.0), (2, 0.0, 8.0)],
    )
    assert collect_sorted_tuples(score_documents(empty_df, empty_df)) == []


@given(
    st.lists(st.text("abA ", max_size=60) | st.text(), min_size=1, max_size=4),
    st.integers(0, 7),
)
@settings(deadline=None, max_examples=300)
def test_block_code_lengths_match_per_text_adaptive_reference(texts, order):
    bits = code_lengths(order, pa.array([text.encode() for text in texts]))["code_bits"]
    assert list(bits) == pytest.approx(
        [compute_adaptive_bits(text, order) for text in texts]
    )


def test_adaptive_code_lengths_match_reference_on_edge_cases(spark, small_blocks):
    rows = [*make_edge_case_rows(), (50, generate_low_quality_text(1))]
    scores_df = score_adaptively(
        documents(spark, rows, clashing="code_bits bits_per_byte"), order=2
    )
    assert is_close(
        collect_sorted_tuples(scores_df, "doc_id", "code_bits"),
        sort_rows((doc_id, compute_adaptive_bits(text, 2)) for doc_id, text in rows),
    )
    assert collect_sorted_tuples(score_adaptively(documents(spark, []))) == []


def test_adaptive_model_uses_fewer_bits_per_byte_for_repetitive_text(spark):
    scores_df = score_adaptively(
        documents(spark, [(1, prose(1, 10) * 40), (2, prose(2, 400))])
    )
    (_, repetitive_bits_per_byte), (_, varied_bits_per_byte) = collect_sorted_tuples(
        scores_df, "doc_id", "bits_per_byte"
    )
    assert 4 * repetitive_bits_per_byte < varied_bits_per_byte
