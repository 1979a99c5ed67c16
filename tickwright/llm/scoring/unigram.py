"""A word unigram model with add-one smoothing, used as a baseline for other models."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.llm.text.terms import (
    DOCUMENT_KEY,
    Splitter,
    Terms,
    count_terms,
    sum_over_terms,
)
from tickwright.llm.text.words import split_words
from tickwright.storage import materialize


def unigram_scores(documents: DataFrame, training: DataFrame) -> DataFrame:
    """Score each distinct document using the word counts of all `training` texts.

    Tokens are ASCII-lowercased words split on ASCII whitespace, plus one end token. With N training
    tokens and vocabulary size V, a token seen c times has probability (c + 1) / (N + V + 1).
    The result has `doc_id`, `digest`, `copies`, `n_tokens`, `n_known` (tokens with c > 0),
    `train_tokens` (N) and `base_score`, the log10 probability of all tokens.
    """
    splitter = Splitter(_words_with_end_tokens, "binary")
    word_counts = materialize(count_terms(training, splitter), "word-counts")
    total_tokens, vocab_size = word_counts.agg(
        F.coalesce(F.sum("occurrences"), F.lit(0)), F.count("*")
    ).first()
    term_values = word_counts.withColumns(
        {"known": F.lit(1.0), "log_count": F.log10(F.col("occurrences") + 1)}
    )
    return sum_over_terms(
        documents, splitter, term_values, ["known", "log_count"]
    ).select(
        *DOCUMENT_KEY,
        "copies",
        F.col("n_terms").alias("n_tokens"),
        F.round("known").cast("bigint").alias("n_known"),
        F.lit(total_tokens).cast("bigint").alias("train_tokens"),
        (
            F.col("log_count")
            - F.col("n_terms") * math.log10(total_tokens + vocab_size + 1)
        ).alias("base_score"),
    )


def _words_with_end_tokens(texts: pa.Array) -> Terms:
    """Split each text into words plus an end token: the empty string, which cannot collide with a real word."""
    words = split_words(texts, lower=True)
    return Terms(
        pa.concat_arrays([words.vocabulary, pa.array([b""])]),
        np.concatenate([words.ids, np.full(len(texts), len(words.vocabulary))]),
        np.concatenate([words.owners, np.arange(len(texts))]),
    )
