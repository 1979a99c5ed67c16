"""Tests for quality metrics against a Python reference, and the false rejection bound of calibrated cutoffs."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import collect_sorted_tuples
from tests.llm.corpora import (
    documents,
    sort_rows,
    generate_low_quality_text,
    make_edge_case_rows,
    prose,
)
from tickwright.llm.filters.quality_rules import (
    MAX_STRICTNESS_LEVEL,
    Cutoffs,
    apply_quality_rules,
    binomial_tail,
    compute_quality_metrics,
)
from tickwright.llm.labels import clean_binary_labels

LABEL_SCHEMA = "doc_id long, quality int"
BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_metrics(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(5)
        }
    )
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_edge_case_metrics_match_reference_and_only_base_rules_apply_with_few_labels(
    spark, small_blocks
):
    text_at_repeat_threshold = f"a b c d e {prose(1, 40)} a b c d e"
    rows = [
        *make_edge_case_rows(),
        (20, "a\n\n \n \na\na \nA\na"),
        (21, text_at_repeat_threshold),
        (22, "x " * 6),
    ]
    rows += [(23, generate_low_quality_text(1)), (24, generate_low_quality_text(2))]
    labels = spark.createDataFrame(
        [(7, 1), (7, 1), (8, 0), (8, 1), (23, 0), (None, 0), (24, None)], LABEL_SCHEMA
    )
    result = apply_quality_rules(
        documents(spark, rows, clashing="kept rung stratum n_words good"), labels
    )
    expected = [
        (doc_id, *(metrics := reference_metrics(text or "")), not metrics[-1])
        for doc_id, text in rows
    ]
    assert collect_sorted_tuples(result, "doc_id", *BASE_COLUMNS, "kept") == sort_rows(
        expected
    )


def test_binomial_tail_matches_exact_cdf():
    expected = [
        sum(math.comb(200, n) * 0.05**n * 0.95 ** (200 - n) for n in range(k + 1))
        for k in (0, 3, 10, 200)
    ]
    assert binomial_tail(np.array([0, 3, 10, 200]), 200, 0.05) == pytest.approx(
        expected, rel=1e-9
    )


def test_selects_strictest_cutoffs_validated_on_holdout_per_stratum(spark):
    def generate_text_with_symbols(seed):
        rng = random.Random(seed)
        symbol_rate = rng.random()
        return " ".join(
            word + "###" * (rng.random() < symbol_rate) for word in prose(seed).split()
        )

    # In the source code stratum, good documents range from no symbols to as many as low-quality text has.
    stratum_by_id = {
        n: "prose" if n < 4400 else "code" if n < 4940 else "rare" for n in range(5000)
    }
    rows = [
        (
            n,
            (
                generate_low_quality_text(n)
                if n % 5 < 2
                else (
                    generate_text_with_symbols(n)
                    if stratum_by_id[n] == "code"
                    else prose(n)
                )
            ),
        )
        for n in stratum_by_id
    ]
    lang = (
        F.when(F.col("doc_id") < 4400, F.lit(None))
        .when(F.col("doc_id") < 4940, "code")
        .otherwise("rare")
    )
    metrics_df = compute_quality_metrics(
        documents(spark, rows).withColumn("lang", lang)
    )
    labels = spark.createDataFrame(
        [(n, int(n % 5 >= 2)) for n in stratum_by_id if n % 3], LABEL_SCHEMA
    )
    cutoffs = Cutoffs.calibrate(
        metrics_df,
        clean_binary_labels(labels, "quality"),
        max_false_rejection=0.1,
        confidence=0.95,
    )

    strata = {row.stratum: row for row in cutoffs.strata.collect()}
    code_stratum = strata['{"lang":"code"}']
    assert (
        strata['{"lang":"rare"}'].rung
        == 0
        < code_stratum.rung
        < MAX_STRICTNESS_LEVEL
        == strata["{}"].rung
    )
    assert (
        binomial_tail(np.array([code_stratum.n_rejected]), code_stratum.n_good, 0.1)
        <= 0.05 / 3
    )

    unlabelled_rows = collect_sorted_tuples(
        cutoffs.apply(metrics_df).where("doc_id % 3 = 0"), "doc_id", "kept"
    )
    confusion_counts = Counter(
        (stratum_by_id[n], n % 5 >= 2, is_kept) for n, is_kept in unlabelled_rows
    )
    assert (
        confusion_counts["prose", True, False]
        == confusion_counts["prose", False, True]
        == confusion_counts["rare", False, False]
        == 0
    )
    assert (
        confusion_counts["code", True, False]
        < 0.1 * confusion_counts["code", True, True]
    )


def test_handles_empty_inputs(spark):
    assert (
        collect_sorted_tuples(
            apply_quality_rules(
                documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
            )
        )
        == []
    )
