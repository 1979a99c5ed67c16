"""Tests for the factorisation machine against its definition, and the classifier on held-out and edge-case rows."""

from itertools import combinations

import numpy as np
import pytest

from tests.compare import get_physical_plan, collect_sorted_tuples
from tests.llm.corpora import (
    documents,
    generate_low_quality_text,
    make_edge_case_rows,
    prose,
)
from tickwright.llm.filters.factorisation import FactorisationMachine, SparseRows
from tickwright.llm.filters.quality_classifier import (
    GOOD_CLASS_PRIOR,
    QualityClassifier,
)

LABEL_SCHEMA = "doc_id long, quality int"


def examples(doc_ids):
    return [(n, prose(n) if n % 3 else generate_low_quality_text(n)) for n in doc_ids]


def make_labels(spark, doc_ids):
    edge_case_labels = [
        (7, 1),
        (7, 1),
        (8, 0),
        (8, 1),
        (None, 1),
        (1, 0),
        (2, None),
        (99_999, 1),
    ]
    return spark.createDataFrame(
        [*((n, int(n % 3 > 0)) for n in doc_ids), *edge_case_labels], LABEL_SCHEMA
    )


def test_sum_of_squares_identity_matches_pairwise_interactions():
    rng = np.random.default_rng(0)
    model = FactorisationMachine(
        np.array([0.2]), rng.normal(size=9), rng.normal(size=(9, 3)) / 2
    )
    entries = [(0, 0.5), (3, -1.0), (4, 2.0), (8, 0.1)]
    log_odds = 0.2 + sum(model.weights[i] * x for i, x in entries)
    log_odds += sum(
        model.factors[i] @ model.factors[j] * x * y
        for (i, x), (j, y) in combinations(entries, 2)
    )
    row = SparseRows(np.array([4]), *map(np.array, zip(*entries)))
    assert model.probabilities(row) == pytest.approx([1 / (1 + np.exp(-log_odds))])


def test_interaction_terms_learn_xor():
    features = SparseRows(np.full(4, 2), np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.ones(8))
    labels = np.array([0, 1, 1, 0])
    model = FactorisationMachine.untrained(4, rank=2, prior=0.5)
    model.fit(features, labels, [np.arange(4)] * 500)
    assert model.probabilities(features) == pytest.approx(labels, abs=0.05)


def test_classifies_holdout_documents_and_scores_edge_case_rows(spark, small_blocks):
    train_df = documents(
        spark,
        [*examples(range(100, 250)), *make_edge_case_rows()],
        clashing="good draw metadata vector",
    )
    classifier = QualityClassifier.fit(
        train_df, make_labels(spark, range(100, 250)), metadata=["n_chars", "lang"]
    )
    holdout_df = classifier.score(documents(spark, examples(range(300, 400))))
    assert collect_sorted_tuples(holdout_df, "doc_id", "predicted") == [
        (n, int(n % 3 > 0)) for n in range(300, 400)
    ]
    assert "Exchange" not in get_physical_plan(holdout_df)

    edge_case_scores = collect_sorted_tuples(
        classifier.score(
            documents(spark, make_edge_case_rows(), clashing="score predicted")
        ),
        "score",
        "predicted",
    )
    assert len(edge_case_scores) == len(make_edge_case_rows())
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for score, predicted in edge_case_scores
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, monkeypatch):
    captured_sizes = []
    monkeypatch.setattr(
        FactorisationMachine,
        "fit",
        lambda model, rows, *_: captured_sizes.append(list(rows.sizes)),
    )
    df = documents(spark, examples(range(100, 200)))
    labels = make_labels(spark, range(100, 200))
    QualityClassifier.fit(df, labels, max_rows=30)
    QualityClassifier.fit(df.repartition(3), labels, max_entries=1000)
    row_limited, entry_limited = captured_sizes
    assert (
        len(row_limited) == 30
        and entry_limited == row_limited[: len(entry_limited)]
        and 850 < sum(entry_limited) <= 1000
    )


def test_handles_empty_inputs(spark):
    classifier = QualityClassifier.fit(
        documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    scored_df = classifier.score(documents(spark, [(1, None), (2, ""), (3, prose(1))]))
    null_row, empty_row, prose_row = collect_sorted_tuples(scored_df, "doc_id", "score")
    assert null_row[1] == empty_row[1] and prose_row[1] == pytest.approx(
        GOOD_CLASS_PRIOR, abs=0.01
    )
    assert collect_sorted_tuples(classifier.score(documents(spark, []))) == []
