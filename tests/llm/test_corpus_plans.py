"""Test the corpus plans on sample data against SQL, Python reference implementations or held-out labels."""

import hashlib
import html
import re
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.compare import assert_same_rows, is_close, collect_sorted_tuples
from tests.llm import (
    test_language_model,
    test_passages,
    test_quality_rules,
    test_simhash,
)
from tickwright.llm import plans
from tickwright.llm.scoring.token_counts import tokenizer_path


@pytest.fixture(scope="module")
def corpus(data_root):
    return str(data_root / "sf0.001")


def read(corpus_dir, table_name, *columns):
    return sorted(
        zip(
            *pq.read_table(f"{corpus_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="module")
def texts(corpus):
    return read(corpus, "documents", "doc_id", "text")


def assign_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


def test_url_verdicts_use_longest_matching_rule(spark, corpus):
    expected = []
    for page_id, url in read(corpus, "pages", "page_id", "url"):
        host, path = re.search(r"://([^/?#]*)([^?#]*)", url).groups()
        matching_rules = {
            domain + prefix: action
            for action, domain, prefix in plans.URL_RULES
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        }
        rule = max(matching_rules, key=len, default=None)
        expected.append(
            (page_id, host, path, rule, matching_rules.get(rule, "allow"), None)
        )
    assert collect_sorted_tuples(plans.url_verdicts(spark, corpus)) == expected


def test_repeated_passages_match_reference(spark, corpus, texts):
    expected = [
        (*fields, hashlib.sha256(retained_bytes).hexdigest())
        for *fields, retained_bytes in test_passages.reference_passage_dedup(texts, 50)
    ]
    assert collect_sorted_tuples(plans.repeated_passages(spark, corpus)) == expected


def test_language_model_scores_match_reference(spark, corpus, texts):
    scores = test_language_model.reference_scores(
        texts, [row for row in texts if assign_fold(row[0], 7) != 2], 4
    )
    expected = [
        (doc_id, assign_fold(doc_id, 7) == 2, *metrics) for doc_id, *metrics in scores
    ]
    assert is_close(
        [
            row[:7]
            for row in collect_sorted_tuples(plans.language_model_scores(spark, corpus))
        ],
        expected,
    )


def test_page_texts_match_article_content(spark, sample_dir):
    expected = []
    for page_id, url, page_html in read(sample_dir, "pages", "page_id", "url", "html"):
        fragments = re.split(
            r"<p>|<h1>", re.search(r"<article>(.*)</article>", page_html, re.DOTALL)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub(r"<[^>]*>", "", fragment)).split())
            for fragment in fragments
        )
        expected.append(
            (page_id, url, text := "\n\n".join(filter(None, blocks)), len(text))
        )
    assert collect_sorted_tuples(plans.page_texts(spark, sample_dir)) == expected


def test_near_duplicates_match_reference(spark, corpus, texts):
    expected = [
        (doc_id, f"{fingerprint % 2**64:016x}", cluster_id)
        for doc_id, fingerprint, cluster_id in test_simhash.reference_clusters(texts, 2)
    ]
    assert collect_sorted_tuples(plans.near_duplicates(spark, corpus)) == expected


def test_quality_verdicts_agree_with_reference_and_labels(spark, sample_dir):
    rows = collect_sorted_tuples(plans.quality_verdicts(spark, sample_dir))
    texts = read(sample_dir, "documents", "doc_id", "text")
    assert [row[:7] for row in rows] == [
        (doc_id, *test_quality_rules.reference_metrics(text)) for doc_id, text in texts
    ]
    labels = dict(read(sample_dir, "labels", "doc_id", "quality"))
    rejected_labels = [
        labels[row[0]] for row in rows if row[0] in labels and not row[6] and not row[7]
    ]
    assert len(rejected_labels) >= 5 and sum(rejected_labels) <= 0.2 * len(
        rejected_labels
    )


def test_token_counts_match_tokenizer(spark, corpus, texts):
    encode = Tokenizer.from_file(tokenizer_path(plans.TOKENIZER)).encode
    expected_counts = [
        (doc_id, len(text.encode()), len(encode(text, add_special_tokens=False)))
        for doc_id, text in texts
    ]
    assert collect_sorted_tuples(plans.token_counts(spark, corpus)) == [
        (*row, row[2] > 1024) for row in expected_counts
    ]


def test_benchmark_overlap_matches_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        for table_name in ("documents", "benchmark"):
            conn.read_parquet(f"{sample_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = conn.sql(plans.BENCHMARK_OVERLAP_SQL).to_arrow_table()
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(plans.benchmark_overlap(spark, sample_dir), expected)


def test_quality_classifier_accuracy_on_held_out_labels(spark, sample_dir):
    rows = collect_sorted_tuples(plans.quality_scores(spark, sample_dir))
    labels = dict(read(sample_dir, "labels", "doc_id", "quality"))
    assert [row[:2] for row in rows] == [
        (doc_id, assign_fold(doc_id, 4) == 2)
        for (doc_id,) in read(sample_dir, "documents", "doc_id")
    ]
    is_correct = [
        predicted == labels[doc_id]
        for doc_id, held_out, _, predicted in rows
        if held_out and doc_id in labels
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)
