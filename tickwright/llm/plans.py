"""Plans that run each corpus operator with its standard settings on the full tables in a corpus directory.

A corpus directory contains `documents` (doc_id, text, lang, source, n_chars), `pages` (page_id, url, html),
`benchmark` (item_id, text) and `labels` (doc_id, quality), each as `<name>.parquet`. A plan returns
a compact per-row report; the underlying operators also return texts and spans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.llm.dedup.decontamination import find_contamination
from tickwright.llm.dedup.passages import remove_repeated_passages
from tickwright.llm.dedup.simhash import near_duplicate_groups
from tickwright.llm.filters.main_text import extract_main_text
from tickwright.llm.filters.quality_classifier import QualityClassifier
from tickwright.llm.filters.quality_rules import apply_quality_rules
from tickwright.llm.filters.urls import ALLOW, BLOCK, filter_urls, create_rule_table
from tickwright.llm.labels import in_fold
from tickwright.llm.mixing import mix_sources
from tickwright.llm.scoring.ppm import score_documents
from tickwright.llm.scoring.token_counts import count_tokens, tokenizer_path
from tickwright.llm.text.blocks import use_small_batches

URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)
TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Configure the session for small batches and read a table from the corpus directory."""
    use_small_batches(spark)
    return spark.read.parquet(f"{str(corpus_dir).rstrip('/')}/{name}.parquet")


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Allow or block each page by applying `URL_RULES` to its URL and aliases."""
    verdicts = filter_urls(
        read_table(spark, corpus_dir, "pages"), create_rule_table(spark, URL_RULES)
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "blocked_alias"
    )


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Deduplicate passages of 50+ bytes and report each document's removal counts and remaining-text digest."""
    return remove_repeated_passages(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def source_mixture(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return a shuffled corpus of the same expected size, with sources weighted by the square root of their size."""
    return mix_sources(read_table(spark, corpus_dir, "documents"))


def language_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score every document with PPM and unigram models trained on six of seven folds."""
    documents = read_table(spark, corpus_dir, "documents")
    held_out = in_fold(2, folds=7)
    scores = score_documents(documents, documents.where(~held_out))
    return scores.select(
        "doc_id", held_out.alias("held_out"), *scores.drop("doc_id").columns
    )


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main article text from each page."""
    return extract_main_text(read_table(spark, corpus_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum document id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, corpus_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Evaluate each document against the base rules and the cutoffs calibrated for its language."""
    verdicts = apply_quality_rules(
        read_table(spark, corpus_dir, "documents"),
        read_table(spark, corpus_dir, "labels"),
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return verdicts.select("doc_id", *count_cols, "base_failed", "kept", failed_rules)


def token_counts(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts = count_tokens(
        read_table(spark, corpus_dir, "documents"),
        tokenizer_path(TOKENIZER, tokenizer_dir),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def benchmark_overlap(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report how many words in each document overlap the benchmark, with a digest of the matching item ids."""
    documents = read_table(spark, corpus_dir, "documents")
    return find_contamination(
        documents, read_table(spark, corpus_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score every document with the corpus's quality classifier."""
    scored = fit_quality_classifier(spark, corpus_dir).score(
        read_table(spark, corpus_dir, "documents")
    )
    return scored.select(
        "doc_id", in_fold(2, folds=4).alias("held_out"), "score", "predicted"
    )


def fit_quality_classifier(spark: SparkSession, corpus_dir: str) -> QualityClassifier:
    """Train a classifier on three of four label folds, with `n_chars` as the only metadata feature."""
    labels = read_table(spark, corpus_dir, "labels").where(~in_fold(2, folds=4))
    return QualityClassifier.fit(
        read_table(spark, corpus_dir, "documents"), labels, metadata=["n_chars"]
    )


# DuckDB SQL equivalent of `benchmark_overlap`. Expects views named after the corpus tables.
BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id::VARCHAR AS id, text FROM documents
    UNION ALL SELECT true, item_id::VARCHAR, text FROM benchmark
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT id AS item_id, least(len(words), 10) AS size,
        unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM split WHERE is_item AND len(words) > 0
), runs AS (
    SELECT id, unnest(range(1, len(words) - size + 2)) AS place,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM (SELECT id, words, unnest((SELECT list(DISTINCT size) FROM windows)) AS size FROM split WHERE NOT is_item)
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (SELECT id, item_id, unnest(range(place, place + size)) AS word FROM runs JOIN windows USING (phrase))
    GROUP BY id
)
SELECT id::BIGINT AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (id) WHERE NOT is_item
"""
