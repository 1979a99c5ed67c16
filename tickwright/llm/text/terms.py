"""Corpus-wide term counts and per-document sums of term values.

A term is any unit a `Splitter` produces: a word, a pre-token or a packed byte n-gram. Term tables
grow with the corpus, so they are joined and never collected. Only a bounded number of the most
frequent terms are broadcast for a map-side join in the task that splits the texts. This keeps all hot
keys, and most occurrences, out of the shuffle. Results don't depend on which terms are broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.llm.text.blocks import block_slices, text_digest, utf8

# Together these limits keep the broadcast below 16 MB.
FREQUENT_TERMS = 1 << 18
MAX_FREQUENT_TERM_LENGTH = 32

DOCUMENT_KEY = ("doc_id", "digest")

_MAX_BUFFERED_TERMS = 500_000


class Terms(NamedTuple):
    """Dictionary-encoded terms of a block: the distinct terms, plus each occurrence's term id and text index."""

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray


class Splitter(NamedTuple):
    """A function that splits a block of texts into terms, and the Spark type of those terms."""

    split: Callable[[pa.Array], Terms]
    term_type: str


def count_terms(documents: DataFrame, splitter: Splitter) -> DataFrame:
    """Count the `occurrences` of each distinct `term` across all documents."""

    def merge_counts(count_tables: list[pa.Table]) -> pa.Table:
        sums = (
            pa.concat_tables(count_tables)
            .group_by("term", use_threads=False)
            .aggregate([("occurrences", "sum")])
        )
        return sums.rename_columns({"occurrences_sum": "occurrences"})

    def count_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for block in _iter_blocks(batches):
            terms = splitter.split(block["text"])
            occurrences = np.bincount(terms.ids, minlength=len(terms.vocabulary))
            buffer.append(
                pa.table({"term": terms.vocabulary, "occurrences": occurrences})
            )
            if sum(map(len, buffer)) > _MAX_BUFFERED_TERMS:
                yield from merge_counts(buffer).to_batches()
                buffer = []
        if buffer:
            yield from merge_counts(buffer).to_batches()

    counts = documents.select(utf8().alias("text")).mapInArrow(
        count_partition_terms, f"term {splitter.term_type}, occurrences bigint"
    )
    return counts.groupBy("term").agg(F.sum("occurrences").alias("occurrences"))


def sum_over_terms(
    documents: DataFrame, splitter: Splitter, table: DataFrame, values: Sequence[str]
) -> DataFrame:
    """Sum the `values` columns of `table` over each document's terms. `table` also needs `term` and `occurrences`.

    The result has one row per distinct `doc_id` and text `digest`, with `copies` (the input row count),
    `n_bytes`, `n_terms` and the sums as doubles. Terms missing from `table` contribute zero.
    """
    return finalize_term_sums(
        sum_frequent_terms(documents, splitter, table, values), table, values
    )


def sum_frequent_terms(
    documents: DataFrame, splitter: Splitter, table: DataFrame, values: Sequence[str]
) -> DataFrame:
    """For each document, emit one row of frequent-term sums and one (`term`, `times`) row per remaining term."""
    broadcast_terms = documents.sparkSession.sparkContext.broadcast(
        _most_frequent_terms(table).select("term", *values).toArrow()
    )

    def sum_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            yield from _partial_sums(
                block, splitter.split(block["text"]), broadcast_terms.value
            )

    keyed_texts = documents.select(
        F.col("doc_id").cast("bigint"),
        text_digest().alias("digest"),
        utf8().alias("text"),
    )
    sum_fields = "".join(f"{name} double, " for name in values)
    schema = f"doc_id bigint, digest int, n_bytes int, n_terms bigint, {sum_fields}term {splitter.term_type}, times bigint"
    return keyed_texts.mapInArrow(sum_partition_terms, schema)


def finalize_term_sums(
    partial_sums: DataFrame, table: DataFrame, values: Sequence[str]
) -> DataFrame:
    """Join the terms left unmatched by `sum_frequent_terms` to `table` on `term`, then sum `values` per document."""
    # Subtotal rows have a null term, so salt their join key to avoid skew. Their `times` is null, so matches add nothing.
    salt = (
        F.xxhash64(*DOCUMENT_KEY)
        .cast("string")
        .cast(partial_sums.schema["term"].dataType)
    )
    term_values = table.select(
        "term", *(F.col(name).alias(f"{name}_each") for name in values)
    )
    joined = partial_sums.withColumn("term", F.coalesce("term", salt)).join(
        term_values, "term", "left"
    )
    copies = F.count("n_terms")
    totals = [
        (
            F.sum(F.coalesce(name, F.col("times") * F.col(f"{name}_each"))) / copies
        ).alias(name)
        for name in values
    ]
    sizes = [F.max(name).cast("bigint").alias(name) for name in ("n_bytes", "n_terms")]
    return joined.groupBy(*DOCUMENT_KEY).agg(copies.alias("copies"), *sizes, *totals)


def restore_duplicate_rows(sums: DataFrame) -> DataFrame:
    """Explode the `sum_over_terms` result by `copies` to restore one row per input row."""
    return sums.withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))).drop(
        "copies", "digest"
    )


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch[rows] for batch in batches for rows in block_slices(batch["text"]))


def _most_frequent_terms(table: DataFrame) -> DataFrame:
    """Select up to `FREQUENT_TERMS` of the most frequent short terms, using a histogram cutoff to avoid a full sort."""
    short_terms = table.where(
        F.octet_length(F.col("term").cast("string")) <= MAX_FREQUENT_TERM_LENGTH
    )
    bucket = F.floor(F.log2("occurrences") * 8)
    remaining_capacity = FREQUENT_TERMS
    cutoff_bucket = -1
    for bucket_id, bucket_size in sorted(
        short_terms.groupBy(bucket).count().collect(), reverse=True
    ):
        remaining_capacity -= bucket_size
        if remaining_capacity < 0:
            cutoff_bucket = bucket_id
            break
    return short_terms.where(bucket > cutoff_bucket)


def _partial_sums(
    block: pa.RecordBatch, terms: Terms, frequent_terms: pa.Table
) -> list[pa.RecordBatch]:
    keys = block.select(DOCUMENT_KEY)
    vocab_indices = (
        pc.index_in(frequent_terms["term"], terms.vocabulary).fill_null(-1).to_numpy()
    )
    matched_rows = np.flatnonzero(vocab_indices >= 0)
    sums = keys.append_column(
        "n_bytes", pc.binary_length(block["text"]).cast(pa.int32())
    )
    sums = sums.append_column(
        "n_terms", pa.array(np.bincount(terms.owners, minlength=len(keys)))
    )
    for name in frequent_terms.column_names[1:]:
        term_values = np.zeros(len(terms.vocabulary))
        term_values[vocab_indices[matched_rows]] = frequent_terms[name].to_numpy()[
            matched_rows
        ]
        totals = np.bincount(terms.owners, term_values[terms.ids], minlength=len(keys))
        sums = sums.append_column(name, pa.array(totals, pa.float64()))

    is_unmatched = np.ones(len(terms.vocabulary), bool)
    is_unmatched[vocab_indices[matched_rows]] = False
    unmatched = np.flatnonzero(is_unmatched[terms.ids])
    pair_keys, counts = np.unique(
        terms.owners[unmatched] * len(is_unmatched) + terms.ids[unmatched],
        return_counts=True,
    )
    text_indices, term_ids = np.divmod(pair_keys, max(len(is_unmatched), 1))
    unmatched_terms = (
        keys.take(text_indices)
        .append_column("term", terms.vocabulary.take(term_ids))
        .append_column("times", pa.array(counts))
    )
    return pa.concat_tables(
        [pa.table(sums), pa.table(unmatched_terms)], promote_options="default"
    ).to_batches()
