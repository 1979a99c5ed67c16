"""Five-stage pipeline that turns raw documents into a shuffled training mixture.

Each stage takes `(spark, docs, sf_dir)`: the session, the full output of the previous stage, and
the corpus directory containing the labels and the benchmark. Every stage except the last returns
exactly the columns of `documents`. Text with no passages removed is unchanged, even if null or empty.
Otherwise, each stage's operator defines how nulls, duplicate rows and empty tables are handled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.llm.dedup.decontamination import remove_contamination
from tickwright.llm.dedup.passages import remove_repeated_passages
from tickwright.llm.dedup.simhash import drop_near_duplicates
from tickwright.llm.mixing import mix_sources
from tickwright.llm.plans import fit_quality_classifier, read_table
from tickwright.llm.text.blocks import use_small_batches
from tickwright.storage import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the corpus's quality classifier."""
    scored_df = fit_quality_classifier(spark, sf_dir).score(docs)
    return scored_df.where(F.col("predicted") == 1).select(*DOCUMENT_COLUMNS)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each SimHash near-duplicate cluster."""
    use_small_batches(spark)
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in an earlier document, and drop documents left blank as a result."""
    use_small_batches(spark)
    return _drop_emptied_documents(
        remove_repeated_passages(docs), was_cut=F.col("n_removed") > 0
    )


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match the benchmark, and drop documents left blank as a result."""
    cleaned_df = remove_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return _drop_emptied_documents(cleaned_df, was_cut=F.col("contaminated"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replicate and shuffle the documents, with sources weighted by the square root of their size."""
    use_small_batches(spark)
    return mix_sources(docs.select(*DOCUMENT_COLUMNS))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", cut_benchmark_passages),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus's documents, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name, free_shuffles=True)
    return docs


def _drop_emptied_documents(docs: DataFrame, was_cut: Column) -> DataFrame:
    n_chars = F.when(was_cut, F.length("text")).otherwise(F.col("n_chars"))
    return (
        docs.where(~was_cut | F.col("text").rlike(r"\S"))
        .withColumn("n_chars", n_chars)
        .select(*DOCUMENT_COLUMNS)
    )
