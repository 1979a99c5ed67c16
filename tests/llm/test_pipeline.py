"""Tests for the pipeline stages on a synthetic corpus with an injected test case for each stage."""

import pytest

from corpus_pipeline import DOCUMENT_COLUMNS, STAGES, run
from tests.compare import collect_sorted_tuples
from tests.llm.corpora import (
    documents,
    generate_low_quality_text,
    make_edge_case_rows,
    prose,
)
from tickwright.storage import materialize

QUESTION, PASSAGE = prose(900, 20), prose(901, 60)
CLEAN_DOCS = {n: prose(n, 60 + n % 90) for n in range(100, 250) if n % 5}
LOW_QUALITY_DOCS = {n: generate_low_quality_text(n) for n in range(100, 250, 5)}
INJECTED_DOCS = {
    300: CLEAN_DOCS[101],
    301: CLEAN_DOCS[102].replace(" ", "  "),
    302: f"{prose(302)} {PASSAGE}",
    303: f"{prose(303)}\n{PASSAGE}",
    304: f"{prose(304)} {QUESTION.rstrip('.,')}",
    305: CLEAN_DOCS[103][:300],
    306: generate_low_quality_text(306),
}


def write_corpus(spark, corpus_dir, rows):
    documents(spark, rows, clashing="score n_removed contaminated").write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS))
        for doc_id, _ in rows
        if doc_id in CLEAN_DOCS | LOW_QUALITY_DOCS
    ]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        list((CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items()),
    )


def test_each_stage_changes_only_targeted_documents(spark, corpus):
    docs, texts = (
        spark.read.parquet(f"{corpus}/documents.parquet"),
        CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS,
    )
    changes = []
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, corpus), name)
        assert (
            docs.dtypes == documents(spark, []).dtypes
            and docs.where("n_chars != length(text)").isEmpty()
        )
        prev_texts, texts = texts, dict(collect_sorted_tuples(docs, "doc_id", "text"))
        changes.append(
            {
                doc_id: texts.get(doc_id)
                for doc_id in prev_texts
                if texts.get(doc_id) != prev_texts[doc_id]
            }
        )
    assert changes == [
        dict.fromkeys([*LOW_QUALITY_DOCS, 306]),
        {300: None, 301: None},
        {303: f"{prose(303)}\n", 305: None},
        {304: f"{prose(304)} "},
    ]
    mixed_rows = collect_sorted_tuples(
        STAGES[-1][1](spark, docs, corpus), "doc_id", "text"
    )
    assert set(mixed_rows) <= set(texts.items()) and len(mixed_rows) == pytest.approx(
        len(texts), rel=0.3
    )


@pytest.mark.parametrize("stage", dict(STAGES).values(), ids=dict(STAGES))
def test_stage_handles_edge_case_rows_and_column_name_collisions(spark, corpus, stage):
    docs = documents(
        spark,
        make_edge_case_rows(),
        clashing="predicted component_id n_removed contaminated copy_no",
    )
    result = stage(spark, docs, corpus)
    assert tuple(result.columns[:5]) == DOCUMENT_COLUMNS
    assert (
        set()
        < set(collect_sorted_tuples(result, "doc_id", "text"))
        <= set(make_edge_case_rows())
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert collect_sorted_tuples(run(spark, write_corpus(spark, tmp_path, []))) == []
