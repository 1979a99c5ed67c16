"""Test the FM-index against a linear scan, and decontamination against a reference n-gram lookup."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import get_physical_plan, collect_sorted_tuples
from tests.llm.corpora import documents, sort_rows, lower, make_edge_case_rows, prose
from tickwright.llm.dedup import decontamination
from tickwright.llm.dedup.decontamination import (
    find_contamination,
    remove_contamination,
)
from tickwright.llm.dedup.fm_index import FmIndex

ITEM_SCHEMA = "item_id long, text string"


def tokenize(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))


def reference_contamination(rows, benchmark_items):
    ngram_index = {}
    for item_id, words in (
        (item_id, tokenize(text)) for item_id, text in benchmark_items
    ):
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index.setdefault(words[start : start + 10], set()).add(item_id)
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in rows):
        matched_positions, matched_item_ids = set(), set()
        for ngram_size in set(map(len, ngram_index)):
            for start in range(len(words) - ngram_size + 1):
                if item_ids := ngram_index.get(words[start : start + ngram_size]):
                    matched_positions.update(range(start, start + ngram_size))
                    matched_item_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_item_ids - {None})
        ), bool(matched_positions)


@given(
    st.lists(st.sampled_from([1, 2, 5]), max_size=150),
    st.lists(st.integers(1, 5), min_size=1, max_size=4),
)
@settings(deadline=None)
def test_fm_index_matches_linear_scan(text, pattern):
    text = [*text, 6]
    index = FmIndex(np.array(text), sample_rate=4)
    (range_start,), (match_count,) = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [
        start
        for start in range(len(text))
        if text[start : start + len(pattern)] == pattern
    ]
    assert (
        sorted(index.locate(np.arange(range_start, range_start + match_count)))
        == expected
    )


@pytest.mark.parametrize("portion_bytes", [1 << 20, 400])
def test_find_contamination_matches_reference_on_edge_cases(
    spark, monkeypatch, small_blocks, portion_bytes
):
    monkeypatch.setattr(decontamination, "BENCHMARK_BYTES_AT_ONCE", portion_bytes)
    question_words = prose(50, 25).split()
    benchmark_items = [
        *[(10, " ".join(question_words))] * 2,
        (9, " ".join(question_words[5:17])),
        (3, "x-ray 42"),
        (None, "one"),
        (4, None),
        (5, " ?! "),
        (6, " ".join(prose(6, 30_000).split()[-12:])),
        (7, prose(8)),
    ]
    rows = [
        *make_edge_case_rows(),
        (20, "before " + "_".join(question_words).title().replace("É", "é") + " after"),
        (21, " ".join(question_words[:9])),
        (22, " ".join(question_words[9:18])),
        (23, " ".join(question_words[15:]) + " gap X RAY... 42 x ray 42 x ray 421"),
    ]
    docs = documents(spark, rows, clashing="n_hit item_ids removal_spans item_id")
    result_df = find_contamination(
        docs, spark.createDataFrame(benchmark_items, ITEM_SCHEMA)
    )
    assert collect_sorted_tuples(
        result_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ) == sort_rows(reference_contamination(rows, benchmark_items))


def test_removes_overlapping_matches_as_one_span_without_shuffle(spark):
    benchmark_df = spark.createDataFrame([(1, "b c d"), (2, "d é f")], ITEM_SCHEMA)
    cleaned_df = remove_contamination(
        documents(spark, [(1, "A, B c-d é F. g"), (2, "b c"), (3, None)]), benchmark_df
    )
    assert collect_sorted_tuples(cleaned_df, "text", "removal_spans") == [
        (None, []),
        ("A, . g", [(3, 13)]),
        ("b c", []),
    ]
    assert "Exchange" not in get_physical_plan(cleaned_df)


def test_handles_empty_tables(spark):
    empty_df = spark.createDataFrame([], ITEM_SCHEMA)
    benchmark_df = spark.createDataFrame([(1, "a")], ITEM_SCHEMA)
    assert collect_sorted_tuples(
        find_contamination(documents(spark, [(1, "a b")]), empty_df), "n_words", "n_hit"
    ) == [(2, 0)]
    assert (
        collect_sorted_tuples(find_contamination(documents(spark, []), benchmark_df))
        == []
    )
