"""Tests for passage deduplication against a brute-force reference that indexes every sliding window."""

import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import collect_sorted_tuples
from tests.llm.corpora import documents, sort_rows, make_edge_case_rows, prose
from tickwright.llm.dedup import suffixes
from tickwright.llm.dedup.multikey import multikey_quicksort
from tickwright.llm.dedup.passages import (
    choose_splitters,
    get_range_boundaries,
    remove_repeated_passages,
)


def reference_passage_dedup(rows, length):
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, text in sorted(row for row in encoded_rows if row[0] is not None):
        for start in range(len(text) - length + 1):
            first_doc_by_window.setdefault(text[start : start + length], doc_id)
    for doc_id, text in encoded_rows:
        removal_mask = [False] * len(text)
        for start in range(len(text) - length + 1 if doc_id is not None else 0):
            if first_doc_by_window[text[start : start + length]] < doc_id:
                removal_mask[start : start + length] = [True] * length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield doc_id, len(text), sum(removal_mask), sum(
            is_removed for is_removed, _ in itertools.groupby(removal_mask)
        ), kept_bytes


def outcome(df, **options):
    result = remove_repeated_passages(df, **options)
    return collect_sorted_tuples(
        result.select(
            "doc_id", "n_bytes", "n_removed", F.size("removed_spans"), "kept_bytes"
        )
    )


@given(
    st.integers(1, 20).flatmap(
        lambda n: st.lists(st.lists(st.sampled_from([0, 255]), min_size=n, max_size=n))
    )
)
@settings(deadline=None)
def test_multikey_quicksort_sorts_rows_and_marks_group_starts(rows):
    order, is_group_start = multikey_quicksort(
        np.array(rows, np.uint8).reshape(len(rows), len(rows[0]) if rows else 1)
    )
    result = [rows[i] for i in order]
    assert result == sorted(rows) and sorted(order) == list(range(len(rows)))
    assert list(is_group_start) == [
        n == 0 or result[n] != result[n - 1] for n in range(len(rows))
    ]


def test_handles_edge_case_rows_and_passages_at_length_threshold(spark, monkeypatch):
    monkeypatch.setattr(suffixes, "_WINDOWS_AT_ONCE", 5000)
    passage = "".join(random.Random(1).choices("abcdefgh", k=120))
    rows = [
        *make_edge_case_rows(),
        (20, f"<{passage}>"),
        (21, f"1{passage[:49]}2{passage[60:110]}3{passage[3:54]}"),
        (22, passage[:30]),
        (23, passage[30:60]),
        (24, prose(24) * 3),
        (25, prose(6, 30_000)[4000:16_000]),
        (2**62 + 1, "b" + "a" * 70),
    ]
    df = documents(spark, rows, clashing="n_bytes digest spans start window kept_bytes")
    assert outcome(df) == sort_rows(reference_passage_dedup(rows, 50))


@pytest.mark.parametrize(
    "length, alphabet, passes", [(1, "abcdefghijklmnopqrstuvwxyz", 1), (11, "a\x00", 2)]
)
def test_handles_shared_prefixes_across_bucket_boundaries(
    spark, length, alphabet, passes
):
    rng = random.Random(length)
    rows = [
        (n, "".join(rng.choices(alphabet, k=rng.randint(0, 4 * length))))
        for n in rng.sample(range(999), 90)
    ]
    actual = outcome(
        documents(spark, rows), length=length, suffixes_per_bucket=20, passes=passes
    )
    assert actual == sort_rows(reference_passage_dedup(rows, length))


@pytest.mark.parametrize("max_ranges", [1, 5])
def test_max_ranges_bounds_broadcast_size_without_changing_result(
    spark, setting, monkeypatch, max_ranges
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    broadcast_sizes = []
    broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: broadcast_sizes.append(len(value)) or broadcast(value),
    )
    rng = random.Random(max_ranges)
    rows = [
        (n, "".join(rng.choices("a\x00", k=rng.randint(0, 60))) if n % 3 else "a" * 30)
        for n in range(-50, 150)
    ]
    actual = outcome(
        documents(spark, rows), length=13, suffixes_per_bucket=20, max_ranges=max_ranges
    )
    assert actual == sort_rows(reference_passage_dedup(rows, 13))
    assert broadcast_sizes and max(broadcast_sizes) <= max_ranges


def test_heavily_duplicated_text_does_not_skew_buckets(spark):
    rows = [(n, "=" * 60 if n % 4 else prose(n, 20)) for n in range(600)]
    df = documents(spark, rows)
    layout = suffixes.SuffixLayout(50)
    texts_df = df.select(
        "doc_id", F.lit(0).alias("digest"), F.col("text").cast("binary")
    )
    (anchors,) = suffixes.find_anchors(
        texts_df.toArrow().combine_chunks().to_batches()[0], layout
    )
    boundaries = get_range_boundaries(choose_splitters(texts_df, layout, 400), layout)
    bucket_sizes = np.bincount(
        np.searchsorted(boundaries, anchors.range_keys(layout), "right")
    )
    assert bucket_sizes.sum() > 5000 and bucket_sizes.max() < 600
    assert outcome(df, suffixes_per_bucket=400, passes=1) == sort_rows(
        reference_passage_dedup(rows, 50)
    )


def test_buckets_are_balanced_for_small_corpus_with_many_partitions(spark, setting):
    setting("spark.sql.shuffle.partitions", 50)
    df = documents(spark, [(n, prose(n, 300)) for n in range(400)])
    layout = suffixes.SuffixLayout(50)
    texts_df = df.select(
        "doc_id", F.lit(0).alias("digest"), F.col("text").cast("binary")
    )
    boundaries = get_range_boundaries(
        choose_splitters(texts_df, layout, 300_000), layout
    )
    anchor_batches = suffixes.find_anchors(
        texts_df.toArrow().combine_chunks().to_batches()[0], layout
    )
    keys = np.concatenate([anchors.range_keys(layout) for anchors in anchor_batches])
    bucket_sizes = np.bincount(np.searchsorted(boundaries, keys, "right"))
    assert len(bucket_sizes) >= 50 and bucket_sizes.max() < 2 * np.median(bucket_sizes)


def test_drops_partially_removed_multibyte_characters_from_text(spark):
    rows = [(1, "é" + "x" * 50 + "é"), (2, "aĩ" + "x" * 50 + "èb"), (3, None)]
    result = remove_repeated_passages(documents(spark, rows), passes=1).where(
        "doc_id > 1"
    )
    assert collect_sorted_tuples(result, "doc_id", "text", "kept_bytes") == [
        (2, "ab", b"a\xc4\xa8b"),
        (3, None, b""),
    ]


def test_handles_empty_input(spark):
    assert outcome(documents(spark, [])) == []
