"""Detect and remove benchmark contamination in training documents.

Each task splits its documents into shards of a few megabytes and builds an FM-index over each shard's
words. It searches the index for all benchmark windows (word n-grams), locates the matches and merges
them into spans. Documents are never shuffled; the benchmark is broadcast in chunks of a target size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.llm.dedup.fm_index import FmIndex
from tickwright.llm.text.blocks import (
    flatten_bytes,
    apply_block_udf,
    ranges,
    temp_column_name,
    utf8,
    with_fields,
)
from tickwright.llm.text.spans import (
    SPANS_TYPE,
    flatten_spans,
    merge_spans,
    empty_spans,
    text_outside,
)
from tickwright.llm.text.words import Words, split_words
from tickwright.storage import materialize

BENCHMARK_BYTES_AT_ONCE = 8 * 1024 * 1024

# All non-alphanumeric ASCII characters.
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_END_OF_DOCUMENT = 1
_FIRST_WORD_ID = 2


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Flag the words in each document that are covered by a matching `benchmark` window.

    The benchmark has `item_id` and `text`. Words are runs of ASCII letters, digits and non-ASCII
    characters, with A to Z lowercased. A window is `window_words` consecutive words of an item, or
    the entire item if it is shorter.

    Returns every input row with these columns added or overwritten: `n_words`, `n_hit`,
    `contaminated`, `item_ids` (the matched items, as sorted distinct strings) and
    `removal_spans` (byte ranges, with overlapping matches merged).

    Null and empty texts have no words in either input, and long texts are not truncated. Matching
    depends only on a row's text, so null and duplicate ids have no effect. An item with a null id
    still matches but is omitted from `item_ids`. An empty benchmark produces no matches.
    """
    if window_words < 1:
        raise ValueError("a window needs a word")
    prev_ids_col = temp_column_name()
    result = documents.withColumns(
        {"removal_spans": empty_spans(), "item_ids": F.array().cast("array<string>")}
    )
    for chunk_index, items in enumerate(_iter_benchmark_chunks(benchmark)):
        if chunk_index:
            result = materialize(result, "contamination")
        windows = documents.sparkSession.sparkContext.broadcast(
            _build_windows(items, window_words)
        )
        schema = f"n_words bigint, n_hit bigint, removal_spans {SPANS_TYPE}, item_ids array<string>"
        hits = apply_block_udf(
            partial(_search_shard, windows), schema, utf8(), F.col("removal_spans")
        )
        result = with_fields(result.withColumn(prev_ids_col, F.col("item_ids")), hits)
        result = result.withColumn(
            "item_ids",
            F.sort_array(F.array_union(prev_ids_col, F.array_compact("item_ids"))),
        )
    return result.drop(prev_ids_col).withColumn("contaminated", F.col("n_hit") > 0)


def remove_contamination(
    documents: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Run `find_contamination` and remove the matched spans from `text`."""
    annotated = find_contamination(documents, benchmark, window_words)
    return annotated.withColumn("text", text_outside(F.col("removal_spans")))


def _iter_benchmark_chunks(benchmark: DataFrame) -> Iterator[pa.Table]:
    """Yield the distinct items in chunks of about `BENCHMARK_BYTES_AT_ONCE`. Always yields at least one chunk."""
    items = benchmark.select(F.col("item_id").cast("string"), utf8().alias("text"))
    n_bytes = (
        items.agg(
            F.sum(F.octet_length("text") + F.octet_length(utf8("item_id")))
        ).first()[0]
        or 0
    )
    n_chunks = max(1, math.ceil(n_bytes / BENCHMARK_BYTES_AT_ONCE))
    for chunk_index in range(n_chunks):
        yield items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_chunks)) == chunk_index
        ).distinct().toArrow()


def _build_windows(items: pa.Table, window_words: int) -> dict:
    """Encode the items as word ids, and each window as a range of that sequence plus its source item."""
    words = split_words(items["text"].combine_chunks(), SEPARATORS, lower=True)
    lengths = np.minimum(words.counts, window_words)
    windows_per_item = np.where(words.counts > 0, words.counts - lengths + 1, 0)
    starts = ranges(np.cumsum(words.counts) - words.counts, windows_per_item)
    return {
        "vocabulary": words.vocabulary,
        "words": words.ids,
        "starts": starts.astype(np.int32),
        "ends": (starts + np.repeat(lengths, windows_per_item)).astype(np.int32),
        "items": np.repeat(np.arange(len(items), dtype=np.int32), windows_per_item),
        "item_ids": items["item_id"].combine_chunks().cast(pa.string()),
    }


def _search_shard(
    windows: Broadcast, texts: pa.Array, earlier_spans: pa.Array
) -> dict[str, object]:
    words = split_words(texts, SEPARATORS, lower=True)
    first_words, last_words, item_lists = _find_occurrences(words, windows.value)

    _, offsets = flatten_bytes(texts)
    doc_idx = words.owners[first_words]
    new_spans = (
        doc_idx,
        words.starts[first_words] - offsets[doc_idx],
        words.ends[last_words] - offsets[doc_idx],
    )
    spans = merge_spans(
        *map(np.append, new_spans, flatten_spans(earlier_spans)), len(texts)
    )

    doc_idx, starts, ends = flatten_spans(spans)
    start_words, end_words = (
        np.searchsorted(words.starts, offsets[doc_idx] + bounds)
        for bounds in (starts, ends)
    )
    n_hit = np.bincount(doc_idx, end_words - start_words, len(texts)).astype(np.int64)
    return {
        "n_words": words.counts,
        "n_hit": n_hit,
        "removal_spans": spans,
        "item_ids": item_lists,
    }


def _find_occurrences(
    words: Words, windows: dict
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the first and last word index of each match in a shard, and the matched item ids per document."""
    n_docs = len(words.counts)
    # End each document with a sentinel that no window contains, so matches can't cross document boundaries.
    positions = np.arange(len(words.ids)) + words.owners
    text = np.full(len(positions) + n_docs, _END_OF_DOCUMENT, np.int32)
    text[positions] = words.ids + _FIRST_WORD_ID
    index = FmIndex(text)

    # Skip windows with words outside the shard's vocabulary, since they can't be encoded or matched.
    word_ids = (
        pc.index_in(windows["vocabulary"], words.vocabulary)
        .fill_null(-1)
        .to_numpy()[windows["words"]]
    )
    oov_cumsum = np.concatenate([[0], np.cumsum(word_ids < 0)])
    candidates = np.flatnonzero(
        oov_cumsum[windows["starts"]] == oov_cumsum[windows["ends"]]
    )
    starts, ends, items = (
        windows[name][candidates] for name in ("starts", "ends", "items")
    )
    rows, counts = index.search(word_ids + _FIRST_WORD_ID, starts, ends)

    # Deduplicate identical windows so each distinct phrase is located only once.
    matches = np.stack([rows, counts, ends - starts])[:, counts > 0]
    (rows, phrase_counts, lengths), match_to_phrase = np.unique(
        matches, axis=1, return_inverse=True
    )
    phrases = np.repeat(np.arange(len(rows)), phrase_counts)
    first_words = np.searchsorted(positions, index.locate(ranges(rows, phrase_counts)))

    doc_idx, doc_phrases = _distinct_pairs(words.owners[first_words], phrases)
    item_phrases, items = _distinct_pairs(match_to_phrase.ravel(), items[counts > 0])
    item_offsets = np.searchsorted(item_phrases, doc_phrases)
    item_counts = np.bincount(item_phrases)[doc_phrases]
    doc_idx, items = _distinct_pairs(
        np.repeat(doc_idx, item_counts), items[ranges(item_offsets, item_counts)]
    )
    lists = pa.ListArray.from_arrays(
        np.searchsorted(doc_idx, np.arange(n_docs + 1)), windows["item_ids"].take(items)
    )
    return first_words, first_words + lengths[phrases] - 1, lists


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left.astype(np.int64) << 32 | right), 1 << 32)
