"""Remove passages duplicated from earlier documents, using a distributed suffix array.

1. Sample the suffixes to choose splitters that range-partition them by prefix into evenly sized buckets.
2. Each task takes a range of buckets, sorts one at a time with multikey quicksort and scans for repeats.
   Only the splitters between ranges are broadcast; the rest are shuffled with their range's suffixes.
3. A splitter may fall between suffixes with the same prefix. This handles skew: a passage shared by a third
   of the corpus is spread over many buckets. Only those suffixes are compared across buckets.

The suffixes are several times the size of the corpus, so the buckets are processed in a few passes,
and each pass frees its shuffle files before the next.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.llm.dedup.parcels import (
    PACKED_SUFFIX_SCHEMA,
    pack_splitters,
    pack_suffixes,
    unpack_suffixes,
)
from tickwright.llm.dedup.suffixes import (
    GOLDEN_RATIO_64,
    SuffixLayout,
    find_anchors,
    find_repeats,
)
from tickwright.llm.text.blocks import binary_array, temp_column_name, text_digest, utf8
from tickwright.llm.text.spans import (
    bytes_outside,
    covered_bytes,
    merge_span_column,
    empty_spans,
    text_outside,
)
from tickwright.operators.joins import lookup_join
from tickwright.session import get_task_count
from tickwright.storage import materialize

SAMPLES_PER_BUCKET = 64

_REPEATS_SCHEMA = "doc_id bigint, digest int, start bigint, end bigint, window binary"


def remove_repeated_passages(
    documents: DataFrame,
    length: int = 50,
    suffixes_per_bucket: int = 300_000,
    passes: int = 2,
    max_ranges: int = 65_536,
) -> DataFrame:
    """Remove every substring of `length` UTF-8 bytes that also occurs in a document with a smaller id.

    Matches are computed on the original text and never cross documents. Repeats within a document are kept.
    A task needs about 400 bytes of memory per suffix in its bucket, and the cluster needs about four
    times the corpus's compressed size on disk, divided by `passes`. `max_ranges` caps the number of sort
    tasks and broadcast splitters regardless of corpus size. These tuning parameters don't affect the result.

    Returns every input row with these columns added or overwritten: `n_bytes`, `n_removed`,
    `removed_spans` (maximal contiguous ranges), `kept_bytes` (the exact remaining bytes) and
    `text` (the remaining bytes with partial UTF-8 characters dropped).

    A null text is treated as empty and stays null, and long texts are not truncated. Rows with the same
    id, including duplicate rows, are not deduplicated against each other. Rows with a null id can't be
    ordered, so they are excluded from matching on both sides. An empty input produces an empty result.
    """
    if min(length, suffixes_per_bucket, passes, max_ranges) < 1:
        raise ValueError(
            "the length, the bucket size and the numbers of passes and ranges must be positive"
        )
    id_col, digest_col, spans_col = (temp_column_name() for _ in range(3))
    repeats = _find_repeated_spans(
        documents, SuffixLayout(length), suffixes_per_bucket, passes, max_ranges
    )
    repeats = repeats.toDF(id_col, digest_col, spans_col)
    joined = documents.join(
        repeats,
        (F.col("doc_id") == F.col(id_col)) & (text_digest() == F.col(digest_col)),
        "left",
    )
    removed_spans = F.coalesce(spans_col, empty_spans())
    output_columns = {
        "n_bytes": F.octet_length(utf8()).cast("bigint"),
        "n_removed": covered_bytes(removed_spans),
        "removed_spans": removed_spans,
        "kept_bytes": bytes_outside(removed_spans),
        "text": text_outside(removed_spans),
    }
    return joined.withColumns(output_columns).drop(id_col, digest_col, spans_col)


def choose_splitters(
    texts: DataFrame, layout: SuffixLayout, suffixes_per_bucket: int
) -> DataFrame:
    """Return a `key` column of splitters that partition the suffixes into buckets of up to roughly the given size.

    If there are more tasks than full buckets, the bucket size is reduced and the sampling rate raised to match.
    """
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_tasks = get_task_count(texts.sparkSession)
    step = max(
        1,
        min(suffixes_per_bucket, n_bytes // layout.length // n_tasks)
        // SAMPLES_PER_BUCKET,
    )
    sample = materialize(
        texts.mapInArrow(partial(_sample_keys, layout, step), "key binary"),
        "suffix-sample",
    )
    stride = max(1, min(suffixes_per_bucket // step, sample.count() // n_tasks))
    return materialize(_take_every_nth_key(sample, stride), "splitters")


def get_range_boundaries(
    splitters: DataFrame, layout: SuffixLayout, buckets_per_range: int = 1
) -> np.ndarray:
    """Return the sorted splitters that separate ranges of at most `buckets_per_range` buckets."""
    return layout.sorted_keys(
        _take_every_nth_key(splitters, buckets_per_range).toArrow()["key"].to_pylist()
    )[1:]


def _take_every_nth_key(keys: DataFrame, stride: int) -> DataFrame:
    """Sort the keys on the cluster and take every `stride`-th key of each partition, starting with the first."""
    row_index = F.monotonically_increasing_id() - F.shiftleft(
        F.spark_partition_id().cast("bigint"), 33
    )
    return (
        keys.orderBy("key")
        .withColumn("place", row_index)
        .where(F.col("place") % stride == 0)
        .select("key")
    )


def _find_repeated_spans(
    documents: DataFrame,
    layout: SuffixLayout,
    suffixes_per_bucket: int,
    passes: int,
    max_ranges: int,
) -> DataFrame:
    """Return the `doc_id`, `digest` and merged `spans` of each document that contains a repeated passage."""
    texts = documents.select(
        F.col("doc_id").cast("bigint"),
        text_digest().alias("digest"),
        utf8().alias("text"),
    )
    texts = texts.where(
        F.col("doc_id").isNotNull() & (F.octet_length("text") >= layout.length)
    )
    splitters = choose_splitters(texts, layout, suffixes_per_bucket)
    candidates = reduce(
        DataFrame.union, _search_in_passes(texts, layout, splitters, passes, max_ranges)
    )

    within_buckets = candidates.where(F.col("window").isNull())
    at_boundaries = candidates.where(F.col("window").isNotNull())
    earliest = materialize(
        at_boundaries.groupBy("window").agg(F.min("doc_id").alias("earliest")),
        "boundary-windows",
    )
    across_buckets = lookup_join(at_boundaries, earliest, ["window"]).where(
        F.col("doc_id") > F.col("earliest")
    )

    repeats = within_buckets.unionByName(across_buckets.drop("earliest")).groupBy(
        "doc_id", "digest"
    )
    doc_spans = repeats.agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return materialize(
        doc_spans.withColumn("spans", merge_span_column(F.col("spans"))),
        "repeated-spans",
        free_shuffles=True,
    )


def _search_in_passes(
    texts: DataFrame,
    layout: SuffixLayout,
    splitters: DataFrame,
    passes: int,
    max_ranges: int,
) -> Iterator[DataFrame]:
    """Run `find_repeats` on all buckets, yielding one materialized DataFrame per pass."""
    buckets_per_range = max(1, math.ceil(splitters.count() / max_ranges))
    edges = texts.sparkSession.sparkContext.broadcast(
        get_range_boundaries(splitters, layout, buckets_per_range)
    )
    pass_bounds = sorted(
        {
            (len(edges.value) + 1) * pass_index // passes
            for pass_index in range(passes + 1)
        }
    )
    for ranges in map(range, pass_bounds, pass_bounds[1:]):
        packed = texts.mapInArrow(
            partial(_partition_suffixes, layout, edges, ranges), PACKED_SUFFIX_SCHEMA
        )
        packed = packed.union(
            splitters.mapInArrow(
                partial(_partition_splitters, layout, edges, ranges),
                PACKED_SUFFIX_SCHEMA,
            )
        )
        shuffled = packed.repartitionById(len(ranges), F.col("bucket") - ranges.start)
        if buckets_per_range > 1:
            # Spark's sorts spill to disk, so a range may be far larger than a task's memory.
            bucketed = shuffled.sortWithinPartitions("size").mapInArrow(
                partial(_split_range_into_buckets, layout), PACKED_SUFFIX_SCHEMA
            )
            shuffled = bucketed.sortWithinPartitions("bucket")
        yield materialize(
            shuffled.mapInArrow(partial(_search, layout), _REPEATS_SCHEMA),
            "repeats",
            free_shuffles=True,
        )


def _sample_keys(
    layout: SuffixLayout, step: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the range keys of about one in `step` suffixes, sampled by a hash of document id and position."""
    for batch in batches:
        for anchors in find_anchors(batch, layout):
            hashes = (
                anchors.doc_id.view(np.uint64) * GOLDEN_RATIO_64
                ^ anchors.position.view(np.uint64)
            ) * GOLDEN_RATIO_64
            keys = anchors.take((hashes >> 32) % step == 0).range_keys(layout)
            yield pa.record_batch(
                {
                    "key": binary_array(
                        keys.view(np.uint8), np.arange(len(keys) + 1) * keys.itemsize
                    )
                }
            )


def _partition_suffixes(
    layout: SuffixLayout,
    edges: Broadcast,
    ranges: range,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Assign each suffix to a range and pack those in `ranges` for the shuffle."""

    def assign_ranges() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            for anchors in find_anchors(batch, layout):
                range_ids = np.searchsorted(
                    edges.value, anchors.range_keys(layout), "right"
                )
                selected = np.flatnonzero(
                    (range_ids >= ranges.start) & (range_ids < ranges.stop)
                )
                yield range_ids[selected], anchors.take(selected).records(layout)

    yield from pack_suffixes(assign_ranges())


def _partition_splitters(
    layout: SuffixLayout,
    edges: Broadcast,
    ranges: range,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pack_splitters(
            layout.sorted_keys(batch["key"].to_pylist()), edges.value, ranges
        )


def _split_range_into_buckets(
    layout: SuffixLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Partition one range's suffixes into buckets. Splitter rows must come first in the input."""
    splitters = layout.sorted_keys([])

    def assign_buckets() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        nonlocal splitters
        for batch in batches:
            new_splitters, records = unpack_suffixes(batch.to_pylist(), layout)
            splitters = np.union1d(splitters, layout.sorted_keys(new_splitters))
            keys = layout.keys(
                records["content"][:, : layout.lead],
                records["doc_id"],
                records["position"],
            )
            yield np.searchsorted(splitters, keys, "right"), records

    yield from pack_suffixes(assign_buckets())
    yield pack_splitters(splitters, splitters, range(len(splitters) + 1))


def _search(
    layout: SuffixLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find the repeats in each bucket of a partition. Each bucket's rows must be contiguous."""
    for _, rows in groupby(
        chain.from_iterable(batch.to_pylist() for batch in batches),
        itemgetter("bucket"),
    ):
        splitters, records = unpack_suffixes(rows, layout)
        if len(records):
            yield from find_repeats(
                records, [key[: layout.lead] for key in splitters], layout
            )
