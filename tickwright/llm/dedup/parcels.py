"""Shuffle serialization for suffixes: each row holds a compressed batch of records for one bucket.

A row with size 0 is a splitter row, holding one splitter instead of suffixes. This lets a task read the
splitters within and bounding its range from its input, without needing those of the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from tickwright.llm.dedup.suffixes import SuffixLayout
from tickwright.llm.text.blocks import run_start_mask

PACKED_SUFFIX_SCHEMA = "bucket int, size bigint, records binary"

_ARROW_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "size": pa.int64(), "records": pa.binary()}
)
_MAX_BUFFERED_SUFFIXES = 200_000


def pack_suffixes(
    bucketed_suffixes: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Pack (bucket ids, suffix records) pairs into compressed rows, buffering a bounded number of records."""
    bucket_buffer, record_buffer = [], []
    for buckets, suffixes in bucketed_suffixes:
        bucket_buffer.append(buckets)
        record_buffer.append(suffixes.view(f"V{suffixes.itemsize}"))
        if sum(map(len, bucket_buffer)) >= _MAX_BUFFERED_SUFFIXES:
            yield _pack_by_bucket(
                np.concatenate(bucket_buffer), np.concatenate(record_buffer)
            )
            bucket_buffer, record_buffer = [], []
    if bucket_buffer:
        yield _pack_by_bucket(
            np.concatenate(bucket_buffer), np.concatenate(record_buffer)
        )


def pack_splitters(
    keys: np.ndarray, splitters: np.ndarray, buckets: range
) -> pa.RecordBatch:
    """Pack each key as a splitter row for the bucket containing it, or the two it separates, within `buckets`."""
    bucket_bounds = (
        np.searchsorted(splitters, keys, side).tolist() for side in ("left", "right")
    )
    rows = [
        {"bucket": bucket, "size": 0, "records": key}
        for key, first_bucket, last_bucket in zip(keys.tolist(), *bucket_bounds)
        for bucket in range(first_bucket, last_bucket + 1)
        if bucket in buckets
    ]
    return pa.RecordBatch.from_pylist(rows, _ARROW_SCHEMA)


def unpack_suffixes(
    packed_rows: Iterable[dict], layout: SuffixLayout
) -> tuple[list[bytes], np.ndarray]:
    """Deserialize packed rows into splitters and suffix records."""
    splitters = []
    records = bytearray()
    codec = pa.Codec("zstd")
    for row in packed_rows:
        if row["size"]:
            records += codec.decompress(row["records"], row["size"], asbytes=True)
        else:
            splitters.append(row["records"])
    return splitters, np.frombuffer(records, layout.record)


def _pack_by_bucket(buckets: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(buckets, kind="stable")
    group_starts = np.flatnonzero(run_start_mask(buckets[order]))
    groups = np.split(order, group_starts)[1:]
    codec = pa.Codec("zstd")
    packed = [
        codec.compress(records[indices].tobytes(), asbytes=True) for indices in groups
    ]
    sizes = [len(indices) * records.itemsize for indices in groups]
    return pa.record_batch(
        {"bucket": buckets[order[group_starts]], "size": sizes, "records": packed},
        _ARROW_SCHEMA,
    )
