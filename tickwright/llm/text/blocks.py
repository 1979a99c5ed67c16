"""Utilities for processing texts with NumPy in size-bounded blocks.

Texts are passed as UTF-8 bytes, with null treated as empty. A text is never split across blocks, so
task memory scales with `BLOCK_BYTES` or the longest text, regardless of partition size.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

BLOCK_BYTES = 2 * 1024 * 1024

# Spark's defaults suit short rows. With documents they produce batches of tens of megabytes, and each
# task holds several copies: on-heap, off-heap and in the Python worker.
BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(BLOCK_BYTES * 15 // 16),
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def use_small_batches(spark: SparkSession) -> None:
    """Apply any `BATCH_SETTINGS` not already set on the session. They stay in effect because evaluation is lazy."""
    for name, value in BATCH_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def utf8(column: str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def text_digest() -> Column:
    """Hash the text to distinguish different texts that share a `doc_id`."""
    return F.hash(utf8())


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing columns of the same names."""
    temp_col = temp_column_name()
    df = rows.withColumn(temp_col, struct)
    return df.withColumns(
        {name: df[temp_col][name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def apply_block_udf(
    block_fn: Callable[[pa.Array], Mapping[str, object]], fields: str, *columns: Column
) -> Column:
    """Apply `block_fn` to blocks of `columns` and return a struct column. The first column must be binary.

    `fields` is the output schema as a DDL string, and `block_fn` must return one array per field.
    """
    schema = StructType.fromDDL(fields)
    arrow_type = to_arrow_type(schema)

    def process_batch(*arrays: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        for rows in block_slices(arrays[0]):
            values = block_fn(*(array[rows] for array in arrays))
            children = [
                pa.array(values[field.name], field.type) for field in arrow_type
            ]
            results.append(
                pa.StructArray.from_arrays(children, fields=list(arrow_type))
            )
        return pa.concat_arrays(results)

    # Mark the UDF nondeterministic so the optimizer doesn't evaluate it again for a filter on one of its fields.
    return F.arrow_udf(process_batch, schema).asNondeterministic()(*columns)


def block_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of texts totaling at most `BLOCK_BYTES`. An oversized text gets its own slice."""
    _, offsets = flatten_bytes(texts)
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + BLOCK_BYTES, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes, and the offsets of each text's start and the final end."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `sizes`."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start
