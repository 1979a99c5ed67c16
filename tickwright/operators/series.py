"""Daily time series stored as one row per instrument, for NumPy calculations on executors.

A series has at most one value per day, so its length is bounded by the date range regardless of
how many rows the instrument had in the feed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_MATRIX_CELLS = 4_000_000


def collect_series(rows: DataFrame, key: str, day: str, value: str) -> DataFrame:
    """Collect `days` (ascending epoch days) and `values` arrays per key. Input must be unique by key and day."""
    point = F.struct(F.unix_date(day).alias("day"), F.col(value).alias("value"))
    points_df = rows.groupBy(key).agg(
        F.sort_array(F.collect_list(point)).alias("points")
    )
    return points_df.select(
        key, F.col("points.day").alias("days"), F.col("points.value").alias("values")
    )


def split_into_blocks(
    batches: Iterable[pa.RecordBatch], max_series: int = 10_000
) -> Iterator[pa.RecordBatch]:
    """Recursively halve batches to bound their matrix size, even if a few series are very long."""
    for batch in batches:
        num_cells = len(batch) * len(batch["days"].flatten().unique())
        if len(batch) > 1 and (len(batch) > max_series or num_cells > MAX_MATRIX_CELLS):
            yield from split_into_blocks(
                [batch[: len(batch) // 2], batch[len(batch) // 2 :]], max_series
            )
        elif len(batch):
            yield batch


def to_day_matrix(
    series: pa.RecordBatch | pa.Table, absent: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the batch's distinct days and a series-by-day matrix, with missing values set to `absent`."""
    days, lengths = _flatten(series["days"])
    unique_days, col_indices = np.unique(days, return_inverse=True)
    matrix = np.full((len(lengths), len(unique_days)), absent, dtype=float)
    matrix[np.repeat(np.arange(len(lengths)), lengths), col_indices] = _flatten(
        series["values"]
    )[0]
    return unique_days, matrix


def to_padded_matrix(
    series: pa.RecordBatch | pa.Table,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one left-aligned, zero-padded series per row, and a mask of the non-padding cells."""
    values, lengths = _flatten(series["values"])
    valid_mask = np.arange(lengths.max(initial=0)) < lengths[:, None]
    matrix = np.zeros(valid_mask.shape)
    matrix[valid_mask] = values
    return matrix, valid_mask


def _flatten(list_array: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    return list_array.flatten().to_numpy(), list_array.value_lengths().to_numpy()
