"""Extract common factors from all companies' daily price changes using truncated SVD.

The change matrix A has one row per company (unbounded) and one column per date. Its leading
right singular vectors are computed by block Lanczos iteration: in each pass, tasks multiply a narrow block
of vectors by A^T A over their own partition, and the summed product extends the basis. Iteration stops
when the factors converge or the basis spans every date.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.feeds.quotes import QUOTE_KEY
from tickwright.operators.series import to_day_matrix, collect_series, split_into_blocks
from tickwright.session import cached

# Number of vectors broadcast and collected per iteration.
BLOCK_WIDTH = 128

_TOLERANCE = 1e-11


def compute_factor_loadings(changes: DataFrame, factor_count: int = 3) -> DataFrame:
    """Compute per-date loadings on the leading factors and each factor's share of the total sum of squares.

    Missing changes are treated as 0 and the data is not centered. Each factor's largest-magnitude loading is positive.
    """
    with cached(collect_series(changes, *QUOTE_KEY, "change")) as series:
        dates, sum_of_squares = _get_dates_and_sum_of_squares(series)
        eigenvalues, eigenvectors = (
            _leading_eigenpairs(series, dates, factor_count)
            if sum_of_squares
            else ([], [])
        )
    factors = {
        "factor_no": np.repeat(
            np.arange(1, len(eigenvectors) + 1, dtype=np.int32), len(dates)
        ),
        "quote_date": pa.array(np.tile(dates, len(eigenvectors)), pa.int32()).cast(
            pa.date32()
        ),
        "loading": np.ravel(
            [
                vector * np.sign(vector[np.abs(vector).argmax()])
                for vector in eigenvectors
            ]
        ),
        "explained_share": np.repeat(
            [eigenvalue / sum_of_squares for eigenvalue in eigenvalues], len(dates)
        ),
    }
    return changes.sparkSession.createDataFrame(pa.table(factors))


def _get_dates_and_sum_of_squares(series: DataFrame) -> tuple[np.ndarray, float]:
    """Return the sorted dates with at least one observation, and the sum of all squared changes."""
    observations = series.select(
        F.inline(F.arrays_zip("days", "values")).alias("day", "change")
    )
    daily_totals = (
        observations.groupBy("day")
        .agg(F.sum(F.col("change") ** 2).alias("squares"))
        .toArrow()
        .sort_by("day")
    )
    return daily_totals["day"].to_numpy(), daily_totals["squares"].to_numpy().sum()


def _leading_eigenpairs(
    series: DataFrame, dates: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the largest non-zero eigenvalues of A^T A and their eigenvectors as rows."""
    basis = product = np.empty((len(dates), 0))
    block = np.random.default_rng(0).normal(size=(len(dates), max(BLOCK_WIDTH, count)))
    while True:
        new_vectors = np.linalg.qr(np.hstack([basis, block]))[0][:, basis.shape[1] :]
        block = _gram_product(series, dates, np.ascontiguousarray(new_vectors))
        basis = np.hstack([basis, new_vectors])
        product = np.hstack([product, block])
        eigenvalues, coefficients = np.linalg.eigh(basis.T @ product)
        noise_floor = eigenvalues[-1] * len(dates) * 8 * np.finfo(float).eps
        top_indices = np.flatnonzero(eigenvalues > noise_floor)[::-1][:count]
        eigenvectors = basis @ coefficients[:, top_indices]
        residuals = np.linalg.norm(
            product @ coefficients[:, top_indices]
            - eigenvectors * eigenvalues[top_indices],
            axis=0,
        )
        if (
            basis.shape[1] == len(dates)
            or (residuals <= _TOLERANCE * eigenvalues[top_indices] + noise_floor).all()
        ):
            return eigenvalues[top_indices], eigenvectors.T


def _gram_product(
    series: DataFrame, dates: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Multiply A^T A by `basis` in a single pass over the company series."""
    broadcast_basis = series.sparkSession.sparkContext.broadcast(basis)

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = np.zeros_like(broadcast_basis.value)
        for block in split_into_blocks(batches):
            block_dates, matrix = to_day_matrix(block, absent=0.0)
            row_indices = np.searchsorted(dates, block_dates)
            product[row_indices] += matrix.T @ (
                matrix @ broadcast_basis.value[row_indices]
            )
        flat_indices = np.flatnonzero(product)
        yield pa.record_batch(
            {"cell": flat_indices, "part": product.flat[flat_indices]}
        )

    sums = (
        series.mapInArrow(multiply_partition, "cell bigint, part double")
        .groupBy("cell")
        .sum("part")
        .toArrow()
    )
    broadcast_basis.destroy()
    flat_indices, values = (column.to_numpy() for column in sums.columns)
    return np.bincount(flat_indices, values, basis.size).reshape(basis.shape)
