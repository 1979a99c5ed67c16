"""Convert daily changes to and from a company-by-date matrix, with NaN for missing values."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.archives import query
from tickwright.plans.catalog import with_cleaned_feeds


def build_change_matrix(archive_dir: str) -> tuple[list[str], list[date], np.ndarray]:
    """Return an archive's companies, dates and daily change matrix, computed without Spark."""
    changes = query(
        archive_dir, with_cleaned_feeds("SELECT * FROM daily_changes")
    ).to_pandas()
    pivoted = changes.pivot(index="company", columns="quote_date", values="change")
    return list(pivoted.index), list(pivoted.columns), pivoted.to_numpy()


def matrix_to_changes_df(spark: SparkSession, matrix: np.ndarray) -> DataFrame:
    """Convert a matrix to a DataFrame of daily changes for companies C000, C001, etc. on consecutive dates."""
    rows, columns = np.nonzero(~np.isnan(matrix))
    changes = {
        "company": [f"C{row:03}" for row in rows],
        "quote_date": [
            date(2024, 1, 1) + timedelta(days=int(column)) for column in columns
        ],
        "change": matrix[rows, columns],
    }
    return spark.createDataFrame(pa.table(changes))
