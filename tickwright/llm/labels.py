"""Document label cleaning and fold assignment for train/holdout splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(fold: int, folds: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `folds`, equals `fold`; false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def clean_binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one row per labelled `doc_id`, with `good` true for label 1 and false for label 0.

    Other label values, null ids and documents with conflicting labels are dropped.
    """
    label = F.col(label_col).cast("int")
    valid_labels = labels.where(F.col("doc_id").isNotNull() & label.isin(0, 1))
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min(label).alias("lowest"), F.max(label).alias("highest")
    )
    return label_ranges.where(F.col("lowest") == F.col("highest")).select(
        "doc_id", (F.col("lowest") == 1).alias("good")
    )
