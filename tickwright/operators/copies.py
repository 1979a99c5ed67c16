"""Map-side deduplication of a stream before a shuffle."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def drop_duplicates_within_batches(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row per key within each Arrow batch of a few thousand rows.

    A batch `distinct` already deduplicates map-side, but a streaming `dropDuplicates` or join shuffles
    every row, so a hot key would overload one state store. Duplicates across Arrow batches are left
    for those operators to remove.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "_row", pa.array(np.arange(len(batch)))
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(np.sort(first_indices["_row_min"]))

    return df.mapInArrow(deduplicate_batches, df.schema)
