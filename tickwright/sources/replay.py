"""Replay recorded rows as a stream ordered by one column.

Jobs that use a watermark or publish in order need ordered input, which a table's files don't
guarantee. The rows are therefore range-partitioned into staging files once, and Spark's file
source reads those in bounded micro-batches.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.session import get_task_count
from tickwright.storage import Folder, get_shared_folder, generate_unique_name

# An entire micro-batch may be in the state store at once, so this bounds the state size per partition.
ROWS_PER_TASK_AND_BATCH = 250_000

_MIN_FILE_FRACTION = 0.1


def stream_in_order(
    df: DataFrame,
    order_by: str = "received_at",
    rows_per_task: int | None = None,
    staging_path: str | None = None,
) -> DataFrame:
    """Replay `df` as a stream whose `order_by` values never decrease from one micro-batch to the next.

    Resuming the stream requires a persistent `staging_path`; rows already staged there are reused.
    """
    spark = df.sparkSession
    task_count = get_task_count(df.sparkSession)
    row_count = df.count()
    rows_per_task = rows_per_task or ROWS_PER_TASK_AND_BATCH
    batch_count = max(2, math.ceil(row_count / (rows_per_task * task_count)))
    files_per_batch = min(
        task_count,
        max(
            1, math.ceil(row_count / (batch_count * rows_per_task * _MIN_FILE_FRACTION))
        ),
    )

    staging = Folder(
        spark, staging_path or get_shared_folder(spark).make_temporary("ordered")
    )
    if not staging.has("rows"):
        temp_name = generate_unique_name("draft")
        df.repartitionByRange(batch_count * files_per_batch, order_by).write.parquet(
            staging / temp_name
        )
        staging.date_in_name_order(temp_name)
        staging.promote(temp_name, "rows")
    return (
        spark.readStream.schema(df.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(staging / "rows")
    )


def create_aligned_streams(
    *feeds: DataFrame, column: str = "received_at"
) -> list[DataFrame]:
    """Return an ordered stream for each feed, with micro-batch boundaries aligned on `column`.

    If replayed independently, a smaller feed would run ahead and be buffered entirely in the state of
    a job that joins it to a larger one. Columns with the same name must have the same type.
    """
    tagged_feeds = (
        feed.withColumn("_feed", F.lit(index)) for index, feed in enumerate(feeds)
    )
    stream = stream_in_order(
        reduce(lambda acc, df: acc.unionByName(df, True), tagged_feeds), column
    )
    return [
        stream.where(F.col("_feed") == index).select(feed.columns)
        for index, feed in enumerate(feeds)
    ]
