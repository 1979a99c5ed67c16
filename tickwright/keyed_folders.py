"""Read and write text or JSON Lines partitioned by a high-cardinality key, with one subfolder per value.

On a mounted file system, Hadoop spawns a `chmod` process for every folder, file and checksum unless
its native library is installed, and Spark then commits and lists all files centrally. This overhead
dominates for small files, so on mounted file systems the tasks access the files directly. Other
file systems use Spark's writer and reader with the same layout.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import Literal

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.functions.payloads import LOSSLESS_JSON_OPTIONS
from tickwright.session import scoped_settings, get_task_count
from tickwright.storage import Folder, get_listing_settings, generate_unique_name

_EXTENSIONS = {"text": "txt", "json": "json"}
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_ROWS_PER_BATCH = 10_000


def write_partitioned_lines(
    df: DataFrame, path: str, key: str, file_format: Literal["text", "json"]
) -> None:
    """Append each row as a line in the partition folder `<key>=<value>`. Key values must be valid in file names.

    Small partitions get one file, and large ones are split across tasks. Each file is written atomically,
    and a retried task overwrites its own files. Text format requires exactly one non-key column, with no nulls.
    """
    rebalanced = df.hint("rebalance", key)
    root = Folder(df.sparkSession, path).mounted_path()
    if root is None:
        rebalanced.write.save(path, file_format, "append", key, **LOSSLESS_JSON_OPTIONS)
        return
    file_prefix = generate_unique_name("part")
    extension = _EXTENSIONS[file_format]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_context = TaskContext.get()
        file_name = f"{file_prefix}-{task_context.partitionId():05d}.{extension}"
        keyed_lines = (
            row
            for batch in batches
            for row in zip(batch[0].to_pylist(), batch[1].to_pylist())
        )
        for value, group in groupby(keyed_lines, itemgetter(0)):
            folder = f"{root}/{key}={_NULL_PARTITION_VALUE if value is None else value}"
            temp_path = f"{folder}/.{file_name}.{task_context.taskAttemptId()}"
            os.makedirs(folder, exist_ok=True)
            with open(temp_path, "wb") as file:
                file.writelines(text + b"\n" for _, text in group)
            os.replace(temp_path, f"{folder}/{file_name}")
        return iter(())

    fields = [F.col(f"`{name}`") for name in df.columns if name != key]
    line = (
        F.to_json(F.struct(*fields), LOSSLESS_JSON_OPTIONS)
        if file_format == "json"
        else fields[0]
    )
    os.makedirs(root, exist_ok=True)
    rebalanced.sortWithinPartitions(key).select(key, line.cast("binary")).mapInArrow(
        write, "nothing int"
    ).collect()


def read_partitioned_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines from the partition folders into a `value` column."""
    root = Folder(spark, path).mounted_path()
    if root is None:
        with scoped_settings(spark, get_listing_settings(spark)):
            return coalesce_small_files(spark.read.text(path, recursiveFileLookup=True))
    root_df = spark.range(1, numPartitions=1).select(F.lit(root).cast("binary"))
    folders = _flat_map_paths(root_df, _list_visible_entries).repartition(
        get_task_count(spark), "value"
    )
    # Repartition again to spread the files of a skewed key across tasks.
    files = _flat_map_paths(folders, _list_visible_entries).repartition(
        get_task_count(spark), "value"
    )
    return _flat_map_paths(files, _read_lines).select(F.col("value").cast("string"))


def coalesce_small_files(df: DataFrame) -> DataFrame:
    """Coalesce a small-file scan to avoid tiny tasks, since Spark adds megabytes of open cost per file."""
    return df.coalesce(
        max(
            get_task_count(df.sparkSession),
            df.sparkSession.sparkContext.defaultParallelism,
        )
    )


def _list_visible_entries(folder: bytes) -> Iterator[bytes]:
    with os.scandir(folder) as entries:
        yield from (
            entry.path for entry in entries if not entry.name.startswith((b"_", b"."))
        )


def _read_lines(name: bytes) -> Iterator[bytes]:
    with open(name, "rb") as file:
        yield from (line.removesuffix(b"\n") for line in file)


def _flat_map_paths(
    paths: DataFrame, func: Callable[[bytes], Iterator[bytes]]
) -> DataFrame:
    def flat_map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = (
            value
            for batch in batches
            for path in batch[0].to_pylist()
            for value in func(path)
        )
        while chunk := list(islice(values, _ROWS_PER_BATCH)):
            yield pa.record_batch({"value": pa.array(chunk, pa.binary())})

    return paths.mapInArrow(flat_map_batches, "value binary")
