"""Folders on the cluster's file system, and the shared work area named by spark.checkpoint.dir."""

from __future__ import annotations

import tempfile
import time
import uuid
from contextlib import nullcontext
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tickwright.session import is_single_process, scoped_settings

SHARED_FOLDER_KEY = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class Folder:
    """Manage the entries and small marker files of a folder on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._new_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def mounted_path(self) -> str | None:
        """Return the folder's local path, or None if it is only accessible through Hadoop."""
        uri = self._fs.makeQualified(self._new_path(self.path)).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def has(self, name: str) -> bool:
        """Return whether a file or subfolder with this name exists."""
        return self._fs.exists(self._at(name))

    def has_folder(self, name: str) -> bool:
        """Return whether a subfolder with this name exists."""
        return self._fs.isDirectory(self._at(name))

    def names(self, subfolder: str) -> list[str]:
        """Return the sorted names of a subfolder's non-hidden entries, or an empty list if it doesn't exist."""
        if not self.has(subfolder):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._at(subfolder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make(self, subfolder: str) -> str:
        """Create a subfolder if it is missing and return its path."""
        self._fs.mkdirs(self._at(subfolder))
        return self / subfolder

    def make_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = generate_unique_name(prefix)
        path = self.make(name)
        self._fs.deleteOnExit(self._at(name))
        return path

    def promote(self, staging_name: str, name: str) -> None:
        """Atomically rename a staged file or folder to its final name, which must not already exist."""
        if self.has(name):
            raise FileExistsError(self / name)
        if not self._fs.rename(self._at(staging_name), self._at(name)):
            raise OSError(f"could not rename {self / staging_name} to {self / name}")

    def date_in_name_order(self, subfolder: str) -> None:
        """Set increasing modification times in file name order, so file streams read the files in that order."""
        for mtime_ms, name in enumerate(
            self.names(subfolder), start=int(time.time() * 1000)
        ):
            file_path = self._at(f"{subfolder}/{name}")
            self._fs.setTimes(file_path, mtime_ms, -1)
            if self._fs.getFileStatus(file_path).getModificationTime() != mtime_ms:
                raise OSError(
                    f"the file system of {self.path} doesn't keep modification times"
                )

    def read_text(self, name: str) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small UTF-8 file atomically."""
        parent, separator, _ = name.rpartition("/")
        staging_name = f"{parent}{separator}{generate_unique_name('_draft')}"
        stream = self._fs.create(self._at(staging_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.promote(staging_name, name)

    def _at(self, name: str):
        return self._new_path(self / name)


def generate_unique_name(prefix: str) -> str:
    """Return a file name that starts with `prefix` and is unique across runs."""
    return f"{prefix}-{uuid.uuid4().hex[:16]}"


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the working directory shared by all executors.

    If none is configured, a local session falls back to a temporary folder. A cluster has no fallback,
    even on one machine, because its executors would each write to their own disk.
    """
    path = (
        spark.conf.get(SHARED_FOLDER_KEY, None) or spark.sparkContext.getCheckpointDir()
    )
    if not path:
        if not is_single_process(spark):
            raise ValueError(
                f"set {SHARED_FOLDER_KEY} to a folder that all executors share"
            )
        path = _get_local_temp_folder()
    return Folder(spark, path)


def create_work_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a unique folder in the shared working directory for one run's outputs and checkpoints."""
    return Folder(spark, get_shared_folder(spark) / generate_unique_name(prefix))


def materialize(df: DataFrame, prefix: str, free_shuffles: bool = False) -> DataFrame:
    """Write a DataFrame to the shared working directory as Parquet and read it back.

    This truncates the lineage in a way that survives executor loss and enables column pruning
    downstream. The files are deleted when the application exits. With `free_shuffles`, Spark
    removes the write's shuffle files as soon as it succeeds instead of deferring the cleanup.
    """
    spark = df.sparkSession
    path = f"{get_shared_folder(spark).make_temporary(prefix)}/rows"
    with (
        scoped_settings(spark, _SHUFFLE_CLEANUP_SETTINGS)
        if free_shuffles
        else nullcontext()
    ):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def get_listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that limit partition discovery to one task per core instead of one per folder."""
    num_cores = spark.sparkContext.defaultParallelism
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_cores)}


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="tickwright-")
