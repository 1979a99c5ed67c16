"""An append-only, file-based log of atomically committed batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickwright.storage import Folder, generate_unique_name


class BatchLog:
    """A log of Parquet batches that share one schema. Appends are idempotent by batch name."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema
        self._batches = self._folder.make("batches")

    def append(self, df: DataFrame, batch_name: str | None = None) -> None:
        """Append a batch unless `batch_name` is already committed. Unnamed batches are always appended."""
        batch_path = f"batches/{batch_name or generate_unique_name('batch')}"
        if not self._folder.has(batch_path):
            staging_path = f"drafts/{generate_unique_name('batch')}"
            df.write.parquet(self._folder / staging_path)
            self._folder.promote(staging_path, batch_path)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self._spark.read.schema(self._schema).parquet(
            self._batches, recursiveFileLookup=True
        )

    def stream(self) -> DataFrame:
        """Read all batches as a stream, starting from the earliest."""
        return self._spark.readStream.schema(self._schema).parquet(
            self._batches, recursiveFileLookup=True
        )
