"""Monitoring sinks that print streaming micro-batches to the console."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickwright.sinks.journal import BatchLog


class ConsoleMonitor:
    """A sink that prints the first rows of each batch without storing any data."""

    def __init__(self, num_rows: int = 5):
        self._shown_rows = num_rows

    def append(self, df: DataFrame, batch_name: str | None = None) -> None:
        """Print the first rows of a batch."""
        df.show(self._shown_rows, truncate=80)


class Monitor(ConsoleMonitor):
    """A console monitor that also writes each full batch to a batch log."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        num_rows: int = 5,
    ):
        super().__init__(num_rows)
        self._journal = BatchLog(spark, path, schema)

    def append(self, df: DataFrame, batch_name: str | None = None) -> None:
        super().append(df)
        self._journal.append(df, batch_name)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self._journal.read()
