"""Reader for the archive, which stores each recorded feed as a Parquet file or folder named `<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.schemas import ARCHIVE_TABLE_SCHEMAS
from tickwright.session import get_task_count
from tickwright.sources.quote_files import restore_quote_files
from tickwright.storage import Folder, get_shared_folder

_BYTES_PER_TASK_AND_BATCH = 512 * 1024 * 1024


class Archive:
    """Reads recorded feeds in batch or streaming mode, using the schemas in `ARCHIVE_TABLE_SCHEMAS`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)

    def table(self, name: str) -> DataFrame:
        """Read a recorded feed as a batch DataFrame."""
        return self.spark.read.schema(ARCHIVE_TABLE_SCHEMAS[name]).parquet(
            self._folder / f"{name}.parquet"
        )

    def stream(self, name: str, single_batch: bool = False) -> DataFrame:
        """Read a recorded feed as a file stream, with no ordering guarantee.

        Micro-batches are sized to the cluster. Set `single_batch` if the consumer needs all pending rows at once.
        """
        reader = self.spark.readStream.schema(ARCHIVE_TABLE_SCHEMAS[name])
        if not single_batch:
            reader = reader.option(
                "maxBytesPerTrigger",
                _BYTES_PER_TASK_AND_BATCH * get_task_count(self.spark),
            )
        basename = f"{name}.parquet"
        # The file stream source requires a directory or a glob, so match a single file with a glob.
        return reader.parquet(
            self._folder
            / (basename if self._folder.has_folder(basename) else f"{{{basename}}}")
        )

    def delivery_folder(self) -> str:
        """Restore archived quote files to a temporary folder that lasts until the application exits; return its path."""
        path = get_shared_folder(self.spark).make_temporary("deliveries")
        restore_quote_files(self.table("quote_files"), path)
        return path

    def messages(self, *topics: str) -> DataFrame:
        """Read the recorded messages for `topics` (all by default) in the topic message schema."""
        return _log_to_messages(self.table("topic_messages"), topics)

    def message_stream(self, *topics: str) -> DataFrame:
        """Stream the recorded messages for `topics` (all by default) in the topic message schema."""
        return _log_to_messages(self.stream("topic_messages"), topics)


def _log_to_messages(log_df: DataFrame, topics: tuple[str, ...]) -> DataFrame:
    filtered_df = log_df.where(F.col("topic").isin(*topics)) if topics else log_df
    renamed_df = filtered_df.withColumnsRenamed(
        {"msg_key": "key", "msg_value": "value"}
    )
    return renamed_df.withColumn("headers", F.lit(None).cast("map<string, string>"))
