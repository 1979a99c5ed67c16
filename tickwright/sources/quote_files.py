"""Readers for raw stock quotes from a folder of multi-line JSON files or from in-memory records.

Files are discovered recursively. If the name of a file or its parent folder starts with
`file_id=<n>`, that number is its sort key; otherwise its modification time is used.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickwright.keyed_folders import coalesce_small_files, write_partitioned_lines
from tickwright.schemas import QUOTE_FIELDS, RAW_QUOTE_SCHEMA, from_wire_names
from tickwright.session import scoped_settings
from tickwright.sources.json_array import read_json_array
from tickwright.storage import get_listing_settings


def read_quote_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per delivered file, with `file_id`, `file_path` and the full `file_text`.

    Files are read whole and parsed later because Spark's multi-line JSON reader can't number the
    records in a file, rejects a file with a single null record and accepts one with trailing garbage.

    The text reader has high per-file overhead, so it is used only when a file may be compressed.
    """
    with scoped_settings(spark, get_listing_settings(spark)):
        files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
        if files.where(
            ~F.col("_metadata.file_name").rlike(r"\.(json|txt)\z")
        ).isEmpty():
            return _with_file_ids(
                files.withColumn("value", F.col("content").cast("string"))
            )
        return _with_file_ids(
            spark.read.text(path, wholetext=True, recursiveFileLookup=True)
        )


def stream_quote_files(
    spark: SparkSession, path: str, files_per_batch: int = 100_000
) -> DataFrame:
    """Stream the same rows as `read_quote_files`, reading each file once as it arrives."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return _with_file_ids(reader.text(path, wholetext=True, recursiveFileLookup=True))


def restore_quote_files(files: DataFrame, path: str) -> None:
    """Write each archived (`file_id`, `file_text`) row to the delivery folder as a separate file."""
    text_df = files.select(
        "file_id", F.coalesce("file_text", F.lit("")).alias("file_text")
    )
    write_partitioned_lines(text_df, path, "file_id", "text")


def read_large_quote_file(spark: SparkSession, path: str) -> DataFrame:
    """Read raw quotes from a single JSON array file of any size, adding `file_path` and a 1-based `record_no`."""
    records = read_json_array(spark, path, RAW_QUOTE_SCHEMA)
    return from_wire_names(records, QUOTE_FIELDS).withColumn("file_path", F.lit(path))


def scan_quotes(
    spark: SparkSession,
    path: str,
    schema: StructType | None = RAW_QUOTE_SCHEMA,
    multi_line: bool = True,
) -> DataFrame:
    """Read raw quotes with Spark's built-in JSON reader, for well-formed files too large to load as one value.

    With `schema=None`, the schema is inferred in an extra pass and unknown fields are kept. With
    `multi_line=False`, files are read as JSON Lines, which Spark can also split across tasks.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    records = reader.json(
        path, multiLine=multi_line, primitivesAsString=True, mode="FAILFAST"
    )
    missing_columns = {
        field: F.lit(None).cast("string")
        for field in QUOTE_FIELDS.values()
        if field not in records.columns
    }
    return from_wire_names(records.withColumns(missing_columns), QUOTE_FIELDS)


def quotes_from_records(
    spark: SparkSession, records: Iterable[Mapping[str, str | None]]
) -> DataFrame:
    """Build raw quotes with a sequential `quote_id` from a few in-memory records, such as manual corrections."""
    rows = [
        (quote_id, *(record.get(field) for field in QUOTE_FIELDS.values()))
        for quote_id, record in enumerate(records, start=1)
    ]
    return spark.createDataFrame(
        rows,
        ", ".join(["quote_id bigint", *(f"{name} string" for name in QUOTE_FIELDS)]),
    )


def _with_file_ids(text_df: DataFrame) -> DataFrame:
    file_path = F.col("_metadata.file_path")
    id_from_path = F.regexp_extract(
        file_path, r"/file_id=(-?\d+)[^/]*(/[^/]+)?$", 1
    ).try_cast("bigint")
    file_id = F.coalesce(
        id_from_path, F.unix_micros("_metadata.file_modification_time")
    )
    files = text_df.select(
        file_id.alias("file_id"),
        file_path.alias("file_path"),
        F.col("value").alias("file_text"),
    )
    return coalesce_small_files(files)
