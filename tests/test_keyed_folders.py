"""Tests for exports and deliveries partitioned by high-cardinality keys, on mounted and Hadoop file systems."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.compare import collect_sorted_tuples
from tickwright.jobs.quote_loading import export_by_company, read_company_export
from tickwright.keyed_folders import read_partitioned_lines, write_partitioned_lines
from tickwright.sinks.table import KeyedJsonTable, Table
from tickwright.sources.quote_files import (
    quotes_from_records,
    read_quote_files,
    restore_quote_files,
)
from tickwright.storage import generate_unique_name


@pytest.fixture(params=["mounted", "hadoop"])
def path(request, spark, tmp_path) -> str:
    if request.param == "mounted":
        return str(tmp_path / "new folder")
    mount_table = generate_unique_name("store")
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./top", tmp_path.as_uri()
    )
    return f"viewfs://{mount_table}/top/new folder"


def _small_task_count(spark) -> int:
    return max(4, spark.sparkContext.defaultParallelism)


def test_read_task_count_stays_bounded_with_many_companies(
    spark, tmp_path, path, setting
):
    setting("spark.sql.files.maxPartitionBytes", "4m")
    companies = sorted(f"C{i}" for i in range(5 * _small_task_count(spark)))
    export_by_company(
        quotes_from_records(
            spark, [{"company": name, "Low": "-Infinity"} for name in companies]
        ),
        path,
    )
    exported_df = read_company_export(spark, path)
    assert collect_sorted_tuples(exported_df, "company", "low_price") == [
        (name, float("-inf")) for name in companies
    ]
    assert exported_df.rdd.getNumPartitions() <= _small_task_count(spark)
    assert sorted(file.parent.name for file in tmp_path.rglob("dataset=*/*.json")) == [
        f"dataset={name}" for name in companies
    ]


def test_read_task_count_stays_bounded_with_many_quote_files(spark, path, setting):
    setting("spark.sql.files.maxPartitionBytes", "4m")
    files = [
        (file_id, f"[\r\n{file_id}]")
        for file_id in range(-1, 5 * _small_task_count(spark))
    ]
    restore_quote_files(
        spark.createDataFrame(files, "file_id bigint, file_text string"), path
    )
    restored_df = read_quote_files(spark, path)
    assert collect_sorted_tuples(restored_df, "file_id", "file_text") == [
        (file_id, f"{text}\n") for file_id, text in files
    ]
    assert restored_df.rdd.getNumPartitions() <= _small_task_count(spark)


def test_skewed_key_is_written_by_multiple_tasks(spark, tmp_path, path, setting):
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    df = spark.range(0, 4000, 1, 8).selectExpr(
        "least(id, 1) AS key", "md5(hex(id)) AS text"
    )
    write_partitioned_lines(df, path, "key", "text")
    assert len(list(tmp_path.rglob("key=1/*.txt"))) > 1
    assert collect_sorted_tuples(
        read_partitioned_lines(spark, path)
    ) == collect_sorted_tuples(df, "text")


def test_failed_overwrite_preserves_data_and_empty_overwrite_clears_it(spark, path):
    table = KeyedJsonTable(spark, path, "key")
    df = spark.range(3).withColumn("key", F.col("id"))
    table.replace(df)
    with pytest.raises(PySparkException):
        table.replace(df.where(F.assert_true(F.col("id") < 2).isNull()))
    assert collect_sorted_tuples(table.read()) == [(0,), (1,), (2,)]
    table.replace(df.limit(0))
    assert collect_sorted_tuples(table.read()) == []


def test_keyed_json_table_reads_and_overwrites_existing_partitioned_table(
    spark, tmp_path
):
    df = spark.range(3).withColumn("key", F.col("id"))
    table = KeyedJsonTable(spark, tmp_path, "key")
    Table(spark, tmp_path, partition_by="key", file_format="json").replace(df)
    (first_write_dir,) = (tmp_path / "data").iterdir()
    assert (collect_sorted_tuples(table.read()), table.superseded_folders()) == (
        [(0,), (1,), (2,)],
        [],
    )
    table.replace(df)
    assert list(map(Path, table.superseded_folders())) == [first_write_dir]
