"""Tests for shared storage, transactional tables and batch logs."""

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.compare import collect_sorted_tuples
from tickwright.session import scoped_settings
from tickwright.sinks.journal import BatchLog
from tickwright.sinks.table import Table
from tickwright.storage import materialize, get_shared_folder

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 1, day) for day in (1, 2, 3))
STORED_ROWS = [("a", MONDAY, 1), ("b", MONDAY, 5), ("a", TUESDAY, 1)]


@pytest.fixture
def frame(spark):
    return lambda rows: spark.createDataFrame(rows, "key string, day date, version int")


@pytest.fixture
def table(spark, tmp_path, frame):
    table = Table(spark, tmp_path, partition_by="day")
    table.replace(frame(STORED_ROWS))
    return table


def _make_fake_session(
    spark, master: str, checkpoint_dir: str | None
) -> SimpleNamespace:
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir},
        sparkContext=sc,
        _jvm=spark._jvm,
        _jsc=spark._jsc,
    )


def test_shared_folder_uses_configured_checkpoint_dir(spark, tmp_path):
    assert get_shared_folder(
        _make_fake_session(spark, "yarn", str(tmp_path))
    ).path == str(tmp_path)


def test_shared_folder_falls_back_to_temp_dir_only_in_local_mode(spark):
    assert Path(
        get_shared_folder(_make_fake_session(spark, "local[2]", None)).path
    ).is_dir()
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            get_shared_folder(_make_fake_session(spark, master, None))


def test_materialized_dataframe_is_read_from_shared_folder(spark, frame):
    materialized_df = materialize(frame(STORED_ROWS), "example")
    assert collect_sorted_tuples(materialized_df) == sorted(STORED_ROWS)
    assert all(
        get_shared_folder(spark).path in path for path in materialized_df.inputFiles()
    )


def test_scoped_settings_are_restored_on_exit(spark):
    with scoped_settings(
        spark, {"spark.sql.shuffle.partitions": "99", "example.setting": "on"}
    ):
        assert spark.conf.get("example.setting") == "on"
    assert (
        spark.conf.get("spark.sql.shuffle.partitions"),
        spark.conf.get("example.setting", None),
    ) == ("4", None)


def test_replace_retains_old_files_and_keeps_earlier_snapshots_readable(table, frame):
    snapshot_df = table.read()
    table.replace(snapshot_df.where("key = 'b'"))
    assert (
        collect_sorted_tuples(table.read()),
        collect_sorted_tuples(snapshot_df),
    ) == ([STORED_ROWS[1]], sorted(STORED_ROWS))
    assert [Path(folder).name for folder in table.superseded_folders()] == [
        "day=2024-01-01",
        "day=2024-01-02",
    ]


def test_upsert_is_idempotent_and_rewrites_only_affected_partitions(table, frame):
    unaffected_files = {
        path for path in table.read().inputFiles() if "day=2024-01-02" in path
    }
    for _ in range(2):
        table.upsert(
            frame([("a", MONDAY, 2), ("b", MONDAY, 4), ("c", WEDNESDAY, 1)]),
            ["key", "day"],
            ["version"],
        )
        assert collect_sorted_tuples(table.read()) == [
            ("a", MONDAY, 2),
            ("a", TUESDAY, 1),
            ("b", MONDAY, 5),
            ("c", WEDNESDAY, 1),
        ]
    assert unaffected_files and unaffected_files <= set(table.read().inputFiles())


def test_upsert_without_order_columns_overwrites_existing_row(table, frame):
    table.upsert(frame([("b", MONDAY, 4)]), ["key", "day"])
    assert collect_sorted_tuples(table.read().where("key = 'b'")) == [("b", MONDAY, 4)]


def test_failed_merge_leaves_table_unchanged(table, frame):
    with pytest.raises(PySparkException):
        table.merge(
            frame(STORED_ROWS),
            lambda target_df, source_df: target_df.withColumn(
                "version", F.raise_error("lost").cast("int")
            ),
        )
    assert collect_sorted_tuples(table.read()) == sorted(STORED_ROWS)


def test_merge_fails_on_concurrent_commit_without_losing_rows(table, frame):
    def merge_with_concurrent_append(target_df, source_df):
        table.append(frame([("z", MONDAY, 1)]))
        return source_df

    with pytest.raises(FileExistsError):
        table.merge(frame([("a", MONDAY, 9)]), merge_with_concurrent_append)
    assert collect_sorted_tuples(table.read()) == sorted(
        [*STORED_ROWS, ("z", MONDAY, 1)]
    )


def test_partition_can_be_replaced_with_empty_dataframe(table, frame):
    table.replace_partitions(frame([]), even_if_empty=[MONDAY])
    assert collect_sorted_tuples(table.read()) == [STORED_ROWS[2]]


def test_json_table_preserves_rows_and_microseconds_across_commits(spark, tmp_path):
    table = Table(spark, tmp_path, file_format="json")
    timestamp = datetime(2024, 1, 1, 0, 0, 0, 123456)
    with pytest.raises(FileNotFoundError):
        table.read()
    for row_no in range(5):
        table.append(
            spark.createDataFrame(
                [(row_no, timestamp)], "`Row No` int, at timestamp_ntz"
            )
        )
    assert collect_sorted_tuples(table.read()) == [
        (row_no, timestamp) for row_no in range(5)
    ]


def test_batch_log_ignores_duplicate_and_failed_batches(spark, tmp_path):
    batch_log = BatchLog(spark, tmp_path, "id bigint")
    with pytest.raises(PySparkException):
        batch_log.append(
            spark.range(9).where(F.assert_true(F.col("id") < 8).isNull()), "first"
        )
    for batch_name in ("first", "first", None):
        batch_log.append(spark.range(1), batch_name)
    assert collect_sorted_tuples(batch_log.read()) == [(0,), (0,)]
