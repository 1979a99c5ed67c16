"""Tests for how the end-of-day jobs scale to many companies."""

import gzip
import json
import re

from pyspark.sql import functions as F

from tests.archives import write_archive
from tests.compare import get_physical_plan, collect_sorted_tuples
from tickwright.jobs.intraday_exports import TickSnapshot
from tickwright.operators.latest import keep_latest
from tickwright.plans.intraday.publishing import end_of_day_exports
from tickwright.sinks.table import Table
from tickwright.sources.quote_files import read_quote_files


def test_report_counts_all_companies_without_per_company_scans(spark, tmp_path):
    companies = sorted(f"C{i}" for i in range(200))
    quote_file = {
        "file_id": 1,
        "file_text": json.dumps([{"company": name} for name in companies * 2]),
    }
    report = end_of_day_exports(
        spark, write_archive(tmp_path, quote_files=[quote_file])
    )
    assert collect_sorted_tuples(report) == [
        ("company_quote_export", name, 2) for name in companies
    ]
    assert len(report.inputFiles()) < 20


def test_report_prunes_snapshot_json_schema_to_ticker(spark, awkward_dir):
    plan = get_physical_plan(end_of_day_exports(spark, awkward_dir))
    assert (
        "from_json(ArrayType(StructType(StructField(ticker,StringType,true)),true)"
        in plan
    )
    assert "averagePrice" not in plan


def test_snapshot_applies_group_limit_before_shuffle_without_sort_aggregate(
    spark, awkward, tmp_path, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        Table, "replace", lambda _, df: plans.append(get_physical_plan(df))
    )
    TickSnapshot(spark, tmp_path).save(awkward.table("stock_ticks"))
    operators = re.findall(
        r"^\(\d+\) (WindowGroupLimit|Exchange|\w+Aggregate)", plans[0], re.MULTILINE
    )
    assert (
        operators[:2] == ["WindowGroupLimit", "Exchange"]
        and "SortAggregate" not in operators
    )


def test_keeps_latest_row_per_key_when_key_codes_collide(spark):
    latest_rows = [(None, 1, 4, "w"), ("a", 2, 3, None), ("b", 1, -5, "z")]
    stale_rows = [
        (None, None, 9, "v"),
        ("a", 1, 8, "x"),
        ("a", 2, 2, "y"),
        ("b", 1, None, "u"),
    ]
    df = spark.createDataFrame(
        latest_rows + stale_rows + latest_rows,
        "key string, batch int, id int, note string",
    )
    assert (
        collect_sorted_tuples(
            keep_latest(df, ["key"], ["batch", "id"], key_code=F.length("key"))
        )
        == latest_rows
    )


def test_uncompressed_files_use_binary_reader_and_gzip_files_are_decompressed(
    spark, tmp_path
):
    # Synthetic file contents covering a byte order mark, CRLF and invalid UTF-8.
    contents = {
        "file_id=1.json": b"\xef\xbb\xbf[\r\n]",
        "file_id=2.txt": b"[\xff]\n",
        "file_id=3.json": b"",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    uncompressed_df = read_quote_files(spark, str(tmp_path)).selectExpr(
        "file_id", "binary(file_text)"
    )
    assert "Scan binaryFile" in get_physical_plan(uncompressed_df)
    assert collect_sorted_tuples(uncompressed_df) == [
        (1, contents["file_id=1.json"]),
        (2, contents["file_id=2.txt"]),
    ]
    (tmp_path / "file_id=4.json.gz").write_bytes(gzip.compress(b"[]"))
    mixed_df = read_quote_files(spark, str(tmp_path)).selectExpr(
        "file_id", "binary(file_text)"
    )
    assert collect_sorted_tuples(mixed_df) == [
        *collect_sorted_tuples(uncompressed_df),
        (4, b"[]"),
    ]
