"""Tests that the folder and Elasticsearch index implementations behave consistently."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql.types import StructType

from tests.compare import is_close, collect_sorted_tuples
from tests.fakes import FakeSearchCluster
from tickwright.sinks import elasticsearch
from tickwright.sinks.elasticsearch import ElasticsearchIndex
from tickwright.sinks.mapping import (
    LENIENT_DOUBLE_MAPPING,
    DATE_MAPPING,
    TIMESTAMP_MAPPING,
    schema_to_mapping,
)
from tickwright.sinks.search import FolderIndex, IndexWriteError
from tickwright.web import HttpClient

MAPPING = {"key": {"type": "keyword"}, "count": {"type": "long"}}


@pytest.fixture
def folder_index(spark, tmp_path):
    return FolderIndex(spark, str(tmp_path))


@pytest.fixture
def remote_index(spark, tmp_path):
    client = HttpClient(
        first_pause_seconds=0, transport=FakeSearchCluster(tmp_path / "state")
    )
    return ElasticsearchIndex(
        spark, "https://search.invalid/", "example", connections=2, client=client
    )


@pytest.fixture(params=["folder_index", "remote_index"])
def index(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "key string, count string")


def test_mapping_is_derived_from_schema():
    schema = StructType.fromDDL(
        "a string, b bigint, c double, d date, e timestamp_ntz, f array<struct<g: int>>"
    )
    nested_mapping = {"type": "nested", "properties": {"g": {"type": "integer"}}}
    assert list(schema_to_mapping(schema).values()) == [
        {"type": "keyword"},
        {"type": "long"},
        LENIENT_DOUBLE_MAPPING,
        DATE_MAPPING,
        TIMESTAMP_MAPPING,
        nested_mapping,
    ]


def test_documents_conform_to_mapping_and_round_trip(spark, index):
    row = (
        "é\n",
        2**53 + 1,
        math.nan,
        date(2024, 1, 2),
        datetime(2024, 3, 10, 2, 30, 5, 999999),
        "left out",
    )
    df = spark.createDataFrame(
        [row],
        "key string, n bigint, `Adj Close` double, d date, t timestamp_ntz, x string",
    )
    index.replace(df, schema_to_mapping(df.drop("x").schema), ["n"])
    assert is_close(
        collect_sorted_tuples(index.read()),
        [(str(2**53 + 1), *row[:3], "2024-01-02", "2024-03-10 02:30:05")],
    )


def test_replace_keeps_only_new_documents(index, frame):
    index.replace(frame(("a", "1"), ("b", "2")), MAPPING, ["key"])
    index.replace(frame(("b", "3"), ("", None), (None, "4")), MAPPING, ["key"])
    assert index.mapping() == MAPPING
    assert collect_sorted_tuples(index.read(), "key", "count") == [
        (None, 4),
        ("", None),
        ("b", 3),
    ]
    assert all(doc_id for (doc_id,) in collect_sorted_tuples(index.read(), "doc_id"))


def test_invalid_mapping_or_document_raises_and_leaves_index_unchanged(index, frame):
    index.replace(frame(("a", "1")), MAPPING, ["key"])
    with pytest.raises(IndexWriteError, match="field count is not a long: many"):
        index.replace(frame(("b", "2"), ("c", "many")), MAPPING, ["key"])
    with pytest.raises(IndexWriteError, match="unsupported mapping"):
        index.replace(frame(("b", "2")), {"key": {"type": "keywrod"}}, ["key"])
    assert collect_sorted_tuples(index.read(), "key", "count") == [("a", 1)]


def test_upsert_is_idempotent_and_keeps_highest_version(index, frame):
    for rows in ([("a", "5"), ("b", "1")], [("a", "4"), ("b", "2")], [("b", "2")]):
        index.create(MAPPING)
        index.upsert(frame(*rows), ["key"], version="count")
    assert collect_sorted_tuples(index.read(), "key", "count") == [("a", 5), ("b", 2)]


def test_unversioned_upsert_keeps_last_write_across_compaction(folder_index, frame):
    folder_index.create(MAPPING)
    folder_index.upsert(frame(("a", "5"), ("b", "5")), ["key"])
    folder_index.upsert(frame(("a", "4")), ["key"])
    folder_index.compact()
    folder_index.upsert(frame(("b", "3")), ["key"])
    assert collect_sorted_tuples(folder_index.read(), "key", "count") == [
        ("a", 4),
        ("b", 3),
    ]


def test_bulk_write_retries_throttled_items_and_raises_on_rejected_items(
    remote_index, frame, monkeypatch
):
    monkeypatch.setattr(elasticsearch, "BULK_BYTES", 300)
    rows = [("busy", "0"), *((f"k{number}", "1") for number in range(9))]
    remote_index.replace(frame(*rows), MAPPING, ["key"])
    with pytest.raises(IndexWriteError, match="mapper_parsing_exception"):
        remote_index.replace(frame(("refused", "1")), MAPPING, ["key"])
    assert collect_sorted_tuples(remote_index.read(), "key") == [
        (key,) for key, _ in rows
    ]
