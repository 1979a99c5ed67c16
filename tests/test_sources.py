"""Tests for quote file readers, topics, the live price service and ordered streams."""

import json
import os
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.archives import write_archive
from tests.compare import assert_same_rows, get_physical_plan, collect_sorted_tuples
from tests.fakes import FakeKafkaTopic, FakePriceService
from tickwright.feeds.quotes import parse_quote_files, cast_quotes
from tickwright.jobs.collector import Receipts, start_page_feed
from tickwright.jobs.daily_change import publish_quote_changes
from tickwright.jobs.quote_loading import export_by_company, read_company_export
from tickwright.sinks.monitor import ConsoleMonitor
from tickwright.sinks.search import FolderIndex
from tickwright.sources import quote_files
from tickwright.sources.archive import Archive
from tickwright.sources.price_service import HttpPriceService, RecordedPriceService
from tickwright.sources.replay import stream_in_order
from tickwright.sources.topics import FolderTopic, KafkaTopic, to_messages
from tickwright.storage import materialize
from tickwright.streaming.coins import parse_live_documents, start_fan_out
from tickwright.streaming.launch import stream_to_batches, stream_to_files
from tickwright.web import HttpResponse, HttpClient

# Synthetic quote for these tests.
RAW_QUOTE = {
    "Date": "2024-01-02",
    "Open": "10",
    "High": "12.5",
    "Low": "9",
    "Close": "11",
    "Volume": "1500.0",
    "company": "007",
}
TYPED_QUOTE = (date(2024, 1, 2), 10.0, 11.0, None, 1500, "007")
TYPED_COLUMNS = (
    "quote_date",
    "open_price",
    "close_price",
    "adj_close",
    "volume",
    "company",
)


def _drain_stream(stream_df, tmp_path):
    stream_to_files(
        stream_df, str(tmp_path / "out"), str(tmp_path / "checkpoint")
    ).awaitTermination()
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(
        str(tmp_path / "out")
    )


@pytest.mark.parametrize(
    "options",
    [{}, {"schema": None}, {"multi_line": False}],
    ids=["declared", "inferred", "lines"],
)
def test_scans_quote_files(spark, tmp_path, options):
    json_lines = f"{json.dumps(RAW_QUOTE)}\n" * 2
    (tmp_path / "quotes.json").write_text(
        json.dumps([RAW_QUOTE, RAW_QUOTE], indent=2)
        if options.get("multi_line", True)
        else json_lines
    )
    assert (
        collect_sorted_tuples(
            cast_quotes(quote_files.scan_quotes(spark, str(tmp_path), **options)),
            *TYPED_COLUMNS,
        )
        == [TYPED_QUOTE] * 2
    )


def test_creates_quotes_from_in_memory_records(spark):
    assert collect_sorted_tuples(
        cast_quotes(quote_files.quotes_from_records(spark, [RAW_QUOTE])),
        "quote_id",
        *TYPED_COLUMNS,
    ) == [(1, *TYPED_QUOTE)]


def test_unnumbered_files_are_ordered_by_modification_time(spark, tmp_path):
    for name, mtime in [("b.json", 100), ("a.json", 200)]:
        (tmp_path / name).write_text(json.dumps({**RAW_QUOTE, "company": name}))
        os.utime(tmp_path / name, (mtime, mtime))
    quotes_df = parse_quote_files(quote_files.read_quote_files(spark, str(tmp_path)))
    assert collect_sorted_tuples(quotes_df, "file_id", "company") == [
        (100_000_000, "b.json"),
        (200_000_000, "a.json"),
    ]


def test_restored_files_match_archived_records(spark, awkward, tmp_path):
    archived_df = awkward.table("quote_files").select("file_id", "file_text")
    quote_files.restore_quote_files(archived_df, str(tmp_path / "new folder"))
    restored_df = quote_files.read_quote_files(
        spark, str(tmp_path / "new folder")
    ).drop("file_path")
    assert_same_rows(parse_quote_files(restored_df), parse_quote_files(archived_df))


def test_archive_streams_partitioned_table(spark, awkward, tmp_path):
    awkward.table("topic_messages").write.partitionBy("topic").parquet(
        str(tmp_path / "topic_messages.parquet")
    )
    streamed_df = _drain_stream(
        Archive(spark, tmp_path).message_stream("realtime").select("message_id"),
        tmp_path,
    )
    assert_same_rows(streamed_df, awkward.messages("realtime").select("message_id"))


@pytest.fixture(params=["folder", "kafka"])
def topic(request, spark, tmp_path):
    if request.param == "folder":
        return FolderTopic(spark, "pages", tmp_path / "topic")
    return FakeKafkaTopic(spark, "pages", tmp_path / "broker")


def test_topic_preserves_ids_headers_and_per_key_order(spark, topic, tmp_path):
    df = spark.range(40, 0, -1, 4).select(
        "id",
        F.concat(F.lit("é"), F.col("id") % 2).alias("coin"),
        F.lit(3).alias("page_no"),
    )
    topic.publish(
        to_messages(df, "id", "coin", F.lit("[]"), "page_no"), in_key_order=True
    )

    position_columns = (
        ["offset_no"]
        if isinstance(topic, KafkaTopic)
        else ["_metadata.file_name", "_metadata.row_index"]
    )
    even_ids_df = (
        topic.read()
        .where(F.col("key") == "é0".encode())
        .select(*position_columns, "message_id")
    )
    assert [row[-1] for row in collect_sorted_tuples(even_ids_df)] == list(
        range(2, 41, 2)
    )
    streamed_df = _drain_stream(
        topic.stream().select(
            "message_id", "topic", "value", F.col("headers")["page_no"].alias("p")
        ),
        tmp_path,
    )
    assert collect_sorted_tuples(streamed_df) == [
        (message_id, "pages", b"[]", "3") for message_id in range(1, 41)
    ]


def test_external_kafka_messages_get_ids_from_log_position(spark, tmp_path):
    headers = [None, [("trace", b"1"), ("trace", b"2")]]
    schema = (
        "key binary, value binary, headers array<struct<key: string, value: binary>>"
    )
    external_df = spark.createDataFrame(
        [(None, b"[]", entries) for entries in headers], schema
    ).coalesce(1)
    topic = FakeKafkaTopic(spark, "coin", tmp_path / "broker")
    writer = external_df.write.format(topic.connector).option(
        "kafka.bootstrap.servers", str(tmp_path / "broker")
    )
    writer.save(mode="append", topic="coin")
    assert collect_sorted_tuples(topic.read(), "message_id", "headers") == [
        (0, None),
        (65_536, {"trace": "1"}),
    ]


def _make_http_service(spark, tmp_path, stub_responses, **options):
    transport = FakePriceService(tmp_path / "calls", stub_responses)
    client = HttpClient(first_pause_seconds=0, transport=transport)
    return (
        HttpPriceService(
            spark, "http://prices.invalid/", connections=2, client=client, **options
        ),
        transport,
    )


def test_fetch_histories_retries_only_transient_errors_and_returns_failures_as_rows(
    spark, tmp_path
):
    stub_responses = {
        "Çoin #1?": [HttpResponse(200, "[]")],
        "flaky": [None, HttpResponse(503, ""), HttpResponse(200, "[1]")],
        "down": [None],
    }
    service, transport = _make_http_service(spark, tmp_path, stub_responses)
    responses_df = service.fetch_histories(
        spark.createDataFrame(
            [(coin,) for coin in [*stub_responses, "unknown"]], "coin string"
        )
    )
    assert collect_sorted_tuples(
        responses_df, "coin", "page_no", "http_status", "body"
    ) == [
        ("down", None, None, None),
        ("flaky", None, 200, "[1]"),
        ("unknown", None, 404, "{}"),
        ("Çoin #1?", None, 200, "[]"),
    ]
    assert transport.calls() == {"Çoin #1?": 1, "flaky": 3, "down": 3, "unknown": 1}


def test_page_stream_fetches_in_order_and_resumes_after_last_page(spark, tmp_path):
    for pages in (range(1, 3), range(1, 5)):
        service, transport = _make_http_service(
            spark, tmp_path, {}, live_coins=["A", "B", "C"], pages=pages
        )
        responses_df = _drain_stream(service.page_stream(), tmp_path)
    expected = [(coin, page) for coin in "ABC" for page in range(1, 5)]
    assert [
        (coin, page)
        for coin, _, page in collect_sorted_tuples(
            responses_df, "coin", "response_id", "page_no"
        )
    ] == expected
    assert transport.calls() == {f"{coin}{page}": 1 for coin, page in expected}


def test_ordered_stream_emits_each_row_once_in_batches_ordered_by_arrival(
    spark, tmp_path
):
    arrival_times = [
        datetime(2024, 3, 10, 2, minute * 7 % 60, 0, 1) for minute in range(60)
    ]
    df = spark.createDataFrame(
        [(timestamp,) for timestamp in arrival_times], "received_at timestamp_ntz"
    )
    batches = []
    stream_df = stream_in_order(df, rows_per_task=3)
    stream_to_batches(
        stream_df,
        lambda batch_df, _: batches.append(collect_sorted_tuples(batch_df)),
        str(tmp_path),
    ).awaitTermination()
    assert [len(batch) for batch in batches] == [12] * 5
    assert [timestamp for batch in batches for (timestamp,) in batch] == sorted(
        arrival_times
    )


@pytest.mark.parametrize("kind", ["recorded", "http"])
def test_page_feed_restart_after_publish_does_not_duplicate_documents(
    spark, tmp_path, kind
):
    def run_feed():
        stub_responses = {
            f"A{page}": [HttpResponse(200, "[]")] for page in range(1, 10)
        }
        http_service, _ = _make_http_service(
            spark, tmp_path, stub_responses, live_coins=["A"]
        )
        service = (
            http_service
            if kind == "http"
            else RecordedPriceService(Archive(spark, tmp_path))
        )
        start_page_feed(
            service, topic, receipts, str(tmp_path / "feed")
        ).awaitTermination()

    write_archive(
        tmp_path,
        api_responses=[
            (page, "A", page, datetime(2024, 1, 1), 200, "[]") for page in range(1, 10)
        ],
    )
    topic = FakeKafkaTopic(spark, "pages", tmp_path / "broker")
    receipts = Receipts(spark, tmp_path / "receipts")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(receipts, "append", lambda *_: 1 / 0)
        run_feed()
    run_feed()

    index = FolderIndex(spark, str(tmp_path / "index"))
    start_fan_out(
        parse_live_documents(topic.stream()),
        index,
        ConsoleMonitor(),
        str(tmp_path / "fan-out"),
    ).awaitTermination()
    assert topic.read().count() > 9 and collect_sorted_tuples(
        index.read(), "page_no"
    ) == [(page,) for page in range(1, 10)]


@pytest.mark.parametrize(
    "layout", [{"indent": 2}, {"separators": (",", ":"), "sort_keys": True}]
)
def test_large_file_is_split_across_tasks_regardless_of_json_formatting(
    spark, tmp_path, setting, as_if_large, layout
):
    setting("spark.sql.files.maxPartitionBytes", 2000)
    companies = ["007", '"},{"company":"x"}', "}}]\\", "{é\n", None] * 12
    records = [
        {**RAW_QUOTE, "company": name, "Audit": {"company": {"}": "{"}}}
        for name in companies
    ]
    (tmp_path / "quotes.json").write_text(
        json.dumps(records, ensure_ascii=False, **layout), "utf-8", newline="\r\n"
    )
    quotes_df = materialize(
        quote_files.read_large_quote_file(spark, str(tmp_path / "quotes.json")),
        "quotes",
    )
    assert collect_sorted_tuples(quotes_df, "record_no", "company") == list(
        enumerate(companies, start=1)
    )

    index = FolderIndex(spark, str(tmp_path / "index"))
    publish_quote_changes(quotes_df, TYPED_QUOTE[0], index)
    export_by_company(quotes_df, str(tmp_path / "export"))
    assert collect_sorted_tuples(index.read(), "PercentageChange") == [(10.0,)] * 60
    assert read_company_export(spark, str(tmp_path / "export")).count() == 48


def test_truncated_large_file_is_rejected(spark, tmp_path):
    (tmp_path / "quotes.json").write_text(json.dumps([RAW_QUOTE, RAW_QUOTE])[:-2])
    with pytest.raises(ValueError, match="doesn't end like"):
        quote_files.read_large_quote_file(spark, str(tmp_path / "quotes.json"))


@pytest.mark.parametrize(
    "range_bytes, batch_rows", [(37, 10_000), (300, 1), (10**6, 3)]
)
def test_record_numbers_are_independent_of_split_and_batch_boundaries(
    spark, tmp_path, setting, range_bytes, batch_rows
):
    setting("spark.sql.files.maxPartitionBytes", range_bytes)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    companies = ["A", "}" * 90, '\\"}{', "{" * 50 + "}", "\\", "", None, "]"]
    records = [
        {"company": name, **extra}
        for name in companies
        for extra in ({}, {"Audit": [{}, {"a": {"b": "}"}}]})
    ]
    (tmp_path / "quotes.json").write_text(json.dumps(records))
    quotes_df = quote_files.read_large_quote_file(spark, str(tmp_path / "quotes.json"))
    assert collect_sorted_tuples(quotes_df, "record_no", "company") == [
        (n, record["company"]) for n, record in enumerate(records, 1)
    ]


def test_large_file_records_are_numbered_without_sorting(spark, tmp_path):
    (tmp_path / "quotes.json").write_text(json.dumps([RAW_QUOTE, RAW_QUOTE]))
    plan = get_physical_plan(
        quote_files.read_large_quote_file(spark, str(tmp_path / "quotes.json"))
    )
    assert "Sort" not in plan and "Window" not in plan


def test_large_file_with_unmatched_brace_is_rejected(spark, tmp_path):
    # Synthetic input, intentionally malformed.
    (tmp_path / "quotes.json").write_text('[{"company": "A"}}, {"company": "B"}]')
    with pytest.raises(ValueError, match="never opened"):
        quote_files.read_large_quote_file(spark, str(tmp_path / "quotes.json"))


def test_large_file_and_materialized_fragments_are_each_scanned_once(spark, tmp_path):
    (tmp_path / "quotes.json").write_text(json.dumps([RAW_QUOTE, RAW_QUOTE]))
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", tmp_path.name)
    try:
        quotes_df = quote_files.read_large_quote_file(
            spark, str(tmp_path / "quotes.json")
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup(tmp_path.name)) == 1
    assert (
        get_physical_plan(quotes_df).count(") Scan parquet") == 1
        and quotes_df.count() == 2
    )


@pytest.mark.parametrize("range_bytes", [11, 60, 10**6])
def test_large_file_preserves_positions_of_edge_case_records(
    spark, tmp_path, setting, range_bytes
):
    setting("spark.sql.files.maxPartitionBytes", range_bytes)
    records = [
        {},
        {"company": None},
        *[{"company": "A"}] * 4,
        {"company": "}"},
        {},
        {"company": ""},
    ]
    (tmp_path / "quotes.json").write_text(json.dumps(records))
    quotes_df = quote_files.read_large_quote_file(spark, str(tmp_path / "quotes.json"))
    assert collect_sorted_tuples(quotes_df, "record_no", "company") == [
        (n, record.get("company")) for n, record in enumerate(records, 1)
    ]


def test_empty_array_has_no_records_and_empty_file_is_rejected(spark, tmp_path):
    (tmp_path / "array.json").write_text("[ ]\n")
    (tmp_path / "nothing.json").touch()
    assert (
        quote_files.read_large_quote_file(spark, str(tmp_path / "array.json")).count()
        == 0
    )
    with pytest.raises(ValueError, match="doesn't end like"):
        quote_files.read_large_quote_file(spark, str(tmp_path / "nothing.json"))
