"""Tests for job outputs and side effects that are not covered by comparing the rows read back."""

import json
import logging
import threading
from collections import defaultdict
from datetime import date, datetime
from pathlib import Path
from urllib.parse import unquote, urlsplit

import pytest
from pyspark.sql import functions as F

from tests.archives import to_arrow_table, query, read_archive_rows, write_archive
from tests.compare import assert_same_rows, get_physical_plan, collect_sorted_tuples
from tests.test_payloads import strict_loads, truncate_record_dates
from tickwright.analytics.ticks import get_last_tick_per_minute
from tickwright.audits.topics import find_unreadable_messages
from tickwright.feeds.coins import parse_coin_quotes
from tickwright.feeds.quotes import parse_quote_files
from tickwright.jobs import quote_loading
from tickwright.jobs.coin_compaction import CoinHistory
from tickwright.jobs.collector import Receipts, backfill_histories
from tickwright.jobs.daily_change import DailyChangeTable, publish_daily_change
from tickwright.jobs.intraday_exports import BarExport, TickSnapshot
from tickwright.jobs.log_restore import FolderBroker, restore_log
from tickwright.jobs.market_app import run_market_app
from tickwright.jobs.quote_history import QuoteHistory
from tickwright.jobs.resumed_crawl import Crawl
from tickwright.jobs.side_by_side import run_concurrently
from tickwright.jobs.ticker_summary import SummaryStore
from tickwright.plans import TODAY
from tickwright.plans.catalog import equivalent_sql
from tickwright.plans.coins.collecting import coin_history_backfill, realtime_page_feed
from tickwright.plans.intraday.publishing import tick_message_packing
from tickwright.plans.quotes.loading import quote_history_upsert
from tickwright.sinks.search import FolderIndex
from tickwright.sinks.table import Table
from tickwright.sources.archive import Archive
from tickwright.sources.price_service import RecordedPriceService
from tickwright.sources.quote_files import read_quote_files
from tickwright.sources.topics import FolderTopic
from tickwright.streaming.coins import read_landed_quotes


def _read_json_lines(df) -> list:
    """Parse every line of a DataFrame's input files as JSON."""
    files = [Path(unquote(urlsplit(uri).path)) for uri in df.inputFiles()]
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


def _parse_response_array(response: dict) -> list | None:
    body = strict_loads(response["body"] or "")
    return (
        truncate_record_dates(body)
        if response["http_status"] == 200 and isinstance(body, list)
        else None
    )


def _extract_dates(elements: list) -> list[str]:
    return [
        element["Date"]
        for element in elements
        if isinstance(element, dict) and element.get("Date")
    ]


def test_latest_history_is_published_in_full_for_each_watchlist_coin(
    spark, awkward_dir
):
    watchlist_coins = {
        entry["symbol"]
        for entry in read_archive_rows(awkward_dir, "watchlists")
        if entry["asset_kind"] == "coin"
    }
    responses = sorted(
        read_archive_rows(awkward_dir, "api_responses"),
        key=lambda response: response["response_id"],
    )
    latest_histories = {
        r["coin"]: _parse_response_array(r)
        for r in responses
        if r["page_no"] is None and r["coin"] in watchlist_coins
    }
    messages = coin_history_backfill(spark, awkward_dir).collect()
    assert sorted(message.msg_key for message in messages) == sorted(
        coin for coin in latest_histories if latest_histories[coin] is not None
    )
    for topic, coin, value, *stats in messages:
        dates = _extract_dates(latest_histories[coin])
        assert (topic, json.loads(value)) == ("coin", latest_histories[coin])
        assert stats == [
            len(latest_histories[coin]),
            len(dates),
            min(dates, default=None),
            max(dates, default=None),
        ]


def test_each_valid_page_is_published_in_full(spark, awkward_dir):
    pages = [
        r
        for r in read_archive_rows(awkward_dir, "api_responses")
        if r["page_no"] in range(1, 10)
    ]
    expected = {
        r["response_id"]: (
            r["page_no"],
            "realtime",
            r["coin"],
            elements,
            len(elements),
            len(_extract_dates(elements)),
        )
        for r in pages
        if (elements := _parse_response_array(r)) is not None
    }
    messages = realtime_page_feed(spark, awkward_dir).collect()
    assert len(messages) == len(expected)
    assert {
        m.response_id: (*m[1:4], json.loads(m.msg_value), *m[5:]) for m in messages
    } == expected


def test_every_request_gets_a_receipt_and_failures_are_logged(
    spark, awkward, tmp_path, caplog
):
    topic = FolderTopic(spark, "coin", tmp_path / "topic")
    receipts = Receipts(spark, tmp_path / "receipts")
    backfill_histories(
        RecordedPriceService(awkward), awkward.table("watchlists"), topic, receipts
    )
    outcomes = dict(collect_sorted_tuples(receipts.read(), "coin", "outcome"))
    assert outcomes["NONE"] == "no_answer"
    assert set(outcomes.values()) == {
        "delivered",
        "no_answer",
        "http_error",
        "bad_body",
    }
    assert list(outcomes.values()).count("delivered") == topic.read().count()
    assert "failed with http_error" in caplog.text and "no usable Date" in caplog.text


def test_jobs_run_concurrently(spark):
    barrier = threading.Barrier(2, timeout=30)
    run_concurrently(spark, one=barrier.wait, other=barrier.wait)


def test_coin_stream_completes_when_daily_change_job_fails(
    spark, awkward, tmp_path, caplog
):
    landing_dir, checkpoint_dir, missing_dir = (
        str(tmp_path / name) for name in ("landed", "checkpoint", "missing")
    )
    with pytest.raises(ExceptionGroup, match="jobs failed: daily_change"):
        run_market_app(
            awkward.message_stream("coin"),
            landing_dir,
            checkpoint_dir,
            missing_dir,
            TODAY,
            FolderIndex(spark, missing_dir),
        )
    assert (
        read_landed_quotes(spark, landing_dir).count()
        == parse_coin_quotes(awkward.messages("coin")).count()
    )
    assert "daily_change failed" in caplog.text


def test_publish_daily_change_is_idempotent(spark, awkward, tmp_path):
    index = FolderIndex(spark, str(tmp_path))
    files = read_quote_files(spark, awkward.delivery_folder())
    publish_daily_change(files, TODAY, index)
    first_run_df = index.read()
    publish_daily_change(files, TODAY, index)
    assert first_run_df.columns == ["doc_id", "company", "PercentageChange"]
    assert_same_rows(index.read(), first_run_df)


def test_rerunning_a_day_overwrites_only_that_day(spark, awkward, tmp_path):
    quotes = awkward.table("stock_quotes")
    change_table = DailyChangeTable(spark, tmp_path)
    change_table.backfill(quotes)
    backfilled_df = change_table.read()
    change_table.rerun(quotes.where("company = 'HOT'"), TODAY)
    assert_same_rows(
        change_table.read(),
        backfilled_df.where(
            (F.col("quote_date") != TODAY) | (F.col("company") == "HOT")
        ),
    )


def test_company_partition_directories_are_unique_ignoring_case(
    spark, awkward, tmp_path
):
    quotes = parse_quote_files(awkward.table("quote_files"))
    quote_loading.export_by_company(quotes, str(tmp_path / "export"))
    companies_by_dir = defaultdict(set)
    for file in (tmp_path / "export").rglob("dataset=*/*.json"):
        for record in map(json.loads, file.read_text().splitlines()):
            assert list(record) == [
                "Date",
                "Open",
                "High",
                "Low",
                "Close",
                "Adj Close",
                "Volume",
                "company",
            ]
            companies_by_dir[file.parent.name.lower()].add(record["company"])
    assert sorted(map(tuple, companies_by_dir.values())) == collect_sorted_tuples(
        quotes.select("company").dropna().distinct()
    )
    assert companies_by_dir["dataset=007"] == {"007"}


def test_accepted_and_quarantined_quotes_reconcile_with_input(
    spark, awkward, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "tickwright")
    quotes = awkward.table("stock_quotes")
    accepted_table = Table(spark, tmp_path / "a")
    quarantine_table = Table(spark, tmp_path / "q")
    counts = quote_loading.quarantine_bad_quotes(
        quotes, accepted_table, quarantine_table
    )
    assert (
        sum(counts) == quotes.count()
        and f"{counts.quarantined} quarantined" in caplog.text
    )
    assert dict(accepted_table.read().dtypes)["volume"] == "bigint"
    assert_same_rows(
        quarantine_table.read().drop("reason"),
        quotes.join(accepted_table.read(), "quote_id", "left_anti"),
    )


def test_unreadable_messages_preserve_raw_bytes(awkward):
    assert (b"\xff[]", "not_utf8") in collect_sorted_tuples(
        find_unreadable_messages(awkward.messages()), "value", "reason"
    )


def test_quote_file_merge_is_order_independent_and_idempotent(
    spark, awkward, awkward_dir, tmp_path
):
    history = QuoteHistory(spark, tmp_path)
    history.load(awkward.table("stock_quotes"))
    for predicate in ("file_id >= 0", "file_id < 0", "true"):
        history.merge(awkward.table("quote_files").where(predicate))
    assert_same_rows(
        history.read(), query(awkward_dir, equivalent_sql(quote_history_upsert))
    )


def test_compaction_accounts_for_every_landed_record_and_is_idempotent(
    spark, awkward, tmp_path
):
    landed_quotes = parse_coin_quotes(awkward.messages("coin"))
    history = CoinHistory(spark, tmp_path)
    history.compact(landed_quotes)
    first_run_df = history.read()
    history.compact(landed_quotes)
    assert_same_rows(history.read(), first_run_df)
    assert (
        first_run_df.agg(F.sum("copy_count")).first()[0]
        + history.read_set_aside().count()
        == landed_quotes.count()
    )
    assert {Path(uri).parent.name for uri in first_run_df.inputFiles()} == {
        "month=2023-11-01",
        "month=2023-12-01",
    }


def test_snapshot_writes_one_array_per_ticker_and_day_in_descending_time_order(
    spark, awkward, tmp_path
):
    snapshot = TickSnapshot(spark, tmp_path)
    ticks = awkward.table("stock_ticks")
    snapshot.save(ticks.limit(10))
    snapshot.save(ticks)
    arrays = _read_json_lines(snapshot.read())
    fields = "ticker time orderType investorType volume averagePrice orderCount prevPriceChange total_minutes".split()
    assert (
        len(arrays) == snapshot.read().select("ticker", "trade_date").distinct().count()
    )
    for records in arrays:
        assert all(list(record) == fields for record in records)
        assert records == sorted(
            records, key=lambda record: record["time"], reverse=True
        )


def test_get_last_tick_per_minute_is_idempotent(awkward):
    sampled_ticks = get_last_tick_per_minute(awkward.table("stock_ticks"))
    assert_same_rows(get_last_tick_per_minute(sampled_ticks), sampled_ticks)


def test_bar_export_writes_one_time_ordered_array_per_ticker_regardless_of_size(
    spark, awkward, tmp_path
):
    null_time_bars = [
        {"bar_id": 2**60 + n, "ticker": "HOT", "trade_date": date(2023, 12, 11)}
        for n in range(50_001)
    ]
    bars = awkward.table("minute_bars").union(
        spark.createDataFrame(to_arrow_table("minute_bars", null_time_bars))
    )
    export = BarExport(spark, tmp_path)
    export.save(
        bars, awkward.table("watchlists"), date(2023, 12, 24), days_back=7, days_long=2
    )
    json_strings = [
        f"{text}]"
        for file in tmp_path.rglob("*.txt")
        for text in file.read_text().split("]\n")[:-1]
    ]
    arrays = list(map(json.loads, json_strings))
    for records in arrays:
        assert all(
            list(record) == ["time", "open", "high", "low", "close", "volume", "ticker"]
            for record in records
        )
        assert records == sorted(records, key=lambda record: record["time"] or "")
    bar_counts = sorted((records[0]["ticker"], len(records)) for records in arrays)
    assert (
        bar_counts == collect_sorted_tuples(export.read().groupBy("ticker").count())
        and dict(bar_counts)["HOT"] > 50_001
    )
    assert {
        time[:10]
        for (time,) in collect_sorted_tuples(export.read().select("bar_time").dropna())
    } == {"2023-12-11", "2023-12-13"}


def test_tick_message_packing_round_trips(spark, awkward, awkward_dir, as_if_large):
    ticks = awkward.table("stock_ticks")
    messages = tick_message_packing(spark, awkward_dir, ticks_per_message=25)
    unpacked_ticks = messages.select(
        F.inline(F.from_json("msg_value", f"array<{ticks.schema.simpleString()}>"))
    )
    assert_same_rows(unpacked_ticks, ticks.dropna(subset="ticker").distinct())

    ids_by_session = defaultdict(list)
    for ticker, day, chunk_no, count, first_id, last_id, value in collect_sorted_tuples(
        messages
    ):
        chunk_ids = [record["tick_id"] for record in json.loads(value)]
        assert (count, first_id, last_id) == (
            len(chunk_ids),
            chunk_ids[0],
            chunk_ids[-1],
        )
        assert len(ids_by_session[ticker, day]) == 25 * (chunk_no - 1)
        ids_by_session[ticker, day] += chunk_ids
    assert all(tick_ids == sorted(tick_ids) for tick_ids in ids_by_session.values())


def test_daily_loads_apply_corrections_preserve_other_tickers_and_are_idempotent(
    spark, tmp_path
):
    def load_bars(day: int, *bars: tuple) -> None:
        trade_date = date(2024, 1, 1)
        received_at = datetime(2024, 1, day)
        rows = [
            (
                bar_id,
                ticker,
                trade_date,
                datetime(2024, 1, 1, 10, minute),
                *[price] * 4,
                volume,
                received_at,
            )
            for bar_id, ticker, minute, price, volume in bars
        ]
        store.load(spark.createDataFrame(to_arrow_table("minute_bars", rows)))

    store = SummaryStore(spark, tmp_path)
    initial_bars = [(1, "A", 0, 10.0, 100), (2, "A", 1, 90.0, 900), (3, "B", 0, 5.0, 1)]
    load_bars(1, *initial_bars)
    load_bars(2, (4, "A", 1, 12.0, 50))
    load_bars(1, *initial_bars)
    columns = ("ticker", "load_date", "bar_count", "total_volume", "max_high", "growth")
    expected_current = [
        ("A", date(2024, 1, 2), 2, 150, 12.0, 20.0),
        ("B", date(2024, 1, 1), 1, 1, 5.0, 0.0),
    ]
    assert collect_sorted_tuples(store.current(), *columns) == expected_current
    assert collect_sorted_tuples(store.history(), *columns) == [
        ("A", date(2024, 1, 1), 2, 1000, 90.0, 800.0),
        *expected_current,
    ]


def test_summaries_are_upserted_once_per_load_date(spark, tmp_path, monkeypatch):
    bar = {"ticker": "A", "bar_time": datetime(2024, 1, 1, 10)}
    rows = [
        {**bar, "bar_id": day, "volume": day, "received_at": datetime(2024, 1, day)}
        for day in (3, 1, 2)
    ]
    store, upserts = SummaryStore(spark, tmp_path), []
    monkeypatch.setattr(
        store._summaries,
        "upsert",
        lambda df, _: upserts.append(collect_sorted_tuples(df, "total_volume")),
    )
    store.load(spark.createDataFrame(to_arrow_table("minute_bars", rows)))
    assert upserts == [[(1,)], [(2,)], [(3,)]]


def test_summary_load_does_not_broadcast_tickers_or_partial_summaries(
    spark, tmp_path, monkeypatch
):
    rows = [
        {
            "bar_id": 1,
            "ticker": "A",
            "bar_time": datetime(2024, 1, 1, 10),
            "received_at": datetime(2024, 1, 1),
        }
    ]
    store, plans = SummaryStore(spark, tmp_path), []
    monkeypatch.setattr(
        store._summaries, "upsert", lambda df, _: plans.append(get_physical_plan(df))
    )
    store.load(spark.createDataFrame(to_arrow_table("minute_bars", rows)))
    assert len(plans) == 1 and "Join" in plans[0] and "Broadcast" not in plans[0]


def test_publish_failure_records_send_failed_receipts(
    spark, awkward, tmp_path, monkeypatch
):
    topic = FolderTopic(spark, "coin", tmp_path / "topic")
    receipts = Receipts(spark, tmp_path / "receipts")
    monkeypatch.setattr(topic, "publish", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        backfill_histories(
            RecordedPriceService(awkward), awkward.table("watchlists"), topic, receipts
        )
    assert {row.outcome for row in receipts.read().collect()} == {
        "send_failed",
        "no_answer",
        "http_error",
        "bad_body",
    }


def test_resumed_crawl_retries_only_open_requests_and_preserves_page_order(
    spark, tmp_path
):
    def make_service(*pages: int) -> RecordedPriceService:
        responses = [
            (100 * len(pages) - page, "A", page, datetime(2024, 1, 1), 200, "[]")
            for page in pages
        ]
        return RecordedPriceService(
            Archive(spark, write_archive(tmp_path, api_responses=responses))
        )

    watchlists = spark.createDataFrame(to_arrow_table("watchlists", [(1, "coin", "A")]))
    completed_pages = [
        {"response_id": page, "coin": "A", "page_no": page, "http_status": 200}
        for page in range(4, 10)
    ]
    previous_responses = spark.createDataFrame(
        to_arrow_table("api_responses", completed_pages)
    )
    topics = [
        FolderTopic(spark, name, tmp_path / name) for name in ("coin", "realtime")
    ]
    crawl = Crawl("test", *topics, Table(spark, tmp_path / "open"))
    crawl.resume(make_service(1, 2), watchlists, previous_responses)
    assert collect_sorted_tuples(crawl.open_requests.read(), "page_no") == [
        (None,),
        (3,),
    ]
    outcomes = crawl.resume(make_service(1, 2, 3, 4), watchlists, previous_responses)
    assert collect_sorted_tuples(outcomes, "page_no", "outcome") == [
        (None, "open"),
        *((page, "published") for page in (1, 2, 3)),
    ]
    assert [
        headers["page_no"]
        for _, headers in collect_sorted_tuples(
            topics[1].read(), "message_id", "headers"
        )
    ] == ["1", "2", "3"]


def test_restored_broker_contains_exactly_the_delivered_messages(
    spark, awkward, tmp_path
):
    broker = FolderBroker(spark, str(tmp_path / "broker"), ["coin"], 500)
    receipts = Table(spark, tmp_path / "receipts")
    restore_log(awkward.messages(), broker, receipts)
    outcomes = (
        receipts.read()
        .select("outcome", F.col("error").isNull(), F.col("delivery_no").isNull())
        .distinct()
    )
    assert collect_sorted_tuples(outcomes) == [
        ("delivered", True, False),
        ("too_large", False, True),
        ("unknown_topic", False, True),
    ]
    columns = "message_id", "key", "value"
    messages_within_limit = [
        row
        for row in collect_sorted_tuples(awkward.messages("coin"), *columns)
        if sum(map(len, filter(None, row[1:]))) <= 500
    ]
    assert (
        collect_sorted_tuples(broker.read(), *columns) == messages_within_limit
        and receipts.read().count() == awkward.messages().count()
    )
