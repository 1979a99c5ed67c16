"""Streaming tests: micro-batch boundaries, restarts, batch retries, sink failures and state eviction."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.archives import to_arrow_table, query
from tests.compare import assert_same_rows, collect_sorted_tuples
from tickwright.feeds.quotes import current_quotes
from tickwright.functions.clock import timestamp_ntz_literal
from tickwright.plans.catalog import equivalent_sql, with_cleaned_feeds
from tickwright.plans.coins.consuming import stream_coin_latest, stream_topic_monitor
from tickwright.plans.live import ticks as live_plans
from tickwright.session import scoped_settings
from tickwright.sinks.journal import BatchLog
from tickwright.sinks.monitor import Monitor
from tickwright.sinks.search import FolderIndex
from tickwright.sinks.table import Table
from tickwright.sources.quote_files import stream_quote_files
from tickwright.sources.replay import stream_in_order, create_aligned_streams
from tickwright.streaming import matching
from tickwright.streaming.alerts import PriceAlertTable
from tickwright.streaming.bursts import TradeBurstTable
from tickwright.streaming.coins import (
    LatestQuoteTable,
    parse_live_documents,
    read_landed_quotes,
    start_fan_out,
    start_landing,
)
from tickwright.streaming.launch import STATE_STORE_PROVIDER_KEY, stream_to_batches
from tickwright.streaming.quote_files import start_change_index
from tickwright.streaming.ticks import (
    FLAGGED_TICK_SCHEMA,
    DOWNSAMPLED_TICK_SCHEMA,
    start_bar_check,
    start_downsampling,
)
from tickwright.streaming.traffic import TrafficMonitor
from tickwright.streaming.windows import (
    WindowTable,
    aggregate_price_bars,
    aggregate_sector_flow,
)

NINE_AM = datetime(2023, 12, 11, 9)


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def checkpoint(tmp_path) -> str:
    return str(tmp_path / "checkpoint")


def simulate_crash_before_commit(checkpoint: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(checkpoint, "commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def replay_with_crash(feeds, start_query, checkpoint: str, waves: int = 5) -> list[int]:
    """Replay feeds by arrival time over `waves` query runs with one crash, and return each run's state row count."""
    quantiles = [i / waves for i in range(1, waves)]
    cutoffs = (
        feeds[0]
        .agg(F.percentile_approx("received_at", quantiles, 100 * waves))
        .first()[0]
    )
    chunk_id = sum(
        (F.col("received_at") > timestamp_ntz_literal(cutoff)).cast("int")
        for cutoff in cutoffs
    )
    batch_logs = [
        BatchLog(feed.sparkSession, f"{checkpoint}-feed-{n}", feed.schema)
        for n, feed in enumerate(feeds)
    ]
    state_sizes = []
    for i in range(waves):
        for feed, batch_log in zip(feeds, batch_logs):
            batch_log.append(feed.where(chunk_id == i))
        if i == 2:
            simulate_crash_before_commit(checkpoint)
        run = start_query(*(batch_log.stream() for batch_log in batch_logs))
        run.awaitTermination()
        state_sizes.append(
            sum(operator.numRowsTotal for operator in run.lastProgress.stateOperators)
        )
        assert not any(
            op.numRowsDroppedByWatermark
            for batch in run.recentProgress
            for op in batch.stateOperators
        )
    return state_sizes


def has_decrease(sizes: list[int]) -> bool:
    return any(current < previous for previous, current in zip(sizes, sizes[1:]))


def _make_tick(tick_id: int, offset_seconds: int, delay: int = 0) -> tuple:
    event_time = NINE_AM + timedelta(seconds=offset_seconds)
    return (
        tick_id,
        "A",
        event_time.date(),
        f"{event_time:%H:%M:%S}",
        "Buy",
        None,
        10,
        5.0,
        1,
        0.0,
        event_time + timedelta(seconds=delay),
    )


def _feed_in_batches(df, batch_filters, start_query, tmp_path) -> None:
    """Stream the rows matching each filter as a separate micro-batch, restarting the query between batches."""
    batch_log = BatchLog(df.sparkSession, tmp_path / "feed", df.schema)
    for batch_filter in batch_filters:
        batch_log.append(df.where(batch_filter))
        start_query(batch_log.stream()).awaitTermination()


def _check_downsampled(downsampled, data_dir: str) -> None:
    live_ticks_sql = f"SELECT {', '.join(downsampled.columns)} FROM timed_ticks WHERE abs(delay_seconds) <= 600"
    candidates = downsampled.sparkSession.createDataFrame(
        query(data_dir, with_cleaned_feeds(live_ticks_sql))
    )
    key_cols = ["ticker", "trade_date", "total_minutes"]
    assert_same_rows(
        downsampled.select(key_cols), candidates.select(key_cols).distinct()
    )
    assert downsampled.subtract(candidates).isEmpty()


def test_downsampling_keeps_one_input_tick_per_minute(
    spark, awkward, awkward_dir, out, checkpoint
):
    feeds = [awkward.table("stock_ticks")]
    state_sizes = replay_with_crash(
        feeds, lambda ticks: start_downsampling(ticks, out, checkpoint), checkpoint
    )
    _check_downsampled(
        spark.read.schema(DOWNSAMPLED_TICK_SCHEMA).parquet(out), awkward_dir
    )
    assert has_decrease(state_sizes)


def test_downsampling_on_sample_data(spark, sample_dir):
    _check_downsampled(
        live_plans.deduplicate_tick_stream_by_minute(spark, sample_dir), sample_dir
    )


def test_price_bars_do_not_depend_on_batch_boundaries(
    spark, awkward, awkward_dir, out, checkpoint
):
    bars = WindowTable(spark, out, "ticker")
    feeds = [awkward.table("stock_ticks")]
    state_sizes = replay_with_crash(
        feeds,
        lambda ticks: bars.start(aggregate_price_bars(ticks), checkpoint),
        checkpoint,
    )
    assert_same_rows(
        bars.read(), query(awkward_dir, equivalent_sql(live_plans.stream_ohlcv_bars))
    )
    assert has_decrease(state_sizes)


def test_sliding_flows_recover_from_crash_and_evict_expired_windows(
    spark, awkward, awkward_dir, out, checkpoint
):
    def start_query(ticks):
        runs.append(
            flows.start(
                aggregate_sector_flow(ticks, awkward.table("companies")), checkpoint
            )
        )
        return runs[-1]

    flows = WindowTable(spark, out, "company_type")
    runs = []
    replay_with_crash([awkward.table("stock_ticks")], start_query, checkpoint, waves=3)
    assert_same_rows(
        flows.read(), query(awkward_dir, equivalent_sql(live_plans.stream_sliding_flow))
    )
    (window_state,) = (
        op
        for op in runs[-1].lastProgress.stateOperators
        if op.operatorName == "stateStoreSave"
    )
    assert window_state.numRowsTotal < flows.read().count()


def test_bar_write_amplification_is_below_2x_over_eight_batches(spark, out, checkpoint):
    ticks = spark.createDataFrame(
        to_arrow_table("stock_ticks", [_make_tick(n, 30 * n) for n in range(800)])
    )
    bars = WindowTable(spark, out, "ticker", minutes=5)
    run = bars.start(
        aggregate_price_bars(stream_in_order(ticks, rows_per_task=25)), checkpoint
    )
    run.awaitTermination()
    assert (
        len(run.recentProgress) == 8
        and collect_sorted_tuples(bars.read(), "tick_count") == [(10,)] * 80
    )
    assert spark.read.parquet(f"{out}/data").count() < 2 * 80


def test_pre_epoch_ticks_are_included_and_volume_overflow_is_null(
    spark, tmp_path, out, checkpoint
):
    pre_epoch = datetime(1969, 7, 21, 9)
    rows = [
        _make_tick(1, int((pre_epoch - NINE_AM).total_seconds())),
        _make_tick(2, 0),
        _make_tick(3, 1),
    ]
    ticks = stream_in_order(
        spark.createDataFrame(to_arrow_table("stock_ticks", rows)).withColumn(
            "volume", F.lit(2**62)
        )
    )
    bars = WindowTable(spark, tmp_path / "bars", "ticker")
    bursts = TradeBurstTable(spark, out, checkpoint)
    for run in [
        bars.start(aggregate_price_bars(ticks), str(tmp_path / "bar-checkpoint")),
        bursts.start(ticks),
    ]:
        run.awaitTermination()
    expected = [(pre_epoch, 2**62), (NINE_AM, None)]
    assert (
        collect_sorted_tuples(bars.read(), "window_start", "volume")
        == collect_sorted_tuples(bursts.read(), "burst_start", "volume")
        == expected
    )


def test_traffic_monitor_prints_updated_metrics_per_batch(
    spark, awkward, awkward_dir, capsys
):
    monitor = TrafficMonitor(spark)
    monitor.start(stream_in_order(awkward.messages(), "message_id")).awaitTermination()
    expected = query(awkward_dir, equivalent_sql(stream_topic_monitor))
    assert_same_rows(monitor.figures(), expected)
    assert (
        len(expected) < capsys.readouterr().out.count("unreadable") <= 2 * len(expected)
    )


def test_bursts_do_not_depend_on_batch_boundaries(
    spark, awkward, awkward_dir, out, checkpoint
):
    bursts = TradeBurstTable(spark, out, checkpoint)
    state_sizes = replay_with_crash(
        [awkward.table("stock_ticks")], bursts.start, checkpoint
    )
    assert_same_rows(
        bursts.read(),
        query(awkward_dir, equivalent_sql(live_plans.stream_trade_bursts)),
    )
    assert 0 < bursts.read_finished().count() < bursts.read().count()
    assert has_decrease(state_sizes)


def test_burst_table_is_complete_without_checkpoint_and_write_amplification_is_below_2x(
    spark, tmp_path, out, checkpoint
):
    ticks = spark.createDataFrame(
        to_arrow_table(
            "stock_ticks",
            [_make_tick(tick_id, 200 * tick_id) for tick_id in range(100)],
        )
    )
    run = TradeBurstTable(spark, out, checkpoint).start(
        stream_in_order(ticks, rows_per_task=7)
    )
    run.awaitTermination()
    assert len(run.recentProgress) == 4
    assert (
        TradeBurstTable(spark, out, str(tmp_path / "no-checkpoint")).read().count()
        == 100
    )
    assert spark.read.parquet(f"{out}/data", recursiveFileLookup=True).count() < 200


@pytest.mark.parametrize("on_heap", [False, True])
def test_state_store_defaults_to_rocksdb_unless_overridden(
    spark, out, checkpoint, on_heap
):
    ticks = stream_in_order(
        spark.createDataFrame(to_arrow_table("stock_ticks", [_make_tick(1, 0)]))
    )
    hdfs_provider = (
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    )
    with scoped_settings(
        spark, {STATE_STORE_PROVIDER_KEY: hdfs_provider} if on_heap else {}
    ):
        run = start_downsampling(ticks, out, checkpoint)
    run.awaitTermination()
    assert (
        any(
            "rocksdb" in metric
            for metric in run.lastProgress.stateOperators[0].customMetrics
        )
        != on_heap
    )


def test_bar_check_does_not_depend_on_batch_boundaries(
    spark, awkward, awkward_dir, out, checkpoint
):
    feeds = [awkward.table("stock_ticks"), awkward.table("minute_bars")]
    state_sizes = replay_with_crash(
        feeds,
        lambda ticks, bars: start_bar_check(ticks, bars, out, checkpoint),
        checkpoint,
    )
    expected = query(awkward_dir, equivalent_sql(live_plans.stream_tick_bar_check))
    assert_same_rows(spark.read.schema(FLAGGED_TICK_SCHEMA).parquet(out), expected)
    assert has_decrease(state_sizes)


def _make_bar(bar_id: int, bar_time: datetime) -> dict:
    return {
        "bar_id": bar_id,
        "ticker": "A",
        "bar_time": bar_time,
        "low_price": 1,
        "high_price": 2,
        "received_at": bar_time,
    }


def _run_bar_check(spark, ticks: list, bars: list, out: str, checkpoint: str):
    feeds = map(
        spark.createDataFrame,
        (to_arrow_table("stock_ticks", ticks), to_arrow_table("minute_bars", bars)),
    )
    run = start_bar_check(*create_aligned_streams(*feeds), out, checkpoint)
    run.awaitTermination()
    return run, collect_sorted_tuples(
        spark.read.schema(FLAGGED_TICK_SCHEMA).parquet(out), "tick_id", "bar_id"
    )


def test_busy_minute_uses_one_state_row_and_emits_all_pairs(
    spark, out, checkpoint, monkeypatch
):
    monkeypatch.setattr(matching, "PAIRS_AT_ONCE", 70)
    tick_ids = range(2**60, 2**60 + 300)
    bar_ids = range(2**61, 2**61 + 3)
    ticks = [_make_tick(n, n % 60) for n in tick_ids] * 2
    bars = [_make_bar(n, NINE_AM) for n in bar_ids]
    run, pairs = _run_bar_check(spark, ticks, bars, out, checkpoint)
    assert pairs == [(tick_id, bar_id) for tick_id in tick_ids for bar_id in bar_ids]
    assert {
        sum(op.numRowsTotal for op in batch.stateOperators)
        for batch in run.recentProgress
    } == {1}


def test_fractional_second_bar_matches_across_hour_boundary_in_any_century(
    spark, out, checkpoint
):
    base_offsets = [
        int((NINE_AM.replace(year=year) - NINE_AM).total_seconds())
        for year in (1950, 2023, 2500)
    ]
    ticks = [
        _make_tick(base + second, base + second)
        for base in base_offsets
        for second in (-31, -30, 0, 29, 30)
    ]
    bars = [
        _make_bar(base, NINE_AM + timedelta(seconds=base - 30.5))
        for base in base_offsets
    ]
    _, pairs = _run_bar_check(spark, ticks, bars, out, checkpoint)
    assert pairs == [
        (base + second, base) for base in base_offsets for second in (-30, 0, 29)
    ]


def test_aligned_streams_preserve_arrival_order_across_unequal_feeds(spark, checkpoint):
    large, small = (
        spark.range(0, end, step).toDF("received_at")
        for end, step in ((100, 1), (1000, 70))
    )
    large_stream, small_stream, batches = *create_aligned_streams(large, small), []
    stream_to_batches(
        large_stream.union(small_stream),
        lambda batch, _: batches.append(collect_sorted_tuples(batch)),
        checkpoint,
    ).awaitTermination()
    assert len(batches) > 1 and [
        row for batch in batches for row in batch
    ] == collect_sorted_tuples(large.union(small))


def test_tick_at_max_allowed_lateness_merges_two_bursts(
    spark, tmp_path, out, checkpoint
):
    rows = [
        _make_tick(1, 0),
        _make_tick(2, 240),
        _make_tick(3, 361),
        _make_tick(4, 1320, delay=-600),
        _make_tick(5, 120, delay=600),
    ]
    bursts = TradeBurstTable(spark, out, checkpoint)
    ticks = spark.createDataFrame(to_arrow_table("stock_ticks", rows))
    _feed_in_batches(ticks, ["tick_id < 5", "tick_id = 5"], bursts.start, tmp_path)
    spans = [
        ((start - NINE_AM).seconds, (end - NINE_AM).seconds)
        for start, end in collect_sorted_tuples(
            bursts.read(), "burst_start", "burst_end"
        )
    ]
    assert spans == [(0, 240), (361, 361), (1320, 1320)]


def test_out_of_order_and_duplicate_ticks_alert_once(
    spark, awkward, awkward_dir, tmp_path, out, checkpoint
):
    alerts = PriceAlertTable(spark, out)
    quotes = current_quotes(awkward.table("stock_quotes"))
    batch_filters = [
        F.col("trade_date") > date(2023, 12, 12),
        F.lit(False),
        F.lit(True),
    ]
    _feed_in_batches(
        awkward.table("stock_ticks"),
        batch_filters,
        lambda ticks: alerts.start(ticks, quotes, checkpoint),
        tmp_path,
    )
    assert_same_rows(
        alerts.read(),
        query(awkward_dir, equivalent_sql(live_plans.stream_price_alerts)),
    )


def test_replayed_history_never_overwrites_a_newer_coin_quote(
    spark, awkward, awkward_dir, tmp_path, out, checkpoint
):
    latest = LatestQuoteTable(spark, out)
    batch_filters = ["message_id >= 0", "message_id < 0", "message_id < 0"]
    _feed_in_batches(
        awkward.messages("coin", "realtime"),
        batch_filters,
        lambda stream: latest.start(stream, checkpoint),
        tmp_path,
    )
    assert_same_rows(
        latest.read(), query(awkward_dir, equivalent_sql(stream_coin_latest))
    )


def test_coin_bucket_count_scales_with_table_size(
    spark, awkward, awkward_dir, tmp_path, out, checkpoint
):
    latest = LatestQuoteTable(spark, out, coins_per_bucket=1)
    messages = awkward.messages("coin", "realtime")
    batch_filters = ["message_id % 2 = 0", "message_id % 2 != 0"]
    _feed_in_batches(
        messages,
        batch_filters,
        lambda stream: latest.start(stream, checkpoint),
        tmp_path,
    )
    assert_same_rows(
        latest.read(), query(awkward_dir, equivalent_sql(stream_coin_latest))
    )
    assert Table(spark, out, "bucket").read().select("bucket").distinct().count() > 1


def test_landing_is_idempotent_on_retry_and_preserves_json_field_names(
    spark, awkward, out, checkpoint
):
    start_landing(awkward.message_stream("coin"), out, checkpoint).awaitTermination()
    landed = read_landed_quotes(spark, out).toArrow()
    simulate_crash_before_commit(checkpoint)
    start_landing(awkward.message_stream("coin"), out, checkpoint).awaitTermination()
    assert_same_rows(read_landed_quotes(spark, out), landed)
    assert set(spark.read.json(out).columns) == {
        "Name",
        "Symbol",
        "Date",
        "Open",
        "High",
        "Low",
        "Close",
        "Volume",
        "Market Cap",
    }


def test_query_with_trigger_interval_stays_active(spark, awkward, out, checkpoint):
    run = start_landing(
        awkward.message_stream("coin"),
        out,
        checkpoint,
        every="100 milliseconds",
        file_format="parquet",
    )
    run.processAllAvailable()
    assert run.isActive
    run.stop()
    assert read_landed_quotes(spark, out, file_format="parquet").count() > 0


@pytest.mark.parametrize("broken", ["index", "monitor"])
def test_sink_failure_is_reported_and_retry_is_idempotent(
    spark, awkward, tmp_path, checkpoint, capsys, broken
):
    documents = parse_live_documents(awkward.message_stream("realtime"))
    index = FolderIndex(spark, str(tmp_path / "index"))
    monitor = Monitor(spark, tmp_path / "monitor", documents.schema)
    message_ids = collect_sorted_tuples(awkward.messages("realtime"), "message_id")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match=f"sinks failed: {broken}"
    ):
        patch.setattr(
            *((index, "upsert") if broken == "index" else (monitor, "append")),
            lambda *_: 1 / 0,
        )
        start_fan_out(documents, index, monitor, checkpoint).awaitTermination()
    assert (
        collect_sorted_tuples(
            (monitor if broken == "index" else index).read(), "message_id"
        )
        == message_ids
    )

    start_fan_out(documents, index, monitor, checkpoint).awaitTermination()
    assert (
        collect_sorted_tuples(index.read(), "message_id")
        == collect_sorted_tuples(monitor.read(), "message_id")
        == message_ids
    )
    assert "jsonData" in capsys.readouterr().out


def test_quote_files_are_read_once_and_late_file_does_not_overwrite_newer_data(
    spark, tmp_path, out, checkpoint
):
    def ingest_file(file_id: int, text: str) -> int:
        (input_dir / f"file_id={file_id}.json").write_text(text)
        run = start_change_index(
            stream_quote_files(spark, str(input_dir)), index, checkpoint
        )
        run.awaitTermination()
        return sum(batch.numInputRows for batch in run.recentProgress)

    input_dir = tmp_path / "deliveries"
    index = FolderIndex(spark, out)
    input_dir.mkdir()
    # Synthetic quotes; the last file is deliberately truncated.
    template = '{"Date": "2024-01-02", "Open": "100", "Close": "%d", "company": "%s"}'
    files = {
        5: template % (110, "A"),
        3: f"[{template % (50, 'A')},\n{template % (150, 'B')}]",
        9: f"[{template % (1, 'A')},",
    }
    assert [ingest_file(file_id, text) for file_id, text in files.items()] == [1, 1, 1]
    assert collect_sorted_tuples(
        index.read(), "company", "file_id", "PercentageChange"
    ) == [("A", 5, 10.0), ("B", 3, 50.0)]
