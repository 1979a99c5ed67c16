"""Tests for daily bar loads into SummaryStore: file rewrites, shuffles, edge-case rows and out-of-order loads."""

import re
from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter

from tests.archives import to_arrow_table, write_archive
from tests.compare import get_physical_plan, collect_sorted_tuples
from tickwright.jobs import ticker_summary
from tickwright.jobs.ticker_summary import SummaryStore
from tickwright.sinks.table import PrepartitionedTable
from tickwright.sources.archive import Archive
from tickwright.storage import materialize


def _make_bar(bar_id, ticker, minute, volume, received, session=1):
    bar_time = None if minute is None else datetime(2024, 1, session, 10, minute)
    received_at = datetime(2024, 1, received)
    return {
        "bar_id": bar_id,
        "ticker": ticker,
        "bar_time": bar_time,
        "volume": volume,
        "received_at": received_at,
    }


def _collect_history(store):
    return collect_sorted_tuples(
        store.history().selectExpr(
            "ticker", "day(load_date)", "bar_count", "total_volume"
        )
    )


@pytest.fixture
def store(spark, tmp_path):
    return SummaryStore(spark, tmp_path / "store")


@pytest.fixture
def load(spark, store):
    return lambda *bars: store.load(
        spark.createDataFrame(to_arrow_table("minute_bars", list(bars)))
    )


@pytest.fixture
def written_plans(monkeypatch):
    def capture_plan(writer, df):
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    plans = []
    original_init = DataFrameWriter.__init__
    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return plans


def test_daily_load_is_written_without_rebalancing(store, load, written_plans):
    load(
        _make_bar(1, "A", 0, 10, received=1),
        _make_bar(2, "A", 0, 7, received=2),
        _make_bar(3, "A", 0, 1, received=2, session=2),
    )
    bars_plan, partials_plan, summaries_plan = written_plans[-3:]
    assert (
        "Exchange" not in bars_plan
        and "REBALANCE" not in partials_plan + summaries_plan
    )
    assert _collect_history(store) == [("A", 1, 1, 10), ("A", 2, 2, 8)]


def test_partial_summaries_are_aggregated_before_shuffle(load, written_plans):
    load(_make_bar(1, "A", 0, 10, received=1))
    operators = re.findall(
        r"^\(\d+\) (Exchange|HashAggregate|\w+Join)", written_plans[-1], re.MULTILINE
    )
    assert (
        operators[:2] == ["HashAggregate", "Exchange"]
        and operators[-1] == "ShuffledHashJoin"
    )


@pytest.mark.parametrize(
    "bars_per_task, sessions, files", [(1000, 1, 1), (100, 1, 2), (10, 20, 20)]
)
def test_file_count_scales_with_load_size(
    store, load, setting, monkeypatch, bars_per_task, sessions, files
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    monkeypatch.setattr(ticker_summary, "_BARS_PER_TASK", bars_per_task)
    load(
        *(
            _make_bar(n, f"T{n}", 0, 1, received=25, session=1 + n % sessions)
            for n in range(200)
        )
    )
    assert (
        len(store._bars.read().inputFiles()) == files and store.history().count() == 200
    )


def test_rewritten_partitions_are_still_compacted(spark, tmp_path):
    table = PrepartitionedTable(spark, tmp_path, "part")
    df = spark.range(0, 40, 1, 4).selectExpr("id", "id % 2 AS part")
    assert len(table.upsert(df, ["id"]).inputFiles()) == 8
    assert len(table.upsert(df, ["id"]).inputFiles()) == 2
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(df)


def test_load_is_idempotent_with_null_keys_and_duplicates(store, load):
    null_key_bars = [
        _make_bar(1, None, 0, 1, received=1),
        _make_bar(2, "A", None, 2, received=2),
    ]
    bars = [
        *null_key_bars,
        *[_make_bar(3, "", 0, 10, received=1)] * 2,
        _make_bar(None, "B", 0, 5, received=2),
    ]
    for _ in range(2):
        load(*bars)
        assert _collect_history(store) == [("", 1, 1, 10), ("B", 2, 1, None)]


def test_correction_does_not_rewrite_existing_bar_files(store, load):
    load(_make_bar(1, "A", 0, 10, received=1), _make_bar(2, "B", 0, 20, received=1))
    original_files = set(store._bars.read().inputFiles())
    load(_make_bar(3, "A", 0, 7, received=2))
    assert original_files < set(store._bars.read().inputFiles())
    assert _collect_history(store) == [("A", 1, 1, 10), ("A", 2, 1, 7), ("B", 1, 1, 20)]


def test_stored_bars_are_bloom_filtered_before_shuffle_without_broadcast(
    store, load, setting, monkeypatch
):
    setting("spark.sql.autoBroadcastJoinThreshold", 1)
    load(_make_bar(1, "A", 0, 10, received=1), _make_bar(2, "B", 0, 20, received=1))
    plans = []
    monkeypatch.setattr(
        store._partials,
        "replace_partitions",
        lambda df: plans.append(get_physical_plan(df)),
    )
    load(_make_bar(3, "A", 0, 7, received=2))
    downstream_ops = re.findall(
        r"^\(\d+\) (Exchange|Window|\w+Join)",
        plans[0].partition("might_contain")[2],
        re.MULTILINE,
    )
    assert downstream_ops[:2] == ["Exchange", "Window"] and "Broadcast" not in plans[0]


def test_bars_are_split_into_loads_with_one_shuffle(
    spark, store, tmp_path, monkeypatch
):
    def capture_operators(df, label):
        operators.extend(
            re.findall(
                r"^\(\d+\) (WindowGroupLimit|Exchange)",
                get_physical_plan(df),
                re.MULTILINE,
            )
        )
        return materialize(df, label)

    operators = []
    archive = Archive(
        spark,
        write_archive(tmp_path, minute_bars=[_make_bar(1, "A", 0, 10, received=1)]),
    )
    monkeypatch.setattr(ticker_summary, "materialize", capture_operators)
    store.load(archive.table("minute_bars"))
    assert operators == ["WindowGroupLimit", "Exchange", "WindowGroupLimit"]


def test_load_handles_empty_input_nulls_and_duplicates(store, load):
    load()
    assert _collect_history(store) == []
    null_key_bars = [
        _make_bar(1, None, 0, 1, received=1),
        _make_bar(2, "A", None, 2, received=1),
    ]
    duplicate_bars = [_make_bar(9, "A", 0, 10, received=1)] * 2
    superseded_bar = _make_bar(8, "A", 0, 99, received=2)
    load(
        *null_key_bars,
        *duplicate_bars,
        superseded_bar,
        _make_bar(3, "", 0, None, received=2),
        _make_bar(None, "B", 0, 5, received=1),
    )
    assert _collect_history(store) == [
        ("", 2, 1, None),
        ("A", 1, 1, 10),
        ("A", 2, 1, 10),
        ("B", 1, 1, None),
    ]


def test_handles_partial_and_out_of_order_daily_loads(store, load):
    load(_make_bar(5, "A", 0, 50, received=2), _make_bar(6, "B", 0, 60, received=2))
    load(_make_bar(1, "A", 0, 1, received=1), _make_bar(2, "B", 1, 2, received=1))
    load(
        _make_bar(7, "A", 0, 70, received=2),
        _make_bar(8, "A", 0, 8, received=2, session=2),
    )
    load(_make_bar(9, "B", 0, 900, received=3, session=3))
    assert _collect_history(store) == [
        ("A", 1, 1, 1),
        ("A", 2, 2, 78),
        ("B", 1, 1, 2),
        ("B", 2, 1, 60),
        ("B", 3, 3, 962),
    ]


def test_retry_completes_interrupted_load(store, load):
    load(_make_bar(1, "A", 0, 10, received=1), _make_bar(2, "B", 0, 20, received=1))
    second_day_bars = _make_bar(3, "A", 0, 7, received=2), _make_bar(
        4, "B", 0, 1, received=2, session=2
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(store._partials, "replace_partitions", lambda _: 1 / 0)
        load(*second_day_bars)
    load(*second_day_bars)
    assert _collect_history(store) == [
        ("A", 1, 1, 10),
        ("A", 2, 1, 7),
        ("B", 1, 1, 20),
        ("B", 2, 2, 21),
    ]
    assert store._bars.read().count() == 4
