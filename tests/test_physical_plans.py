"""Tests for the physical plan properties that determine whether a job scales to large inputs."""

import re

import pytest

from tests.compare import get_physical_plan
from tickwright.operators import ordered
from tickwright.plans.catalog import all_plans


@pytest.fixture
def explain(spark, sample_dir, setting):
    """Return a function that gets a query's physical plan by name, with automatic broadcast joins disabled."""
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    return lambda name: get_physical_plan(all_plans()[name](spark, sample_dir))


def _extract_operators(plan: str) -> list[str]:
    """Return the plan's operator names, with children before their parents."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "name, shuffles",
    {
        "message_first_record_time": 0,
        "quote_preview": 0,
        "approx_busiest_tickers": 1,
        "response_date_audit": 1,
        "running_vwap": 1,
        "topic_offset_gaps": 1,
        "coin_monthly_summary": 2,
        "daily_top_movers": 2,
        "max_drawdown": 2,
        "moving_average_crossovers": 2,
        "rolling_return_volatility": 2,
        "tick_feed_quality": 2,
        "tick_minute_bars": 2,
        "ticks_asof_bar": 2,
        "volume_spikes": 2,
        "weekly_quote_bars": 2,
        "bars_resample": 3,
        "session_volume_profile": 3,
    }.items(),
)
def test_reports_have_expected_shuffle_count_and_stay_in_jvm(explain, name, shuffles):
    operators = _extract_operators(explain(name))
    assert operators.count("Exchange") == shuffles
    assert not [
        op
        for op in operators
        if re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", op)
    ]


def test_unused_quote_columns_are_pruned(explain):
    plan = explain("max_drawdown")
    assert (
        "ReadSchema: struct<quote_id:bigint,company:string,quote_date:string,adj_close:string>"
        in plan
    )
    assert "SortAggregate" not in _extract_operators(plan)


@pytest.mark.parametrize(
    "name, condition",
    [
        ("watchlist_week_quotes", "GreaterThanOrEqual(quote_date,2023-12-04)"),
        ("coin_monthly_summary", "EqualTo(topic,coin)"),
        ("response_date_audit", "EqualTo(http_status,200)"),
        ("running_vwap", "GreaterThan(volume,0)"),
    ],
)
def test_filters_are_pushed_down_to_scan(explain, name, condition):
    assert any(
        condition in line
        for line in explain(name).splitlines()
        if line.startswith("PushedFilters")
    )


@pytest.mark.parametrize(
    "name",
    ["coin_monthly_summary", "coin_cap_weighted_index", "message_first_record_time"],
)
def test_each_message_is_parsed_once(explain, name):
    assert explain(name).count("from_json(") == 1


def test_latest_ticks_page_uses_one_scan_and_no_sort_merge_join(explain):
    operators = _extract_operators(explain("latest_ticks_page"))
    assert (operators.count("Scan"), operators.count("Exchange")) == (
        1,
        2,
    ) and "SortMergeJoin" not in operators


def test_bars_are_built_without_sorting_ticks(explain):
    assert not {"Sort", "SortAggregate"} & set(
        _extract_operators(explain("tick_minute_bars"))
    )


def test_window_group_limit_is_applied_before_shuffle(explain):
    operators = _extract_operators(explain("daily_top_movers"))
    assert ("WindowGroupLimit", "Exchange") in zip(operators, operators[1:])


def test_sliced_groups_use_broadcast_join_for_carry_over_values(
    spark, awkward_dir, setting, monkeypatch
):
    monkeypatch.setattr(ordered, "MIN_ROWS_TO_SLICE", 0)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    operators = _extract_operators(
        get_physical_plan(all_plans()["running_vwap"](spark, awkward_dir))
    )
    assert [op for op in operators if "Join" in op] == ["BroadcastHashJoin"]
