"""Tests that each plan matches its equivalent SQL and handles an empty archive."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.archives import query, write_archive
from tests.compare import assert_same_rows
from tests.large import force_large_input_paths
from tickwright.plans.catalog import all_plans, equivalent_sql

PLANS = all_plans()
PLANS_WITH_SQL = [name for name, plan in PLANS.items() if equivalent_sql(plan)]


def _run_selected_plans(request, spark, data_dir: str) -> dict[str, Future]:
    """Run the plans for the selected tests that use the requesting fixture.

    Plans run concurrently because a single plan leaves most cores idle.
    """
    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(lambda plan: plan(spark, data_dir).toArrow(), PLANS[name])
            for name in names
        }


@pytest.fixture(scope="module")
def on_sample(request, spark, sample_dir):
    return _run_selected_plans(request, spark, sample_dir)


@pytest.fixture(scope="module")
def on_awkward_rows(request, spark, awkward_dir):
    with pytest.MonkeyPatch.context() as patch:
        force_large_input_paths(patch)
        return _run_selected_plans(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def on_nothing(request, spark, tmp_path_factory):
    return _run_selected_plans(
        request, spark, write_archive(tmp_path_factory.mktemp("empty"))
    )


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_matches_sql_on_sample_data(on_sample, sample_dir, name):
    expected = query(sample_dir, equivalent_sql(PLANS[name]))
    assert len(expected) > 0
    assert_same_rows(on_sample[name].result(), expected)


@pytest.mark.parametrize("name", PLANS)
def test_returns_no_rows_for_empty_archive(on_nothing, name):
    assert len(on_nothing[name].result()) == 0
