"""Tests that compare sketches, similarity search and factor loadings against exact calculations."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.archives import query, read_archive_rows
from tests.compare import collect_sorted_tuples
from tests.markets import matrix_to_changes_df, build_change_matrix
from tickwright.analytics import factors, sketches
from tickwright.analytics.similarity import choose_lsh_params, find_similar_companies
from tickwright.operators import series
from tickwright.plans.catalog import with_cleaned_feeds
from tickwright.plans.intraday import reports as tick_plans
from tickwright.plans.quotes import reports as quote_plans


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_trade_size_quantiles_are_observed_volumes_within_rank_tolerance(
    spark, data_dir
):
    volumes = defaultdict(dict)
    for tick in read_archive_rows(data_dir, "stock_ticks"):
        if tick["ticker"] is not None and (tick["volume"] or 0) > 0:
            volumes[tick["ticker"]][tick["tick_id"]] = tick["volume"]
    estimates = tick_plans.approx_trade_size_quantiles(spark, data_dir).collect()
    assert sorted(row.ticker for row in estimates) == sorted(volumes)
    for ticker, count, *quantiles in estimates:
        sorted_volumes = sorted(volumes[ticker].values())
        tolerance = 0.002 * count + 1
        assert count == len(sorted_volumes) and quantiles == sorted(quantiles)
        for probability, estimate in zip([0.5, 0.9, 0.99], quantiles):
            min_rank = bisect_left(sorted_volumes, estimate) + 1
            max_rank = bisect_right(sorted_volumes, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_active_ticker_estimates_are_close_to_exact_counts(spark, data_dir):
    exact_sql = """
        SELECT grain, date_trunc(grain, traded_at), count(*), count(DISTINCT ticker)
        FROM (SELECT *, unnest(['hour', 'day', 'week']) AS grain FROM clocked_ticks)
        WHERE ticker IS NOT NULL AND traded_at IS NOT NULL
        GROUP BY ALL ORDER BY ALL"""
    expected = [
        tuple(row.values())
        for row in query(data_dir, with_cleaned_feeds(exact_sql)).to_pylist()
    ]
    for estimate, exact in zip(
        collect_sorted_tuples(tick_plans.estimate_active_tickers(spark, data_dir)),
        expected,
        strict=True,
    ):
        assert estimate[:3] == exact[:3] and abs(estimate[3] - exact[3]) <= max(
            2, 0.05 * exact[3]
        )


def test_hourly_sketches_stay_small_and_merge_without_double_counting(spark):
    ticks = spark.range(300_000).select(
        (F.col("id") % 200_000).cast("string").alias("ticker"),
        F.lit(date(2024, 1, 3)).alias("trade_date"),
        F.when(F.col("id") < 150_000, "10:00:00")
        .otherwise("11:00:00")
        .alias("tick_time"),
    )
    hourly_sketches = sketches.build_hourly_ticker_sketches(ticks)
    assert hourly_sketches.agg(F.max(F.length("tickers"))).first()[0] < 20_000
    estimates = [
        count
        for _, count in collect_sorted_tuples(
            sketches.active_tickers(hourly_sketches), "grain", "ticker_estimate"
        )
    ]
    assert estimates == pytest.approx([200_000, 150_000, 150_000, 200_000], rel=0.03)


def _check_busiest_tickers(result_df, ticks: list[tuple]) -> None:
    counts = Counter(ticks)
    daily_totals = Counter(day for day, _ in ticks)
    estimates = {
        (day, ticker): (estimate, total)
        for day, ticker, estimate, total in result_df.collect()
    }
    assert {
        key for key, count in counts.items() if 100 * count >= daily_totals[key[0]]
    } <= set(estimates)
    for key, (estimate, total) in estimates.items():
        assert (
            total == daily_totals[key[0]]
            and counts[key] >= 0.005 * total
            and abs(estimate - counts[key]) <= 0.005 * total
        )


def test_busiest_tickers(spark, data_dir):
    ticks = [
        (t["trade_date"], t["ticker"])
        for t in read_archive_rows(data_dir, "stock_ticks")
        if t["ticker"] is not None
    ]
    _check_busiest_tickers(tick_plans.approx_busiest_tickers(spark, data_dir), ticks)


def test_finds_tickers_at_threshold_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    ticker = (
        F.when(row_id % 100 == 99, "spread")
        .when(row_id < 3030, "early")
        .otherwise(row_id.cast("string"))
    )
    ticks = spark.range(300_000, numPartitions=3).select(
        F.lit(date(2024, 1, 3)).alias("trade_date"), ticker.alias("ticker")
    )
    _check_busiest_tickers(
        sketches.estimate_busiest_tickers(ticks),
        list(zip(*ticks.toArrow().to_pydict().values())),
    )


def _check_similar_companies(
    result_df, companies: list[str], matrix: np.ndarray
) -> None:
    eligible = ((~np.isnan(matrix)).sum(axis=1) >= 60) & np.nan_to_num(matrix).any(
        axis=1
    )
    unit_vectors = {
        name: row / np.linalg.norm(row)
        for name, row, is_eligible in zip(companies, np.nan_to_num(matrix), eligible)
        if is_eligible
    }
    cosines = {
        (a, b): unit_vectors[a] @ unit_vectors[b]
        for a, b in combinations(sorted(unit_vectors), 2)
    }
    true_pairs = {pair for pair, cosine in cosines.items() if cosine >= 0.9}
    pairs = collect_sorted_tuples(result_df)
    assert true_pairs and len(pairs) == len({pair[:2] for pair in pairs})
    assert len(pairs) >= len(true_pairs) - math.ceil(len(true_pairs) / 10)
    assert all(
        (a, b) in true_pairs and similarity == pytest.approx(cosines[a, b])
        for a, b, similarity in pairs
    )


def test_similar_companies(spark, data_dir):
    companies, _, matrix = build_change_matrix(data_dir)
    _check_similar_companies(
        quote_plans.find_approx_similar_companies(spark, data_dir), companies, matrix
    )


def test_finds_pairs_near_threshold_and_many_duplicate_series(spark, as_if_large):
    rng = np.random.default_rng(5)
    originals = rng.normal(size=(60, 70))
    matrix = np.vstack(
        [originals, originals + 0.45 * rng.normal(size=(60, 70)), [originals[0]] * 20]
    )
    companies = [f"C{i:03}" for i in range(len(matrix))]
    _check_similar_companies(
        find_similar_companies(matrix_to_changes_df(spark, matrix)), companies, matrix
    )


def test_lsh_bucket_count_grows_much_faster_than_band_count():
    small_params = choose_lsh_params(10**4, 0.9, 0.005)
    large_params = choose_lsh_params(10**9, 0.9, 0.005)
    assert (
        2 ** (large_params.band_bits - small_params.band_bits) > 50_000
        and large_params.bands / small_params.bands < 20
    )


def test_lsh_candidates_per_company_and_band_stay_bounded_with_common_factor():
    rng = np.random.default_rng(9)
    matrix = rng.normal(size=(20_000, 200)) + 0.5 * rng.normal(size=200)
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

    def estimate_mean_candidates(mean_cosine: float) -> float:
        bits = choose_lsh_params(len(matrix), 0.9, 0.005, mean_cosine).band_bits
        bands = (
            (matrix @ rng.normal(size=(200, bits)) > 0) @ (1 << np.arange(bits))
            for _ in range(30)
        )
        return np.mean(
            [(np.bincount(buckets) ** 2).sum() / len(matrix) for buckets in bands]
        )

    assert (
        estimate_mean_candidates((unit_vectors.mean(axis=0) ** 2).sum())
        < 150
        < estimate_mean_candidates(0.0)
    )


def _check_factors(rows: list[tuple], matrix: np.ndarray) -> None:
    _, singular_values, vectors = np.linalg.svd(np.nan_to_num(matrix))
    loadings = [
        vector * np.sign(vector[np.abs(vector).argmax()]) for vector in vectors[:3]
    ]
    assert [row[2] for row in rows] == pytest.approx(np.ravel(loadings), abs=1e-8)
    assert [row[3] for row in rows[:: matrix.shape[1]]] == pytest.approx(
        singular_values[:3] ** 2 / (singular_values**2).sum()
    )


def test_factors_are_the_leading_right_singular_vectors(spark, data_dir):
    _, days, matrix = build_change_matrix(data_dir)
    rows = collect_sorted_tuples(quote_plans.extract_market_factors(spark, data_dir))
    assert [row[:2] for row in rows] == [
        (factor_no, day) for factor_no in (1, 2, 3) for day in days
    ]
    _check_factors(rows, matrix)


def test_factors_match_svd_when_date_range_exceeds_single_pass_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(factors, "BLOCK_WIDTH", 10)
    monkeypatch.setattr(series, "MAX_MATRIX_CELLS", 1000)
    rng = np.random.default_rng(8)
    matrix = rng.normal(size=(50, 3)) @ rng.normal(size=(3, 200)) + 0.3 * rng.normal(
        size=(50, 200)
    )
    _check_factors(
        collect_sorted_tuples(
            factors.compute_factor_loadings(matrix_to_changes_df(spark, matrix))
        ),
        matrix,
    )


@pytest.mark.parametrize("rank", [0, 1, 2])
def test_factor_count_is_limited_by_matrix_rank(spark, rank):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(300, rank)) @ rng.normal(size=(rank, 5))
    assert (
        factors.compute_factor_loadings(matrix_to_changes_df(spark, matrix)).count()
        == 5 * rank
    )
