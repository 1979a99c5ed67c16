"""Model tests covering held-out accuracy, data leakage and comparisons with brute-force references."""

import math
from collections import Counter
from datetime import date, datetime
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.archives import to_arrow_table, query
from tests.compare import assert_same_rows, collect_sorted_tuples
from tests.markets import matrix_to_changes_df, build_change_matrix
from tickwright.feeds.quotes import current_quotes
from tickwright.models import (
    anomalies,
    behavior,
    company_type,
    investor_type,
    regimes,
    volatility,
    volume_forecast,
)
from tickwright.plans.catalog import with_cleaned_feeds
from tickwright.plans.intraday import models as tick_plans
from tickwright.plans.quotes import models as quote_plans

_UNTRAINED_TICKS = "SELECT tick_id, investor_type FROM trades WHERE investor_type IS NULL OR trade_date >= '2023-12-14'"
_FORECAST_DAYS = """
    SELECT company, quote_date, volume AS actual_volume, lag(volume) OVER w AS previous_volume
    FROM current_quotes WHERE volume > 0
    WINDOW w AS (PARTITION BY company ORDER BY quote_date)
    QUALIFY row_number() OVER w > 5 AND quote_date >= '2023-12-01'"""


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_investor_classifier_beats_majority_baseline_and_is_calibrated(
    spark, sample_dir
):
    predictions = (
        tick_plans.classify_investor_types(spark, sample_dir).dropna().toPandas()
    )
    error_rate = (predictions.investor_type != predictions.predicted_type).mean()
    assert error_rate < 0.7 * (predictions.investor_type != "MINNOW").mean()
    assert predictions.confidence.mean() == pytest.approx(1 - error_rate, abs=0.02)


def test_all_non_training_trades_are_classified_without_label_leakage_and_saved_model_matches(
    awkward, awkward_dir, tmp_path
):
    train_df, scoring_df = investor_type.split_ticks(
        awkward.table("stock_ticks"), date(2023, 12, 14)
    )
    model = investor_type.train(train_df)
    predictions = investor_type.predict(model, scoring_df)
    assert_same_rows(
        predictions.select("tick_id", "investor_type"),
        query(awkward_dir, with_cleaned_feeds(_UNTRAINED_TICKS)),
    )
    assert all(
        label is not None and 0 < confidence <= 1
        for label, confidence in collect_sorted_tuples(
            predictions, "predicted_type", "confidence"
        )
    )

    model.save(str(tmp_path / "model"))
    reloaded_predictions = investor_type.predict(
        PipelineModel.load(str(tmp_path / "model")),
        scoring_df.withColumn("investor_type", F.lit("NEW")),
    )
    assert_same_rows(
        reloaded_predictions.drop("investor_type"), predictions.drop("investor_type")
    )


def test_investor_classifier_trains_on_single_tick(awkward):
    train_df, scoring_df = investor_type.split_ticks(
        awkward.table("stock_ticks"), date(2023, 12, 14)
    )
    predictions = investor_type.predict(
        investor_type.train(train_df.where("tick_id = 1")), scoring_df
    )
    assert set(collect_sorted_tuples(predictions, "predicted_type", "confidence")) == {
        ("ORCA", 1.0)
    }


def test_volume_forecasts_beat_previous_volume_baseline(spark, data_dir):
    forecasts = quote_plans.forecast_next_day_volume(spark, data_dir)
    assert_same_rows(
        forecasts.drop("predicted_volume"),
        query(data_dir, with_cleaned_feeds(_FORECAST_DAYS)),
    )
    actual, previous, predicted = np.log(
        np.array(collect_sorted_tuples(forecasts, *forecasts.columns[2:]), dtype=float)
    ).T
    assert np.abs(predicted - actual).mean() < np.abs(previous - actual).mean()


def test_volume_forecast_has_no_same_day_or_future_leakage(awkward):
    quotes = current_quotes(awkward.table("stock_quotes")).where("volume > 0")
    cutoff_date = date(2023, 12, 6)
    modified_quotes = quotes.withColumn(
        "volume",
        F.when(F.col("quote_date") >= cutoff_date, 77).otherwise(F.col("volume")),
    )
    forecasts = [
        volume_forecast.forecast_volumes(df, date(2023, 12, 1))
        .where(F.col("quote_date") <= cutoff_date)
        .drop("actual_volume")
        for df in (quotes, modified_quotes)
    ]
    assert_same_rows(*forecasts)


@pytest.mark.parametrize(
    "train_before", [date(2000, 1, 1), date(2023, 12, 1)], ids=["untrained", "trained"]
)
def test_constant_volumes_are_forecast_exactly(awkward, train_before):
    quotes = current_quotes(awkward.table("stock_quotes")).withColumn(
        "volume", F.lit(500).cast("bigint")
    )
    forecasts = [
        volume
        for (volume,) in collect_sorted_tuples(
            volume_forecast.forecast_volumes(quotes, train_before), "predicted_volume"
        )
    ]
    assert forecasts and forecasts == pytest.approx([500] * len(forecasts))


def test_clusters_have_low_inertia_and_assign_companies_to_nearest_centroid(
    spark, data_dir
):
    companies, _, matrix = build_change_matrix(data_dir)
    series = {
        name: row[~np.isnan(row)]
        for name, row in zip(companies, matrix)
        if (~np.isnan(row)).sum() >= 20
    }
    rows = collect_sorted_tuples(
        quote_plans.cluster_companies_by_behavior(spark, data_dir)
    )
    features = np.array([row[1:4] for row in rows])
    labels = np.array([row[4] for row in rows])
    assert [row[0] for row in rows] == sorted(series) and set(labels) == set(range(5))
    assert features == pytest.approx(
        np.array([(x.mean(), x.std(ddof=1), (x > 0).mean()) for x in series.values()])
    )

    scaled_features = (features - features.mean(axis=0)) / features.std(axis=0)
    distances = np.array(
        [
            ((scaled_features - scaled_features[labels == n].mean(axis=0)) ** 2).sum(
                axis=1
            )
            for n in range(5)
        ]
    )
    assert (distances.argmin(axis=0) == labels).mean() >= 0.95
    assert (
        distances[labels, np.arange(len(labels))].sum()
        <= 0.6 * (scaled_features**2).sum()
    )


@pytest.mark.parametrize("kinds", [1, 2])
def test_identical_series_share_a_cluster_with_fewer_distinct_series_than_clusters(
    spark, kinds
):
    matrix = np.repeat(np.random.default_rng(1).normal(size=(kinds, 25)), 3, axis=0)
    clusters = behavior.behavior_clusters(matrix_to_changes_df(spark, matrix))
    assert (
        sorted(Counter(collect_sorted_tuples(clusters, "cluster_no")).values())
        == [3] * kinds
    )


def test_company_type_inference_beats_majority_baseline(spark, sample_dir):
    companies, _, matrix = build_change_matrix(sample_dir)
    predictions = quote_plans.infer_company_types(spark, sample_dir).toPandas()
    assert sorted(predictions.company) == [
        name for name, row in zip(companies, matrix) if (~np.isnan(row)).sum() >= 40
    ]
    labelled_df = predictions.dropna(subset="known_type")
    assert predictions.predicted_type.notna().all()
    assert (
        labelled_df.known_type == labelled_df.predicted_type
    ).mean() > labelled_df.known_type.value_counts(normalize=True).max() + 0.3


def _infer_company_types(
    spark, matrix: np.ndarray, known_types: list[str | None]
) -> list[str | None]:
    companies = spark.createDataFrame(
        [(f"C{n:03}", known_type) for n, known_type in enumerate(known_types)],
        "ticker string, company_type string",
    )
    return [
        row[2]
        for row in collect_sorted_tuples(
            company_type.infer_types(matrix_to_changes_df(spark, matrix), companies)
        )
    ]


def test_company_type_prediction_has_no_label_leakage(spark):
    matrix = np.random.default_rng(4).normal(size=(7, 45))
    assert (
        len(
            {
                _infer_company_types(spark, matrix, [own_type, *"aaabbb"])[0]
                for own_type in ("a", "b", "unique")
            }
        )
        == 1
    )


def test_company_type_is_predicted_when_any_other_company_is_labelled(spark):
    matrix = np.full((3, 80), np.nan)
    matrix[0, :40], matrix[1, :40], matrix[2, 40:] = np.arange(40), 0.0, 1.0
    assert _infer_company_types(spark, matrix, ["a", None, None]) == [None, "a", "a"]


def _reference_garch(changes: np.ndarray, omega, alpha, beta) -> tuple:
    variance = (changes**2).mean()
    log_likelihood = 0.0
    for change in changes:
        log_likelihood = (
            log_likelihood - (np.log(2 * np.pi * variance) + change**2 / variance) / 2
        )
        variance = omega + alpha * change**2 + beta * variance
    return log_likelihood, np.sqrt(variance)


def test_garch_fits_match_reference_and_reach_grid_search_likelihood(spark, data_dir):
    companies, _, matrix = build_change_matrix(data_dir)
    series = {
        name: row[~np.isnan(row)]
        for name, row in zip(companies, matrix)
        if np.count_nonzero(np.nan_to_num(row)) >= 60
    }
    omega_scale, persistence, alpha_fraction = np.meshgrid(
        np.geomspace(1e-4, 2, 50),
        1 - np.geomspace(1e-3, 1, 30),
        np.linspace(0, 1, 21) ** 2,
    )
    fits = collect_sorted_tuples(quote_plans.fit_company_volatility(spark, data_dir))
    assert [fit[0] for fit in fits] == sorted(series)
    for company, day_count, omega, alpha, beta, *fit_stats in fits:
        changes = series[company]
        assert (
            day_count == len(changes)
            and omega > 0
            and min(alpha, beta) >= 0
            and alpha + beta < 1
        )
        assert fit_stats == pytest.approx(_reference_garch(changes, omega, alpha, beta))
        grid_log_likelihoods = _reference_garch(
            changes,
            omega_scale * (changes**2).mean(),
            persistence * alpha_fraction,
            persistence * (1 - alpha_fraction),
        )[0]
        assert fit_stats[0] > grid_log_likelihoods.max() - 0.25


def test_garch_recovers_the_parameters_of_a_long_simulated_series(spark):
    changes, variance = [], 1.0
    for shock in np.random.default_rng(3).normal(size=4000):
        changes.append(math.sqrt(variance) * shock)
        variance = 0.1 + 0.2 * changes[-1] ** 2 + 0.7 * variance
    fit = volatility.fit_garch(matrix_to_changes_df(spark, np.array([changes]))).first()
    assert (fit.omega, fit.alpha, fit.beta) == pytest.approx((0.1, 0.2, 0.7), abs=0.05)


def test_injected_anomalies_score_highest_with_expected_cause(spark):
    def make_tick(
        tick_id: int,
        time: str = "10:00:00",
        volume: int = 500,
        price: float = 20.0,
        day: int = 2,
    ) -> tuple:
        return (
            tick_id,
            "A",
            date(2024, 1, day),
            time,
            None,
            None,
            volume,
            price,
            None,
            None,
            datetime(2024, 1, day),
        )

    normal_ticks = [
        make_tick(n, f"10:{n % 60:02}:00", 400 + 50 * (n % 5), 20 + n % 3 / 50)
        for n in range(10, 2010)
    ]
    anomalous_ticks = [
        make_tick(1, price=200.0),
        make_tick(2, price=3.0, day=3),
        make_tick(3, volume=3_000_000_000),
        make_tick(4, time="03:00:00"),
    ]
    scores = anomalies.score_ticks(
        spark.createDataFrame(
            to_arrow_table("stock_ticks", normal_ticks + anomalous_ticks)
        )
    )
    top_rows = (
        scores.orderBy(F.desc("anomaly_score"))
        .select("tick_id", "main_cause", "is_anomaly")
        .take(5)
    )
    assert [row[:2] for row in top_rows[:4]] == [
        (1, "price"),
        (2, "price"),
        (3, "size"),
        (4, "timing"),
    ]
    assert [row.is_anomaly for row in top_rows] == [True, True, True, True, False]


def test_every_trade_gets_a_finite_score_and_anomaly_rate_is_low(spark, sample_dir):
    scores = tick_plans.score_tick_anomalies(spark, sample_dir).toArrow()
    assert_same_rows(
        scores.select(["tick_id"]),
        query(sample_dir, with_cleaned_feeds("SELECT tick_id FROM trades")),
    )
    assert (
        np.isfinite(scores["anomaly_score"]).all()
        and 0 < scores["is_anomaly"].to_numpy().mean() < 0.01
    )


def test_sustained_volatility_is_one_turbulent_period_and_single_day_outliers_are_ignored(
    spark,
):
    rng = np.random.default_rng(6)
    daily_stddev = np.concatenate(
        [np.ones(40), rng.uniform(2.5, 5, 15), np.ones(24), [0.0]]
    )
    daily_stddev[20], daily_stddev[47] = 6.0, 0.5
    daily_regimes = collect_sorted_tuples(
        regimes.label_regimes(
            matrix_to_changes_df(spark, rng.normal(size=(80, 80)) * daily_stddev)
        ),
        "quote_date",
        "regime",
        "spell_no",
    )
    assert [row[1:] for row in daily_regimes] == [("calm", 1)] * 40 + [
        ("turbulent", 2)
    ] * 15 + [("calm", 3)] * 25


def test_every_day_is_labelled_and_turbulent_regime_has_higher_median_turbulence(
    spark, data_dir
):
    daily_regimes = collect_sorted_tuples(
        quote_plans.label_market_regimes(spark, data_dir),
        "turbulence",
        "regime",
        "quote_date",
    )
    assert sorted(day for *_, day in daily_regimes) == build_change_matrix(data_dir)[1]
    calm_scores, turbulent_scores = (
        [score for score, regime, _ in daily_regimes if regime == name]
        for name in ("calm", "turbulent")
    )
    assert calm_scores and len(calm_scores) + len(turbulent_scores) == len(
        daily_regimes
    )
    assert not turbulent_scores or np.median(turbulent_scores) > np.median(calm_scores)


def test_historical_regimes_last_for_weeks_on_average(spark, sample_dir):
    daily_regimes = quote_plans.label_historical_market_regimes(spark, sample_dir)
    regime_durations = Counter(collect_sorted_tuples(daily_regimes, "spell_no"))
    assert (
        len(regime_durations) >= 3
        and regime_durations.total() / len(regime_durations) >= 20
    )
    (_, calm_median), (_, turbulent_median) = collect_sorted_tuples(
        daily_regimes.groupBy("regime").agg(F.median("turbulence"))
    )
    assert turbulent_median > 1.3 * calm_median


def test_held_out_evaluation_metrics(spark):
    schema = "actual_volume long, previous_volume long, predicted_volume double"
    forecasts = spark.createDataFrame([(100, 400, 200.0), (100, 100, 100.0)], schema)
    assert volume_forecast.held_out_error(forecasts) == pytest.approx(
        (2, math.log(2) / 2, math.log(2))
    )

    prediction_rows = [("a", "a"), ("a", "a"), ("b", "b"), ("c", "a"), (None, "b")]
    predictions = spark.createDataFrame(
        prediction_rows, "known_type string, predicted_type string"
    )
    assert company_type.held_out_accuracy(predictions) == (4, 0.75, 0.5)
    model = SimpleNamespace(stages=[SimpleNamespace(labels=["b", "a"])])
    assert investor_type.held_out_error(
        model, predictions.toDF("investor_type", "predicted_type")
    ) == (4, 0.25, 0.75)
