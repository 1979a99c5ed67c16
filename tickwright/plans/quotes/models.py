"""Models fitted to the quote history."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickwright.feeds.quotes import current_quotes, daily_changes
from tickwright.models import (
    behavior,
    company_type,
    regimes,
    volatility,
    volume_forecast,
)
from tickwright.sources.archive import Archive
from tickwright.storage import materialize

_log = logging.getLogger(__name__)


def forecast_next_day_volume(
    spark: SparkSession, data_dir: str, train_before: date = date(2023, 12, 1)
) -> DataFrame:
    """Forecast each company's daily volume and log the held-out error against a naive baseline."""
    quotes = current_quotes(Archive(spark, data_dir).table("stock_quotes"))
    forecasts = volume_forecast.forecast_volumes(quotes, train_before)
    _log.info(
        "volume forecast on held-out days: %s",
        volume_forecast.held_out_error(forecasts).asDict(),
    )
    return forecasts


def cluster_companies_by_behavior(
    spark: SparkSession, data_dir: str, cluster_count: int = 5
) -> DataFrame:
    """Cluster companies by the drift, volatility and direction of their daily price changes."""
    return behavior.behavior_clusters(
        _load_daily_changes(spark, data_dir), cluster_count
    )


def infer_company_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each company's type from its price moves and log the leave-one-out accuracy."""
    companies = Archive(spark, data_dir).table("companies")
    predictions = materialize(
        company_type.infer_types(_load_daily_changes(spark, data_dir), companies),
        "inferred-types",
    )
    _log.info(
        "company types of held-out companies: %s",
        company_type.held_out_accuracy(predictions).asDict(),
    )
    return predictions


def fit_company_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model per company and forecast the next day's volatility."""
    return volatility.fit_garch(_load_daily_changes(spark, data_dir))


def label_market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each trading day's market regime as calm or turbulent."""
    return regimes.label_regimes(_load_daily_changes(spark, data_dir))


def label_historical_market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each trading day's market regime as calm or turbulent, using both archived and current quotes."""
    archive = Archive(spark, data_dir)
    quotes = archive.table("quote_archive").union(archive.table("stock_quotes"))
    return regimes.label_regimes(daily_changes(current_quotes(quotes)))


def _load_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_changes(current_quotes(Archive(spark, data_dir).table("stock_quotes")))
