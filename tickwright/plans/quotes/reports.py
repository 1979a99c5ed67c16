"""Reports on the quote history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickwright.analytics import (
    comovement,
    factors,
    market,
    momentum,
    quote_history,
    similarity,
    trends,
)
from tickwright.audits.watchlists import find_unknown_symbols
from tickwright.feeds.quotes import current_quotes, daily_changes
from tickwright.functions.clock import week_range
from tickwright.plans import TODAY
from tickwright.sources.archive import Archive


def summarize_company_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize quote history coverage for each company."""
    archive = Archive(spark, data_dir)
    return quote_history.compute_quote_coverage(
        archive.table("stock_quotes"), archive.table("companies")
    )


def quote_preview(spark: SparkSession, data_dir: str, row_count: int = 35) -> DataFrame:
    """Return the latest typed quotes and print their schema."""
    preview = quote_history.preview_quotes(
        Archive(spark, data_dir).table("stock_quotes"), row_count
    )
    preview.printSchema()
    return preview


def watchlist_week_quotes(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return last week's Monday-to-Friday quotes for the companies on each stock watchlist."""
    archive = Archive(spark, data_dir)
    last_week = week_range(today, days_back=7, days_long=4)
    return quote_history.get_quotes_by_watchlist(
        archive.table("stock_quotes"), archive.table("watchlists"), *last_week
    )


def find_missing_quote_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of missing trading days to backfill for each company."""
    return quote_history.missing_days(Archive(spark, data_dir).table("stock_quotes"))


def weekly_quote_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily quotes into weekly bars with each week's percentage change."""
    return quote_history.build_weekly_bars(_quotes(spark, data_dir))


def daily_top_movers(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Rank each day's biggest gainers and losers."""
    return market.find_top_movers(_load_daily_changes(spark, data_dir), top_n)


def compute_company_type_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancers and decliners per day, by company type and for the whole market."""
    return market.compute_market_breadth(
        _load_daily_changes(spark, data_dir),
        Archive(spark, data_dir).table("companies"),
    )


def watchlist_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock watchlist's daily performance relative to the market."""
    return market.compute_watchlist_performance(
        _load_daily_changes(spark, data_dir),
        Archive(spark, data_dir).table("watchlists"),
    )


def watchlist_unknown_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find watchlist symbols that match no instrument and so silently get no data, and suggest corrections."""
    archive = Archive(spark, data_dir)
    stock_symbol_dfs = [
        archive.table(name).select("ticker")
        for name in ("companies", "stock_ticks", "minute_bars")
    ]
    stock_symbol_dfs.append(archive.table("stock_quotes").select("company"))
    return find_unknown_symbols(
        archive.table("watchlists"), stock_symbol_dfs, archive.table("api_responses")
    )


def compute_company_market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's market beta."""
    return market.compute_market_beta(_load_daily_changes(spark, data_dir))


def rolling_return_volatility(
    spark: SparkSession, data_dir: str, window_size: int = 20
) -> DataFrame:
    """Compute each company's adjusted daily return and its rolling volatility."""
    return trends.compute_rolling_volatility(_quotes(spark, data_dir), window_size)


def moving_average_crossovers(
    spark: SparkSession, data_dir: str, short_window: int = 5, long_window: int = 20
) -> DataFrame:
    """Find the days on which the short and long moving averages of a company's close cross."""
    return trends.find_moving_average_crossovers(
        _quotes(spark, data_dir), short_window, long_window
    )


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's maximum drawdown and its recovery date."""
    return trends.compute_max_drawdown(_quotes(spark, data_dir))


def detect_price_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect dividends and splits from the adjusted close."""
    return trends.detect_adjustment_events(_quotes(spark, data_dir))


def compute_macd_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's exponential moving averages and MACD signal."""
    return trends.macd(_quotes(spark, data_dir))


def watchlist_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of daily changes for companies on the same watchlist."""
    return comovement.compute_watchlist_correlations(
        _load_daily_changes(spark, data_dir),
        Archive(spark, data_dir).table("watchlists"),
    )


def find_comovement_groups(
    spark: SparkSession, data_dir: str, min_correlation: float = 0.6
) -> DataFrame:
    """Group watchlist companies into connected components of their correlation graph."""
    watchlists = Archive(spark, data_dir).table("watchlists")
    return comovement.find_comoving_groups(
        _load_daily_changes(spark, data_dir), watchlists, min_correlation
    )


def find_approx_similar_companies(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.9
) -> DataFrame:
    """Run an approximate similarity search over all companies' daily changes."""
    return similarity.find_similar_companies(
        _load_daily_changes(spark, data_dir), min_similarity
    )


def extract_market_factors(
    spark: SparkSession, data_dir: str, factor_count: int = 3
) -> DataFrame:
    """Compute loadings for the factors that explain the most variance in all companies' daily changes."""
    return factors.compute_factor_loadings(
        _load_daily_changes(spark, data_dir), factor_count
    )


def backtest_momentum(
    spark: SparkSession,
    data_dir: str,
    portfolio_count: int = 5,
    lookback_weeks: int = 4,
) -> DataFrame:
    """Backtest weekly rebalanced momentum portfolios, ranked from lowest to highest past return."""
    return momentum.backtest(_quotes(spark, data_dir), portfolio_count, lookback_weeks)


def _quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_quotes(Archive(spark, data_dir).table("stock_quotes"))


def _load_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_changes(_quotes(spark, data_dir))
