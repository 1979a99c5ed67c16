"""Backtest of a weekly momentum strategy that ranks companies by trailing return."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwright.feeds.quotes import filter_valid_prices
from tickwright.functions.clock import week_start
from tickwright.operators.ordered import OrderedGroups
from tickwright.storage import materialize


def backtest(
    quotes: DataFrame, num_portfolios: int = 5, lookback_weeks: int = 4
) -> DataFrame:
    """Return the size, mean growth and cumulative growth (`equity`) of each portfolio per week.

    A company's weekly price is its last adjusted close of the week. Before each week, companies are
    ranked by their growth over the preceding `lookback_weeks` and split into equal-sized portfolios,
    from lowest to highest momentum. To avoid look-ahead bias, later prices never affect membership:
    a constituent with no price in the holding week is treated as unchanged.
    """
    weekly_groups = filter_valid_prices(quotes, "adj_close").groupBy(
        "company", week_start("quote_date").alias("week_start")
    )
    prices = materialize(
        weekly_groups.agg(F.max_by("adj_close", "quote_date").alias("price")),
        "weekly-prices",
    )
    candidates = prices.select(
        "company",
        F.date_add("week_start", 7).alias("week_start"),
        (F.col("price") / _price_in_week(-lookback_weeks)).alias("momentum"),
        F.coalesce(_price_in_week(1) / F.col("price"), F.lit(1.0)).alias("growth"),
    )
    constituents = materialize(
        candidates.where(F.col("momentum").isNotNull()), "members"
    )
    # One row per week with price data, so this is small enough to broadcast.
    weekly_counts = (
        constituents.groupBy("week_start")
        .count()
        .join(prices.select("week_start").distinct(), "week_start")
    )
    ranked = (
        OrderedGroups.of(constituents, ["week_start"], ["momentum", "company"])
        .row_number("place")
        .result()
    )

    portfolio_no = F.expr(
        f"int({int(num_portfolios)} * (place - 1) div `count` + 1)"
    ).alias("portfolio_no")
    return (
        ranked.join(F.broadcast(weekly_counts), "week_start")
        .groupBy("week_start", portfolio_no)
        .agg(F.count("*").alias("company_count"), F.avg("growth").alias("week_growth"))
        .withColumn(
            "equity",
            F.product("week_growth").over(
                Window.partitionBy("portfolio_no").orderBy("week_start")
            ),
        )
    )


def _price_in_week(week_offset: int) -> Column:
    company_window = Window.partitionBy("company").orderBy(F.unix_date("week_start"))
    return F.first("price").over(
        company_window.rangeBetween(7 * week_offset, 7 * week_offset)
    )
