"""Daily market-wide metrics computed from each company's open-to-close change."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwright.feeds.directory import (
    UNKNOWN_TYPE,
    get_company_types,
    get_watchlist_entries,
)
from tickwright.operators.median import aggregate_with_median
from tickwright.storage import materialize

# Approximate floating-point error in a daily mean due to summation order, relative to the size of the changes.
_SUMMATION_NOISE = 1e-12


def find_top_movers(changes: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top gainers and losers, breaking ties by company in ascending order.

    Spark applies the rank limit within each task first, so only a few rows per day are shuffled.
    """
    rank_window = Window.partitionBy("quote_date", "side").orderBy(
        F.abs("change").desc(), "company"
    )
    return (
        changes.where(F.col("change") != 0)
        .withColumn("side", F.when(F.col("change") > 0, "gainer").otherwise("loser"))
        .withColumn("rank_no", F.row_number().over(rank_window))
        .where(F.col("rank_no") <= top_n)
        .select(
            "quote_date",
            "side",
            "rank_no",
            "company",
            F.col("change").alias("percentage_change"),
        )
    )


def compute_market_breadth(changes: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute daily advance/decline counts and the mean and median change, per company type and overall."""
    company_type = F.when(F.col("is_total"), "all").otherwise(
        F.coalesce("company_type", F.lit(UNKNOWN_TYPE))
    )
    exploded_changes = (
        materialize(
            changes.join(get_company_types(companies, "company"), "company", "left"),
            "typed-changes",
        )
        .withColumn("is_total", F.explode(F.lit([False, True])))
        .withColumn("company_type", company_type)
    )
    summary = aggregate_with_median(
        exploded_changes,
        keys=["quote_date", "is_total", "company_type"],
        value="change",
        row_id="company",
        advancing=F.count_if(F.col("change") > 0),
        declining=F.count_if(F.col("change") < 0),
        mean_change=F.avg("change"),
    )
    return summary.withColumnsRenamed(
        {"row_count": "company_count", "median": "median_change"}
    )


def compute_watchlist_performance(
    changes: DataFrame, watchlists: DataFrame
) -> DataFrame:
    """Compute the mean change, excess change over the market and top performer per stock watchlist and day."""
    best_company = F.min(F.struct((-F.col("change")).alias("loss"), "company"))[
        "company"
    ]
    return (
        get_watchlist_entries(watchlists, "stock", "company")
        .join(with_market_change(changes), "company")
        .groupBy("list_id", "quote_date")
        .agg(
            F.count("*").alias("company_count"),
            F.avg("change").alias("mean_change"),
            F.avg(F.col("change") - F.col("market_change")).alias("excess_change"),
            best_company.alias("best_company"),
        )
    )


def with_market_change(changes: DataFrame) -> DataFrame:
    """Add each day's mean change as `market_change` and mean absolute change as `market_size`."""
    changes = materialize(changes, "changes")
    market = changes.groupBy("quote_date").agg(
        F.avg("change").alias("market_change"),
        F.avg(F.abs("change")).alias("market_size"),
    )
    # One row per date, so this is small enough to broadcast.
    return changes.join(F.broadcast(market), "quote_date")


def compute_market_beta(changes: DataFrame, min_days: int = 20) -> DataFrame:
    """Fit a least-squares regression of each company's change on the market's; undefined statistics are null."""
    market_varies = F.max("market_change") - F.min(
        "market_change"
    ) > _SUMMATION_NOISE * F.max("market_size")
    covariance = F.covar_pop("change", "market_change")
    market_variance = F.var_pop("market_change")
    regression_stats = (
        with_market_change(changes)
        .groupBy("company")
        .agg(
            F.count("*").alias("day_count"),
            market_varies.alias("market_varies"),
            F.when(F.min("change") == F.max("change"), F.min("change")).alias(
                "constant"
            ),
            F.try_divide(covariance, market_variance).alias("slope"),
            F.try_divide(covariance, F.var_pop("change")).alias("reverse_slope"),
            F.avg("change").alias("mean"),
            F.avg("market_change").alias("market_mean"),
        )
        .where(F.col("day_count") >= min_days)
    )
    is_defined = F.col("market_varies")
    company_varies = F.col("constant").isNull()
    slope = F.col("slope")
    return regression_stats.select(
        "company",
        "day_count",
        F.when(is_defined, F.when(company_varies, slope).otherwise(0.0)).alias("beta"),
        F.when(
            is_defined,
            F.coalesce("constant", F.col("mean") - slope * F.col("market_mean")),
        ).alias("alpha"),
        F.when(is_defined & company_varies, slope * F.col("reverse_slope")).alias(
            "r_squared"
        ),
    )
