"""Inferring a company's type from its price changes.

After removing the market factor, companies of the same type remain correlated. Each company is
assigned the type whose summed residuals, excluding its own, have the highest cosine similarity to its residuals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tickwright.analytics.market import with_market_change
from tickwright.feeds.directory import get_company_types
from tickwright.operators.joins import lookup_join
from tickwright.storage import materialize

# Residuals are quantised to thousandths of a standard deviation. Integer sums are exact, so
# subtracting a company from its type's profile can't leak its label through rounding error.
_STEPS_PER_DEVIATION = 1000


def infer_types(
    changes: DataFrame, companies: DataFrame, min_days: int = 40
) -> DataFrame:
    """Return each company's known type and leave-one-out prediction (null if no other company is labelled)."""
    with_types = _standardised_residuals(changes, min_days).join(
        get_company_types(companies, "company"), "company", "left"
    )
    residuals = materialize(
        with_types.withColumnRenamed("company_type", "known_type"), "moves"
    )
    labelled = residuals.where(F.col("known_type").isNotNull()).withColumnRenamed(
        "known_type", "candidate"
    )
    profiles = labelled.groupBy("candidate", "quote_date").agg(
        F.sum("move").alias("profile"), F.count("*").alias("members")
    )

    is_own_type = F.col("known_type").eqNullSafe(F.col("candidate")).cast("int")
    peer_profile = (F.col("profile") - is_own_type * F.col("move")).cast("double")
    similarity = F.try_divide(
        F.sum(peer_profile * F.col("move")), F.sqrt(F.sum(peer_profile * peer_profile))
    )
    nearest_types = (
        lookup_join(residuals, profiles, ["quote_date"])
        .where(F.col("members") > is_own_type)
        .groupBy("company", "candidate")
        .agg(F.coalesce(similarity, F.lit(0.0)).alias("alignment"))
        .groupBy("company")
        .agg(
            F.max(F.struct("alignment", "candidate"))["candidate"].alias("nearest_type")
        )
    )

    known_types = residuals.select("company", "known_type").distinct()
    predicted = F.coalesce("nearest_type", _leave_one_out_majority_type(known_types))
    return known_types.join(nearest_types, "company", "left").select(
        "company", "known_type", predicted.alias("predicted_type")
    )


def held_out_accuracy(predictions: DataFrame) -> Row:
    """Return the leave-one-out accuracy on labelled companies and the majority-class baseline."""
    by_type = (
        predictions.where(F.col("known_type").isNotNull())
        .groupBy("known_type")
        .agg(
            F.count("*").alias("companies"),
            F.count_if(F.col("known_type") == F.col("predicted_type")).alias("right"),
        )
    )
    return by_type.agg(
        F.sum("companies").alias("companies"),
        (F.sum("right") / F.sum("companies")).alias("accuracy"),
        (F.max("companies") / F.sum("companies")).alias("baseline_accuracy"),
    ).first()


def _standardised_residuals(changes: DataFrame, min_days: int) -> DataFrame:
    """Regress each company's changes on the market change and return the standardised residuals."""
    window = Window.partitionBy("company")
    change = F.col("change")
    market = F.col("market_change")
    residual = F.col("residual")
    beta = F.try_divide(
        F.sum(change * market).over(window), F.sum(market * market).over(window)
    )
    scaled = (
        F.try_divide(residual, F.sqrt(F.avg(residual * residual).over(window)))
        * _STEPS_PER_DEVIATION
    )
    return (
        with_market_change(changes)
        .withColumn("residual", change - F.coalesce(beta, F.lit(0.0)) * market)
        .withColumns(
            {
                "move": F.coalesce(scaled.try_cast("bigint"), F.lit(0)),
                "days": F.count("*").over(window),
            }
        )
        .where(F.col("days") >= min_days)
        .select("company", "quote_date", "move")
    )


def _leave_one_out_majority_type(known_types: DataFrame) -> Column:
    """Return the most frequent type among other companies, the fallback when no labelled one shares a date."""
    top_types = (
        known_types.dropna()
        .groupBy("known_type")
        .count()
        .orderBy(F.desc("count"), F.desc("known_type"))
        .take(2)
    )
    votes = [
        F.struct(count - F.col("known_type").eqNullSafe(name).cast("int"), F.lit(name))
        for name, count in top_types
    ]
    majority = F.array_max(
        F.array(*votes).cast("array<struct<votes: bigint, type: string>>")
    )
    return F.when(majority["votes"] > 0, majority["type"])
