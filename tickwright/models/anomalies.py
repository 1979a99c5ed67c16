"""Per-ticker anomaly detection on the price, size and timing of ticks.

Baselines are estimated from medians and quartiles, which are robust to the outliers being
detected. All three scores are expressed in standard deviations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwright.feeds.ticks import SESSION_KEY, trades
from tickwright.functions.clock import floor_to
from tickwright.operators.joins import lookup_join
from tickwright.storage import materialize

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349

# Lower bounds on the spread of log price and log volume, for tickers with near-zero variance.
_MIN_PRICE_SPREAD = 0.01
_MIN_SIZE_SPREAD = 0.5

# The daily tick count at which daily and overall price statistics are weighted equally.
_SHRINKAGE_TICKS = 5

# The market is considered open in any slot with at least this share of the busiest slot's ticks.
_SLOT_SECONDS = 15 * 60
_OPEN_SLOT_SHARE = 0.01
_CLOSED_SECONDS_PER_DEVIATION = 30 * 60

_QUANTILE_ACCURACY = 1000


def score_ticks(ticks: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Return each trade with its three scores, the combined `anomaly_score`, `main_cause` and `is_anomaly`.

    Price is compared with the ticker's daily median, shrunk towards its overall median on days with
    few trades. Size is compared with the ticker's median size. The timing score reflects how rarely
    the ticker trades in that 15-minute slot and how far the slot is from the market's open hours.
    """
    trades_df = materialize(trades(ticks, "tick_time"), "trades").withColumn(
        "slot", floor_to("second", _SLOT_SECONDS)
    )
    log_price = F.log("average_price")
    log_size = F.log("volume")

    ticker_stats = trades_df.groupBy("ticker").agg(
        *_centre_and_spread(log_price, "usual_price", _MIN_PRICE_SPREAD),
        *_centre_and_spread(log_size, "size", _MIN_SIZE_SPREAD),
    )
    session_stats = trades_df.groupBy(*SESSION_KEY).agg(
        *_centre_and_spread(log_price, "day_price", _MIN_PRICE_SPREAD),
        F.count("*").alias("ticks"),
    )
    day_weight = F.col("ticks") / (F.col("ticks") + _SHRINKAGE_TICKS)
    price_baseline = [
        (
            day_weight * F.col(f"day_price_{stat}")
            + (1 - day_weight) * F.col(f"usual_price_{stat}")
        ).alias(f"price_{stat}")
        for stat in ("centre", "spread")
    ]
    baselines = session_stats.join(ticker_stats, "ticker").select(
        *SESSION_KEY, *price_baseline, "size_centre", "size_spread"
    )

    # A normal density falls to a fraction f of its peak at sqrt(-2 ln f) standard deviations.
    rarity = F.sqrt(
        2 * F.log(F.max("count").over(Window.partitionBy("ticker")) / F.col("count"))
    )
    slot_counts = materialize(trades_df.groupBy("ticker", "slot").count(), "slots")
    timing_score = (
        rarity + _seconds_from_open_hours(slot_counts) / _CLOSED_SECONDS_PER_DEVIATION
    )
    slot_scores = slot_counts.select(
        "ticker", "slot", timing_score.alias("timing_score")
    )

    scored = lookup_join(
        lookup_join(trades_df, materialize(baselines, "norms"), SESSION_KEY),
        slot_scores,
        ["ticker", "slot"],
    ).select(
        "tick_id",
        *SESSION_KEY,
        "tick_time",
        "volume",
        "average_price",
        _robust_z_score(log_price, "price").alias("price_score"),
        _robust_z_score(log_size, "size").alias("size_score"),
        "timing_score",
    )
    scores = {cause: F.col(f"{cause}_score") for cause in ("price", "size", "timing")}
    main_cause = F.coalesce(
        *(
            F.when(score == F.greatest(*scores.values()), cause)
            for cause, score in scores.items()
        )
    )
    anomaly_score = F.sqrt(sum(score * score for score in scores.values()))
    return scored.withColumns(
        {
            "anomaly_score": anomaly_score,
            "main_cause": main_cause,
            "is_anomaly": anomaly_score >= threshold,
        }
    )


def _seconds_from_open_hours(slot_counts: DataFrame) -> Column:
    """Return the seconds from `slot` to the nearest open slot. A day has only 96 slots, so collecting is safe."""
    ticks_by_slot = dict(slot_counts.groupBy("slot").sum("count").collect())
    open_slots = [
        slot
        for slot, count in ticks_by_slot.items()
        if count >= _OPEN_SLOT_SHARE * max(ticks_by_slot.values())
    ]
    return F.array_min(
        F.transform(
            F.lit(open_slots).cast("array<int>"),
            lambda slot: F.abs(slot - F.col("slot")),
        )
    )


def _centre_and_spread(value: Column, prefix: str, min_spread: float) -> list[Column]:
    quartiles = F.percentile_approx(value, [0.25, 0.5, 0.75], _QUANTILE_ACCURACY)
    spread = F.greatest((quartiles[2] - quartiles[0]) / _NORMAL_IQR, F.lit(min_spread))
    return [quartiles[1].alias(f"{prefix}_centre"), spread.alias(f"{prefix}_spread")]


def _robust_z_score(value: Column, prefix: str) -> Column:
    return F.abs(value - F.col(f"{prefix}_centre")) / F.col(f"{prefix}_spread")
