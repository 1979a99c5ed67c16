"""Forecasting each company's next daily volume from its volume history.

Log volume is regressed on its previous value and its weekly and monthly rolling means, all centred
on the company's expanding mean. Centring makes companies of any size comparable, so they share one
pooled model. Outlier volumes are clipped first, so a single bad quote distorts neither the fit
nor the following month's forecasts.
"""

from __future__ import annotations

import math
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F

from tickwright.feeds.quotes import QUOTE_KEY
from tickwright.storage import materialize

MIN_EARLIER_QUOTES = 5

_HORIZONS = {"last_day": 1, "last_week": 5, "last_month": 20}
_RIDGE_PENALTY = 5.0
_MAX_LOG_JUMP = 1.5
_MAX_LOG_VOLUME = 63 * math.log(2)


def forecast_volumes(quotes: DataFrame, train_before: date) -> DataFrame:
    """Train on current quotes dated before `train_before` and return one-step-ahead forecasts for the rest.

    The model is a ridge regression that shrinks towards the last week's geometric mean, so the fewer
    training quotes there are, the closer the forecast stays to that mean.
    """
    examples = materialize(_build_examples(quotes), "volume-examples")
    is_training = F.col("quote_date") < F.lit(train_before)
    features = [F.lit(1.0), *map(F.col, _HORIZONS)]
    weights = _fit_ridge(
        examples.where(is_training), features, F.col("deviation") - F.col("last_week")
    )
    deviation = sum(
        (float(weight) * feature for weight, feature in zip(weights, features)),
        F.col("last_week"),
    )
    log_forecast = F.least(
        F.greatest(F.col("level") + deviation, F.lit(0.0)), F.lit(_MAX_LOG_VOLUME)
    )
    return examples.where(~is_training).select(
        *QUOTE_KEY,
        "actual_volume",
        "previous_volume",
        F.exp(log_forecast).alias("predicted_volume"),
    )


def held_out_error(forecasts: DataFrame) -> Row:
    """Return the mean absolute log error of the forecasts and of a naive previous-volume baseline."""
    return forecasts.agg(
        F.count("*").alias("forecasts"),
        F.avg(F.abs(F.log(F.col("predicted_volume") / F.col("actual_volume")))).alias(
            "error"
        ),
        F.avg(F.abs(F.log(F.col("previous_volume") / F.col("actual_volume")))).alias(
            "baseline_error"
        ),
    ).first()


def _fit_ridge(df: DataFrame, features: list[Column], target: Column) -> np.ndarray:
    """Solve for the ridge regression weights, aggregating the normal equations in a single pass."""
    products = (
        F.coalesce(F.sum(left * right), F.lit(0.0))
        for left in features
        for right in (*features, target)
    )
    sums = np.reshape(df.agg(F.array(*products)).first()[0], (len(features), -1))
    return np.linalg.solve(
        sums[:, :-1] + _RIDGE_PENALTY * np.eye(len(features)), sums[:, -1]
    )


def _build_examples(quotes: DataFrame) -> DataFrame:
    window = Window.partitionBy("company").orderBy("quote_date")
    log_volume = F.col("log_volume")
    expanding_mean = F.avg(log_volume).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    rolling_features = [
        (
            F.avg(log_volume).over(window.rowsBetween(-lookback, -1)) - expanding_mean
        ).alias(name)
        for name, lookback in _HORIZONS.items()
    ]
    traded_quotes = quotes.where(F.col("volume") > 0).withColumn(
        "log_volume", _clip_to_rolling_median(F.log("volume"), window)
    )
    examples = traded_quotes.select(
        *QUOTE_KEY,
        F.col("volume").alias("actual_volume"),
        F.lag("volume").over(window).alias("previous_volume"),
        (F.row_number().over(window) - 1).alias("earlier_quotes"),
        expanding_mean.alias("level"),
        (log_volume - expanding_mean).alias("deviation"),
        *rolling_features,
    )
    return examples.where(F.col("earlier_quotes") >= MIN_EARLIER_QUOTES)


def _clip_to_rolling_median(value: Column, window: WindowSpec) -> Column:
    """Clip `value` to within `_MAX_LOG_JUMP` of the median of the current and two preceding rows.

    The first two rows look ahead instead, but only to quotes before the first forecast, so nothing leaks.
    """
    neighbours = [
        F.coalesce(F.lag(value, n).over(window), F.lead(value, n).over(window))
        for n in (1, 2)
    ]
    median = F.sort_array(F.array(value, *neighbours))[1]
    return F.least(F.greatest(value, median - _MAX_LOG_JUMP), median + _MAX_LOG_JUMP)
