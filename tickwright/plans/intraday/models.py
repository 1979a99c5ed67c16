"""Plans that fit models to tick data."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickwright.models import anomalies, investor_type
from tickwright.sources.archive import Archive
from tickwright.storage import create_work_folder

_log = logging.getLogger(__name__)


def classify_investor_types(
    spark: SparkSession, data_dir: str, train_before: date = date(2023, 12, 14)
) -> DataFrame:
    """Train and save the investor type model, classify the remaining trades and log the held-out error."""
    train_df, scoring_df = investor_type.split_ticks(
        Archive(spark, data_dir).table("stock_ticks"), train_before
    )
    model = investor_type.train(train_df)
    predictions_df = investor_type.predict(model, scoring_df)
    if model:
        model_path = create_work_folder(spark, "investor-type") / "model"
        model.save(model_path)
        _log.info(
            "investor model at %s: %s",
            model_path,
            investor_type.held_out_error(model, predictions_df).asDict(),
        )
    return predictions_df


def score_tick_anomalies(
    spark: SparkSession, data_dir: str, threshold: float = 6.0
) -> DataFrame:
    """Compute an anomaly score for each trade from its price, size and timing, relative to its ticker."""
    return anomalies.score_ticks(
        Archive(spark, data_dir).table("stock_ticks"), threshold
    )
