"""Classifying new and unlabelled ticks by investor type, using the vendor's labels for training."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tickwright.feeds.ticks import trades, turnover
from tickwright.session import cached

# Features are small integers, so this sentinel lets the tree isolate missing values with one split.
_MISSING_SENTINEL = -1_000_000


def split_ticks(ticks: DataFrame, train_before: date) -> tuple[DataFrame, DataFrame]:
    """Split trades into a training set (labelled and before `train_before`) and the remainder."""
    is_training = F.col("investor_type").isNotNull() & (
        F.col("trade_date") < F.lit(train_before)
    )
    trades_df = trades(
        ticks, "investor_type", "order_type", "order_count", "prev_price_change"
    )
    return trades_df.where(is_training), trades_df.where(~is_training)


def train(
    labelled: DataFrame, max_depth: int = 6, min_leaf_ticks: int = 30, seed: int = 1
) -> PipelineModel | None:
    """Fit a decision tree to all labelled trades, or return None if there are none.

    The binned features have a limited number of distinct combinations. One pass counts the trades
    per label and combination, and the tree is trained on those aggregated rows, weighted by count.
    """
    features = _features()
    with cached(
        labelled.withColumns(features).groupBy("investor_type", *features).count()
    ) as weighted_examples:
        label_counts = (
            weighted_examples.groupBy("investor_type").agg(F.sum("count")).collect()
        )
        if not label_counts:
            return None
        labels_by_frequency = [
            label
            for label, _ in sorted(label_counts, key=lambda row: (-row[1], row[0]))
        ]
        tree = DecisionTreeClassifier(
            weightCol="count",
            maxDepth=max_depth,
            maxBins=128,
            minWeightFractionPerNode=min(
                min_leaf_ticks / sum(count for _, count in label_counts), 0.05
            ),
            seed=seed,
        )
        indexer = StringIndexerModel.from_labels(
            labels_by_frequency, "investor_type", "label"
        )
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        return Pipeline(stages=[indexer, assembler, tree]).fit(weighted_examples)


def predict(model: PipelineModel | None, trades_df: DataFrame) -> DataFrame:
    """Return each trade's actual label, predicted label and the prediction's estimated probability."""
    if model is None:
        null_predictions = {
            "predicted_type": F.lit(None).cast("string"),
            "confidence": F.lit(None).cast("double"),
        }
        return trades_df.select("tick_id", "investor_type").withColumns(
            null_predictions
        )
    indexer, *prediction_stages = model.stages
    scored = PipelineModel(prediction_stages).transform(
        trades_df.withColumns(_features())
    )
    return scored.select(
        "tick_id",
        "investor_type",
        F.lit(indexer.labels)[F.col("prediction").cast("int")].alias("predicted_type"),
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


def held_out_error(model: PipelineModel, predictions: DataFrame) -> Row:
    """Return the error rate on labelled trades and that of always predicting the majority training label."""
    label = F.col("investor_type")
    majority_label = model.stages[0].labels[0]
    return predictions.agg(
        F.count(label).alias("labelled_ticks"),
        F.avg((label != F.col("predicted_type")).cast("int")).alias("error_rate"),
        F.avg((label != majority_label).cast("int")).alias("baseline_error_rate"),
    ).first()


def _features() -> dict[str, Column]:
    features = {
        "turnover_level": _log_bin(turnover(), 0.1),
        "order_value_level": _log_bin(F.try_divide(turnover(), "order_count"), 0.25),
        "volume_level": _log_bin(F.col("volume"), 0.5),
        "side": F.when(F.col("order_type") == "Buy", 1)
        .when(F.col("order_type") == "Sell", -1)
        .otherwise(0),
        "hour": F.col("second") / 3600,
        "price_direction": F.signum("prev_price_change"),
    }
    return {
        name: F.coalesce(value.try_cast("int"), F.lit(_MISSING_SENTINEL))
        for name, value in features.items()
    }


def _log_bin(value: Column, bin_width: float) -> Column:
    return F.rint(F.log(value) / bin_width)
