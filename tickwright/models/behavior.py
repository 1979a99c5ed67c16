"""Clustering companies by the drift, volatility and direction of their daily changes."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.storage import materialize

_FEATURE_COLUMNS = ("mean_change", "volatility", "up_share")

# Feature differences beyond this many decimals are floating-point noise from summation order.
_DECIMALS = 9


def behavior_clusters(
    changes: DataFrame, cluster_count: int = 5, min_days: int = 20, seed: int = 1
) -> DataFrame:
    """Run k-means on standardised features and return each company's three features and zero-based cluster ID."""
    features = materialize(
        changes.groupBy("company")
        .agg(
            F.count("*").alias("day_count"),
            F.avg("change").alias("mean_change"),
            F.stddev_samp("change").alias("volatility"),
            F.avg((F.col("change") > 0).cast("int")).alias("up_share"),
        )
        .where(F.col("day_count") >= min_days)
        .drop("day_count"),
        "traits",
    )
    moments = features.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in _FEATURE_COLUMNS)
    ).first()
    standardised = [
        F.round((F.col(name) - mean) / stddev, _DECIMALS)
        for name, (mean, stddev) in zip(_FEATURE_COLUMNS, moments)
        if stddev is not None and stddev > 10**-_DECIMALS * max(abs(mean), 1)
    ]
    if not standardised:
        return features.withColumn("cluster_no", F.lit(0))
    assembled = features.withColumn("features", array_to_vector(F.array(*standardised)))
    model = KMeans(
        k=cluster_count, maxIter=50, tol=0.01, seed=seed, predictionCol="cluster_no"
    ).fit(assembled)
    return model.transform(assembled).drop("features")
