"""Detecting calm and turbulent market regimes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lower bound on turbulence, in percent, to avoid log(0) on days with no price changes.
_MIN_TURBULENCE = 0.01

# A regime is expected to last two months, and one day in ten to be an outlier in either regime.
_SWITCH_RATE = 1 / 40
_OUTLIER_DAY_SHARE = 0.1

# The company count at which a day's observation gets half the maximum weight.
_SHRINKAGE_COMPANIES = 3

_MIN_STDDEV = 0.01
_EM_ITERATIONS = 30


def label_regimes(changes: DataFrame) -> DataFrame:
    """Return daily market statistics with `turbulent_probability`, `regime` and `spell_no`.

    A day's turbulence is the mean absolute change across companies. A hidden Markov model with two
    persistent states is fitted to its logarithm, so a single outlier day doesn't switch the regime.
    `spell_no` numbers each run of consecutive trading days in the same regime.
    """
    # There is only one row per date, so the result is small enough to collect.
    daily_stats = changes.groupBy("quote_date").agg(
        F.count("*").alias("company_count"),
        F.avg("change").alias("market_change"),
        F.stddev_pop("change").alias("dispersion"),
        F.avg(F.abs("change")).alias("turbulence"),
    )
    daily_stats = daily_stats.toArrow().sort_by("quote_date")
    counts = daily_stats["company_count"].to_numpy()
    log_turbulence = np.log(
        np.nan_to_num(daily_stats["turbulence"].to_numpy()).clip(_MIN_TURBULENCE)
    )
    probability = _turbulent_probability(
        log_turbulence, counts / (counts + _SHRINKAGE_COMPANIES)
    )
    is_turbulent = probability > 0.5
    labels = {
        "turbulent_probability": pa.array(probability),
        "regime": pa.array(np.where(is_turbulent, "turbulent", "calm"), pa.string()),
        "spell_no": pa.array(
            np.cumsum(np.diff(is_turbulent, prepend=~is_turbulent[:1])), pa.int32()
        ),
    }
    return changes.sparkSession.createDataFrame(
        pa.table({**dict(zip(daily_stats.column_names, daily_stats.columns)), **labels})
    )


def _turbulent_probability(
    log_turbulence: np.ndarray, day_weights: np.ndarray
) -> np.ndarray:
    """Return each day's posterior probability of the turbulent state, or zeros if the states barely differ.

    The state means and shared standard deviation are fitted by expectation maximisation.
    """
    if len(log_turbulence) < 2 or log_turbulence.std() < _MIN_STDDEV:
        return np.zeros(len(log_turbulence))
    observations = log_turbulence[:, None]
    outlier_density = _OUTLIER_DAY_SHARE * _gaussian_density(
        observations, log_turbulence.mean(), np.ptp(log_turbulence)
    )
    means = np.quantile(log_turbulence, [0.25, 0.9])
    stddev = log_turbulence.std() / 2
    for _ in range(_EM_ITERATIONS):
        inlier_density = (1 - _OUTLIER_DAY_SHARE) * _gaussian_density(
            observations, means, stddev
        )
        posteriors = _state_probabilities(
            (inlier_density + outlier_density) ** day_weights[:, None]
        )
        weights = (
            day_weights[:, None]
            * posteriors
            * inlier_density
            / (inlier_density + outlier_density)
            + 1e-12
        )
        means = (weights * observations).sum(axis=0) / weights.sum(axis=0)
        stddev = max(
            np.sqrt(np.average((observations - means) ** 2, weights=weights)),
            _MIN_STDDEV,
        )
    return (
        posteriors[:, means.argmax()]
        if np.ptp(means) > stddev
        else np.zeros(len(log_turbulence))
    )


def _state_probabilities(likelihoods: np.ndarray) -> np.ndarray:
    """Run the forward-backward algorithm. The transition matrix is symmetric, so both passes use the same code."""
    transition_matrix = np.where(np.eye(2), 1 - _SWITCH_RATE, _SWITCH_RATE)

    def run_forward_pass(emissions: np.ndarray) -> np.ndarray:
        priors = [np.full(2, 0.5)]
        for emission in emissions[:-1]:
            priors.append(
                transition_matrix @ (priors[-1] * emission) / (priors[-1] @ emission)
            )
        return np.array(priors)

    joint = (
        run_forward_pass(likelihoods)
        * likelihoods
        * run_forward_pass(likelihoods[::-1])[::-1]
    )
    return joint / joint.sum(axis=1, keepdims=True)


def _gaussian_density(
    values: np.ndarray, mean: np.ndarray | float, stddev: float
) -> np.ndarray:
    return np.exp(-(((values - mean) / stddev) ** 2) / 2) / stddev
