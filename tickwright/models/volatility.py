"""A zero-mean GARCH(1,1) model of each company's daily changes (Bollerslev, 1986).

The likelihood of a short series is flat and often has several local maxima, some on the boundary of
the feasible region. Each fit therefore runs a coarse grid search, then a pattern search from the best
point at each persistence level. Within a task, the search is vectorised over a block of companies.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.feeds.quotes import QUOTE_KEY
from tickwright.operators.series import (
    to_padded_matrix,
    collect_series,
    split_into_blocks,
)
from tickwright.session import get_task_count

# The model is reparameterised so every point within these bounds is feasible. The coordinates are
# the memory -ln(1 - alpha - beta), alpha / (alpha + beta), and the log of omega's relative size.
_LOWER_BOUNDS = np.array([0.0, 0.0, -25.0])
_UPPER_BOUNDS = np.array([16.0, 1.0, 6.0])
_MEMORY_GRID = (0.15, 0.7, 1.6, 3.0, 7.0)
_ALPHA_SHARE_GRID = (0.0, 0.04, 0.12, 0.3, 0.6, 1.0)
_VARIANCE_LEVEL_GRID = (-4.0, -1.5, -0.6, 0.0, 1.0, 3.0)
_INITIAL_STEP_SIZES = np.array([0.6, 0.08, 0.6])
_SEARCH_ITERATIONS = 24
_COMPANIES_PER_BLOCK = 256

_FIT_SCHEMA = (
    "company string, day_count bigint, omega double, alpha double, beta double,"
    " log_likelihood double, next_volatility double"
)


def fit_garch(changes: DataFrame, min_changes: int = 60) -> DataFrame:
    """Return maximum-likelihood parameters and a next-day volatility forecast for each company.

    Companies with fewer than `min_changes` non-zero changes are excluded.
    """
    series = collect_series(changes, *QUOTE_KEY, "change")
    eligible = series.where(
        F.size(F.filter("values", lambda change: change != 0)) >= min_changes
    )
    # Fitting is CPU-heavy relative to the data size, so repartition explicitly to use all tasks.
    return eligible.repartition(
        get_task_count(changes.sparkSession), "company"
    ).mapInArrow(_fit_batches, _FIT_SCHEMA)


def _fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in split_into_blocks(batches, _COMPANIES_PER_BLOCK):
        yield _fit_block(block)


def _fit_block(block: pa.RecordBatch) -> pa.RecordBatch:
    changes, valid_mask = to_padded_matrix(block)
    day_count = valid_mask.sum(axis=1)
    scale = (changes**2).sum(axis=1) / day_count
    squared_changes = changes**2 / scale[:, None]

    best_points = _search(squared_changes, valid_mask)
    deviance, next_variance = _deviance(best_points, squared_changes, valid_mask)
    omega, alpha, beta = _to_garch_parameters(best_points, valid_mask)
    return pa.record_batch(
        {
            "company": block["company"],
            "day_count": day_count,
            "omega": omega * scale,
            "alpha": alpha,
            "beta": beta,
            "log_likelihood": -(deviance + day_count * np.log(2 * np.pi * scale)) / 2,
            "next_volatility": np.sqrt(next_variance * scale),
        }
    )


def _search(squared_changes: np.ndarray, valid_mask: np.ndarray) -> np.ndarray:
    """Return the lowest-deviance point found for each company. Points have shape (..., company, coordinate)."""

    def select_best(candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        best_index = _deviance(candidates, squared_changes, valid_mask)[0].argmin(
            axis=0
        )
        return (
            np.take_along_axis(candidates, best_index[None, ..., None], axis=0)[0],
            best_index,
        )

    grid = np.array(
        [
            [(memory, *rest) for memory in _MEMORY_GRID]
            for rest in product(_ALPHA_SHARE_GRID, _VARIANCE_LEVEL_GRID)
        ]
    )
    points, _ = select_best(np.repeat(grid[:, :, None], len(squared_changes), axis=2))

    directions = np.vstack([np.zeros(3), np.eye(3), -np.eye(3)])[:, None, None]
    step_scale = np.ones((*points.shape[:-1], 1))
    momentum = np.zeros_like(points)
    for _ in range(_SEARCH_ITERATIONS):
        # Try a step along each axis, plus a momentum step to follow ridges in the likelihood.
        steps = np.concatenate(
            [directions * _INITIAL_STEP_SIZES * step_scale, momentum[None]]
        )
        next_points, best_index = select_best(
            np.clip(points + steps, _LOWER_BOUNDS, _UPPER_BOUNDS)
        )
        step_scale *= np.where(best_index[..., None] == 0, 0.4, 1.1)
        points, momentum = next_points, 0.7 * momentum + next_points - points
    return select_best(points)[0]


def _to_garch_parameters(
    points: np.ndarray, valid_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    memory, alpha_share, variance_level = np.moveaxis(points, -1, 0)
    persistence = -np.expm1(-memory)
    omega = np.exp(variance_level) * (1 - persistence + 1 / valid_mask.sum(axis=1))
    return omega, persistence * alpha_share, persistence * (1 - alpha_share)


def _deviance(
    points: np.ndarray, squared_changes: np.ndarray, valid_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the deviance, sum(ln(h) + x^2 / h), and the one-step-ahead variance at each point."""
    omega, alpha, beta = _to_garch_parameters(points, valid_mask)
    variance = np.ones_like(omega)
    deviance = np.zeros_like(omega)
    for squared_change, is_valid in zip(squared_changes.T, valid_mask.T):
        deviance += is_valid * (np.log(variance) + squared_change / variance)
        variance = np.where(
            is_valid, omega + alpha * squared_change + beta * variance, variance
        )
    return deviance, variance
