"""A factorisation machine (Rendle, 2010) for binary classification on sparse features."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tickwright.llm.text.blocks import ranges


class SparseRows(NamedTuple):
    """Sparse matrix rows stored contiguously. Each row must be non-empty and have no duplicate features."""

    sizes: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each row."""
        return np.cumsum(self.sizes) - self.sizes

    def take(self, row_indices: np.ndarray) -> SparseRows:
        """Return the rows at the given indices."""
        entries = ranges(self.starts[row_indices], self.sizes[row_indices])
        return SparseRows(
            self.sizes[row_indices], self.features[entries], self.values[entries]
        )


class FactorisationMachine(NamedTuple):
    """Models the log-odds of a row x as bias + sum of w[i] x[i] + sum over pairs i < j of (v[i] . v[j]) x[i] x[j]."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def untrained(
        cls, num_features: int, rank: int, prior: float, seed: int = 0
    ) -> FactorisationMachine:
        """Initialise a model that predicts a probability close to `prior` for every row."""
        factors = np.random.default_rng(seed).standard_normal(
            (num_features, rank), np.float32
        ) * np.float32(0.01)
        return cls(
            np.array([np.log(prior / (1 - prior))]),
            np.zeros(num_features, np.float32),
            factors,
        )

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Predict the probability of class 1 for each row."""
        return self._forward(rows)[0]

    def fit(
        self,
        rows: SparseRows,
        labels: np.ndarray,
        batches: Sequence[np.ndarray],
        learning_rate: float = 0.1,
        l2_penalty: float = 1e-3,
    ) -> None:
        """Minimise the logistic loss in place, taking one AdaGrad step per batch of row indices."""
        accumulators = [np.full_like(parameters, 0.1) for parameters in self]
        for row_indices in batches:
            batch = rows.take(row_indices)
            probabilities, factor_terms, factor_sums = self._forward(batch)
            errors = probabilities - labels[row_indices]
            entry_weight_grads = np.repeat(errors, batch.sizes) * batch.values
            entry_factor_grads = entry_weight_grads[:, None] * (
                np.repeat(factor_sums, batch.sizes, axis=0) - factor_terms
            )

            active_features, inverse = np.unique(batch.features, return_inverse=True)
            factor_gradient = np.stack(
                [np.bincount(inverse, column) for column in entry_factor_grads.T],
                axis=1,
            )
            gradients = (
                (0, errors.sum()),
                (
                    active_features,
                    np.bincount(inverse, entry_weight_grads)
                    + l2_penalty * self.weights[active_features],
                ),
                (
                    active_features,
                    factor_gradient + l2_penalty * self.factors[active_features],
                ),
            )
            for parameters, accumulator, (indices, gradient) in zip(
                self, accumulators, gradients
            ):
                accumulator[indices] += gradient**2
                parameters[indices] -= (
                    learning_rate * gradient / np.sqrt(accumulator[indices])
                )

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the forward pass. Pairwise interactions take linear time as (square of sum - sum of squares) / 2."""
        starts = rows.starts
        factor_terms = self.factors.take(rows.features, axis=0) * rows.values[:, None]
        factor_sums = np.add.reduceat(factor_terms, starts, dtype=np.float64)
        unary_terms = (
            self.weights[rows.features] * rows.values
            - np.einsum("ij,ij->i", factor_terms, factor_terms) / 2
        )
        log_odds = (
            self.bias
            + np.add.reduceat(unary_terms, starts, dtype=np.float64)
            + (factor_sums**2).sum(axis=1) / 2
        )
        return np.exp(-np.logaddexp(0, -log_odds)), factor_terms, factor_sums
