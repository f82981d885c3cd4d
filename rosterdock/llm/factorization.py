"""A second-order factorization machine for binary classification (Rendle, ICDM 2010).

Each feature has a linear weight and a short vector of latent factors. Each pair of co-occurring features adds the dot
product of their factors to the margin, capturing interactions that the linear weights cannot.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np

from rosterdock.llm.batches import lengths_to_offsets, offsets_to_parent_indices
from rosterdock.llm.boosting import sigmoid


class SparseRows(NamedTuple):
    """A matrix in compressed sparse row (CSR) format: column indices, nonzero values and row offsets."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the selected rows in coordinate (COO) format: positions within ``rows``, column indices and values."""
        selected_offsets = lengths_to_offsets(
            self.offsets[rows + 1] - self.offsets[rows]
        )
        row_indices = offsets_to_parent_indices(selected_offsets)
        entry_indices = (
            np.arange(selected_offsets[-1])
            + (self.offsets[rows] - selected_offsets[:-1])[row_indices]
        )
        return (
            row_indices,
            self.columns[entry_indices].astype(np.intp),
            self.values[entry_indices],
        )

    def dense(self, rows: np.ndarray, n_features: int) -> np.ndarray:
        row_indices, columns, values = self.entries(rows)
        matrix = np.zeros((len(rows), n_features), np.float32)
        matrix[row_indices, columns] = values
        return matrix


@dataclass(frozen=True)
class TrainingParams:
    """Training hyperparameters. ``lasso`` (L1) drives uninformative weights to zero; ``ridge`` (L2) shrinks the factors."""

    factors: int = 8
    steps: int = 400
    batch_rows: int = 256
    weight_rate: float = 0.3
    factor_rate: float = 0.03
    lasso: float = 1e-5
    ridge: float = 1e-2
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probability(self, features: SparseRows) -> np.ndarray:
        """Return each row's positive class probability, in time linear rather than quadratic in its nonzero entries."""
        row_indices = offsets_to_parent_indices(features.offsets)

        def sum_by_row(terms: np.ndarray) -> np.ndarray:
            return np.bincount(row_indices, terms, len(features.offsets) - 1)

        margins = self.bias + sum_by_row(
            self.weights[features.columns] * features.values
        )
        for factor in self.factors.T:
            terms = factor[features.columns] * features.values
            margins += (sum_by_row(terms) ** 2 - sum_by_row(terms**2)) / 2
        return sigmoid(margins)


class _Adam:
    """Adam optimizer that updates an array in place. ``damping`` (epsilon) reduces the step size for small gradients."""

    def __init__(
        self, values: np.ndarray, rate: float | np.ndarray, damping: float
    ) -> None:
        self.values = values
        self.rate = rate
        self.damping = damping
        self.mean = np.zeros_like(values)
        self.square = np.zeros_like(values)
        self.steps = 0

    def step(self, gradient: np.ndarray, lr_scale: float) -> None:
        self.steps += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.01 * (gradient**2 - self.square)
        denominator = np.sqrt(self.square / (1 - 0.99**self.steps)) + self.damping
        self.values -= (
            lr_scale * self.rate * self.mean / (1 - 0.9**self.steps) / denominator
        )


def fit_factorization_machine(
    features: SparseRows,
    labels: np.ndarray,
    n_features: int,
    settings: TrainingParams = TrainingParams(),
    n_frozen: int = 0,
) -> FactorizationMachine:
    """Minimize the logistic loss on 0/1 labels. With no training rows, every predicted probability is 1/3.

    Interactions can overfit a small sample, so the factors are frozen for the first half of training and only fit what
    the linear weights cannot explain. Many weak features can also overfit, so the weights of the last ``n_frozen``
    features are frozen for the same period.
    """
    rng = np.random.default_rng(settings.seed)
    bias = np.log(
        [(labels.sum() + 1) / (len(labels) - labels.sum() + 2)], dtype=np.float32
    )
    weights = np.zeros(n_features, np.float32)
    relevance = _score_feature_relevance(features, labels, n_features)
    factors = rng.normal(0, 0.001, (n_features, settings.factors)).astype(np.float32)
    bias_opt = _Adam(bias, settings.weight_rate, 1e-8)
    weight_opt = _Adam(weights, settings.weight_rate * relevance, 1e-8)
    factor_opt = _Adam(factors, settings.factor_rate, 1e-2)
    always_trainable = np.arange(n_features) < n_features - n_frozen
    for step in range(settings.steps if len(labels) else 0):
        batch = rng.choice(
            len(labels), min(settings.batch_rows, len(labels)), replace=False
        )
        row_indices, columns, values = features.entries(batch)
        sum_by_row, sum_by_column = partial(_totals, row_indices, len(batch)), partial(
            _totals, columns, n_features
        )
        factor_sums = [sum_by_row(values * factor[columns]) for factor in factors.T]
        sum_of_squares = sum_by_row(values**2 * (factors**2).sum(axis=1)[columns])
        interactions = (
            sum(factor_sum**2 for factor_sum in factor_sums) - sum_of_squares
        ) / 2
        margins = bias + sum_by_row(values * weights[columns]) + interactions
        errors = ((sigmoid(margins) - labels[batch]) / len(batch)).astype(np.float32)
        entry_grads = errors[row_indices] * values
        lr_scale = min(1, 3 - 3 * step / settings.steps)
        bias_opt.step(errors.sum(keepdims=True), lr_scale)
        is_unfrozen = 2 * step >= settings.steps
        weight_opt.step(
            sum_by_column(entry_grads) * (always_trainable | is_unfrozen)
            + settings.lasso / relevance * np.sign(weights),
            lr_scale,
        )
        if is_unfrozen:
            gradient = (settings.ridge - sum_by_column(entry_grads * values))[
                :, None
            ] * factors
            for factor_index, factor_sum in enumerate(factor_sums):
                gradient[:, factor_index] += sum_by_column(
                    entry_grads * factor_sum[row_indices]
                )
            factor_opt.step(gradient, lr_scale)
    return FactorizationMachine(
        float(bias[0]), weights.astype(float), factors.astype(float)
    )


def _totals(places: np.ndarray, size: int, values: np.ndarray) -> np.ndarray:
    return np.bincount(places, values, size).astype(np.float32)


def _score_feature_relevance(
    features: SparseRows, labels: np.ndarray, n_features: int
) -> np.ndarray:
    """Score how strongly each feature's presence predicts label 1, up to 1. Lower scores mean stronger regularization."""
    positive_rate = (labels.sum() + 1) / (len(labels) + 2)
    negative_counts, positive_counts = counts = np.zeros((2, n_features))
    for label, start, end in zip(labels, features.offsets, features.offsets[1:]):
        counts[label, features.columns[start:end]] += 1
    log_ratio = np.log(
        (positive_counts / positive_rate + 3)
        / (negative_counts / (1 - positive_rate) + 3)
    )
    return np.clip(log_ratio / 4, 0.1, 1).astype(np.float32) ** 2
