"""Gradient-boosted trees for binary classification with monotonic constraints, stored as flat node arrays.

Trees are built from histograms of the gradient and Hessian of the logistic loss. A split on a constrained feature is
accepted only if its child values satisfy the constraint, and their midpoint then bounds all leaves in both subtrees
(Chen and Guestrin, KDD 2016). Each tree is therefore monotonic in that feature, and so is the ensemble.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. The L2 penalty ``ridge`` shrinks small leaves; a split's gain must exceed ``min_gain``."""

    trees: int = 60
    depth: int = 3
    learning_rate: float = 0.2
    bins: int = 64
    min_leaf_rows: int = 2
    ridge: float = 1.0
    min_gain: float = 0.5


@dataclass(frozen=True)
class Forest:
    """A tree ensemble stored as parallel arrays indexed by node.

    A row moves from a node to ``child``, or to ``child + 1`` if its ``feature`` exceeds ``threshold``. A leaf is its
    own child and has an infinite threshold, so traversal is vectorised over all rows and trees with a fixed step count.
    """

    prior: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    value: np.ndarray

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the positive class probability for each row of the feature matrix."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            nodes = self.child[nodes] + (
                np.take_along_axis(features, self.feature[nodes], 1)
                > self.threshold[nodes]
            )
        return sigmoid(self.prior + self.value[nodes].sum(axis=1))


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    settings: BoostingParams = BoostingParams(),
) -> Forest:
    """Fit a forest to 0/1 labels. Each feature's constraint is 1 (non-decreasing), -1 (non-increasing) or 0 (none).

    With no training rows, every predicted probability is 0.5.
    """
    bin_edges = [_bin_edges(column, settings.bins) for column in features.T]
    binned = np.column_stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, features.T)]
    )
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    margins = np.full(len(labels), prior)
    nodes = []
    roots = []
    for _ in range(settings.trees):
        predicted = sigmoid(margins)
        residuals = labels - predicted
        hessians = predicted * (1 - predicted)
        roots.append(len(nodes))
        stack = [
            (len(nodes), np.arange(len(labels)), (-np.inf, np.inf), settings.depth)
        ]
        nodes.append(None)
        while stack:
            node, rows, bounds, remaining_depth = stack.pop()
            split = remaining_depth and _find_best_split(
                binned[rows],
                residuals[rows],
                hessians[rows],
                bounds,
                constraints,
                settings,
            )
            if not split:
                leaf_value = np.clip(
                    residuals[rows].sum() / (hessians[rows].sum() + settings.ridge),
                    *bounds,
                )
                nodes[node] = (0, np.inf, node, settings.learning_rate * leaf_value)
                margins[rows] += settings.learning_rate * leaf_value
                continue
            feature, split_bin, child_bounds = split
            nodes[node] = (feature, bin_edges[feature][split_bin], len(nodes), 0.0)
            goes_left = binned[rows, feature] <= split_bin
            for mask, limits in zip((goes_left, ~goes_left), child_bounds):
                stack.append((len(nodes), rows[mask], limits, remaining_depth - 1))
                nodes.append(None)
    return Forest(prior, settings.depth, np.array(roots), *map(np.array, zip(*nodes)))


def _bin_edges(column: np.ndarray, bins: int) -> np.ndarray:
    """Return the midpoints between the column's distinct quantiles."""
    quantiles = (
        np.unique(np.quantile(column, np.linspace(0, 1, bins), method="nearest"))
        if len(column)
        else column
    )
    return (quantiles[:-1] + quantiles[1:]) / 2


def _find_best_split(
    binned: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    bounds: tuple[float, float],
    constraints: Sequence[int],
    settings: BoostingParams,
) -> tuple | None:
    """Return the best split's feature, last left bin and child value bounds, or None if no valid split beats ``min_gain``."""
    shape = (binned.shape[1], settings.bins)
    flat_bins = (binned + np.arange(shape[0]) * shape[1]).ravel()

    def sum_by_child(weights: np.ndarray) -> np.ndarray:
        left = (
            np.bincount(flat_bins, np.repeat(weights, shape[0]), shape[0] * shape[1])
            .reshape(shape)
            .cumsum(axis=1)
        )
        return np.stack([left, weights.sum() - left])

    def evaluate_leaves(
        residual_sums: np.ndarray, hessian_sums: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        values = np.clip(residual_sums / (hessian_sums + settings.ridge), *bounds)
        return (
            values,
            residual_sums * values - (hessian_sums + settings.ridge) * values**2 / 2,
        )

    values, gains = evaluate_leaves(sum_by_child(residuals), sum_by_child(hessians))
    is_monotonic = np.array(constraints)[:, None] * (values[1] - values[0]) >= 0
    is_valid = is_monotonic & (
        sum_by_child(np.ones(len(residuals))).min(axis=0) >= settings.min_leaf_rows
    )
    gain = np.where(
        is_valid,
        gains.sum(axis=0) - evaluate_leaves(residuals.sum(), hessians.sum())[1],
        -np.inf,
    )
    feature, split_bin = np.unravel_index(gain.argmax(), shape)
    if gain[feature, split_bin] <= settings.min_gain:
        return None
    midpoint = values[:, feature, split_bin].mean()
    lower = (bounds[0], midpoint)
    upper = (midpoint, bounds[1])
    return (
        feature,
        split_bin,
        {1: (lower, upper), 0: (bounds, bounds), -1: (upper, lower)}[
            constraints[feature]
        ],
    )
