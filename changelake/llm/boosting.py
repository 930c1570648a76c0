"""Gradient-boosted trees with monotonic constraints, stored as flat node arrays."""

from __future__ import annotations

from collections import deque
from dataclasses import dataclass

import numpy as np

_BINS = 64
_L2_PENALTY = 1.0
_MIN_SPLIT_GAIN = 1e-6


@dataclass(frozen=True)
class BoostedTrees:
    """Node arrays for all trees. A row goes to ``left[node]``, plus one if its feature exceeds the threshold.

    Leaves point to themselves, so all rows traverse all trees in lockstep for ``depth`` iterations.
    """

    prior: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of ``features``."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            nodes = self.left[nodes] + (
                np.take_along_axis(features, self.feature[nodes], 1)
                > self.threshold[nodes]
            )
        return _sigmoid(self.prior + self.value[nodes].sum(axis=1))


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: np.ndarray,
    *,
    trees: int = 60,
    depth: int = 3,
    learning_rate: float = 0.2,
    min_leaf: int = 2,
) -> BoostedTrees:
    """Fit boosted trees to the logistic loss using Newton steps and histogram-based splits.

    Predictions are non-decreasing in features with constraint 1 and non-increasing in those with constraint -1.
    Each split must satisfy its feature's constraint, and the midpoint of its child values bounds both subtrees.
    With no training rows, every probability is 0.5.
    """
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    thresholds = [_compute_bin_thresholds(column) for column in features.T]
    bins = np.column_stack(
        [
            np.searchsorted(edges, column)
            for edges, column in zip(thresholds, features.T)
        ]
    )
    margins = np.full(len(labels), prior)
    roots = []
    nodes = []
    for _ in range(trees):
        predicted = _sigmoid(margins)
        grad_stats = np.stack(
            [labels - predicted, predicted * (1 - predicted), np.ones(len(labels))]
        )
        roots.append(len(nodes))
        queue = deque([(np.arange(len(labels)), 0, -np.inf, np.inf)])
        while queue:
            rows, level, low, high = queue.popleft()
            split = level < depth and _find_best_split(
                bins[rows], grad_stats[:, rows], constraints, low, high, min_leaf
            )
            if not split:
                value = (
                    learning_rate
                    * _newton_step(grad_stats[:, rows].sum(axis=1), low, high)[0]
                )
                margins[rows] += value
                nodes.append((0, np.inf, len(nodes), value))
                continue
            feature, split_bin, mid = split
            nodes.append(
                (
                    feature,
                    thresholds[feature][split_bin],
                    len(nodes) + 1 + len(queue),
                    0.0,
                )
            )
            child_bounds = {
                0: [(low, high)] * 2,
                1: [(low, mid), (mid, high)],
                -1: [(mid, high), (low, mid)],
            }
            is_above = bins[rows, feature] > split_bin
            for child_rows, bounds in zip(
                (rows[~is_above], rows[is_above]), child_bounds[constraints[feature]]
            ):
                queue.append((child_rows, level + 1, *bounds))
    return BoostedTrees(prior, depth, np.array(roots), *map(np.array, zip(*nodes)))


def _compute_bin_thresholds(column: np.ndarray) -> np.ndarray:
    """Return fewer than ``_BINS`` thresholds midway between adjacent values, at quantiles and in the widest gaps."""
    values, counts = np.unique(column, return_counts=True)
    quantiles = np.searchsorted(
        np.cumsum(counts), np.linspace(0, len(column), 3 * _BINS // 4)[1:-1]
    )
    edge_indices = np.union1d(quantiles, np.argsort(np.diff(values))[-_BINS // 4 :])
    edge_indices = edge_indices[edge_indices < len(values) - 1]
    return (values[edge_indices] + values[edge_indices + 1]) / 2


def _find_best_split(
    bins: np.ndarray,
    grad_stats: np.ndarray,
    constraints: np.ndarray,
    low: float,
    high: float,
    min_leaf: int,
) -> tuple[int, int, float] | None:
    """Return the best valid split as (feature, last left bin, midpoint of the child values), or ``None``."""
    flat_bins = (bins + _BINS * np.arange(len(constraints))).ravel()
    hists = [
        np.bincount(
            flat_bins, np.repeat(stat, len(constraints)), _BINS * len(constraints)
        )
        for stat in grad_stats
    ]
    left = np.reshape(hists, (len(grad_stats), -1, _BINS)).cumsum(axis=2)
    right = left[:, :, -1:] - left
    (left_value, left_gain), (right_value, right_gain) = _newton_step(
        left, low, high
    ), _newton_step(right, low, high)
    is_valid = (np.minimum(left[2], right[2]) >= min_leaf) & (
        constraints[:, None] * (right_value - left_value) >= 0
    )
    gains = np.where(
        is_valid,
        left_gain + right_gain - _newton_step(grad_stats.sum(axis=1), low, high)[1],
        0,
    )
    best = np.unravel_index(gains.argmax(), gains.shape)
    return (
        (*best, (left_value[best] + right_value[best]) / 2)
        if gains[best] > _MIN_SPLIT_GAIN
        else None
    )


def _newton_step(
    sums: np.ndarray, low: float, high: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal bounded leaf value and its loss reduction, given summed residuals and Hessians."""
    residual, hessian = sums[0], sums[1] + _L2_PENALTY
    value = np.clip(residual / hessian, low, high)
    return value, residual * value - hessian * value**2 / 2


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
