"""Gradient-boosted trees for binary classification with monotonic constraints, stored as flat node arrays.

Trees take Newton steps on the logistic loss. A split on a constrained feature must order its child values according
to the constraint, and their midpoint then bounds all descendant leaves. This makes each tree, and therefore the
ensemble, monotonic in that feature (Chen and Guestrin, 2016).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for tree count, depth, learning rate and regularisation.

    Each tree samples a random ``feature_share`` of the features. Without subsampling, the model would rely on just
    one of several features that separate the training data equally well, even if it does so by chance.
    """

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    ridge: float = 1.0
    min_leaf_rows: int = 2
    min_gain: float = 0.01
    feature_share: float = 0.6
    seed: int = 42


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble in flat node arrays. Children are at ``left`` and ``left + 1``; a leaf points to itself."""

    bias: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Predict log-odds with a level-by-level traversal, vectorised over all rows and trees."""
        nodes = np.broadcast_to(self.roots, (len(features), len(self.roots)))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = self.left[nodes] + (feature_values > self.threshold[nodes])
        return self.bias + self.value[nodes].sum(axis=1)

    def probability(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.log_odds(features))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


class _TreeBuilder:
    """Builds trees into a shared node list. ``order`` holds a node's row indices, presorted by each feature."""

    def __init__(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        directions: Sequence[int],
        settings: BoostingSettings,
    ):
        self.columns = features.T
        self.labels = labels
        self.settings = settings
        self.directions = np.array(directions)[:, None]
        self.order = np.argsort(self.columns, axis=1, kind="stable")
        self.bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        self.log_odds = np.full(len(labels), self.bias)
        self.random = np.random.default_rng(settings.seed)
        self.is_open = np.ones_like(self.directions, bool)
        self.nodes: list[tuple[int, float, int, float] | None] = []

    def add_tree(self) -> int:
        probabilities = _sigmoid(self.log_odds)
        grad_hess = np.stack(
            [probabilities - self.labels, probabilities * (1 - probabilities)]
        )
        num_features = len(self.columns)
        self.is_open[:, 0] = (
            self.random.permutation(num_features)
            < self.settings.feature_share * num_features
        )
        root = len(self.nodes)
        self.nodes.append(None)
        self._grow(root, self.order, grad_hess, (-np.inf, np.inf), self.settings.depth)
        return root

    def _step(
        self, sums: np.ndarray, bounds: tuple[float, float]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal leaf value within ``bounds`` and its loss reduction, given gradient and Hessian sums."""
        gradient = sums[0]
        hessian = sums[1] + self.settings.ridge
        value = np.clip(-gradient / hessian, *bounds)
        return value, -value * (gradient + hessian * value / 2)

    def _grow(
        self,
        node: int,
        order: np.ndarray,
        grad_hess: np.ndarray,
        bounds: tuple[float, float],
        depth: int,
    ) -> None:
        node_sums = grad_hess[:, order[0]].sum(axis=1)
        num_rows = order.shape[1]
        value, node_gain = self._step(node_sums, bounds)
        if depth and num_rows >= 2 * self.settings.min_leaf_rows:
            values = np.take_along_axis(self.columns, order, axis=1)
            left_sums = grad_hess[:, order[:, :-1]].cumsum(axis=2)
            left_value, left_gain = self._step(left_sums, bounds)
            right_value, right_gain = self._step(
                node_sums[:, None, None] - left_sums, bounds
            )
            min_child_rows = np.minimum(
                np.arange(1, num_rows), np.arange(num_rows - 1, 0, -1)
            )
            valid = (
                self.is_open
                & (values[:, 1:] > values[:, :-1])
                & (min_child_rows >= self.settings.min_leaf_rows)
            )
            gains = np.where(
                valid & (self.directions * (right_value - left_value) >= 0),
                left_gain + right_gain - node_gain,
                0,
            )
            feature, split = np.unravel_index(gains.argmax(), gains.shape)
            if gains[feature, split] > self.settings.min_gain:
                lower, upper = values[feature, split : split + 2]
                threshold = min((lower + upper) / 2, np.nextafter(upper, lower))
                mid = (left_value[feature, split] + right_value[feature, split]) / 2
                direction = self.directions[feature, 0]
                child_bounds = (
                    [(bounds[0], mid), (mid, bounds[1])][::direction]
                    if direction
                    else [bounds, bounds]
                )
                left = len(self.nodes)
                goes_right = self.columns[feature][order] > threshold
                self.nodes[node] = (feature, threshold, left, 0.0)
                self.nodes += [None, None]
                for side, limits in enumerate(child_bounds):
                    self._grow(
                        left + side,
                        order[goes_right == side].reshape(len(order), -1),
                        grad_hess,
                        limits,
                        depth - 1,
                    )
                return
        self.nodes[node] = (0, np.inf, node, self.settings.learning_rate * value)
        self.log_odds[order[0]] += self.settings.learning_rate * value


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    directions: Sequence[int],
    settings: BoostingSettings = BoostingSettings(),
) -> BoostedTrees:
    """Fit to 0/1 labels. A direction of 1 or -1 makes predictions non-decreasing or non-increasing in that feature.

    With no training rows, every predicted probability is 0.5.
    """
    builder = _TreeBuilder(features, labels, directions, settings)
    roots = np.array([builder.add_tree() for _ in range(settings.trees)])
    return BoostedTrees(
        builder.bias, settings.depth, roots, *map(np.array, zip(*builder.nodes))
    )
