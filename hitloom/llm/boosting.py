"""Small histogram-based gradient-boosted trees for binary labels, fitted on a bounded sample with Newton steps."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

_MAX_BINS = 64
_L2_PENALTY = 1.0
_MIN_SPLIT_GAIN = 1e-3


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


class Condition(NamedTuple):
    """A split condition: the feature value is ``> cut`` if ``above`` is true, otherwise ``<= cut``."""

    feature: int
    cut: float
    above: bool

    def holds(self, features: np.ndarray) -> np.ndarray:
        """Evaluate the condition for each row of a feature matrix."""
        return (features[:, self.feature] > self.cut) == self.above


@dataclass(frozen=True)
class Tree:
    """A decision tree node: either a leaf with a value, or a binary split at the threshold ``cut``."""

    value: float = 0.0
    feature: int = 0
    cut: float = 0.0
    branches: tuple[Self, ...] = ()

    def predict(self, features: np.ndarray) -> np.ndarray | float:
        """Return the leaf value for each row."""
        if not self.branches:
            return self.value
        return np.where(
            features[:, self.feature] <= self.cut,
            *(child.predict(features) for child in self.branches)
        )

    def paths(
        self, prefix: tuple[Condition, ...] = ()
    ) -> Iterator[tuple[Condition, ...]]:
        """Yield the decision path to each non-root node."""
        for above, child in zip((False, True), self.branches):
            path = (*prefix, Condition(self.feature, self.cut, above))
            yield path
            yield from child.paths(path)


class _TreeBuilder:
    def __init__(self, features: np.ndarray, min_leaf_rows: int, rate: float):
        self.features = features
        self.min_leaf_rows = min_leaf_rows
        self.rate = rate
        self.bins = np.column_stack([self._bin(column) for column in features.T])

    @staticmethod
    def _bin(column: np.ndarray) -> np.ndarray:
        """Bin a feature. Half the edges are quantiles; the rest are evenly spaced to cover gaps between classes."""
        levels = np.linspace(0, 1, _MAX_BINS // 2, endpoint=False)[1:]
        low = column.min()
        high = np.quantile(column, 0.999)
        return np.searchsorted(
            np.union1d(np.quantile(column, levels), low + levels * (high - low)), column
        )

    def grow(
        self,
        rows: np.ndarray,
        gradients: np.ndarray,
        hessians: np.ndarray,
        feature_ids: np.ndarray,
        depth: int,
    ) -> Tree:
        grad_sum = gradients[rows].sum()
        hess_sum = hessians[rows].sum()
        leaf = Tree(float(-self.rate * grad_sum / (hess_sum + _L2_PENALTY)))
        if depth == 0:
            return leaf
        flat_bins = (
            self.bins[np.ix_(rows, feature_ids)]
            + _MAX_BINS * np.arange(len(feature_ids))
        ).ravel()
        left_count, left_grad, left_hess = (
            np.bincount(
                flat_bins,
                np.repeat(weights, len(feature_ids)),
                _MAX_BINS * len(feature_ids),
            )
            .reshape(-1, _MAX_BINS)
            .cumsum(axis=1)
            for weights in (np.ones(len(rows)), gradients[rows], hessians[rows])
        )
        gain = left_grad**2 / (left_hess + _L2_PENALTY) + (
            grad_sum - left_grad
        ) ** 2 / (hess_sum - left_hess + _L2_PENALTY)
        gain[np.minimum(left_count, len(rows) - left_count) < self.min_leaf_rows] = 0
        if gain.max() - grad_sum**2 / (hess_sum + _L2_PENALTY) < _MIN_SPLIT_GAIN:
            return leaf
        best_idx, split_bin = divmod(gain.argmax(), _MAX_BINS)
        feature = int(feature_ids[best_idx])
        is_left = self.bins[rows, feature] <= split_bin
        threshold = (
            self.features[rows[is_left], feature].max()
            + self.features[rows[~is_left], feature].min()
        ) / 2
        branches = tuple(
            self.grow(rows[mask], gradients, hessians, feature_ids, depth - 1)
            for mask in (is_left, ~is_left)
        )
        return Tree(feature=feature, cut=float(threshold), branches=branches)


@dataclass(frozen=True)
class BoostedTrees:
    """An additive tree ensemble that predicts the log-odds of a binary label."""

    prior: float
    trees: tuple[Tree, ...]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        n_trees: int,
        max_depth: int,
        rate: float = 0.2,
        min_leaf_rows: int = 3,
        seed: int = 0,
    ) -> Self:
        """Fit by minimizing logistic loss. Requires at least one row. Each tree samples half of the features."""
        rng = np.random.default_rng(seed)
        builder = _TreeBuilder(features, min_leaf_rows, rate)
        prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        margins, trees = np.full(len(labels), prior), []
        for _ in range(n_trees):
            probs = sigmoid(margins)
            feature_ids = rng.permutation(features.shape[1])[
                : -(-features.shape[1] // 2)
            ]
            trees.append(
                builder.grow(
                    np.arange(len(labels)),
                    probs - labels,
                    probs * (1 - probs),
                    feature_ids,
                    max_depth,
                )
            )
            margins += trees[-1].predict(features)
        return cls(prior, tuple(trees))

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each row."""
        return sum(
            (tree.predict(features) for tree in self.trees),
            np.full(len(features), self.prior),
        )
