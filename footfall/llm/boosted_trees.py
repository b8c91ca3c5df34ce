"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees of equal ``depth``, concatenated in level order.

    Node ``n`` of a tree routes a row to ``2n + 2`` if its value of ``features[n]`` exceeds
    ``thresholds[n]``, and to ``2n + 1`` otherwise. Leaf ``values`` are added to the log-odds.
    """

    depth: int
    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row, vectorised over rows and trees."""
        roots = np.arange(0, len(self.values), _tree_size(self.depth))
        nodes = np.zeros((len(rows), len(roots)), np.int64)
        for _ in range(self.depth):
            feature_values = np.take_along_axis(
                rows, self.features[roots + nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (feature_values > self.thresholds[roots + nodes])
        return _sigmoid(self.bias + self.values[roots + nodes].sum(axis=1))


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for training a :class:`Forest` by Newton boosting on the logistic loss."""

    n_trees: int = 60
    depth: int = 4
    n_bins: int = 64
    learning_rate: float = 0.15
    shrinkage: float = 1.0
    min_leaf_rows: int = 2

    def fit(self, rows: np.ndarray, labels: np.ndarray) -> Forest:
        """Train a forest on 0/1 ``labels``. With no training rows, it always predicts 0.5."""
        bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        shape = (self.n_trees if len(rows) else 0, _tree_size(self.depth))
        features = np.zeros(shape, np.int64)
        thresholds = np.zeros(shape)
        values = np.zeros(shape)
        edges = np.array([self._bin_edges(feature) for feature in rows.T])
        bins = np.array(
            [np.searchsorted(*pair) for pair in zip(edges, rows.T, strict=True)]
        )

        log_odds = np.full(len(rows), bias)
        for tree in range(shape[0]):
            predicted = _sigmoid(log_odds)
            gradients, hessians = labels - predicted, predicted * (1 - predicted)
            nodes = np.zeros(len(rows), np.int64)
            for width in 2 ** np.arange(self.depth):
                level = slice(width - 1, 2 * width - 1)
                node_offsets = nodes - (width - 1)
                feature, split_bin = self._best_splits(
                    bins, node_offsets, width, gradients, hessians
                )
                features[tree, level], thresholds[tree, level] = (
                    feature,
                    edges[feature, split_bin],
                )
                row_bins = bins[feature[node_offsets], np.arange(len(rows))]
                nodes = 2 * nodes + 1 + (row_bins > split_bin[node_offsets])
            gradient_sums, hessian_sums = (
                np.bincount(nodes, weights, shape[1])
                for weights in (gradients, hessians)
            )
            values[tree] = (
                self.learning_rate * gradient_sums / (hessian_sums + self.shrinkage)
            )
            log_odds += values[tree, nodes]
        return Forest(
            self.depth, bias, features.ravel(), thresholds.ravel(), values.ravel()
        )

    def _bin_edges(self, values: np.ndarray) -> np.ndarray:
        """Return the upper edges of quantile bins, each midway between two adjacent values."""
        sorted_values = np.append(np.sort(values), np.inf)
        quantiles = sorted_values[
            np.arange(1, self.n_bins) * len(values) // self.n_bins
        ]
        next_values = sorted_values[
            np.searchsorted(sorted_values[:-1], quantiles, "right")
        ]
        edges = np.unique((quantiles + next_values) / 2)
        return np.pad(edges, (0, self.n_bins - len(edges)), constant_values=np.inf)

    def _best_splits(
        self,
        bins: np.ndarray,
        node_offsets: np.ndarray,
        width: int,
        gradients: np.ndarray,
        hessians: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the split feature and the last bin routed left for each node of a level.

        A node with no positive-gain split routes all its rows left.
        """
        histogram_indices = node_offsets * self.n_bins + bins
        histograms = [
            [
                np.bincount(indices, weights, width * self.n_bins)
                for indices in histogram_indices
            ]
            for weights in (gradients, hessians, None)
        ]
        left = np.reshape(histograms, (3, len(bins), width, self.n_bins)).cumsum(
            axis=-1
        )
        total = left[..., -1:]
        right = total - left

        def score(sums: np.ndarray) -> np.ndarray:
            return sums[0] ** 2 / (sums[1] + self.shrinkage)

        has_min_rows = np.minimum(left[2], right[2]) >= self.min_leaf_rows
        gains = np.where(has_min_rows, score(left) + score(right) - score(total), 0)
        gains = gains.swapaxes(0, 1).reshape(width, -1)
        feature, split_bin = np.divmod(gains.argmax(axis=1), self.n_bins)
        return feature, np.where(gains.max(axis=1) > 0, split_bin, self.n_bins - 1)


def _tree_size(depth: int) -> int:
    return 2 ** (depth + 1) - 1


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(log_odds / 2))
