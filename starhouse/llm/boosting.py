"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Gradient boosting hyperparameters."""

    trees: int = 80
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    ridge: float = 1.0
    fewest_leaf_rows: int = 2
    feature_share: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per array row. Node ``i`` has children ``2i + 1`` and ``2i + 2``.

    A sample goes right if its feature value exceeds the threshold. Nodes that do not split have an
    infinite threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    base: float

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the probability of class 1. Traversal is vectorised over samples and trees."""
        num_trees, num_internal = self.features.shape
        tree = np.arange(num_trees)
        row = np.arange(len(samples))[:, None]
        node = np.zeros((len(samples), num_trees), np.int64)
        for _ in range(num_internal.bit_length()):
            go_right = (
                samples[row, self.features[tree, node]] > self.thresholds[tree, node]
            )
            node = 2 * node + 1 + go_right
        return _sigmoid(self.base + self.leaves[tree, node - num_internal].sum(axis=1))


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> Forest:
    """Fit trees by minimising log loss with Newton steps. With no samples, predictions are 0.5."""
    num_internal = 2**params.depth - 1
    forest = Forest(
        features=np.zeros((params.trees, num_internal), np.int64),
        thresholds=np.full((params.trees, num_internal), np.inf),
        leaves=np.zeros((params.trees, num_internal + 1)),
        base=float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))),
    )
    if not len(samples):
        return forest
    edges = np.array([_compute_bin_edges(column, params.bins) for column in samples.T])
    binned = np.array([np.searchsorted(*pair) for pair in zip(edges, samples.T)])
    margins = np.full(len(samples), forest.base)
    rng = np.random.default_rng(params.seed)
    features_per_tree = max(1, round(params.feature_share * len(binned)))

    for tree in range(params.trees):
        probs = _sigmoid(margins)
        gradients, hessians = probs - labels, probs * (1 - probs)
        feature_subset = rng.permutation(len(binned))[:features_per_tree]
        node, columns = np.zeros(len(samples), np.int64), binned[feature_subset]
        for level in range(params.depth):
            subset_idx, split_bins = _find_best_splits(
                columns, node, 2**level, gradients, hessians, params
            )
            features = feature_subset[subset_idx]
            level_nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
            forest.features[tree, level_nodes] = features
            forest.thresholds[tree, level_nodes] = edges[features, split_bins]
            node = 2 * node + (
                binned[features[node], np.arange(len(samples))] > split_bins[node]
            )
        grad_sum, hess_sum = (
            np.bincount(node, weights, num_internal + 1)
            for weights in (gradients, hessians)
        )
        forest.leaves[tree] = (
            -params.learning_rate * grad_sum / (hess_sum + params.ridge)
        )
        margins += forest.leaves[tree, node]
    return forest


def _compute_bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Return upper edges of quantile bins, midway between distinct values. The last is infinite."""
    distinct = np.unique(column)
    midpoints = np.append((distinct[:-1] + distinct[1:]) / 2, np.inf)
    quantiles = np.quantile(
        column, np.arange(1, num_bins + 1) / num_bins, method="lower"
    )
    return midpoints[np.searchsorted(distinct, quantiles)]


def _find_best_splits(
    binned: np.ndarray,
    node: np.ndarray,
    num_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best feature and last left bin. All bins go left if there is no gain."""
    num_bins = params.bins
    hist_indices = node * num_bins + binned

    def compute_split_sums(weights: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        histograms = [
            np.bincount(row, weights, num_nodes * num_bins).reshape(num_nodes, num_bins)
            for row in hist_indices
        ]
        left = np.stack(histograms, axis=1).cumsum(axis=2)
        return left, left[:, :, -1:] - left

    child_sums = zip(compute_split_sums(gradients), compute_split_sums(hessians))
    scores = sum(
        grad_sum**2 / (hess_sum + params.ridge) for grad_sum, hess_sum in child_sums
    )
    meets_min_leaf_size = (
        np.minimum(*compute_split_sums(None)) >= params.fewest_leaf_rows
    )
    gains = np.where(meets_min_leaf_size, scores - scores[:, :, -1:], 0).reshape(
        num_nodes, -1
    )
    features, split_bins = np.divmod(gains.argmax(axis=1), num_bins)
    return features, np.where(gains.max(axis=1) > 1e-9, split_bins, num_bins - 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(margins / 2))
