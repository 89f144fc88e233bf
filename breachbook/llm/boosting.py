"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np

_BINS = 128
_L2_PENALTY = 1.0
_MIN_LEAF_HESSIAN = 0.1
_MIN_GAIN = 1.0


@dataclass(frozen=True)
class GradientBoostedTrees:
    """An ensemble of complete binary trees, one per array row. Node n has children 2n+1 and 2n+2.

    A sample goes to the right child if its feature value exceeds the threshold. Nodes without a
    split have an infinite threshold.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities with a vectorized, level-by-level traversal."""
        tree_ids = np.arange(len(self.leaves))
        n_internal = self.features.shape[1]
        nodes = np.zeros((len(rows), len(tree_ids)), np.intp)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(rows, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_ids, nodes])
        return _logistic(
            self.prior + self.leaves[tree_ids, nodes - n_internal].sum(axis=1)
        )


def fit_boosted_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 50,
    depth: int = 4,
    eta: float = 0.2,
) -> GradientBoostedTrees:
    """Minimize log loss by Newton boosting with learning rate `eta`. An empty fit predicts 0.5."""
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    features = np.zeros((n_trees, 2**depth - 1), np.intp)
    thresholds = np.full(features.shape, np.inf)
    leaves = np.zeros((n_trees, 2**depth))
    if len(rows) == 0:
        return GradientBoostedTrees(prior, features, thresholds, leaves)

    edges = np.array([_bin_edges(column) for column in rows.T])
    binned = np.array([np.searchsorted(*pair) for pair in zip(edges, rows.T)], np.uint8)
    margins = np.full(len(rows), prior)
    row_ids = np.arange(len(rows))
    for tree in range(n_trees):
        predicted = _logistic(margins)
        gradients, hessians = predicted - labels, predicted * (1 - predicted)
        nodes = np.zeros(len(rows), np.intp)
        for width in 2 ** np.arange(depth):
            histograms = (
                _histograms(binned, nodes, width, w) for w in (gradients, hessians)
            )
            feature, split_bin = _best_splits(*histograms)
            level = slice(width - 1, 2 * width - 1)
            features[tree, level], thresholds[tree, level] = (
                feature,
                edges[feature, split_bin],
            )
            nodes = 2 * nodes + (binned[feature[nodes], row_ids] > split_bin[nodes])
        grad_sum, hess_sum = (
            np.bincount(nodes, w, 2**depth) for w in (gradients, hessians)
        )
        leaves[tree] = -eta * grad_sum / (hess_sum + _L2_PENALTY)
        margins += leaves[tree, nodes]
    return GradientBoostedTrees(prior, features, thresholds, leaves)


def _logistic(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return upper bin edges, midway from each quantile to the next value, padded with infinity."""
    distinct = np.append(np.unique(values).astype(float), np.inf)
    quantiles = np.unique(np.quantile(values, np.linspace(0, 1, _BINS), method="lower"))
    edges = (quantiles + distinct[np.searchsorted(distinct, quantiles) + 1]) / 2
    return np.pad(edges, (0, _BINS - len(edges)), constant_values=np.inf)


def _histograms(
    binned: np.ndarray, nodes: np.ndarray, width: int, weights: np.ndarray
) -> np.ndarray:
    """Sum weights by node, feature and bin for one tree level of `width` nodes."""
    node_offsets = nodes * _BINS
    sums = [np.bincount(node_offsets + bins, weights, width * _BINS) for bins in binned]
    return np.reshape(sums, (len(binned), width, _BINS)).swapaxes(0, 1)


def _best_splits(
    gradients: np.ndarray, hessians: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's split feature and last left bin. Below `_MIN_GAIN`, all bins go left."""

    def leaf_score(grad_sum: np.ndarray, hess_sum: np.ndarray) -> np.ndarray:
        return grad_sum**2 / (hess_sum + _L2_PENALTY)

    left = np.cumsum([gradients, hessians], axis=-1)
    total = left[..., -1:]
    right = total - left
    gains = leaf_score(*left) + leaf_score(*right) - leaf_score(*total)
    gains[np.minimum(left[1], right[1]) < _MIN_LEAF_HESSIAN] = 0
    gains = gains.reshape(len(gains), -1)
    feature, split_bin = np.divmod(gains.argmax(axis=1), _BINS)
    return feature, np.where(gains.max(axis=1) >= _MIN_GAIN, split_bin, _BINS - 1)
