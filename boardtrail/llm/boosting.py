"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BINS = 64
_L2_PENALTY = 1.0
_MIN_HESSIAN = 0.5


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per array row. Node ``i`` has children ``2i + 1`` and ``2i + 2``.

    A sample goes to the right child if its value for ``features[tree, node]`` exceeds ``thresholds[tree, node]``.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's probability of label 1. Traversal is vectorised over rows and trees, level by level."""
        n_trees, n_internal = self.features.shape
        tree_ids = np.arange(n_trees)
        nodes = np.zeros((len(rows), n_trees), np.int64)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(rows, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_ids, nodes])
        return _sigmoid(
            self.base + self.leaves[tree_ids, nodes - n_internal].sum(axis=1)
        )


def fit_boosted_trees(
    rows: np.ndarray, labels: np.ndarray, trees: int, depth: int, rate: float
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss, choosing splits from per-node histograms over quantile bins.

    If ``rows`` is empty, the model always predicts 0.5.
    """
    n_internal = 2**depth - 1
    model = BoostedTrees(
        base=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        features=np.zeros((trees, n_internal), np.int64),
        thresholds=np.full((trees, n_internal), np.inf),
        leaves=np.zeros((trees, n_internal + 1)),
    )
    if not len(rows):
        return model
    edges = np.array([_compute_bin_edges(column) for column in rows.T])
    binned = np.array(
        [
            np.searchsorted(bounds, column)
            for bounds, column in zip(edges, rows.T, strict=True)
        ],
        np.uint8,
    )
    margins = np.full(len(rows), model.base)
    row_ids = np.arange(len(rows))
    for tree in range(trees):
        probs = _sigmoid(margins)
        residuals, hessians, nodes = (
            labels - probs,
            probs * (1 - probs),
            np.zeros(len(rows), np.int64),
        )
        for level in range(depth):
            features, bins = _find_best_splits(
                binned, nodes, 2**level, residuals, hessians
            )
            level_nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
            model.features[tree, level_nodes], model.thresholds[tree, level_nodes] = (
                features,
                edges[features, bins],
            )
            nodes = 2 * nodes + (binned[features[nodes], row_ids] > bins[nodes])
        residual_sums, hessian_sums = (
            np.bincount(nodes, values, n_internal + 1)
            for values in (residuals, hessians)
        )
        model.leaves[tree] = rate * residual_sums / (hessian_sums + _L2_PENALTY)
        margins += model.leaves[tree, nodes]
    return model


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return the upper bin edges, each midway between a quantile and the next larger value. The last is infinite."""
    sorted_values = np.append(np.sort(column), np.inf)
    quantiles = sorted_values[np.arange(1, _BINS + 1) * (len(column) - 1) // _BINS]
    return (
        quantiles + sorted_values[np.searchsorted(sorted_values, quantiles, "right")]
    ) / 2


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split feature and the last bin of its left child.

    If no split has a positive gain, all bins go to the left child.
    """
    histograms = np.empty((2, len(binned), n_nodes * _BINS))
    node_offsets = nodes * _BINS
    for feature, bins in enumerate(binned):
        flat_bins = node_offsets + bins
        histograms[:, feature] = [
            np.bincount(flat_bins, values, n_nodes * _BINS)
            for values in (residuals, hessians)
        ]
    left = (
        histograms.reshape(2, len(binned), n_nodes, _BINS)
        .transpose(0, 2, 1, 3)
        .cumsum(axis=3)
    )
    parent = left[..., -1:]
    right = parent - left
    gains = sum(
        sign * sums[0] ** 2 / (sums[1] + _L2_PENALTY)
        for sign, sums in ((1, left), (1, right), (-1, parent))
    )
    gains = np.where(np.minimum(left[1], right[1]) >= _MIN_HESSIAN, gains, 0).reshape(
        n_nodes, -1
    )
    features, bins = np.divmod(gains.argmax(axis=1), _BINS)
    return features, np.where(gains.max(axis=1) > 0, bins, _BINS - 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
