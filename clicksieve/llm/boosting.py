"""Gradient-boosted trees and isotonic calibration, for a sample that fits in memory.

A fitted model is a few small arrays, so inference can run in the task that computes the features.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from clicksieve.llm.arrays import sigmoid

_TREES = 60
_DEPTH = 3
_BINS = 64
_LEARNING_RATE = 0.15
# Added to each leaf's Hessian sum to shrink the values of leaves with few rows.
_LEAF_L2_PENALTY = 2.0


class BoostedTrees(NamedTuple):
    """Complete binary trees, one per array row. Node ``n`` has children ``2n`` and ``2n + 1``."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, increasing: np.ndarray
    ) -> BoostedTrees:
        """Minimise log loss by Newton boosting.

        Splits on features marked ``increasing`` must not give higher values a lower score.
        """
        edges = np.array([_compute_bin_edges(values) for values in features.T])
        bins = np.column_stack(
            [row.searchsorted(values) for row, values in zip(edges, features.T)]
        )
        base_margin = float(
            np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        )
        margins = np.full(len(labels), base_margin)
        trees = []
        for _ in range(_TREES):
            scores = sigmoid(margins)
            residuals, hessians = labels - scores, scores * (1 - scores)
            feature, split_bin, leaves = _grow_tree(
                bins, residuals, hessians, increasing
            )
            resid_sum, hess_sum = (
                np.bincount(leaves, w, 1 << _DEPTH) for w in (residuals, hessians)
            )
            values = _LEARNING_RATE * resid_sum / (hess_sum + _LEAF_L2_PENALTY)
            margins += values[leaves]
            trees.append((feature, edges[feature, split_bin], values))
        return cls(base_margin, *map(np.array, zip(*trees)))

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted log odds for each row."""
        rows = np.arange(len(features))[:, None]
        trees = np.arange(len(self.leaf))
        nodes = np.ones((len(rows), len(trees)), np.int32)
        for _ in range(_DEPTH):
            go_right = (
                features[rows, self.feature[trees, nodes]]
                > self.threshold[trees, nodes]
            )
            nodes = 2 * nodes + go_right
        return self.base + self.leaf[trees, nodes - (1 << _DEPTH)].sum(axis=1)


class IsotonicCalibrator(NamedTuple):
    """A non-decreasing mapping from margins to observed positive rates."""

    margins: np.ndarray
    shares: np.ndarray

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> IsotonicCalibrator:
        """Fit using pool adjacent violators (PAVA). Each pool is constant over its margin range."""
        unique_margins, inverse, counts = np.unique(
            margins, return_inverse=True, return_counts=True
        )
        pools = []
        for upper, positives, count in zip(
            unique_margins, np.bincount(inverse, labels), counts
        ):
            lower = upper
            while pools and pools[-1][2] * count >= positives * pools[-1][3]:
                lower, _, prev_positives, prev_count = pools.pop()
                positives = positives + prev_positives
                count = count + prev_count
            pools.append((lower, upper, positives, count))
        pool_stats = np.array(pools)
        return cls(
            pool_stats[:, :2].ravel(), (pool_stats[:, 2] / pool_stats[:, 3]).repeat(2)
        )

    def apply(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.shares)


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return upper bin edges at midpoints between distinct values. The last edge is infinite."""
    distinct = np.unique(values)
    midpoints = np.append((distinct[:-1] + distinct[1:]) / 2, np.inf)
    return midpoints[np.linspace(0, len(midpoints) - 1, _BINS).round().astype(int)]


def _grow_tree(
    bins: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    increasing: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow a tree level-wise. Return each node's feature and last left bin, and each row's leaf."""
    n_rows, n_features = bins.shape
    feature, split_bin = np.zeros((2, 1 << _DEPTH), int)
    offset_bins = bins + _BINS * np.arange(n_features)
    node_idx = np.zeros(n_rows, int)
    weights = residuals.repeat(n_features), hessians.repeat(n_features)
    for n_nodes in 1 << np.arange(_DEPTH):
        hist_idx = (offset_bins + (node_idx * n_features * _BINS)[:, None]).ravel()
        left_resid, left_hess = (
            np.bincount(hist_idx, w, n_nodes * n_features * _BINS)
            .reshape(n_nodes, n_features, _BINS)
            .cumsum(2)
            for w in weights
        )
        right_resid = left_resid[..., -1:] - left_resid
        left_value = left_resid / (left_hess + _LEAF_L2_PENALTY)
        right_value = right_resid / (left_hess[..., -1:] - left_hess + _LEAF_L2_PENALTY)
        gain = left_value * left_resid + right_value * right_resid
        # The last bin sends all rows left, so it represents "no split".
        gain[..., :-1][
            (increasing[:, None] & (right_value < left_value))[..., :-1]
        ] = -np.inf
        best = np.divmod(gain.reshape(n_nodes, -1).argmax(axis=1), _BINS)
        feature[n_nodes : 2 * n_nodes], split_bin[n_nodes : 2 * n_nodes] = best
        node_idx = 2 * node_idx + (
            bins[np.arange(n_rows), best[0][node_idx]] > best[1][node_idx]
        )
    return feature, split_bin, node_idx
