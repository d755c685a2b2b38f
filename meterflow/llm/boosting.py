"""Histogram-based gradient-boosted trees for binary classification, grown level-wise."""

from typing import NamedTuple

import numpy as np

_NUM_BINS = 128
_L2_PENALTY = 1.0
_MIN_CHILD_HESSIAN = 0.5
_MIN_SPLIT_GAIN = 0.5


class Tree(NamedTuple):
    """A complete binary tree. Node ``n`` routes rows above its threshold to ``2n + 2`` and the rest to ``2n + 1``.

    A node that doesn't split has an infinite threshold. ``values`` holds the leaf values.
    """

    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        flat_samples = samples.ravel()
        row_offsets = np.arange(len(samples)) * samples.shape[1]
        nodes = np.zeros(len(samples), np.intp)
        for _ in range(len(self.features).bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (
                    flat_samples[row_offsets + self.features[nodes]]
                    > self.thresholds[nodes]
                )
            )
        return self.values[nodes - len(self.features)]


class BoostedTrees(NamedTuple):
    intercept: float
    trees: list[Tree]

    def log_odds(self, samples: np.ndarray) -> np.ndarray:
        samples = np.ascontiguousarray(samples)
        return sum(
            (tree.predict(samples) for tree in self.trees),
            np.full(len(samples), self.intercept),
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the log-odds of the positive class, Laplace-smoothed to stay finite for single-class or empty input."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    *,
    n_trees: int,
    depth: int,
    learning_rate: float = 0.3,
    row_share: float = 0.5,
    feature_share: float = 0.5,
) -> BoostedTrees:
    """Minimise logistic loss with Newton steps. Each tree subsamples rows and features using a fixed seed."""
    model = BoostedTrees(prior_log_odds(labels), [])
    if len(np.unique(labels)) < 2:
        return model
    rng, samples = np.random.default_rng(0), np.ascontiguousarray(samples)
    bin_edges = np.array([_compute_bin_edges(column) for column in samples.T])
    binned = np.array(
        [np.searchsorted(*pair) for pair in zip(bin_edges, samples.T)], np.uint8
    )
    log_odds = model.log_odds(samples)
    for _ in range(n_trees):
        row_indices = np.flatnonzero(rng.random(len(samples)) < row_share)
        features = rng.permutation(len(bin_edges))[
            : max(1, round(feature_share * len(bin_edges)))
        ]
        probs = sigmoid(log_odds[row_indices])
        split_features, split_bins, leaf_values = _grow_tree(
            binned[features][:, row_indices],
            labels[row_indices] - probs,
            probs * (1 - probs),
            depth,
        )
        model.trees.append(
            Tree(
                features[split_features],
                bin_edges[features[split_features], split_bins],
                learning_rate * leaf_values,
            )
        )
        log_odds += model.trees[-1].predict(samples)
    return model


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Combine quantile edges for dense regions with equal-width edges for sparse ones. The last edge is infinite."""
    quantiles = np.quantile(values, np.linspace(0, 1, _NUM_BINS // 2))
    return np.sort(
        np.concatenate(
            [
                quantiles,
                np.linspace(values.min(), values.max(), _NUM_BINS // 2 - 1),
                [np.inf],
            ]
        )
    )


def _grow_tree(
    binned: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Return each internal node's split feature and highest left-child bin, and each leaf's Newton step."""
    splits = []
    nodes = np.zeros(binned.shape[1], np.intp)
    for level in range(depth):
        hist_indices = binned + nodes * _NUM_BINS
        residual_hist, hessian_hist = (
            np.array(
                [
                    np.bincount(indices, weights, _NUM_BINS << level)
                    for indices in hist_indices
                ]
            ).reshape(len(hist_indices), -1, _NUM_BINS)
            for weights in (residuals, hessians)
        )
        best_splits = np.array(
            [
                _find_best_split(residual_hist[:, node], hessian_hist[:, node])
                for node in range(1 << level)
            ]
        )
        nodes = 2 * nodes + (
            binned[best_splits[nodes, 0], np.arange(len(nodes))] > best_splits[nodes, 1]
        )
        splits.extend(best_splits)
    leaf_values = np.bincount(nodes, residuals, 1 << depth) / (
        np.bincount(nodes, hessians, 1 << depth) + _L2_PENALTY
    )
    return *np.array(splits).T, leaf_values


def _find_best_split(
    residual_hist: np.ndarray, hessian_hist: np.ndarray
) -> tuple[int, int]:
    left_residual = residual_hist.cumsum(1)
    left_hessian = hessian_hist.cumsum(1)
    total_residual = left_residual[:, -1:]
    total_hessian = left_hessian[:, -1:]
    gains = left_residual**2 / (left_hessian + _L2_PENALTY) + (
        total_residual - left_residual
    ) ** 2 / (total_hessian - left_hessian + _L2_PENALTY)
    gains -= total_residual**2 / (total_hessian + _L2_PENALTY)
    gains[
        np.minimum(left_hessian, total_hessian - left_hessian) < _MIN_CHILD_HESSIAN
    ] = 0
    if gains.max() < _MIN_SPLIT_GAIN:
        return 0, _NUM_BINS - 1
    feature = int(gains.max(1).argmax())
    # Empty bins produce tied gains. Pick the middle one to maximise the margin on both sides.
    tied_bins = np.flatnonzero(gains[feature] == gains.max())
    return feature, int(tied_bins[len(tied_bins) // 2])
