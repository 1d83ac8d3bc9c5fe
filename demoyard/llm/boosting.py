"""Gradient-boosted trees for binary classification, with isotonic calibration of their margins."""

from dataclasses import dataclass

import numpy as np

NUM_TREES = 50
TREE_DEPTH = 3
LEARNING_RATE = 0.2
NUM_BINS = 32
L2_PENALTY = 5.0
MIN_SPLIT_GAIN = 2.0


@dataclass(frozen=True)
class Tree:
    """A complete binary tree. Node n (1-based) routes to 2n + 1 if its feature exceeds the threshold."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the leaf value for each sample."""
        nodes = np.ones(len(samples), np.intp)
        row_indices = np.arange(len(samples))
        for _ in range(TREE_DEPTH):
            nodes = 2 * nodes + (
                samples[row_indices, self.features[nodes]] > self.cuts[nodes]
            )
        return self.leaves[nodes - len(self.leaves)]


def predict_margins(trees: list[Tree], samples: np.ndarray) -> np.ndarray:
    """Return the ensemble's predicted log-odds for each sample."""
    return sum((tree.predict(samples) for tree in trees), np.zeros(len(samples)))


def fit_trees(samples: np.ndarray, labels: np.ndarray) -> list[Tree]:
    """Fit trees by Newton boosting on the logistic loss, using quantile histograms to find splits."""
    if not len(samples):
        return []
    bin_edges = np.quantile(
        samples, np.arange(NUM_BINS) / (NUM_BINS - 1), axis=0, method="lower"
    ).T
    bin_edges[:, -1] = np.inf
    bins = np.column_stack(
        [np.searchsorted(*pair) for pair in zip(bin_edges, samples.T)]
    )
    trees, margins = [], np.zeros(len(samples))
    for _ in range(NUM_TREES):
        probs = 1 / (1 + np.exp(-margins))
        trees.append(_grow_tree(bins, bin_edges, labels - probs, probs * (1 - probs)))
        margins += trees[-1].predict(samples)
    return trees


def fit_isotonic(
    values: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression by pooling adjacent violators and return knots for `np.interp`.

    Each pool yields one knot at its weighted mean value, which preserves ordering within the pool.
    """
    unique_values, inverse = np.unique(values, return_inverse=True)
    weight_sums = np.bincount(inverse, weights)
    pools = []
    for pool in np.column_stack(
        [
            weight_sums,
            weight_sums * unique_values,
            np.bincount(inverse, weights * labels),
        ]
    ):
        while pools and pools[-1][2] / pools[-1][0] >= pool[2] / pool[0]:
            pool = pool + pools.pop()
        pools.append(pool)
    weight_sums, value_sums, label_sums = np.array(pools).T
    return value_sums / weight_sums, label_sums / weight_sums


def _grow_tree(
    bins: np.ndarray, bin_edges: np.ndarray, residual: np.ndarray, hessian: np.ndarray
) -> Tree:
    num_features = bins.shape[1]
    row_indices = np.arange(len(bins))
    features = np.zeros(1 << TREE_DEPTH, np.intp)
    thresholds = np.full(1 << TREE_DEPTH, np.inf)
    nodes = np.zeros(len(bins), np.intp)
    for level in range(TREE_DEPTH):
        num_nodes = 1 << level
        hist_indices = (
            (nodes[:, None] * num_features + np.arange(num_features)) * NUM_BINS + bins
        ).ravel()
        left_residual, left_hessian = (
            np.bincount(
                hist_indices,
                np.repeat(values, num_features),
                num_nodes * num_features * NUM_BINS,
            )
            .reshape(num_nodes, num_features, NUM_BINS)
            .cumsum(axis=2)
            for values in (residual, hessian)
        )
        total_residual = left_residual[:, :, -1:]
        total_hessian = left_hessian[:, :, -1:]
        gains = (
            _structure_score(left_residual, left_hessian)
            + _structure_score(
                total_residual - left_residual, total_hessian - left_hessian
            )
            - _structure_score(total_residual, total_hessian)
        ).reshape(num_nodes, -1)
        split_feature, split_bin = np.divmod(gains.argmax(axis=1), NUM_BINS)
        split_bin[gains.max(axis=1) < MIN_SPLIT_GAIN] = NUM_BINS - 1
        features[num_nodes : 2 * num_nodes], thresholds[num_nodes : 2 * num_nodes] = (
            split_feature,
            bin_edges[split_feature, split_bin],
        )
        nodes = 2 * nodes + (bins[row_indices, split_feature[nodes]] > split_bin[nodes])

    leaf_residuals, leaf_hessians = (
        np.bincount(nodes, values, 1 << TREE_DEPTH) for values in (residual, hessian)
    )
    return Tree(
        features,
        thresholds,
        LEARNING_RATE * leaf_residuals / (leaf_hessians + L2_PENALTY),
    )


def _structure_score(residual: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    return residual**2 / (hessian + L2_PENALTY)
