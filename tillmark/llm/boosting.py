"""Gradient-boosted decision trees for binary classification, small enough to ship with a task.

The trees are oblivious: all nodes at a level share the same split, so evaluating a tree takes a few
vectorised comparisons and one table lookup.
"""

from dataclasses import dataclass

import numpy as np

from tillmark.llm.training import logistic

_NUM_BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble storing each tree's feature and threshold per level and log odds per leaf."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, columns: np.ndarray) -> np.ndarray:
        """Predict the log odds of each sample. ``columns`` has shape (n_features, n_samples)."""
        total = np.zeros(columns.shape[1])
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            leaf = np.zeros(len(total), np.int16)
            for feature, threshold in zip(features, thresholds):
                leaf = 2 * leaf + (columns[feature] > threshold)
            total += leaves[leaf]
        return total

    @classmethod
    def fit(
        cls,
        columns: np.ndarray,
        labels: np.ndarray,
        trees: int = 80,
        depth: int = 5,
        learning_rate: float = 0.3,
        l2_penalty: float = 2.0,
        feature_share: float = 0.4,
    ) -> "BoostedTrees":
        """Fit by histogram-based Newton boosting of logistic loss, sampling features per tree."""
        bin_edges = np.quantile(
            columns, np.arange(_NUM_BINS) / _NUM_BINS, axis=1, method="lower"
        ).T
        binned = np.array(
            [np.searchsorted(*pair) for pair in zip(bin_edges, columns)], np.uint8
        )
        model = cls(
            np.zeros((trees, depth), int),
            np.zeros((trees, depth), columns.dtype),
            np.zeros((trees, 2**depth)),
        )
        rng = np.random.default_rng(0)
        log_odds = np.zeros(len(labels))
        for tree in range(trees):
            probs = logistic(log_odds)
            derivatives = (labels - probs, probs * (1 - probs))
            candidates = rng.permutation(len(columns))[
                : int(np.ceil(feature_share * len(columns)))
            ]
            leaf = np.zeros(len(labels), np.int64)
            for level in range(depth):
                leaf_offsets = leaf * (_NUM_BINS + 1)
                feature_cells = (leaf_offsets + bins for bins in binned[candidates])
                gains = [
                    _compute_split_gains(cells, 2**level, derivatives, l2_penalty)
                    for cells in feature_cells
                ]
                best_candidate, split_bin = divmod(int(np.argmax(gains)), _NUM_BINS)
                feature = model.features[tree, level] = candidates[best_candidate]
                model.thresholds[tree, level] = bin_edges[feature, split_bin]
                leaf = 2 * leaf + (binned[feature] > split_bin)
            gradient, hessian = (
                np.bincount(leaf, values, 2**depth) for values in derivatives
            )
            model.leaves[tree] = learning_rate * gradient / (hessian + l2_penalty)
            log_odds += model.leaves[tree, leaf]
        return model


def _compute_split_gains(
    cells: np.ndarray,
    n_leaves: int,
    derivatives: tuple[np.ndarray, np.ndarray],
    l2_penalty: float,
) -> np.ndarray:
    """Return the gain of splitting every leaf after each bin. A cell is a (leaf, bin) index."""
    gradient, hessian = (
        np.bincount(cells, values, n_leaves * (_NUM_BINS + 1))
        .reshape(n_leaves, -1)
        .cumsum(axis=1)
        for values in derivatives
    )
    left = gradient**2 / (hessian + l2_penalty)
    right = (gradient[:, -1:] - gradient) ** 2 / (
        hessian[:, -1:] - hessian + l2_penalty
    )
    return (left + right).sum(axis=0)[:-1]
