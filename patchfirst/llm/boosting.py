"""Histogram-based gradient-boosted decision trees for binary classification."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees of equal depth, stored as one array row per tree.

    Node ``n`` has children ``2n + 1`` (left) and ``2n + 2`` (right). A sample goes right if its
    feature value exceeds the threshold. A node that does not split has an infinite threshold.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return positive-class probabilities, vectorized over samples and trees at each level."""
        tree_ids = np.arange(len(self.features))
        num_internal = self.features.shape[1]
        node_ids = np.zeros((len(samples), len(tree_ids)), np.int64)
        for _ in range(num_internal.bit_length()):
            values = np.take_along_axis(
                samples, self.features[tree_ids, node_ids], axis=1
            )
            node_ids = 2 * node_ids + 1 + (values > self.thresholds[tree_ids, node_ids])
        return _sigmoid(
            self.bias + self.leaves[tree_ids, node_ids - num_internal].sum(axis=1)
        )


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. The defaults are conservative because quality labels are noisy."""

    trees: int = 60
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.15
    shrinkage: float = 1.0
    least_gain: float = 3.0
    least_weight: float = 0.5
    # Prior probability of the positive class, weighted as one training sample.
    prior: float = 0.9

    def fit(self, samples: np.ndarray, labels: np.ndarray) -> Forest:
        """Fit a model by minimizing logistic loss. With no samples, it always predicts ``prior``."""
        base_rate = (labels.sum() + self.prior) / (len(labels) + 1)
        num_internal = 2**self.depth - 1
        forest = Forest(
            float(np.log(base_rate / (1 - base_rate))),
            np.zeros((self.trees, num_internal), np.int64),
            np.full((self.trees, num_internal), np.inf),
            np.zeros((self.trees, num_internal + 1)),
        )
        if not len(samples):
            return forest
        bin_edges = np.array([self._bin_edges(column) for column in samples.T])
        binned = np.array(
            [np.searchsorted(*pair) for pair in zip(bin_edges, samples.T)]
        )
        logits = np.full(len(samples), forest.bias)
        for tree in range(self.trees):
            probs = _sigmoid(logits)
            residuals, hessians = labels - probs, probs * (1 - probs)
            node_ids = np.zeros(len(samples), np.int64)
            for level in range(self.depth):
                features, split_bins = self._best_splits(
                    binned, residuals, hessians, node_ids, 2**level
                )
                level_nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
                forest.features[tree, level_nodes] = features
                forest.thresholds[tree, level_nodes] = bin_edges[features, split_bins]
                sample_bins = binned[features[node_ids], np.arange(len(samples))]
                node_ids = 2 * node_ids + (sample_bins > split_bins[node_ids])
            leaf_resid, leaf_hess = (
                np.bincount(node_ids, x, num_internal + 1)
                for x in (residuals, hessians)
            )
            forest.leaves[tree] = (
                self.learning_rate * leaf_resid / (leaf_hess + self.shrinkage)
            )
            logits += forest.leaves[tree, node_ids]
        return forest

    def _bin_edges(self, values: np.ndarray) -> np.ndarray:
        """Return quantile bin upper edges, each halfway to the next value; the last is infinite."""
        quantiles = np.quantile(
            values, np.arange(1, self.bins + 1) / self.bins, method="lower"
        )
        unique_values = np.append(np.unique(values), np.inf)
        return (
            quantiles
            + unique_values[np.searchsorted(unique_values, quantiles, "right")]
        ) / 2

    def _best_splits(
        self,
        binned: np.ndarray,
        residuals: np.ndarray,
        hessians: np.ndarray,
        node_ids: np.ndarray,
        num_nodes: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the best split feature and the left child's last bin for each node in a level."""
        flat_bins = binned + node_ids * self.bins

        def build_cumulative_hist(weights: np.ndarray) -> np.ndarray:
            histograms = np.array(
                [np.bincount(row, weights, num_nodes * self.bins) for row in flat_bins]
            )
            return (
                histograms.reshape(-1, num_nodes, self.bins)
                .swapaxes(0, 1)
                .cumsum(axis=2)
            )

        def score_node(resid_sum: np.ndarray, hess_sum: np.ndarray) -> np.ndarray:
            return resid_sum**2 / (hess_sum + self.shrinkage)

        left_resid = build_cumulative_hist(residuals)
        left_hess = build_cumulative_hist(hessians)
        total_resid = left_resid[..., -1:]
        total_hess = left_hess[..., -1:]
        gains = score_node(left_resid, left_hess) + score_node(
            total_resid - left_resid, total_hess - left_hess
        )
        gains -= score_node(total_resid, total_hess)
        gains[np.minimum(left_hess, total_hess - left_hess) < self.least_weight] = 0
        gains = gains.reshape(num_nodes, -1)
        features, split_bins = np.divmod(gains.argmax(axis=1), self.bins)
        return features, np.where(
            gains.max(axis=1) > self.least_gain, split_bins, self.bins - 1
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
