"""Histogram-based gradient-boosted decision trees for binary classification."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from serieslake.llm.calibration import sigmoid

_NUM_BINS = 32
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of full binary trees, one per array row, with nodes 1-indexed in level order.

    A sample goes to the right child if its value for the node's feature exceeds the threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        trees: int = 80,
        depth: int = 6,
        learning_rate: float = 0.3,
    ) -> BoostedTrees:
        """Fit trees in sequence, each taking a Newton step on the logistic loss (Friedman, 2001)."""
        bin_edges = np.array([_compute_bin_edges(column) for column in samples.T])
        bins = np.array(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges, samples.T)
            ]
        )
        shape = trees, 1 << depth
        model = cls(np.zeros(shape, int), np.zeros(shape), np.zeros(shape))
        log_odds = np.zeros(len(samples))
        sample_indices = np.arange(len(samples))
        for tree in range(trees):
            probs = sigmoid(log_odds)
            gradients, hessians = probs - labels, probs * (1 - probs)
            nodes = np.zeros(len(samples), int)
            for num_nodes in (1 << level for level in range(depth)):
                features, split_bins = _find_best_splits(
                    bins, nodes, num_nodes, gradients, hessians
                )
                model.features[tree, num_nodes : 2 * num_nodes] = features
                model.thresholds[tree, num_nodes : 2 * num_nodes] = bin_edges[
                    features, split_bins
                ]
                nodes = 2 * nodes + (
                    bins[features[nodes], sample_indices] > split_bins[nodes]
                )
            grad_sum, hess_sum = (
                np.bincount(nodes, values, shape[1]) for values in (gradients, hessians)
            )
            model.leaves[tree] = -learning_rate * grad_sum / (hess_sum + _L2_PENALTY)
            log_odds += model.leaves[tree, nodes]
        return model

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of the positive class for each sample."""
        num_trees, num_leaves = self.leaves.shape
        tree_indices = np.arange(num_trees)
        nodes = np.ones((len(samples), num_trees), int)
        for _ in range(num_leaves.bit_length() - 1):
            values = np.take_along_axis(
                samples, self.features[tree_indices, nodes], axis=1
            )
            nodes = 2 * nodes + (values > self.thresholds[tree_indices, nodes])
        return sigmoid(self.leaves[tree_indices, nodes - num_leaves].sum(axis=1))


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return the upper edge of each bin. Splitting at the last edge is equivalent to no split."""
    edges = np.quantile(
        np.unique(column), np.linspace(0, 1, _NUM_BINS - 1), method="lower"
    )
    return np.append(edges, np.inf)


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    histogram_indices = nodes * _NUM_BINS + bins

    def compute_left_sums(values: np.ndarray) -> np.ndarray:
        sums = np.array(
            [
                np.bincount(indices, values, num_nodes * _NUM_BINS)
                for indices in histogram_indices
            ]
        )
        return (
            sums.reshape(len(bins), num_nodes, _NUM_BINS).cumsum(axis=2).swapaxes(0, 1)
        )

    left_grad = compute_left_sums(gradients)
    left_hess = compute_left_sums(hessians)
    right_gains = (left_grad[:, :, -1:] - left_grad) ** 2 / (
        left_hess[:, :, -1:] - left_hess + _L2_PENALTY
    )
    gains = left_grad**2 / (left_hess + _L2_PENALTY) + right_gains
    return np.divmod(gains.reshape(num_nodes, -1).argmax(axis=1), _NUM_BINS)
