"""Gradient-boosted oblivious trees for binary classification, with probability calibration."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 32
_LEARNING_RATE = 0.4
_L2_PENALTY = 1.0


def sigmoid(scores: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(scores / 2)


@dataclass(frozen=True, eq=False)
class BoostedTrees:
    """An ensemble of oblivious trees: each level has one split, giving one leaf-index bit."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        num_trees: int = 60,
        depth: int = 5,
    ) -> BoostedTrees:
        """Fit by Newton boosting on the logistic loss, using histogram-based split finding."""
        bin_edges = np.quantile(
            samples, np.arange(1, _NUM_BINS) / _NUM_BINS, axis=0, method="lower"
        ).T
        bins = np.stack(
            [edges.searchsorted(column) for edges, column in zip(bin_edges, samples.T)]
        )
        scores, trees = np.zeros(len(samples)), []
        for _ in range(num_trees):
            probs = sigmoid(scores)
            residuals, hessians = labels - probs, probs * (1 - probs)
            leaf_indices, splits = np.zeros(len(samples), np.int64), []
            for level in range(depth):
                feature, split_bin = _find_best_split(
                    bins, leaf_indices, 2**level, residuals, hessians
                )
                leaf_indices |= (bins[feature] > split_bin) << level
                splits.append((feature, bin_edges[feature, split_bin]))
            residual_sums, hessian_sums = (
                np.bincount(leaf_indices, weights, 2**depth)
                for weights in (residuals, hessians)
            )
            leaf_values = _LEARNING_RATE * residual_sums / (hessian_sums + _L2_PENALTY)
            scores += leaf_values[leaf_indices]
            trees.append((*zip(*splits), leaf_values))
        return cls(*map(np.array, zip(*trees)))

    def scores(self, samples: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log-odds for each sample."""
        log_odds = np.zeros(len(samples))
        bit_weights = 1 << np.arange(self.features.shape[1])
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            log_odds += leaves[(samples[:, features] > thresholds) @ bit_weights]
        return log_odds


def fit_platt_scaling(scores: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept that map held-out scores to calibrated log-odds (Platt, 1999)."""
    num_positives = labels.sum()
    num_negatives = len(labels) - labels.sum()
    targets = np.where(
        labels, (num_positives + 1) / (num_positives + 2), 1 / (num_negatives + 2)
    )
    design_matrix = np.column_stack([scores, np.ones(len(scores))])
    coefficients = np.zeros(2)
    for _ in range(50):
        probs = sigmoid(design_matrix @ coefficients)
        hessian = design_matrix.T * (
            probs * (1 - probs)
        ) @ design_matrix + _L2_PENALTY * np.eye(2)
        coefficients += np.linalg.solve(hessian, design_matrix.T @ (targets - probs))
    return coefficients


def find_threshold_for_precision(
    probs: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the lowest threshold >= 0.5 that reaches ``min_precision``, or infinity if none."""
    for threshold in (0.5, *np.unique(probs[probs > 0.5])):
        selected_labels = labels[probs >= threshold]
        if len(selected_labels) and selected_labels.mean() >= min_precision:
            return float(threshold)
    return float("inf")


def _find_best_split(
    bins: np.ndarray,
    leaf_indices: np.ndarray,
    num_leaves: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[int, int]:
    """Return the feature and last left-side bin that maximize the gain summed over all leaves."""
    gains = []
    for histogram_indices in bins + leaf_indices * _NUM_BINS:
        cum_residuals, cum_hessians = (
            np.bincount(histogram_indices, weights, num_leaves * _NUM_BINS)
            .reshape(num_leaves, _NUM_BINS)
            .cumsum(axis=1)
            for weights in (residuals, hessians)
        )
        left_gain = cum_residuals**2 / (cum_hessians + _L2_PENALTY)
        right_gain = (cum_residuals[:, -1:] - cum_residuals) ** 2 / (
            cum_hessians[:, -1:] - cum_hessians + _L2_PENALTY
        )
        gains.append((left_gain + right_gain).sum(axis=0)[:-1])
    return divmod(int(np.argmax(gains)), _NUM_BINS - 1)
