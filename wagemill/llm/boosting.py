"""Gradient-boosted oblivious decision trees for binary classification, with probability calibration.

All nodes at the same depth of a tree share one split, so a tree can score a batch with a few array
operations and no branching.
"""

from dataclasses import dataclass

import numpy as np

from wagemill.llm.arrays import sigmoid

_BINS = 24
_SHRINKAGE = 0.25
_RIDGE = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Ensemble of oblivious trees.

    At depth `d`, tree `t` tests whether feature `columns[t, d]` exceeds `cuts[t, d]`, giving bit `d` of the leaf index.
    """

    columns: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, n_trees: int = 60, depth: int = 5
    ) -> "BoostedTrees":
        """Fit by Newton boosting on the logistic loss, choosing splits from histograms over quantile bins."""
        edges = np.quantile(
            features, np.linspace(0, 1, _BINS), axis=0, method="lower"
        ).T
        bins = np.stack(
            [
                np.searchsorted(col_edges, values)
                for col_edges, values in zip(edges, features.T)
            ],
            axis=1,
        )
        flat_bins = bins + _BINS * np.arange(len(edges))
        model = cls(
            np.zeros((n_trees, depth), int),
            np.zeros((n_trees, depth)),
            np.zeros((n_trees, 2**depth)),
        )
        margins = np.zeros(len(labels))
        for tree in range(n_trees):
            probs = sigmoid(margins)
            grad_stats, leaf = (labels - probs, probs * (1 - probs)), np.zeros(
                len(labels), int
            )
            for level in range(depth):
                hist_idx, hist_size = (
                    flat_bins + leaf[:, None] * edges.size
                ).ravel(), edges.size << level
                histograms = [
                    np.bincount(hist_idx, np.repeat(stat, len(edges)), hist_size)
                    for stat in grad_stats
                ]
                grad_sum, hess_sum = (
                    hist.reshape(-1, *edges.shape).cumsum(axis=2) for hist in histograms
                )
                right_grad_sum = grad_sum[..., -1:] - grad_sum
                right_hess_sum = hess_sum[..., -1:] - hess_sum
                gains = grad_sum**2 / (hess_sum + _RIDGE) + right_grad_sum**2 / (
                    right_hess_sum + _RIDGE
                )
                column, split = np.unravel_index(
                    gains.sum(axis=0).argmax(), edges.shape
                )
                model.columns[tree, level], model.cuts[tree, level] = (
                    column,
                    edges[column, split],
                )
                leaf += (bins[:, column] > split) << level
            grad_sum, hess_sum = (
                np.bincount(leaf, stat, 2**depth) for stat in grad_stats
            )
            model.leaves[tree] = _SHRINKAGE * grad_sum / (hess_sum + _RIDGE)
            margins += model.leaves[tree, leaf]
        return model

    def margins(self, features: np.ndarray) -> np.ndarray:
        bit_weights = 1 << np.arange(self.columns.shape[1])
        trees = zip(self.columns, self.cuts, self.leaves)
        return sum(
            leaves[(features[:, columns] > thresholds) @ bit_weights]
            for columns, thresholds, leaves in trees
        )


def platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that calibrate held-out margins to probabilities (Platt, 1999)."""
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    coefs = np.zeros(2)
    for _ in range(30):
        probs = sigmoid(design @ coefs)
        hessian = design.T @ (design * (probs * (1 - probs))[:, None]) + 1e-6 * np.eye(
            2
        )
        coefs += np.linalg.solve(hessian, design.T @ (targets - probs))
    return float(coefs[0]), float(coefs[1])


def min_cost_threshold(
    probabilities: np.ndarray, labels: np.ndarray, false_negative_cost: float
) -> float:
    """Return the decision threshold that minimizes held-out cost, where a false positive costs 1.

    Ties go to the threshold closest to the optimum for a perfectly calibrated model.
    """
    bayes_threshold = 1 / (1 + false_negative_cost)
    candidates = sorted(
        [bayes_threshold, *np.linspace(0.05, 0.95, 19)],
        key=lambda t: abs(t - bayes_threshold),
    )

    def cost(threshold: float) -> float:
        predictions = probabilities >= threshold
        return (
            false_negative_cost * (labels & ~predictions).sum()
            + (predictions & ~labels).sum()
        )

    return float(min(candidates, key=cost))
