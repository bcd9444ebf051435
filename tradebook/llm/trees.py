"""Shallow regression trees on binned features, used as weak learners in the boosted models."""

from dataclasses import dataclass

import numpy as np

L2_PENALTY = 1.0
_MIN_SPLIT_GAIN = 1e-6


@dataclass(frozen=True)
class Tree:
    """A leaf with a ``value``, or a split that routes rows to ``low`` if their ``feature`` bin is at most ``cut``."""

    value: float = 0.0
    feature: int | None = None
    cut: int = 0
    low: "Tree | None" = None
    high: "Tree | None" = None

    def predict(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row of ``bins``."""
        if self.feature is None:
            return np.full(len(bins), self.value)
        return np.where(
            bins[:, self.feature] <= self.cut,
            self.low.predict(bins),
            self.high.predict(bins),
        )

    def sql(self, bins: str) -> str:
        """Return a SQL expression equivalent to :meth:`predict` on the SQL array ``bins``."""
        if self.feature is None:
            return f"{self.value!r}D"
        return f"if({bins}[{self.feature}] <= {self.cut}, {self.low.sql(bins)}, {self.high.sql(bins)})"


def fit_tree(
    bins: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    max_depth: int,
    rate: float,
) -> Tree:
    """Greedily fit a Newton step scaled by the learning ``rate``, given each row's negative gradient and Hessian."""
    total_residual = residuals.sum()
    total_hessian = hessians.sum()
    leaf = Tree(float(rate * total_residual / (total_hessian + L2_PENALTY)))
    if max_depth == 0 or len(bins) < 2:
        return leaf
    n_features = bins.shape[1]
    n_bins = int(bins.max()) + 1
    histogram_idx = (bins + np.arange(n_features) * n_bins).ravel()
    low_residual, low_hessian = (
        np.bincount(histogram_idx, np.repeat(values, n_features), n_features * n_bins)
        .reshape(n_features, -1)
        .cumsum(axis=1)
        for values in (residuals, hessians)
    )
    gains = low_residual**2 / (low_hessian + L2_PENALTY) + (
        total_residual - low_residual
    ) ** 2 / (total_hessian - low_hessian + L2_PENALTY)
    if gains.max() < total_residual**2 / (total_hessian + L2_PENALTY) + _MIN_SPLIT_GAIN:
        return leaf
    feature = int(gains.max(axis=1).argmax())
    # Thresholds tie across empty bins, so pick the middle one to maximise the margin.
    best_thresholds = np.flatnonzero(gains[feature] == gains.max())
    threshold = int(best_thresholds[len(best_thresholds) // 2])
    is_low = bins[:, feature] <= threshold
    low, high = (
        fit_tree(bins[mask], residuals[mask], hessians[mask], max_depth - 1, rate)
        for mask in (is_low, ~is_low)
    )
    return Tree(feature=feature, cut=threshold, low=low, high=high)
