"""A generalised additive model with pairwise interactions, fitted by cyclic boosting.

The log-odds are a sum of table lookups: one table per feature, and one per selected feature pair.
Boosting cycles through the tables, adding to each a shallow tree fitted on only that table's
features. This follows Lou et al., "Accurate Intelligible Models with Pairwise Interactions", KDD 2013.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from tradebook.llm.training import compute_newton_terms, prior_log_odds, sigmoid
from tradebook.llm.trees import L2_PENALTY, fit_tree

_N_BINS = 96
# Pairwise tables reduce the number of bins per axis by this factor.
_PAIR_COARSENING_FACTOR = 6
_TREE_DEPTH = 2


@dataclass(frozen=True)
class Term:
    """A lookup table of per-bin log-odds contributions for one feature or a feature pair."""

    features: tuple[int, ...]
    table: np.ndarray

    @classmethod
    def blank(cls, *features: int) -> "Term":
        """Create a zero-initialised term for the given features."""
        n_bins = _N_BINS if len(features) == 1 else _N_BINS // _PAIR_COARSENING_FACTOR
        return cls(features, np.zeros([n_bins] * len(features)))

    def cells(self, bins: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        return np.ravel_multi_index(
            bins[:, self.features].T * len(self.table) // _N_BINS, self.table.shape
        )


@dataclass(frozen=True)
class AdditiveModel:
    """A binary classifier that bins features by ``edges`` and adds its ``terms`` to the ``intercept``."""

    edges: np.ndarray
    intercept: float
    terms: list[Term]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        n_pairs: int = 6,
        n_cycles: int = 60,
        learning_rate: float = 0.1,
    ) -> "AdditiveModel":
        """Fit the main effects, then the ``n_pairs`` interactions that best explain the residuals."""
        edges = _compute_bin_edges(features)
        intercept = prior_log_odds(labels)
        bins, log_odds = _bin_features(edges, features), np.full(len(labels), intercept)
        main_effects = [Term.blank(feature) for feature in range(features.shape[1])]
        log_odds = _boost(main_effects, bins, labels, log_odds, n_cycles, learning_rate)

        def compute_gain(pair: Term) -> float:
            return _fit_quadrant_tree(
                *_build_histograms(pair.table, pair.cells(bins), labels, log_odds)
            )[1]

        pairs = (
            Term.blank(*pair) for pair in combinations(range(features.shape[1]), 2)
        )
        top_pairs = sorted(pairs, key=compute_gain, reverse=True)[:n_pairs]
        _boost(top_pairs, bins, labels, log_odds, n_cycles, learning_rate)
        return cls(edges, intercept, main_effects + top_pairs)

    def contributions(self, features: np.ndarray) -> np.ndarray:
        """Return each term's contribution to each row's log-odds, an exact attribution of the score."""
        bins = _bin_features(self.edges, features)
        return np.column_stack(
            [term.table.ravel()[term.cells(bins)] for term in self.terms]
        )

    def score(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row."""
        return sigmoid(self.intercept + self.contributions(features).sum(axis=1))


def _compute_bin_edges(features: np.ndarray) -> np.ndarray:
    """Compute each feature's bin edges: two thirds at quantiles, the rest evenly spaced to resolve sparse tails."""
    if len(features) == 0:
        return np.zeros((features.shape[1], _N_BINS - 1))
    n_uniform = _N_BINS // 3
    quantile_edges = np.quantile(
        features, np.linspace(0, 1, _N_BINS - n_uniform + 1)[1:-1], axis=0
    )
    uniform_edges = np.linspace(
        features.min(axis=0), features.max(axis=0), n_uniform + 2
    )[1:-1]
    return np.sort(np.concatenate([quantile_edges, uniform_edges]).T, axis=1)


def _bin_features(edges: np.ndarray, features: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [
            np.searchsorted(feature_edges, values)
            for feature_edges, values in zip(edges, features.T)
        ]
    )


def _boost(
    terms: list[Term],
    bins: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    n_cycles: int,
    learning_rate: float,
) -> np.ndarray:
    """Run cyclic boosting, updating the terms' tables in place, and return the new log-odds."""
    indexed_tables = [(term.table, term.cells(bins)) for term in terms]
    for _ in range(n_cycles):
        for table, cells in indexed_tables:
            histograms = _build_histograms(table, cells, labels, log_odds)
            step = learning_rate * (
                _fit_interval_tree(*histograms)
                if table.ndim == 1
                else _fit_quadrant_tree(*histograms)[0]
            )
            table += step
            log_odds = log_odds + step.ravel()[cells]
    return log_odds


def _build_histograms(
    table: np.ndarray, cells: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
) -> list[np.ndarray]:
    """Sum the rows' residuals and weights per table cell."""
    return [
        np.bincount(cells, values, table.size).reshape(table.shape)
        for values in compute_newton_terms(labels, log_odds)
    ]


def _fit_interval_tree(residuals: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Fit a shallow tree on one feature and return its prediction for each bin."""
    bins = np.arange(len(residuals))[:, None]
    return fit_tree(bins, residuals, weights, _TREE_DEPTH, rate=1.0).predict(bins)


def _fit_quadrant_tree(
    residuals: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit the best tree with one split on each of two features, and return its per-cell predictions and its gain.

    The splits are searched jointly, because neither alone may have any gain when the features interact.
    """

    def sum_quadrants(values: np.ndarray) -> np.ndarray:
        top_left = values.cumsum(axis=0).cumsum(axis=1)
        top, left = top_left[:, -1:], top_left[-1:]
        return np.stack(
            [
                top_left,
                top - top_left,
                left - top_left,
                top_left[-1, -1] - top - left + top_left,
            ]
        )

    leaf_values = sum_quadrants(residuals) / (sum_quadrants(weights) + L2_PENALTY)
    gains = (leaf_values * sum_quadrants(residuals)).sum(axis=0)
    row_split, column_split = np.unravel_index(gains.argmax(), gains.shape)
    row, column = np.indices(gains.shape)
    return leaf_values[
        2 * (row > row_split) + (column > column_split), row_split, column_split
    ], float(gains.max())
