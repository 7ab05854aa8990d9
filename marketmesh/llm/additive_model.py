"""A generalised additive model with pairwise interactions (Lou et al., 2012 and 2013).

The log-odds of a row are a sum of lookup table entries: one table per feature, indexed by the
feature's bin, and one per selected feature pair. The tables are learned by cyclic boosting. Each
round iterates over the terms and adds a shallow tree fitted only on that term's bins.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. The L2 penalty ``ridge`` shrinks low-weight leaves towards 0."""

    bins: int = 64
    rounds: int = 40
    pairs: int = 8
    pair_bins: int = 16
    pair_rounds: int = 15
    tree_depth: int = 2
    learning_rate: float = 0.1
    ridge: float = 1.0


@dataclass(frozen=True)
class Term:
    """A lookup table with one axis per feature. Each bin includes its lower edge."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(cls, features: tuple[int, ...], bin_edges: Sequence[np.ndarray]) -> Term:
        term_edges = tuple(bin_edges[feature] for feature in features)
        return cls(
            features, term_edges, np.zeros([len(edges) + 1 for edges in term_edges])
        )

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            np.digitize(values[:, feature], edges)
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...]

    @classmethod
    def fit(
        cls,
        values: np.ndarray,
        labels: np.ndarray,
        params: BoostingParams = BoostingParams(),
    ) -> AdditiveModel:
        """Fit on a (rows, features) matrix and 0/1 labels. Both classes must be present."""
        intercept = float(np.log(labels.mean() / (1 - labels.mean())))
        booster = _Booster(labels, intercept, params)
        features = range(values.shape[1])

        bin_edges = [_bin_edges(column, params.bins) for column in values.T]
        main_effects = [Term.blank((feature,), bin_edges) for feature in features]
        booster.boost(main_effects, values, params.rounds)

        bin_edges = [_bin_edges(column, params.pair_bins) for column in values.T]
        bins = [
            np.digitize(column, edges) for column, edges in zip(values.T, bin_edges)
        ]
        derivatives = booster.derivatives()

        def score_interaction(pair: Term) -> float:
            cells = (
                bins[pair.features[0]] * pair.table.shape[1] + bins[pair.features[1]]
            )
            return _best_pair_split(_histogram(pair, cells, derivatives), params.ridge)[
                0
            ]

        candidates = [Term.blank(pair, bin_edges) for pair in combinations(features, 2)]
        interactions = sorted(candidates, key=score_interaction, reverse=True)[
            : params.pairs
        ]
        booster.boost(interactions, values, params.pair_rounds)
        return cls(intercept, (*main_effects, *interactions))

    @classmethod
    def from_dict(cls, fields: dict) -> AdditiveModel:
        """Rebuild a model from ``dataclasses.asdict`` output, accepting lists for arrays."""
        terms = (
            Term(
                tuple(t["features"]),
                tuple(map(np.array, t["edges"])),
                np.array(t["table"]),
            )
            for t in fields["terms"]
        )
        return cls(fields["intercept"], tuple(terms))

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row."""
        log_odds = np.full(len(values), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(values))
        return logistic(log_odds)


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


class _Booster:
    """Tracks the log-odds of the training rows and applies Newton steps on the logistic loss."""

    def __init__(self, labels: np.ndarray, intercept: float, params: BoostingParams):
        self._labels, self._boosting = labels, params
        self._log_odds = np.full(len(labels), intercept)

    def derivatives(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's residual (negative gradient) and Hessian."""
        predicted = logistic(self._log_odds)
        return self._labels - predicted, predicted * (1 - predicted)

    def boost(self, terms: Sequence[Term], values: np.ndarray, rounds: int) -> None:
        depth = self._boosting.tree_depth
        ridge = self._boosting.ridge
        for term, cells in [(term, term.cells(values)) for term in terms] * rounds:
            hist = _histogram(term, cells, self.derivatives())
            tree = (
                _fit_tree(hist, depth, ridge)
                if term.table.ndim == 1
                else _fit_pair_tree(hist, ridge)
            )
            step = self._boosting.learning_rate * tree
            term.table[...] += step
            self._log_odds += step.take(cells)


def _bin_edges(column: np.ndarray, max_bins: int) -> np.ndarray:
    """Place bin edges near quantiles and in the widest gaps, midway between observed values."""
    distinct, counts = np.unique(column, return_counts=True)
    num_gaps = max_bins // 8
    target_ranks = np.linspace(0, len(column), max_bins - num_gaps, endpoint=False)[1:]
    quantile_idx = np.searchsorted(np.cumsum(counts), target_ranks)
    lower_idx = np.union1d(
        quantile_idx, np.argsort(-np.diff(distinct), kind="stable")[:num_gaps]
    )
    lower_idx = np.unique(np.minimum(lower_idx, len(distinct) - 2))
    return (distinct[lower_idx] + distinct[lower_idx + 1]) / 2


def _histogram(
    term: Term, cells: np.ndarray, derivatives: Sequence[np.ndarray]
) -> np.ndarray:
    """Sum residuals and Hessians per table cell and stack them along the first axis."""
    sums = [np.bincount(cells, weights, term.table.size) for weights in derivatives]
    return np.reshape(sums, (2, *term.table.shape))


def _gain(sums: np.ndarray, ridge: float) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + ridge)


def _fit_tree(hist: np.ndarray, depth: int, ridge: float) -> np.ndarray:
    """Fit a greedy tree on one feature and return the leaf value of each bin."""
    total = hist.sum(axis=1, keepdims=True)
    if depth == 0 or hist.shape[1] == 1:
        return np.full(hist.shape[1], total[0] / (total[1] + ridge))
    left_sums = np.cumsum(hist[:, :-1], axis=1)
    split = 1 + np.argmax(_gain(left_sums, ridge) + _gain(total - left_sums, ridge))
    return np.concatenate(
        [
            _fit_tree(child, depth - 1, ridge)
            for child in np.split(hist, [split], axis=1)
        ]
    )


def _best_pair_split(hist: np.ndarray, ridge: float) -> tuple[float, int]:
    """Return the best gain from one split per feature, and the first feature's split index."""
    cumulative = hist.cumsum(axis=1).cumsum(axis=2)
    rows = cumulative[:, :, -1:]
    columns = cumulative[:, -1:]
    total = cumulative[:, -1:, -1:]
    quadrants = (
        cumulative,
        rows - cumulative,
        columns - cumulative,
        total - rows - columns + cumulative,
    )
    gains = sum(_gain(quadrant, ridge) for quadrant in quadrants)[:-1].max(axis=1)
    return gains.max(), 1 + gains.argmax()


def _fit_pair_tree(hist: np.ndarray, ridge: float) -> np.ndarray:
    """Split on the first feature, then each child on the second, and return the leaf values."""
    split = _best_pair_split(hist, ridge)[1]
    subtrees = [
        _fit_tree(child.sum(axis=1), 1, ridge)
        for child in np.split(hist, [split], axis=1)
    ]
    return np.repeat(subtrees, [split, hist.shape[1] - split], axis=0)
