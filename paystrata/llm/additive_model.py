"""A generalised additive model with pairwise interactions.

See Lou et al., "Accurate intelligible models with pairwise interactions" (2013). The log-odds are a
sum of lookup tables, one per binned feature and one per selected feature pair. Each table is a sum
of shallow trees, boosted round-robin so that no single feature absorbs an effect shared by several.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

MAX_BINS = 48
MAX_PAIRS = 6
MAX_CYCLES = 150
LEARNING_RATE = 0.05
# L2 regularization added to each leaf's Hessian to limit the effect of a few mislabelled examples.
LEAF_PENALTY = 4.0
# Hold out one in WATCH_EVERY examples for validation. Stop after PATIENCE cycles with no improvement.
WATCH_EVERY, PATIENCE = 6, 10

Term = tuple[int, ...]


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model: bin ``edges`` per feature and log-odds ``tables`` keyed by feature indices."""

    intercept: float
    edges: list[np.ndarray]
    tables: dict[Term, np.ndarray]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of features."""
        bins = _bin_features(features, self.edges)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bins[feature] for feature in term)]
        return _sigmoid(log_odds)


def fit(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions that best explain the residuals."""
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if len(np.unique(labels)) < 2:
        return AdditiveModel(intercept, [], {})
    edges = [_compute_bin_edges(values) for values in features.T]
    booster = _Booster(
        _bin_features(features, edges), [len(e) + 1 for e in edges], labels, intercept
    )
    main_effects = booster.boost([(feature,) for feature in range(len(edges))])
    derivatives = booster.slopes()
    gains = {
        pair: _fit_interaction_tree(booster.histogram(pair, derivatives))[0]
        for pair in combinations(range(len(edges)), 2)
    }
    interactions = booster.boost(sorted(gains, key=gains.get, reverse=True)[:MAX_PAIRS])
    return AdditiveModel(intercept, edges, main_effects | interactions)


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Place edges midway between values, at quantiles and at the widest gaps they would miss."""
    distinct = np.unique(values)
    midpoints = (distinct[1:] + distinct[:-1]) / 2
    quantiles = np.linspace(0, 1, 2 * MAX_BINS // 3)
    quantile_indices = np.searchsorted(
        distinct, np.quantile(values, quantiles, method="lower")
    )
    min_side_counts = np.minimum(
        left_counts := np.arange(1, len(distinct)), left_counts[::-1]
    )
    gap_indices = np.argsort(np.diff(distinct) * min_side_counts, stable=True)[
        -MAX_BINS // 3 :
    ]
    return midpoints[
        np.union1d(quantile_indices[quantile_indices < len(midpoints)], gap_indices)
    ]


def _bin_features(
    features: np.ndarray, edges: Sequence[np.ndarray]
) -> list[np.ndarray]:
    return [
        np.searchsorted(thresholds, values)
        for thresholds, values in zip(edges, features.T)
    ]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


class _Booster:
    """Cyclic gradient booster that updates each example's log-odds one term at a time."""

    def __init__(
        self, bins: list[np.ndarray], sizes: list[int], labels: np.ndarray, start: float
    ):
        self.bins = bins
        self.sizes = sizes
        self.labels = labels
        self.log_odds = np.full(len(labels), start)
        self.watching = np.arange(len(labels)) % WATCH_EVERY == 0

    def boost(self, terms: Sequence[Term]) -> dict[Term, np.ndarray]:
        """Boost the terms and return the tables from the cycle with the lowest validation loss."""
        tables = {term: np.zeros(self._shape(term)) for term in terms}
        best_state = (self._watched_loss(), dict(tables), self.log_odds)
        cycles_since_best = 0
        for _ in range(MAX_CYCLES):
            for term in terms:
                histogram = self.histogram(term, self.slopes())
                tree = (
                    _fit_single_feature_tree(histogram, depth=2)
                    if len(term) == 1
                    else _fit_interaction_tree(histogram)[1]
                )
                tables[term] = tables[term] + LEARNING_RATE * tree
                self.log_odds = self.log_odds + LEARNING_RATE * tree.take(
                    self._cells(term)
                )
            cycles_since_best += 1
            if (loss := self._watched_loss()) < best_state[0]:
                best_state = (loss, dict(tables), self.log_odds)
                cycles_since_best = 0
            if cycles_since_best == PATIENCE:
                break
        _, tables, self.log_odds = best_state
        return tables

    def slopes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return per-example logistic loss residuals and Hessians, zeroed for validation rows."""
        probs = _sigmoid(self.log_odds)
        train_mask = ~self.watching
        return (self.labels - probs) * train_mask, probs * (1 - probs) * train_mask

    def histogram(
        self, term: Term, derivatives: tuple[np.ndarray, np.ndarray]
    ) -> np.ndarray:
        """Sum residuals and Hessians per bin of the term and stack them along the first axis."""
        shape = self._shape(term)
        bin_indices = self._cells(term)
        sums = [
            np.bincount(bin_indices, weights, np.prod(shape)) for weights in derivatives
        ]
        return np.reshape(sums, [2, *shape])

    def _shape(self, term: Term) -> list[int]:
        return [self.sizes[feature] for feature in term]

    def _cells(self, term: Term) -> np.ndarray:
        return np.ravel_multi_index(
            [self.bins[feature] for feature in term], self._shape(term)
        )

    def _watched_loss(self) -> float:
        log_odds = self.log_odds[self.watching]
        labels = self.labels[self.watching]
        return float(np.sum(np.logaddexp(0, log_odds) - labels * log_odds))


def _leaf_value(sums: np.ndarray) -> np.ndarray:
    return sums[0] / (sums[1] + LEAF_PENALTY)


def _split_gain(*leaves: np.ndarray) -> np.ndarray:
    return sum(sums[0] * _leaf_value(sums) for sums in leaves)


def _fit_single_feature_tree(histogram: np.ndarray, depth: int) -> np.ndarray:
    """Fit a greedy tree on one feature and return the leaf value for each bin."""
    if depth == 0 or histogram.shape[1] == 1:
        return np.full(histogram.shape[1], _leaf_value(histogram.sum(axis=1)))
    left = histogram.cumsum(axis=1)
    split = _split_gain(left, left[:, -1:] - left)[:-1].argmax() + 1
    return np.concatenate(
        [
            _fit_single_feature_tree(child, depth - 1)
            for child in (histogram[:, :split], histogram[:, split:])
        ]
    )


def _fit_interaction_tree(histogram: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit the best tree with one split on each of two features; return its gain and bin values."""
    top_left = histogram.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    leaves = [top_left, top - top_left, left - top_left, total - top - left + top_left]
    gains = _split_gain(*leaves)
    split_row, split_column = np.unravel_index(gains.argmax(), gains.shape)
    rows, columns = np.indices(gains.shape)
    leaf_values = np.array(
        [_leaf_value(leaf[:, split_row, split_column]) for leaf in leaves]
    )
    return (
        float(gains.max()),
        leaf_values[2 * (rows > split_row) + (columns > split_column)],
    )
