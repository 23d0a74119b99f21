"""A generalized additive classifier with pairwise interactions (Lou et al., 2013).

The log-odds are a sum of lookup tables: one per binned feature and one per selected feature pair.
Cyclic boosting updates each table in turn with a shallow tree fitted only on that table's features,
so correlated features share their contribution and each table remains interpretable.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from fillrate.llm.linear import sigmoid

Term = tuple[int, ...]


@dataclass(frozen=True)
class BoostingConfig:
    """Boost main effects for ``cycles``, then the top ``pairs`` interactions for ``pair_cycles``."""

    bins: int = 32
    cycles: int = 60
    pairs: int = 8
    pair_cycles: int = 20
    learning_rate: float = 0.05
    ridge: float = 1.0


@dataclass(frozen=True)
class AdditiveModel:
    """A model with per-feature bin ``edges`` and log-odds ``tables`` keyed by feature indices."""

    edges: Sequence[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        config: BoostingConfig = BoostingConfig(),
    ) -> AdditiveModel:
        """Fit on finite features and 0/1 labels. With no rows, the model always predicts 0.5."""
        edges = [_bin_edges(column, config.bins) for column in features.T]
        model = cls(
            edges, float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))), {}
        )
        bins = model._bins(features)
        main_effects = [(feature,) for feature in range(len(edges))]
        model._boost(bins, labels, main_effects, config.cycles, config)

        probabilities = sigmoid(model._log_odds(bins))
        gains = {
            pair: _grow(
                model._histogram(bins, pair, labels, probabilities), config.ridge
            )[1]
            for pair in combinations(range(len(edges)), 2)
        }
        top_pairs = sorted(gains, key=gains.get, reverse=True)[: config.pairs]
        model._boost(bins, labels, top_pairs, config.pair_cycles, config)
        return model

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row."""
        return sigmoid(self._log_odds(self._bins(features)))

    def _bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack(
            [np.searchsorted(e, column) for e, column in zip(self.edges, features.T)]
        )

    def _log_odds(self, bins: np.ndarray) -> np.ndarray:
        total = np.full(bins.shape[1], self.intercept)
        for term, table in self.tables.items():
            total += table[tuple(bins[feature] for feature in term)]
        return total

    def _boost(
        self,
        bins: np.ndarray,
        labels: np.ndarray,
        terms: Sequence[Term],
        cycles: int,
        config: BoostingConfig,
    ) -> None:
        log_odds = self._log_odds(bins)
        for term in list(terms) * cycles:
            histogram = self._histogram(bins, term, labels, sigmoid(log_odds))
            update = config.learning_rate * _grow(histogram, config.ridge)[0]
            self.tables[term] = self.tables.get(term, 0) + update
            log_odds += update[tuple(bins[feature] for feature in term)]

    def _histogram(
        self,
        bins: np.ndarray,
        term: Term,
        labels: np.ndarray,
        probabilities: np.ndarray,
    ) -> np.ndarray:
        """Sum the residuals and Hessians in each cell of a term's table."""
        shape = [len(self.edges[feature]) + 1 for feature in term]
        cells = np.ravel_multi_index([bins[feature] for feature in term], shape)
        weights = labels - probabilities, probabilities * (1 - probabilities)
        return np.stack(
            [np.bincount(cells, w, np.prod(shape)).reshape(shape) for w in weights]
        )


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return bin edges midway between adjacent values, at the quantiles and in the widest gaps."""
    distinct = np.unique(values)
    if len(distinct) < 2:
        return np.empty(0)
    quantiles = np.quantile(values, np.arange(1, num_bins) / num_bins, method="lower")
    widest_gaps = np.argsort(-np.diff(distinct), kind="stable")[: num_bins // 4]
    lower_idx = np.union1d(
        np.searchsorted(distinct, quantiles).clip(max=len(distinct) - 2), widest_gaps
    )
    return (distinct[lower_idx] + distinct[lower_idx + 1]) / 2


def _grow(
    histogram: np.ndarray, ridge: float, depth: int = 2
) -> tuple[np.ndarray, float]:
    """Grow a shallow tree on a histogram; return the Newton step per cell and the tree's gain.

    A pure interaction has no marginal effect on either feature, so the first split of a pair is
    scored jointly with the best split on the other feature in each child.
    """
    splits = []
    for axis in range(1, histogram.ndim if depth else 0):
        cells = np.moveaxis(histogram, axis, 1).reshape(2, histogram.shape[axis], -1)
        cells = cells if depth > 1 else cells.sum(axis=2, keepdims=True)
        prefix_sums = cells.cumsum(axis=1).cumsum(axis=2)
        children = prefix_sums[:, :-1], prefix_sums[:, -1:] - prefix_sums[:, :-1]
        gains = sum(
            (_gain(child, ridge) + _gain(child[:, :, -1:] - child, ridge)).max(axis=1)
            for child in children
        )
        if len(gains):
            splits.append((gains.max(), axis, gains.argmax() + 1))
    if not splits:
        totals = histogram.reshape(2, -1).sum(axis=1)
        return np.full(histogram.shape[1:], totals[0] / (totals[1] + ridge)), _gain(
            totals, ridge
        )
    _, axis, split_idx = max(splits)
    subtrees = [
        _grow(child, ridge, depth - 1)
        for child in np.split(histogram, [split_idx], axis)
    ]
    return np.concatenate([steps for steps, _ in subtrees], axis - 1), sum(
        gain for _, gain in subtrees
    )


def _gain(sums: np.ndarray, ridge: float) -> np.ndarray:
    residual, hessian = sums
    return residual**2 / (hessian + ridge)
