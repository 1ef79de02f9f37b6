"""A generalised additive classifier with pairwise interactions.

The log-odds are a sum of lookup tables, each indexed by the bins of one or two features, so each
term can be interpreted separately. The tables are learned by cyclic gradient boosting of shallow
trees (Lou, Caruana, Gehrke and Hooker, "Accurate intelligible models with pairwise interactions",
2013).
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

# Added to each leaf's Hessian sum, which shrinks leaves with few samples towards 0.
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. Each boosting round fits one tree per term."""

    bins: int = 64
    rounds: int = 40
    depth: int = 2
    pairs: int = 6
    pair_bins: int = 16
    pair_rounds: int = 20
    learning_rate: float = 0.1


@dataclass(frozen=True)
class Term:
    """The log-odds contribution of a feature or feature pair. `table` has one axis per feature."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened lookup table."""
        axes = zip(self.features, self.edges, strict=True)
        bins = [np.searchsorted(edges, samples[:, feature]) for feature, edges in axes]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...]

    def probability(self, samples: np.ndarray) -> np.ndarray:
        log_odds = np.full(len(samples), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(samples))
        return _sigmoid(log_odds)


def fit(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams
) -> AdditiveModel:
    """Fit main effects first, then the pairwise interactions that best explain the residuals.

    Unless both classes are present, the model predicts the positive rate with add-one smoothing.
    """
    n_positives = int(labels.sum())
    intercept = float(np.log((n_positives + 1) / (len(labels) - n_positives + 1)))
    if n_positives in (0, len(labels)):
        return AdditiveModel(intercept, ())
    log_odds = np.full(len(samples), intercept)
    features = range(samples.shape[1])

    main_effects = _init_terms(
        samples, [(feature,) for feature in features], params.bins
    )
    log_odds = _boost(main_effects, samples, labels, log_odds, params.rounds, params)

    def score_interaction(term: Term) -> float:
        return _fit_interaction_tree(
            *_gradient_histograms(term, term.cells(samples), labels, log_odds)
        )[0]

    interactions = _init_terms(
        samples, list(combinations(features, 2)), params.pair_bins
    )
    interactions = sorted(interactions, key=score_interaction, reverse=True)[
        : params.pairs
    ]
    _boost(interactions, samples, labels, log_odds, params.pair_rounds, params)
    return AdditiveModel(intercept, (*main_effects, *interactions))


def _init_terms(
    samples: np.ndarray, feature_groups: list[tuple[int, ...]], n_bins: int
) -> list[Term]:
    """Create a zero-initialized term for each group that has no constant feature."""
    edges = [_bin_edges(column, n_bins) for column in samples.T]
    return [
        Term(
            group,
            tuple(edges[i] for i in group),
            np.zeros([len(edges[i]) + 1 for i in group]),
        )
        for group in feature_groups
        if all(len(edges[i]) for i in group)
    ]


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return quantile-based bin edges, each at the midpoint of two adjacent distinct values."""
    distinct = np.unique(values)
    quantiles = np.quantile(values, np.arange(n_bins) / n_bins, method="lower")
    lower_indices = np.unique(np.searchsorted(distinct, quantiles))
    lower_indices = lower_indices[lower_indices < len(distinct) - 1]
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _boost(
    terms: list[Term],
    samples: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    n_rounds: int,
    params: BoostingParams,
) -> np.ndarray:
    """Update the term tables in place by cyclic boosting, and return the updated log-odds."""
    term_cells = [(term, term.cells(samples)) for term in terms]
    for _ in range(n_rounds):
        for term, cells in term_cells:
            histograms = _gradient_histograms(term, cells, labels, log_odds)
            is_pair = len(term.features) == 2
            tree = (
                _fit_interaction_tree(*histograms)[1]
                if is_pair
                else _fit_tree(*histograms, params.depth)
            )
            term.table[...] += params.learning_rate * tree
            log_odds = log_odds + params.learning_rate * tree.take(cells)
    return log_odds


def _gradient_histograms(
    term: Term, cells: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
) -> list[np.ndarray]:
    """Return the negative gradient and the Hessian of the log loss, summed per table cell."""
    predicted = _sigmoid(log_odds)
    return [
        np.bincount(cells, weights, term.table.size).reshape(term.table.shape)
        for weights in (labels - predicted, predicted * (1 - predicted))
    ]


def _fit_tree(gradient: np.ndarray, hessian: np.ndarray, depth: int) -> np.ndarray:
    """Fit a greedy regression tree on one feature and return its prediction for each bin."""
    if depth == 0 or len(gradient) == 1:
        return np.full(len(gradient), _leaf_value(gradient, hessian))
    split = 1 + np.argmax(
        _quadrant_gains(gradient, hessian, ())
        + _quadrant_gains(gradient, hessian, (0,))
    )
    children = (slice(split), slice(split, None))
    return np.concatenate(
        [_fit_tree(gradient[child], hessian[child], depth - 1) for child in children]
    )


def _fit_interaction_tree(
    gradient: np.ndarray, hessian: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the gain and cell values of the best tree that splits each of two features once."""
    gains = sum(
        _quadrant_gains(gradient, hessian, upper_axes)
        for upper_axes in ((), (0,), (1,), (0, 1))
    )
    row_split, col_split = np.add(np.unravel_index(np.argmax(gains), gains.shape), 1)
    tree = np.empty_like(gradient)
    for rows in (slice(row_split), slice(row_split, None)):
        for cols in (slice(col_split), slice(col_split, None)):
            tree[rows, cols] = _leaf_value(gradient[rows, cols], hessian[rows, cols])
    return float(gains.max()), tree


def _quadrant_gains(
    gradient: np.ndarray, hessian: np.ndarray, upper_axes: tuple[int, ...]
) -> np.ndarray:
    """Return the gain of one leaf for every candidate split.

    The leaf lies above the split on `upper_axes` and below it on the other axes.
    """

    def cumulative_sums(values: np.ndarray) -> np.ndarray:
        values = np.flip(values, upper_axes)
        for axis in range(values.ndim):
            values = np.delete(values.cumsum(axis), -1, axis)
        return np.flip(values, upper_axes)

    return cumulative_sums(gradient) ** 2 / (cumulative_sums(hessian) + _L2_PENALTY)


def _leaf_value(gradient: np.ndarray, hessian: np.ndarray) -> float:
    return gradient.sum() / (hessian.sum() + _L2_PENALTY)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
