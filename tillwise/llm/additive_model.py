"""A generalised additive classifier with pairwise interactions (Lou et al., 2013).

The log odds are a sum of lookup tables, one per binned feature and one per selected feature pair.
Cyclic boosting adds a shallow tree over the bins to each table in turn, so contributions are spread
across correlated features and each table can be interpreted as a shape function.
"""

import itertools
from dataclasses import dataclass

import numpy as np

_NUM_BINS = 64
_BINS_PER_PAIR_BIN = 4
_MAX_LEAVES = 3
_L2_PENALTY = 5.0


@dataclass(frozen=True)
class AdditiveModel:
    """A classifier with per-feature bin ``edges`` and log-odds ``tables`` keyed by feature indices."""

    intercept: float
    edges: list[np.ndarray]
    tables: dict[tuple[int, ...], np.ndarray]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        cycles: int = 60,
        pairs: int = 8,
        learning_rate: float = 0.1,
    ) -> "AdditiveModel":
        """Fit the model to labels in [0, 1]. With no training rows, it always predicts 0.5."""
        prior = (labels.sum() + 1) / (len(labels) + 2)
        model = cls(
            float(np.log(prior / (1 - prior))),
            list(map(_compute_bin_edges, features.T)),
            {},
        )
        booster = _Booster(
            model._bins(features), labels, np.full(len(labels), model.intercept)
        )
        feature_ids = range(features.shape[1])
        model.tables.update(
            booster.boost([(i,) for i in feature_ids], cycles, learning_rate)
        )
        ranked_pairs = sorted(
            itertools.combinations(feature_ids, 2), key=booster.gain, reverse=True
        )
        model.tables.update(
            booster.boost(ranked_pairs[:pairs], cycles // 2, learning_rate)
        )
        return model

    @classmethod
    def from_arrays(cls, arrays: dict[str, np.ndarray]) -> "AdditiveModel":
        """Deserialize a model from the output of ``arrays()``."""
        edges = np.split(arrays["edges"], arrays["edge_counts"].cumsum()[:-1])
        tables = {
            tuple(map(int, term.split())): arrays[term] for term in arrays["terms"]
        }
        return cls(float(arrays["intercept"]), edges, tables)

    def arrays(self) -> dict[str, np.ndarray]:
        """Serialize the model to named arrays, with each table keyed by its feature indices."""
        tables = {
            " ".join(map(str, term)): table for term, table in self.tables.items()
        }
        return {
            "intercept": np.array(self.intercept),
            "edges": np.concatenate(self.edges),
            "edge_counts": np.array([len(edges) for edges in self.edges]),
            "terms": np.array(list(tables)),
            **tables,
        }

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row."""
        bins = self._bins(features)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table.take(_get_cell_indices(bins, term)[0])
        return _sigmoid(log_odds)

    def _bins(self, features: np.ndarray) -> list[np.ndarray]:
        return [
            np.searchsorted(edges, values)
            for edges, values in zip(self.edges, features.T)
        ]


@dataclass
class _Booster:
    """Boosting state: the binned features, labels and current log odds of the training rows."""

    bins: list[np.ndarray]
    labels: np.ndarray
    log_odds: np.ndarray

    def boost(
        self, terms: list[tuple], cycles: int, learning_rate: float
    ) -> dict[tuple, np.ndarray]:
        layouts = {term: _get_cell_indices(self.bins, term) for term in terms}
        tables = {term: np.zeros(shape) for term, (_, shape) in layouts.items()}
        for _, term in itertools.product(range(cycles), terms):
            cells, shape = layouts[term]
            sums = self._sums(cells, shape)
            update = np.zeros(shape)
            for leaf in (
                _fit_interval_leaves(sums)
                if len(term) == 1
                else _fit_quadrant_leaves(sums)[1]
            ):
                update[leaf] = (
                    learning_rate
                    * sums[0][leaf].sum()
                    / (sums[1][leaf].sum() + _L2_PENALTY)
                )
            tables[term] += update
            self.log_odds += update.take(cells)
        return tables

    def gain(self, pair: tuple[int, int]) -> float:
        """Return the gain of the best tree with one split on each feature in ``pair``."""
        return _fit_quadrant_leaves(self._sums(*_get_cell_indices(self.bins, pair)))[0]

    def _sums(self, cells: np.ndarray, shape: tuple[int, ...]) -> np.ndarray:
        """Sum the residuals (negative gradients) and Hessians of the log loss per cell."""
        probs = _sigmoid(self.log_odds)
        stats = self.labels - probs, probs * (1 - probs)
        return np.array(
            [np.bincount(cells, stat, np.prod(shape)).reshape(shape) for stat in stats]
        )


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Compute quantile bin edges, placed midway between adjacent distinct values."""
    distinct, counts = np.unique(values, return_counts=True)
    indices = np.unique(
        np.searchsorted(
            counts.cumsum(), np.arange(1, _NUM_BINS) * len(values) / _NUM_BINS
        )
    )
    indices = indices[indices + 1 < len(distinct)]
    return (distinct[indices] + distinct[indices + 1]) / 2


def _get_cell_indices(
    bins: list[np.ndarray], term: tuple[int, ...]
) -> tuple[np.ndarray, tuple[int, ...]]:
    """Return each row's index into the term's flattened lookup table, and the table's shape."""
    if len(term) == 1:
        return bins[term[0]], (_NUM_BINS,)
    bins_per_axis = _NUM_BINS // _BINS_PER_PAIR_BIN
    rows, columns = (bins[feature] // _BINS_PER_PAIR_BIN for feature in term)
    return rows * bins_per_axis + columns, (bins_per_axis, bins_per_axis)


def _fit_interval_leaves(sums: np.ndarray) -> list[slice]:
    """Greedily grow a single-feature tree and return its leaves as bin slices."""
    cumsums = np.pad(sums.cumsum(axis=1), ((0, 0), (1, 0)))
    candidates = np.arange(1, _NUM_BINS)
    splits = np.array([0, _NUM_BINS])
    for _ in range(_MAX_LEAVES - 1):
        upper = np.searchsorted(splits, candidates)
        low = cumsums[:, splits[upper - 1]]
        middle = cumsums[:, candidates]
        high = cumsums[:, splits[upper]]
        gains = (
            _leaf_gain(middle - low)
            + _leaf_gain(high - middle)
            - _leaf_gain(high - low)
        )
        splits = np.union1d(splits, [candidates[gains.argmax()]])
    return [slice(start, stop) for start, stop in itertools.pairwise(splits)]


def _fit_quadrant_leaves(sums: np.ndarray) -> tuple[float, list[tuple[slice, slice]]]:
    """Return the gain and four leaves of the best tree with one split on each of two features."""
    top_left = sums.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    gains = sum(
        map(
            _leaf_gain,
            (top_left, top - top_left, left - top_left, total - top - left + top_left),
        )
    )
    splits = np.unravel_index(gains.argmax(), gains.shape)
    axis_slices = [(slice(0, split + 1), slice(split + 1, None)) for split in splits]
    return float(gains.max()), list(itertools.product(*axis_slices))


def _leaf_gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + _L2_PENALTY)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
