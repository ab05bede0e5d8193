"""A generalised additive model with pairwise interactions for yes/no labels.

Every feature is cut into bins. Boosting visits the features in turn, round
after round, and each visit fits a tree of at most four leaves to what the model
still gets wrong, on that feature alone. The trees of a feature add up to one
lookup table, a value per bin. The most promising pairs of features then get
two-way tables in the same manner. Scoring is a sum of table entries.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

BINS = 48
PAIR_BINS = 12


@dataclass(frozen=True)
class AdditiveModel:
    start: float
    edges: list[np.ndarray]  # per feature, the inner bounds of its bins
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_edges: list[np.ndarray]
    pair_tables: list[np.ndarray]

    def scores(self, features: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row of ``features``."""
        total = np.full(len(features), self.start)
        for j, (edges, table) in enumerate(zip(self.edges, self.tables, strict=True)):
            total += table[np.searchsorted(edges, features[:, j], "right")]
        coarse = [np.searchsorted(edges, features[:, j], "right") for j, edges in enumerate(self.pair_edges)]
        for (a, b), table in zip(self.pairs, self.pair_tables, strict=True):
            total += table[coarse[a], coarse[b]]
        return 1 / (1 + np.exp(-total))


def _gain(g, h):
    return g * g / (h + 1.0)


def _cut(g: np.ndarray, h: np.ndarray) -> tuple[float, int]:
    """The best place to cut a row of bins in two, and what it gains."""
    if len(g) < 2:
        return 0.0, 0
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    gains = _gain(left_g, left_h) + _gain(g.sum() - left_g, h.sum() - left_h) - _gain(g.sum(), h.sum())
    best = int(np.argmax(gains))
    return float(gains[best]), best + 1


def _tree(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Leaf values per bin of a depth-two tree on one feature."""
    values, (_, cut) = np.zeros(len(g)), _cut(g, h)
    for a, b in ((0, cut), (cut, len(g))):
        _, inner = _cut(g[a:b], h[a:b])
        for c, d in ((a, a + inner), (a + inner, b)):
            if d > c:
                values[c:d] = g[c:d].sum() / (h[c:d].sum() + 1.0)
    return values


def _pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """The same on two features: a cut along one, then one along the other on either side."""
    best = (-1.0, np.zeros_like(g))
    for turned in (False, True):
        x, y = (g.T, h.T) if turned else (g, h)
        _, cut = _cut(x.sum(axis=1), y.sum(axis=1))
        values, gain = np.zeros_like(x), -_gain(x.sum(), y.sum())
        for rows in (slice(0, cut), slice(cut, None)):
            _, inner = _cut(x[rows].sum(axis=0), y[rows].sum(axis=0))
            for columns in (slice(0, inner), slice(inner, None)):
                sums = x[rows, columns].sum(), y[rows, columns].sum()
                gain += _gain(*sums)
                values[rows, columns] = sums[0] / (sums[1] + 1.0)
        best = max(best, (gain, values.T if turned else values), key=lambda x: x[0])
    return best


def _edges(column: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) if len(column) else np.zeros(0)


def fit(features: np.ndarray, labels: np.ndarray, rounds: int = 150, pairs: int = 5, rate: float = 0.15) -> AdditiveModel:
    """Learn the tables. With no rows, or one label only, every score is that of the (smoothed) label share."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    start, total = float(np.log(share / (1 - share))), np.full(len(labels), np.log(share / (1 - share)))
    width = features.shape[1]
    edges = [_edges(features[:, j], BINS) for j in range(width)]
    coarse_edges = [_edges(features[:, j], PAIR_BINS) for j in range(width)]
    bins = [np.searchsorted(edges[j], features[:, j], "right") for j in range(width)]
    coarse = [np.searchsorted(coarse_edges[j], features[:, j], "right") for j in range(width)]
    tables = [np.zeros(len(e) + 1) for e in edges]

    def left() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return labels - chance, chance * (1 - chance)

    def on_pair(a: int, b: int, g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
        shape = len(coarse_edges[a]) + 1, len(coarse_edges[b]) + 1
        cells = coarse[a] * shape[1] + coarse[b]
        return _pair_tree(*(np.bincount(cells, v, shape[0] * shape[1]).reshape(shape) for v in (g, h)))

    if labels.min(initial=1) == labels.max(initial=0):
        return AdditiveModel(start, edges, tables, [], coarse_edges, [])
    for _ in range(rounds):
        for j in range(width):
            g, h = left()
            step = rate * _tree(np.bincount(bins[j], g, len(tables[j])), np.bincount(bins[j], h, len(tables[j])))
            tables[j] += step
            total += step[bins[j]]
    g, h = left()
    ranked = sorted(combinations(range(width), 2), key=lambda p: -on_pair(*p, g, h)[0])[:pairs]
    pair_tables = [np.zeros((len(coarse_edges[a]) + 1, len(coarse_edges[b]) + 1)) for a, b in ranked]
    for _ in range(rounds // 3):
        for (a, b), table in zip(ranked, pair_tables, strict=True):
            g, h = left()
            step = rate * on_pair(a, b, g, h)[1]
            table += step
            total += step[coarse[a], coarse[b]]
    return AdditiveModel(start, edges, tables, ranked, coarse_edges, pair_tables)
