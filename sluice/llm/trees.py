"""Boosted regression trees over a small numeric table, kept as flat numpy arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

MAX_BINS = 64


class Trees(NamedTuple):
    """Nodes of all trees. A leaf is its own child, so walking on from it stays there."""

    feature: np.ndarray
    threshold: np.ndarray  # values up to it go left
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base: float

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Sum of the leaf values that each row of ``x`` reaches, in log-odds."""
        node = np.tile(self.roots, (len(x), 1))
        rows = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            node = np.where(x[rows, self.feature[node]] <= self.threshold[node], self.left[node], self.right[node])
        return self.base + self.value[node].sum(axis=1)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_trees(x: np.ndarray, y: np.ndarray, count: int = 40, depth: int = 3, rate: float = 0.3,
              l2: float = 1.0, min_rows: int = 10, monotone: dict[int, int] | None = None) -> Trees:
    """Fit logistic gradient boosting to labels 0 and 1.

    ``monotone`` maps a column to 1 or -1: the score then never falls (or rises) as that
    column grows. Each split of such a column puts its two sides in order and bounds what
    lies below them by the middle of their values.
    """
    monotone = monotone or {}
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, MAX_BINS)[1:-1])) for column in x.T]
    bins = np.column_stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T)])
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    margin = np.full(len(x), base)
    nodes: list[list] = []  # feature, threshold, left, right, value

    def best_value(g: np.ndarray, h: np.ndarray, low: float, high: float) -> np.ndarray:
        return np.clip(-g / (h + l2), low, high)

    def grow(rows: np.ndarray, g: np.ndarray, h: np.ndarray, level: int, low: float, high: float) -> int:
        me = len(nodes)
        total_g, total_h = g[rows].sum(), h[rows].sum()
        value = float(best_value(total_g, total_h, low, high))
        nodes.append([0, np.inf, me, me, value * rate])
        loss = lambda g, h, v: g * v + (h + l2) * v * v / 2
        best = (loss(total_g, total_h, value) - 1e-6, None)
        for f in range(x.shape[1]) if level < depth and len(rows) >= 2 * min_rows else ():
            size = len(cuts[f]) + 1
            sums = [np.cumsum(np.bincount(bins[rows, f], w, size))[:-1] for w in (g[rows], h[rows], None)]
            a, b = best_value(sums[0], sums[1], low, high), best_value(total_g - sums[0], total_h - sums[1], low, high)
            found = loss(sums[0], sums[1], a) + loss(total_g - sums[0], total_h - sums[1], b)
            allowed = (sums[2] >= min_rows) & (len(rows) - sums[2] >= min_rows) & (monotone.get(f, 0) * (b - a) >= 0)
            if allowed.any() and (k := int(np.argmin(np.where(allowed, found, np.inf)))) >= 0 and found[k] < best[0]:
                best = (found[k], (f, k, float(a[k] + b[k]) / 2))
        if best[1]:
            f, k, middle = best[1]
            bounds = {1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}.get(
                monotone.get(f, 0), ((low, high), (low, high)))
            goes_left = bins[rows, f] <= k
            nodes[me][:2] = [f, float(cuts[f][k])]
            nodes[me][2] = grow(rows[goes_left], g, h, level + 1, *bounds[0])
            nodes[me][3] = grow(rows[~goes_left], g, h, level + 1, *bounds[1])
        return me

    roots = []
    for _ in range(count):
        p = sigmoid(margin)
        roots.append(grow(np.arange(len(x)), p - y, p * (1 - p), 0, -np.inf, np.inf))
        margin += _flat(nodes, roots[-1:], depth, 0.0).margin(x)
    return _flat(nodes, roots, depth, base)


def _flat(nodes: list[list], roots: list[int], depth: int, base: float) -> Trees:
    feature, threshold, left, right, value = zip(*nodes)
    return Trees(np.array(feature), np.array(threshold), np.array(left), np.array(right), np.array(value),
                 np.array(roots), depth, base)
