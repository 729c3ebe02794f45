"""A small gradient-boosted tree classifier that trains in memory and scores numpy batches in tasks."""

from __future__ import annotations

import numpy as np


def _leaf(gradient: np.ndarray, curvature: np.ndarray) -> float:
    return float(gradient.sum() / (curvature.sum() + 1.0))


def _grow(x, gradient, curvature, depth: int, least: int):
    """A tree as nested (feature, threshold, low branch, high branch); a leaf is its value."""
    best = (1e-6, None, None)
    if depth and len(x) >= 2 * least:
        total = gradient.sum() ** 2 / (curvature.sum() + 1.0)
        for f in range(x.shape[1]):
            for cut in np.unique(np.quantile(x[:, f], np.linspace(0.02, 0.98, 33)))[:-1] if len(x) else ():
                low = x[:, f] <= cut
                if least <= low.sum() <= len(x) - least:
                    gain = sum(gradient[s].sum() ** 2 / (curvature[s].sum() + 1.0) for s in (low, ~low)) - total
                    if gain > best[0]:
                        best = (gain, f, cut)
    if best[1] is None:
        return _leaf(gradient, curvature)
    low = x[:, best[1]] <= best[2]
    return (best[1], float(best[2]), *(_grow(x[s], gradient[s], curvature[s], depth - 1, least) for s in (low, ~low)))


def _value(tree, x: np.ndarray) -> np.ndarray:
    if not isinstance(tree, tuple):
        return np.full(len(x), tree)
    feature, cut, low, high = tree
    return np.where(x[:, feature] <= cut, _value(low, x), _value(high, x))


class BoostedTrees:
    """Binary classifier of log loss; ``score`` gives log odds."""

    def __init__(self, trees: int = 20, depth: int = 3, rate: float = 0.3, least: int = 20):
        self.rounds, self.depth, self.rate, self.least = trees, depth, rate, least
        self.prior, self.trees = 0.0, []

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        share = (y.sum() + 1) / (len(y) + 2)
        self.prior, self.trees = float(np.log(share / (1 - share))), []
        score = np.full(len(y), self.prior)
        for _ in range(self.rounds):
            p = 1 / (1 + np.exp(-score))
            self.trees.append(_grow(x, y - p, p * (1 - p), self.depth, self.least))
            score += self.rate * _value(self.trees[-1], x)
        return self

    def score(self, x: np.ndarray) -> np.ndarray:
        out = np.full(len(x), self.prior)
        for tree in self.trees:
            out += self.rate * _value(tree, x)
        return out
