"""Histogram gradient-boosted trees for two classes, in numpy.

Trees have a fixed depth and are stored as flat arrays, node ``i`` having the
children ``2 i + 1`` and ``2 i + 2``, so a batch of rows walks all trees at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """feature and threshold: (trees, inner nodes); leaf: (trees, leaves)."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``x``."""
        trees = np.arange(len(self.leaf))
        inner = self.feature.shape[1]
        out = np.empty(len(x))
        for a in range(0, len(x), 1024):
            rows = x[a:a + 1024]
            node = np.zeros((len(rows), len(trees)), np.int64)
            for _ in range(int(np.log2(inner + 1))):
                value = np.take_along_axis(rows, self.feature[trees, node], axis=1)
                node = 2 * node + 1 + (value > self.threshold[trees, node])
            out[a:a + 1024] = self.start + self.leaf[trees, node - inner].sum(axis=1)
        return 1 / (1 + np.exp(-out))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 120, depth: int = 4, rate: float = 0.15,
              bins: int = 64, smooth: float = 1.0) -> BoostedTrees:
    """Fit ``trees`` trees to labels 0 and 1 by Newton steps on the logistic loss.

    Each feature is cut at up to ``bins - 1`` quantiles. With no rows, or rows of
    one class, the model answers the (smoothed) share of class 1 for any row."""
    n, features = x.shape
    inner = 2**depth - 1
    share = (y.sum() + 0.5) / (n + 1)
    model = BoostedTrees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf),
                         np.zeros((trees, inner + 1)), float(np.log(share / (1 - share))))
    if n == 0 or y.min() == y.max():
        return model
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1]))
            for f in range(features)]
    code = np.stack([np.searchsorted(cuts[f], x[:, f], "left") for f in range(features)], axis=1)
    score = np.full(n, model.start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, bend = y - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            width, first = 2**level, 2**level - 1
            best = np.full(width, 1e-6)
            for f in range(features):
                key = (node - first) * bins + code[:, f]
                g = np.bincount(key, slope, width * bins).reshape(width, bins)
                h = np.bincount(key, bend, width * bins).reshape(width, bins)
                g_left, h_left = g.cumsum(1)[:, :-1], h.cumsum(1)[:, :-1]
                g_all, h_all = g.sum(1)[:, None], h.sum(1)[:, None]
                gain = (g_left**2 / (h_left + smooth) + (g_all - g_left)**2 / (h_all - h_left + smooth)
                        - g_all**2 / (h_all + smooth))[:, :len(cuts[f])]
                if not gain.shape[1]:
                    continue
                cut = gain.argmax(1)
                better = np.flatnonzero(gain[np.arange(width), cut] > best)
                best[better] = gain[better, cut[better]]
                model.feature[t, first + better] = f
                model.threshold[t, first + better] = cuts[f][cut[better]]
            node = 2 * node + 1 + (x[np.arange(n), model.feature[t, node]] > model.threshold[t, node])
        node -= inner
        g = np.bincount(node, slope, inner + 1)
        h = np.bincount(node, bend, inner + 1)
        model.leaf[t] = rate * g / (h + smooth)
        score += model.leaf[t, node]
    return model
