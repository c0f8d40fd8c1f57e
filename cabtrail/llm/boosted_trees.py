"""Small gradient-boosted trees for two classes, kept as flat arrays and able to be monotonic in chosen features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass
class BoostedTrees:
    """Complete binary trees: node i has the children 2i+1 (feature <= threshold) and 2i+2."""

    start: float
    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray
    value: np.ndarray  # trees x leaves

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row."""
        total = np.full(len(x), self.start)
        inner = self.feature.shape[1] if len(self.feature) else 0
        rows = np.arange(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(
    x: np.ndarray, y: np.ndarray, monotonic: list[int], trees: int = 40, depth: int = 3, rate: float = 0.3, penalty: float = 1.0
) -> BoostedTrees:
    """Fit by second-order boosting of the logistic loss over binned features.

    ``monotonic`` has for each feature 1 (the score never falls as it grows), -1
    (never rises) or 0.  A split must put its two values in that order, and
    what lies below each side stays on its side of their middle.
    """
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
    bins = np.column_stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T)])
    share = np.clip(y.mean(), 1e-6, 1 - 1e-6)
    start = float(np.log(share / (1 - share)))
    inner, total = 2**depth - 1, np.full(len(x), start)
    model = BoostedTrees(start, np.zeros((trees, inner), int), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = p - y, p * (1 - p)
        node, limits = np.zeros(len(x), int), {0: (-np.inf, np.inf)}
        for i in range(inner):
            low, high = limits[i]
            here = np.flatnonzero(node == i)
            best, split, middle = 1e-6, None, None
            for f, own in enumerate(edges):
                if not len(own) or not len(here):
                    continue
                g = np.bincount(bins[here, f], slope[here], len(own) + 1)
                h = np.bincount(bins[here, f], curve[here], len(own) + 1)
                left_g, left_h = g.cumsum()[:-1], h.cumsum()[:-1]
                right_g, right_h = g.sum() - left_g, h.sum() - left_h
                left = np.clip(-left_g / (left_h + penalty), low, high)
                right = np.clip(-right_g / (right_h + penalty), low, high)
                worth = lambda v, g, h: -(g * v + (h + penalty) * v * v / 2)
                whole = np.clip(-g.sum() / (h.sum() + penalty), low, high)
                gain = worth(left, left_g, left_h) + worth(right, right_g, right_h) - worth(whole, g.sum(), h.sum())
                gain[(right - left) * monotonic[f] < 0] = 0
                k = int(gain.argmax())
                if gain[k] > best:
                    best, split, middle = gain[k], (f, k), (left[k] + right[k]) / 2
            limits[2 * i + 1] = limits[2 * i + 2] = (low, high)
            if split is None:
                node[here] = 2 * i + 1  # an open threshold sends every row left
                continue
            f, k = split
            model.feature[t, i], model.threshold[t, i] = f, edges[f][k]
            node[here] = 2 * i + 1 + (bins[here, f] > k)
            if monotonic[f]:
                below, above = (low, middle), (middle, high)
                limits[2 * i + 1], limits[2 * i + 2] = (below, above) if monotonic[f] > 0 else (above, below)
        leaf = node - inner
        value = -np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + penalty)
        bounds = np.array([limits[inner + i] for i in range(inner + 1)])
        model.value[t] = rate * np.clip(value, bounds[:, 0], bounds[:, 1])
        total += model.value[t][leaf]
    return model
