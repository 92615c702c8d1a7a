"""Gradient-boosted trees in NumPy, with monotonic constraints and array scoring."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class TreeModel:
    """Trees flattened into node arrays of shape (trees, nodes).

    Node ``i`` has the children ``2 i + 1`` (value at most the threshold) and
    ``2 i + 2``.  ``depth`` steps lead from the root to a leaf.
    """

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    depth: int
    bias: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Log-odds of each row; all trees advance one level at a time."""
        out = np.full(len(rows), self.bias)
        at_row = np.arange(len(rows))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(rows), dtype=np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (rows[at_row, feature[node]] > threshold[node])
            out += value[node]
        return out


def fit(
    rows: np.ndarray,
    labels: np.ndarray,
    monotone: np.ndarray,
    trees: int = 60,
    depth: int = 3,
    rate: float = 0.2,
    bins: int = 48,
    least: float = 2.0,
) -> TreeModel:
    """Fit boosted trees with logistic loss.

    ``monotone`` holds -1, 0 or 1 for each feature: the score may only fall, do
    anything, or only rise as that feature grows.  A split that breaks its
    constraint is not taken, and the mean of its children bounds the values
    below them on either side.  With one class only, the model is a constant.
    """
    n, width = rows.shape
    nodes = 2 ** (depth + 1) - 1
    rate_of = np.clip(labels.mean() if n else 1.0, 1e-6, 1 - 1e-6)
    bias = float(np.log(rate_of / (1 - rate_of)))
    if n == 0 or labels.min() == labels.max():
        empty = np.zeros((0, nodes))
        return TreeModel(empty.astype(np.int64), empty, empty, depth, bias)
    cuts = [np.unique(np.quantile(rows[:, j], np.linspace(0, 1, bins + 1)[1:-1])) for j in range(width)]
    binned = np.stack([np.searchsorted(cuts[j], rows[:, j]) for j in range(width)])
    score = np.full(n, bias)
    features, thresholds, values = [], [], []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, curve = labels - p, np.maximum(p * (1 - p), 1e-9)
        feature, threshold, value = np.zeros(nodes, dtype=np.int64), np.full(nodes, np.inf), np.zeros(nodes)
        low, high = np.full(nodes, -np.inf), np.full(nodes, np.inf)
        node = np.zeros(n, dtype=np.int64)
        for i in range(nodes):
            inside = np.flatnonzero(node == i)
            g, h = slope[inside].sum(), curve[inside].sum()
            value[i] = np.clip(g / (h + 1), low[i], high[i])
            if 2 * i + 2 >= nodes:
                continue
            best = 1e-6
            for j in range(width):
                if not len(cuts[j]):
                    continue
                gl = np.cumsum(np.bincount(binned[j, inside], slope[inside], len(cuts[j]) + 1))[:-1]
                hl = np.cumsum(np.bincount(binned[j, inside], curve[inside], len(cuts[j]) + 1))[:-1]
                left, right = gl / (hl + 1), (g - gl) / (h - hl + 1)
                gain = gl**2 / (hl + 1) + (g - gl) ** 2 / (h - hl + 1) - g**2 / (h + 1)
                gain[(hl < least * 0.05) | (h - hl < least * 0.05) | (monotone[j] * (right - left) < 0)] = -1
                k = int(gain.argmax())
                if gain[k] > best:
                    best, feature[i], threshold[i] = gain[k], j, cuts[j][k]
                    middle = float(np.clip((left[k] + right[k]) / 2, low[i], high[i]))
            a, b = 2 * i + 1, 2 * i + 2
            low[[a, b]], high[[a, b]] = low[i], high[i]
            if best > 1e-6 and monotone[feature[i]]:
                if monotone[feature[i]] > 0:
                    high[a], low[b] = middle, middle
                else:
                    low[a], high[b] = middle, middle
            node[inside] = np.where(rows[inside, feature[i]] > threshold[i], b, a)
        value *= rate
        score += value[node]
        features.append(feature)
        thresholds.append(threshold)
        values.append(value)
    return TreeModel(np.array(features), np.array(thresholds), np.array(values), depth, bias)
