"""Small gradient-boosted trees with monotonic constraints, as flat numpy node arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """Complete binary trees; node ``i`` of a tree has the children ``2i + 1`` and ``2i + 2``.

    A row goes right where its feature is above the threshold; a missing value goes left.
    """

    base: float
    feature: np.ndarray  # tree x inner node
    threshold: np.ndarray
    value: np.ndarray  # tree x leaf

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        inner, total, every = self.feature.shape[1], np.full(len(rows), self.base), np.arange(len(rows))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(rows), np.int64)
            for _ in range((inner + 1).bit_length() - 1):
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, monotone: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 32, penalty: float = 1.0) -> Trees:
    """Fits logistic loss. ``monotone`` has +1, -1 or 0 for each feature: the score never falls, never rises, or is free.

    Without rows the model gives one half; with a single label it gives nearly that label.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    base, inner = float(np.log(share / (1 - share))), 2**depth - 1
    cuts = [np.unique(np.quantile(x, np.linspace(0, 1, bins)[1:-1])) if len(x) else np.zeros(0) for x in rows.T]
    binned = np.stack([np.searchsorted(c, x) for c, x in zip(cuts, rows.T)], axis=1)
    feature, threshold, value = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    total = np.full(len(rows), base)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, weight = labels - chance, chance * (1 - chance)

        def grow(node: int, members: np.ndarray, low: float, high: float) -> None:
            best_value = lambda g, h: np.clip(g / (h + penalty), low, high)
            if node >= inner:
                step = rate * float(best_value(slope[members].sum(), weight[members].sum()))
                value[tree, node - inner] = step
                total[members] += step
                return
            best, middle = (1e-9, None, None), 0.0
            for f, cut in enumerate(cuts):
                g, h = (np.cumsum(np.bincount(binned[members, f], x[members], len(cut) + 1)) for x in (slope, weight))
                left, right = best_value(g[:-1], h[:-1]), best_value(g[-1] - g[:-1], h[-1] - h[:-1])
                gain = _gain(left, g[:-1], h[:-1], penalty) + _gain(right, g[-1] - g[:-1], h[-1] - h[:-1], penalty) - _gain(best_value(g[-1], h[-1]), g[-1], h[-1], penalty)
                gain = np.where(monotone[f] * (right - left) >= 0, gain, -np.inf)
                if len(cut) and gain.max() > best[0]:
                    k = int(gain.argmax())
                    best, middle = (gain[k], f, k), float(left[k] + right[k]) / 2
            if best[1] is None:
                grow(2 * node + 1, members, low, high)
                grow(2 * node + 2, members[:0], low, high)
                return
            _, f, k = best
            feature[tree, node], threshold[tree, node] = f, cuts[f][k]
            right, sign = binned[members, f] > k, monotone[f]
            grow(2 * node + 1, members[~right], middle if sign < 0 else low, middle if sign > 0 else high)
            grow(2 * node + 2, members[right], middle if sign > 0 else low, middle if sign < 0 else high)

        grow(0, np.arange(len(rows)), -np.inf, np.inf)
    return Trees(base, feature, threshold, value)


def _gain(value: np.ndarray, g: np.ndarray, h: np.ndarray, penalty: float) -> np.ndarray:
    """How much a leaf of this value lowers the loss, to second order."""
    return 2 * g * value - (h + penalty) * value**2
