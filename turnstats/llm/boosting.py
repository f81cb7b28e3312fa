"""Gradient-boosted trees over binned features, for two classes.

Training looks at histograms of the gradient per feature and bin. Every tree is
complete and lies flat in arrays, so a batch of rows walks down all trees at
once by array indexing.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """`feature` and `threshold` by tree and inner node, `value` by tree and leaf, `start` in log-odds."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    start: float

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of features."""
        total = np.full(len(rows), self.start)
        if not len(rows) or not len(self.value):
            return 1 / (1 + np.exp(-total))
        trees = np.arange(len(self.value))
        depth = int(np.log2(self.value.shape[1]))
        for at in range(0, len(rows), 2048):
            part = rows[at : at + 2048]
            index = np.arange(len(part))[:, None]
            node = np.zeros((len(part), len(trees)), np.int64)
            for _ in range(depth):
                right = part[index, self.feature[trees, node]] > self.threshold[trees, node]
                node = 2 * node + 1 + right
            total[at : at + 2048] += self.value[trees, node - (self.value.shape[1] - 1)].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def fit_trees(
    rows: np.ndarray, labels: np.ndarray, trees: int = 150, depth: int = 4, rate: float = 0.1, bins: int = 64,
    least: float = 5.0, ridge: float = 1.0,
) -> BoostedTrees:
    """Trees that predict `labels` (0 or 1) from `rows`. One class alone gives a constant near it."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    start = float(np.log(share / (1 - share)))
    inner, leaves, width = 2**depth - 1, 2**depth, rows.shape[1]
    empty = BoostedTrees(np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, leaves)), start)
    if len(np.unique(labels)) < 2:
        return empty
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1], method="lower")) for f in range(width)]
    codes = np.stack([np.searchsorted(e, rows[:, f], side="left") for f, e in enumerate(edges)], axis=1)
    score = np.full(len(rows), start)
    features, thresholds, values = [], [], []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, curve = labels - chance, chance * (1 - chance)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            local = node - first
            best = np.zeros(count)
            for f, edge in enumerate(edges):
                if not len(edge):
                    continue
                slot = local * bins + codes[:, f]
                g = np.bincount(slot, slope, count * bins).reshape(count, bins).cumsum(axis=1)
                h = np.bincount(slot, curve, count * bins).reshape(count, bins).cumsum(axis=1)
                low_g, low_h = g[:, : len(edge)], h[:, : len(edge)]
                all_g, all_h = g[:, -1:], h[:, -1:]
                gain = low_g**2 / (low_h + ridge) + (all_g - low_g) ** 2 / (all_h - low_h + ridge) - all_g**2 / (all_h + ridge)
                gain[(low_h < least / 4) | (all_h - low_h < least / 4)] = 0
                cut = gain.argmax(axis=1)
                better = gain[np.arange(count), cut] > best + 1e-9
                best[better] = gain[np.arange(count), cut][better]
                feature[first : first + count][better] = f
                threshold[first : first + count][better] = edge[cut[better]]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > threshold[node])
        leaf = node - inner
        value = rate * np.bincount(leaf, slope, leaves) / (np.bincount(leaf, curve, leaves) + ridge)
        score += value[leaf]
        features.append(feature)
        thresholds.append(threshold)
        values.append(value)
    return BoostedTrees(np.array(features), np.array(thresholds), np.array(values), start)
