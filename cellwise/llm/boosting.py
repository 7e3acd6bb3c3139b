"""Gradient-boosted trees for two classes, over binned features, in numpy.

All trees are complete and of one depth, so a model is three flat arrays, and a batch of rows
goes down all trees by a few array lookups.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    features: np.ndarray    # (trees, inner nodes): feature that a node asks for
    thresholds: np.ndarray  # (trees, inner nodes): rows above go to the right
    leaves: np.ndarray      # (trees, leaves): log-odds
    start: float            # log-odds before the first tree

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        total = np.full(len(rows), self.start)
        each = np.arange(len(rows))
        inner = self.features.shape[1]
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves, strict=True):
            node = np.zeros(len(rows), dtype=np.int64)
            while inner and node[:1].size and node[0] < inner:
                node = 2 * node + 1 + (rows[each, features[node]] > thresholds[node])
            total += leaves[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64,
              rate: float = 0.15, ridge: float = 2.0) -> Trees:
    """Fit ``trees`` trees to labels 0 and 1. With no rows, or one class only, the model says so
    for every row (0.5 with no rows)."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    start = float(np.log(share / (1 - share)))
    inner, width = 2**depth - 1, rows.shape[1]
    if len(np.unique(labels)) < 2:
        return Trees(np.empty((0, inner), np.int64), np.empty((0, inner)), np.empty((0, inner + 1)), start)
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(e, rows[:, f]) for f, e in enumerate(edges)], axis=1)
    total, made = np.full(len(rows), start), []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = labels - chance, chance * (1 - chance)
        features, thresholds = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(rows), dtype=np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            best = np.zeros(count)
            cut = np.full(count, bins)
            for f in range(width):
                place = (node - first) * bins + binned[:, f]
                g, h = (np.bincount(place, w, count * bins).reshape(count, bins).cumsum(axis=1)
                        for w in (slope, curve))
                gain = (g**2 / (h + ridge) + (g[:, -1:] - g)**2 / (h[:, -1:] - h + ridge)
                        - g[:, -1:]**2 / (h[:, -1:] + ridge))[:, :len(edges[f])]
                if gain.shape[1]:
                    at = gain.argmax(axis=1)
                    better = gain[np.arange(count), at] > best + 1e-9
                    best = np.where(better, gain[np.arange(count), at], best)
                    features[first:first + count][better] = f
                    thresholds[first:first + count][better] = edges[f][at[better]]
                    cut[better] = at[better]
            own = features[node]
            node = 2 * node + 1 + (binned[np.arange(len(rows)), own] > cut[node - first])
        leaf = node - inner
        g, h = (np.bincount(leaf, w, inner + 1) for w in (slope, curve))
        leaves = rate * g / (h + ridge)
        total += leaves[leaf]
        made.append((features, thresholds, leaves))
    return Trees(*(np.stack(x) for x in zip(*made, strict=True)), start)
