"""Gradient-boosted decision trees for yes-or-no questions, small enough to broadcast."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Tree(NamedTuple):
    """A full binary tree: feature and threshold by inner node, value by leaf."""

    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray


def grow(bins: np.ndarray, edges: list[np.ndarray], slope: np.ndarray, curve: np.ndarray, depth: int, rate: float) -> tuple[Tree, np.ndarray]:
    """Fit one tree to the loss's slopes and curvatures; also returns its value by row."""
    features, thresholds = np.zeros(2**depth - 1, np.int64), np.full(2**depth - 1, np.inf)
    at = np.zeros(len(slope), np.int64)
    width = max(map(len, edges)) + 1
    for level in range(depth):
        count, first = 2**level, 2**level - 1
        best = np.full(count, 1e-6)
        for feature, cuts in enumerate(edges):
            key = at * width + bins[:, feature]
            left = [np.bincount(key, w, count * width).reshape(count, width).cumsum(1) for w in (slope, curve)]
            gain = sum(g**2 / (h + 1) for g, h in (left, [x[:, -1:] - x for x in left])) - left[0][:, -1:] ** 2 / (left[1][:, -1:] + 1)
            if not len(cuts):
                continue
            cut = gain[:, : len(cuts)].argmax(1)
            better = np.flatnonzero(gain[np.arange(count), cut] > best)
            best[better] = gain[better, cut[better]]
            features[first + better], thresholds[first + better] = feature, cuts[cut[better]]
        cut_bin = np.array([np.searchsorted(edges[f], t) if np.isfinite(t) else width for f, t in zip(features[first:], thresholds[first:], strict=True)][:count])
        at = 2 * at + (bins[np.arange(len(at)), features[first + at]] > cut_bin[at])
    totals = [np.bincount(at, w, 2**depth) for w in (slope, curve)]
    values = -rate * totals[0] / (totals[1] + 1)
    return Tree(features, thresholds, values), values[at]


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 30, depth: int = 4, rate: float = 0.3, cuts: int = 32) -> list[Tree]:
    """Boost trees on the logistic loss."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, cuts + 1)[:-1], method="lower")) for column in rows.T]
    bins = np.stack([np.searchsorted(e, column, "left") for e, column in zip(edges, rows.T, strict=True)], axis=1)
    score, model = np.zeros(len(rows)), []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-score))
        tree, change = grow(bins, edges, chance - labels, chance * (1 - chance), depth, rate)
        score += change
        model.append(tree)
    return model


def log_odds(model: list[Tree], rows: np.ndarray) -> np.ndarray:
    """The model's log-odds of yes for each row."""
    total, every = np.zeros(len(rows)), np.arange(len(rows))
    for tree in model:
        at = np.zeros(len(rows), np.int64)
        while len(at) and at[0] < len(tree.features):
            at = 2 * at + 1 + (rows[every, tree.features[at]] > tree.thresholds[at])
        total += tree.values[at - len(tree.features)]
    return total
