"""Histogram gradient-boosted trees and isotonic calibration in numpy.

Models are fitted on a bounded sample and are a few small arrays, so they travel
to the tasks that score whole tables.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, flattened level by level.

    Node ``k`` of a tree has the children ``2k + 1`` and ``2k + 2``; a row goes to
    the second if its ``features[k]`` value is above ``cuts[k]``.
    """

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray
    start: float

    def margin(self, rows: np.ndarray) -> np.ndarray:
        """Log-odds of label 1 for each row of statistics."""
        total = np.full(len(rows), self.start)
        each = np.arange(len(rows))
        depth = self.leaves.shape[1].bit_length() - 1
        for features, cuts, leaves in zip(self.features, self.cuts, self.leaves, strict=True):
            at = np.zeros(len(rows), np.int64)
            for _ in range(depth):
                at = 2 * at + 1 + (rows[each, features[at]] > cuts[at])
            total += leaves[at - (2**depth - 1)]
        return total


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2,
              bins: int = 64, shrink: float = 2.0, least_weight: float = 1.0) -> BoostedTrees:
    """Fit to binary ``labels`` with logistic loss; deterministic.

    Every feature is cut into at most ``bins`` quantile bins.  A node that no cut
    improves sends all rows to its first child.
    """
    count = rows.shape[1]
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, rows.T, strict=True)], axis=1)
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    margin = np.full(len(rows), np.log(share / (1 - share)))
    start = float(margin[0]) if len(rows) else 0.0
    inner = 2**depth - 1
    features, cuts = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaves = np.zeros((trees, inner + 1))
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-margin))
        slope, weight = labels - chance, chance * (1 - chance)
        at = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.full(width, 1e-6)
            chosen = np.full(width, -1)
            place = np.zeros(width, np.int64)
            for f in range(count):
                slots = (at - first) * bins + binned[:, f]
                s, w = (np.bincount(slots, v, width * bins).reshape(width, bins).cumsum(axis=1) for v in (slope, weight))
                gain = _gain(s, w, shrink) + _gain(s[:, -1:] - s, w[:, -1:] - w, shrink) - _gain(s[:, -1:], w[:, -1:], shrink)
                gain[(w < least_weight) | (w[:, -1:] - w < least_weight)] = 0
                gain[:, len(edges[f]):] = 0
                top = gain.argmax(axis=1)
                better = gain[np.arange(width), top] > best
                best[better] = gain[np.arange(width), top][better]
                chosen[better], place[better] = f, top[better]
            for node in np.flatnonzero(chosen >= 0):
                features[tree, first + node] = chosen[node]
                cuts[tree, first + node] = edges[chosen[node]][place[node]]
            at = 2 * at + 1 + (rows[np.arange(len(rows)), features[tree][at]] > cuts[tree][at])
        s, w = (np.bincount(at - inner, v, inner + 1) for v in (slope, weight))
        leaves[tree] = rate * s / (w + shrink)
        margin += leaves[tree][at - inner]
    return BoostedTrees(features, cuts, leaves, start)


def _gain(slope: np.ndarray, weight: np.ndarray, shrink: float) -> np.ndarray:
    return slope**2 / (weight + shrink)


@dataclass(frozen=True)
class Calibration:
    """A rising curve from margins to chances, straight between its points."""

    margins: np.ndarray
    chances: np.ndarray

    def __call__(self, margin: np.ndarray) -> np.ndarray:
        return np.interp(margin, self.margins, self.chances)


def fit_isotonic(margin: np.ndarray, labels: np.ndarray) -> Calibration:
    """The rising step function nearest to the labels (pool adjacent violators).

    Each pooled block is shrunk towards one half by one made-up case of either
    label, which keeps small blocks from claiming certainty.
    """
    order = np.argsort(margin, kind="stable")
    blocks: list[list[float]] = []
    for x, y in zip(margin[order], labels[order], strict=True):
        blocks.append([float(y), 1.0, float(x), float(x)])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            total, n, _, high = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + n, blocks[-1][2], high]
    chances = np.maximum.accumulate([(total + 1) / (n + 2) for total, n, _, _ in blocks] or [0.5])
    ends = np.array([[low, high] for _, _, low, high in blocks] or [[0.0, 0.0]])
    return Calibration(ends.ravel(), np.repeat(chances, 2))
