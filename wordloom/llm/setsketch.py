"""SetSketch registers: exponentially spaced, truncated minima of a set's hashes.

Register ``i`` holds ``floor(1 - log_b(x_i))``, cut to ``0 .. LIMIT``, where
``x_i`` is the smallest of one exponentially distributed value per element.  The
sketch of a union is the larger register at every place, and two sketches agree
at a place about as often as the Jaccard similarity of their sets (Ertl 2021).
"""

from __future__ import annotations

import numpy as np

BASE = 1.001
RATE = 20.0
LIMIT = 2**16 - 1
_COLUMNS = 2048


class SetSketch:
    """Sketches with ``size`` registers; equal sizes are comparable everywhere."""

    def __init__(self, size: int):
        random = np.random.default_rng(7919)
        self.size = size
        self._factor = (random.integers(0, 2**31, (size, 1)) * 2 + 1).astype(np.uint32)
        self._shift = random.integers(0, 2**32, (size, 1)).astype(np.uint32)
        self._buffer = np.empty((size, _COLUMNS), np.uint32)

    def registers(self, hashes: np.ndarray) -> np.ndarray:
        """Registers of one set of scrambled 64-bit hashes; all 0 for an empty set."""
        if not len(hashes):
            return np.zeros(self.size, np.uint16)
        folded = (hashes >> np.uint64(32)).astype(np.uint32)
        least = np.full(self.size, 2**32 - 1, np.uint32)
        for k in range(0, len(folded), _COLUMNS):
            part = folded[k:k + _COLUMNS]
            values = self._buffer[:, :len(part)]
            np.multiply(self._factor, part, out=values)
            np.bitwise_xor(values, self._shift, out=values)
            np.minimum(least, values.min(axis=1), out=least)
        exponential = -np.log1p(-(least + 0.5) / 2**32) / RATE
        return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, LIMIT).astype(np.uint16)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Registers of the union of two sets."""
    return np.maximum(left, right)


def _ahead(x: np.ndarray) -> np.ndarray:
    """Probability that the first register is larger, for the share ``x`` of elements only it has."""
    return -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)


def log_likelihood(similarity, left_size, right_size, larger, smaller, equal):
    """Log-likelihood of a Jaccard ``similarity`` given both set sizes and how many
    of the left registers are larger than, smaller than and equal to the right ones."""
    u = left_size / (left_size + right_size)
    more, less = _ahead(u - (1 - u) * similarity), _ahead((1 - u) - u * similarity)
    tiny = 1e-12
    return (larger * np.log(more + tiny) + smaller * np.log(less + tiny)
            + equal * np.log(np.maximum(1 - more - less, 0) + tiny))


def may_reach(threshold: float, sizes: tuple, counts: tuple, slack: float = 25.0) -> np.ndarray:
    """Whether similarities of ``threshold`` or more are still likely enough.

    Compares the best likelihood at or above the threshold with the best of all;
    a pair is ruled out only when they differ by ``slack`` in logarithm, that is
    by a factor of ``e ** slack``.
    """
    left, right = (np.asarray(s, float) for s in sizes)
    ceiling = np.minimum(left, right) / np.maximum(left, right)
    best = np.full(ceiling.shape, -np.inf)
    above = best.copy()
    for at in np.linspace(0, 1, 41):
        value = log_likelihood(np.minimum(at, ceiling), left, right, *counts)
        best = np.maximum(best, value)
        if at >= threshold:
            above = np.maximum(above, value)
    return above >= best - slack
