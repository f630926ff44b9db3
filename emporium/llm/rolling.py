"""Rolling hashes over arrays of numbers."""

from __future__ import annotations

import numpy as np

from emporium.llm.words import mix

_FACTOR = 0x9E3779B97F4A7C15


def _powers(factor: int, count: int) -> np.ndarray:
    values = np.full(count, factor, np.uint64)
    values[:1] = 1
    return np.multiply.accumulate(values)


def rolling(values: np.ndarray, window: int) -> np.ndarray:
    """A hash of each run of ``window`` numbers; equal runs have equal hashes."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * _powers(_FACTOR, len(values)))])
    return mix((sums[window:] - sums[:-window]) * _powers(pow(_FACTOR, -1, 1 << 64), max(len(values) - window + 1, 0)))


def places_of_least(values: np.ndarray, window: int) -> np.ndarray:
    """Where the smallest number of each run of ``window`` lies, the first of equal ones."""
    best, have = np.arange(len(values)), 1
    while have < window:
        step = min(have, window - have)
        left, right = best[:max(len(best) - step, 0)], best[step:]
        best, have = np.where(values[right] < values[left], right, left), have + step
    return best
