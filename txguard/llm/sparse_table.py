"""Sparse table for constant-time range minimum queries and binary searches over an LCP array."""

import numpy as np


class SparseTable:
    """Level ``k`` holds the minimum of each window of ``2**k`` values. Queries are vectorized."""

    def __init__(self, values: np.ndarray) -> None:
        self._levels = [values]
        while 2 * (width := 1 << len(self._levels) - 1) <= len(values):
            prev_level = self._levels[-1]
            self._levels.append(np.minimum(prev_level[:-width], prev_level[width:]))

    def minimum(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Return the minimum value between indices ``first`` and ``last``, inclusive."""
        result = np.empty(len(first), self._levels[0].dtype)
        query_levels = np.frexp(last - first + 1)[1] - 1
        for level, minima in enumerate(self._levels):
            mask = query_levels == level
            window_minima = minima[first[mask]], minima[last[mask] + 1 - (1 << level)]
            result[mask] = np.minimum(*window_minima)
        return result

    def previous_below(self, start: np.ndarray, threshold: np.ndarray) -> np.ndarray:
        """Return the last index <= ``start`` with a value below ``threshold``, or -1."""
        indices = start.copy()
        for level, minima in reversed(list(enumerate(self._levels))):
            window_start = indices + 1 - (1 << level)
            indices -= (
                (window_start >= 0)
                & (minima.take(window_start, mode="clip") >= threshold)
            ) << level
        return indices

    def next_below(self, start: np.ndarray, threshold: np.ndarray) -> np.ndarray:
        """Return the first index >= ``start`` with a value below ``threshold``, or the length."""
        indices = start.copy()
        for level, minima in reversed(list(enumerate(self._levels))):
            indices += (
                (indices < len(minima))
                & (minima.take(indices, mode="clip") >= threshold)
            ) << level
        return indices
