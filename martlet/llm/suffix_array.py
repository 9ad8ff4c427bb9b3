"""A suffix array over an integer sequence, with vectorized multi-pattern search."""

import numpy as np


class SuffixArray:
    """The suffixes of `symbols`, sorted by at least their first `depth` symbols.

    The last symbol must be a sentinel that occurs in no pattern, so no match runs past the end.
    """

    def __init__(self, symbols: np.ndarray, depth: int):
        self.symbols = symbols
        self.order = _sort_suffixes(symbols, depth)

    def narrow(
        self, low: np.ndarray, high: np.ndarray, prefix_length: int, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Narrow each range to the suffixes whose common prefix is followed by its target symbol."""
        low = self._first_reaching(low, high, prefix_length, targets)
        return low, self._first_reaching(low, high, prefix_length, targets + 1)

    def _first_reaching(
        self, low: np.ndarray, high: np.ndarray, offset: int, targets: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_below = self.symbols[self.order[middle] + offset] < targets[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
        return low


def _sort_suffixes(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only ties (Larsson and Sadakane, 2007)."""
    size = len(symbols)
    order = np.argsort(symbols)
    unresolved = np.arange(size)
    keys = symbols[order]
    ranks = np.zeros(size + 1, np.int64)
    prefix_length = 1
    while len(unresolved) and prefix_length < depth:
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[order[unresolved]] = (
            np.maximum.accumulate(unresolved * is_boundary[:-1]) + 1
        )
        unresolved = unresolved[~(is_boundary[:-1] & is_boundary[1:])]
        tied = order[unresolved]
        keys = ranks[tied] * (size + 1) + ranks[np.minimum(tied + prefix_length, size)]
        key_order = np.argsort(keys)
        order[unresolved], keys = tied[key_order], keys[key_order]
        prefix_length *= 2
    return order
