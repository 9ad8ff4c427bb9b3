"""Recompression (Jeż, 2016): a parse in which equal substrings get equal interior symbols.

Rounds alternate between compressing runs of one symbol and compressing adjacent pairs. A new
symbol's name is a hash of the symbols it replaces, and a hash also selects which symbols can start
a pair. All tasks therefore parse consistently without a shared dictionary.

Each symbol also tracks its context: the range of words that determines it. Every occurrence of
those words produces the same symbol, regardless of the surrounding text.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from martlet.llm.batches import find_run_starts
from martlet.llm.words import hash_pairs, scramble

# Symbols of this many words rarely match by chance, so longer ones are no better as anchors.
ANCHOR_CONTEXT_WORDS = 6

# Expected fraction of symbols remaining after one round of pair compression.
ROUND_COMPRESSION_RATIO = 3 / 4


class Symbols(NamedTuple):
    """Parallel arrays of symbols, each covering words `[start, stop)` with context `[low, high)`."""

    name: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        return self._make(column[indices] for column in self)


def window_anchors(words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor's name and start position for each sliding window of `width` words.

    A window's anchor is the highest-scoring symbol whose context lies entirely inside it. This
    depends only on the window's words, so equal windows have the same anchor at the same offset.
    """
    if len(words) < width:
        return words[:0], np.zeros(0, np.int32)
    candidates = Symbols(
        *map(np.concatenate, zip(*_recompression_rounds(words, width), strict=True))
    )
    num_windows = len(words) - width + 1
    first = np.maximum(candidates.high - width, 0)
    last = np.minimum(candidates.low, num_windows - 1)
    valid_idx = np.flatnonzero(first <= last)
    candidates = candidates.take(valid_idx)
    first = first[valid_idx]
    last = last[valid_idx]

    # Break selectivity ties by smallest context, since that symbol fits in the most windows.
    selectivity = np.minimum(
        candidates.stop - candidates.start, ANCHOR_CONTEXT_WORDS
    ).astype(np.int64)
    scores = (selectivity + 1) * width - (candidates.high - candidates.low)
    best = _max_over_covering_ranges(
        first, last, scores << 32 | np.arange(len(scores)), num_windows
    )

    # A window inside a long run contains no symbol's context, so it falls back to its first word.
    names = words[:num_windows].copy()
    starts = np.arange(num_windows, dtype=np.int32)
    window_idx = np.flatnonzero(best)
    anchor_idx = best[window_idx] & 0xFFFFFFFF
    names[window_idx], starts[window_idx] = (
        candidates.name[anchor_idx],
        candidates.start[anchor_idx],
    )
    return names, starts


def _recompression_rounds(words: np.ndarray, width: int) -> Iterator[Symbols]:
    """Yield the symbols created in each round, until they are about as long as a window."""
    positions = np.arange(len(words), dtype=np.int32)
    symbols = Symbols(words, positions, positions + 1, positions, positions + 1)
    for level in range(1 + int(math.log(width, 1 / ROUND_COMPRESSION_RATIO))):
        symbols, new_idx = _compress_runs(symbols, words)
        yield symbols.take(new_idx)
        symbols, new_idx = _compress_pairs(symbols, level)
        yield symbols.take(new_idx)


def _compress_runs(symbols: Symbols, words: np.ndarray) -> tuple[Symbols, np.ndarray]:
    """Run-length encode the symbols, returning the result and the indices of the new symbols."""
    run_starts = find_run_starts(symbols.name)
    run_lengths = np.diff(run_starts, append=len(symbols.name))
    runs = symbols.take(run_starts)
    new_idx = np.flatnonzero(run_lengths > 1)
    runs.name[new_idx] = hash_pairs(
        runs.name[new_idx], run_lengths[new_idx].astype(np.uint64)
    )
    runs.stop[new_idx] = symbols.stop[run_starts[new_idx] + run_lengths[new_idx] - 1]
    repeat_idx = np.flatnonzero(symbols.name[1:] == symbols.name[:-1]) + 1
    _extend_contexts(
        runs, np.repeat(new_idx, run_lengths[new_idx] - 1), symbols, repeat_idx
    )

    # A run ends where the adjacent symbol differs. One extra word of context usually proves that.
    np.minimum(runs.low, runs.start - 1, out=runs.low)
    np.maximum(runs.high, runs.stop + 1, out=runs.high)
    first_words = words[runs.start]
    last_words = words[runs.stop - 1]
    matches_prev = np.flatnonzero(last_words[1:] == last_words[:-1]) + 1
    matches_next = np.flatnonzero(first_words[1:] == first_words[:-1])
    _extend_contexts(runs, matches_prev, symbols, run_starts[matches_prev] - 1)
    _extend_contexts(runs, matches_next, symbols, run_starts[matches_next + 1])
    return runs, new_idx


def _compress_pairs(symbols: Symbols, level: int) -> tuple[Symbols, np.ndarray]:
    """Partition the alphabet into left and right symbols, and merge adjacent left-right pairs."""
    is_left = scramble(symbols.name, level).view(np.int64) < 0
    is_pair_end = np.concatenate([[False], is_left[:-1] & ~is_left[1:], [False]])
    kept_idx = np.flatnonzero(~is_pair_end[:-1])
    pairs = symbols.take(kept_idx)
    new_idx = np.flatnonzero(is_pair_end[kept_idx + 1])
    pairs.name[new_idx] = hash_pairs(
        pairs.name[new_idx], symbols.name[kept_idx[new_idx] + 1]
    )
    pairs.stop[new_idx] = symbols.stop[kept_idx[new_idx] + 1]

    # Merged or not, each symbol depends on its potential partner, so include that context too.
    partner_idx = np.clip(kept_idx + 2 * is_left[kept_idx] - 1, 0, len(is_left) - 1)
    np.minimum(pairs.low, symbols.low[partner_idx], out=pairs.low)
    np.maximum(pairs.high, symbols.high[partner_idx], out=pairs.high)
    return pairs, new_idx


def _extend_contexts(
    symbols: Symbols, target_idx: np.ndarray, sources: Symbols, source_idx: np.ndarray
) -> None:
    """Extend the contexts at `target_idx` in place to cover those of the symbols they depend on."""
    np.minimum.at(symbols.low, target_idx, sources.low[source_idx])
    np.maximum.at(symbols.high, target_idx, sources.high[source_idx])


def _max_over_covering_ranges(
    first: np.ndarray, last: np.ndarray, values: np.ndarray, size: int
) -> np.ndarray:
    """Return the maximum value among the inclusive ranges covering each position, or 0 if none do.

    Uses a reverse sparse table: each range is split into two overlapping power-of-two blocks, and
    each block propagates its maximum to its halves.
    """
    powers = np.log2(last - first + 1).astype(np.int8)
    maxima = np.zeros(size, np.int64)
    for power in range(int(powers.max(initial=0)), -1, -1):
        block_size = 1 << power
        range_idx = np.flatnonzero(powers == power)
        maxima[block_size:] = np.maximum(maxima[block_size:], maxima[:-block_size])
        np.maximum.at(maxima, first[range_idx], values[range_idx])
        np.maximum.at(maxima, last[range_idx] + 1 - block_size, values[range_idx])
    return maxima
