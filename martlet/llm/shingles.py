"""Word n-gram sets and prefix filtering with multiple global orderings (Rong et al., 2013).

When two similar sets are sorted in the same order, their prefixes must share an element. This holds
for every ordering, so a pair that fails under any of them can be pruned without verification.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash

from martlet.llm.batches import lengths_to_offsets, expand_ranges
from martlet.llm.words import CASELESS, scramble, split_words, hash_windows

# A shingle fingerprint has 60 bits: six for its inverted length, then a hash of its words.
HASH_BITS = 54
FINGERPRINT_BITS = 60
MAX_SHINGLE_LENGTH = 63

RANDOM_ORDERS = 2
EXTENSION_PERCENT = 5


@dataclass(frozen=True)
class Similarity:
    """A Jaccard similarity threshold of `percent` over sets of `words`-word shingles."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                f"{self} needs at least one word and a percentage from 1 to 100."
            )

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted shingle fingerprints. A text with too few words is one shingle."""
        words = split_words(texts, CASELESS)
        width = self.words
        word_hashes = words.names()
        offsets = lengths_to_offsets(words.lengths)
        inverted_lengths = MAX_SHINGLE_LENGTH - np.minimum(
            offsets[width:] - offsets[:-width], MAX_SHINGLE_LENGTH
        ).astype(np.uint64)
        shingles = inverted_lengths << HASH_BITS | hash_windows(word_hashes, width) >> (
            64 - HASH_BITS
        )

        def get_distinct_shingles(start: int, stop: int) -> np.ndarray:
            if stop - start >= width:
                sorted_shingles = np.sort(shingles[start : stop - width + 1])
                return sorted_shingles[
                    np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
                ]
            text_hash = xxhash.xxh3_64_intdigest(word_hashes[start:stop].tobytes()) >> (
                64 - FINGERPRINT_BITS
            )
            return np.array([text_hash] if stop > start else [], np.uint64)

        return [
            get_distinct_shingles(start, stop)
            for start, stop in pairwise(words.bounds.tolist())
        ]

    def prefix_length(self, sizes: np.ndarray) -> np.ndarray:
        """Return the prefix length guaranteed to contain an element of any similar set."""
        return np.minimum(sizes, sizes * (100 - self.percent) // 100 + 1)

    def short_prefix_length(self, sizes: np.ndarray) -> np.ndarray:
        """Return the prefix length needed to match similar sets of equal or greater size."""
        return sizes * (100 - self.percent) // (100 + self.percent) + 1

    def extension(self, sizes: np.ndarray) -> np.ndarray:
        """Return the extra prefix length used to prune pairs that share one token by chance."""
        return sizes * min(EXTENSION_PERCENT, self.percent - 1) // 100

    def quorum(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap of similar sets' extended prefixes (Wang et al., 2012)."""
        return self.extension(sizes * self.percent // 100) + 1


class RarestFirstOrder:
    """An ordering that puts known common shingles last, and otherwise long ones before short ones.

    Long shingles tend to contain rare words, so unrelated texts rarely have overlapping prefixes.
    """

    def __init__(self, common: np.ndarray, counts: np.ndarray):
        self._common = pd.Index(common)
        levels = np.clip(np.log2(counts) // 2, 1, 2 ** (64 - FINGERPRINT_BITS) - 1)
        self._levels = np.append(levels, 0).astype(np.uint64) << FINGERPRINT_BITS

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        return self._levels[self._common.get_indexer(shingles)] | shingles

    @staticmethod
    def is_rare(ranks: np.ndarray) -> np.ndarray:
        return ranks >> FINGERPRINT_BITS == 0


def set_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    return np.fromiter(map(len, sets), np.int64)


def prefixes(
    sets: Sequence[np.ndarray], order: Callable, lengths: np.ndarray
) -> np.ndarray:
    """Return the lowest ranks of each set under `order`, concatenated into one array."""
    ranked_sets = np.split(order(np.concatenate(sets)), np.cumsum(set_sizes(sets))[:-1])
    return np.concatenate(
        [np.sort(ranks)[:n] for ranks, n in zip(ranked_sets, lengths, strict=True)]
    )


class TileJoin:
    """An in-memory similarity self-join of a few hundred texts, each with at least one word."""

    def __init__(
        self, texts: pa.Array, similarity: Similarity, rarest_first: RarestFirstOrder
    ):
        sets = similarity.sets(texts)
        self._similarity = similarity
        self._sizes = set_sizes(sets)
        codes, uniques = pd.factorize(np.concatenate(sets))
        self._sets = np.split(codes, np.cumsum(self._sizes)[:-1])
        self._marks = np.zeros(len(uniques), bool)

        # Consider each pair once, from its smaller set, and only if it passes the size filter.
        size_rank = np.argsort(np.argsort(self._sizes))
        self._candidates = size_rank[:, None] < size_rank
        self._candidates &= (
            100 * self._sizes[:, None] >= similarity.percent * self._sizes
        )
        random_orders = [partial(scramble, seed=seed) for seed in range(RANDOM_ORDERS)]
        for order in (rarest_first, *random_orders):
            self._candidates &= self._share_prefix(sets, order)

    def pairs(self) -> Iterator[tuple[int, int, float]]:
        """Yield every similar pair of rows with its Jaccard similarity."""
        for row, candidates in enumerate(self._candidates):
            for other, jaccard in zip(
                *self._verify(row, np.flatnonzero(candidates)), strict=True
            ):
                yield row, other, jaccard

    def leaders(self) -> np.ndarray:
        """Return each row's connected component representative, skipping already connected pairs."""
        roots = np.arange(len(self._sets))
        for row, candidates in enumerate(self._candidates):
            matches, _ = self._verify(
                row, np.flatnonzero(candidates & (roots != roots[row]))
            )
            if len(matches):
                roots[np.isin(roots, roots[matches])] = roots[row]
        return roots

    def _share_prefix(self, sets: Sequence[np.ndarray], order: Callable) -> np.ndarray:
        """Return a matrix of whether each row's short prefix overlaps each other row's prefix."""
        lengths = self._similarity.prefix_length(self._sizes)
        tokens, uniques = pd.factorize(prefixes(sets, order, lengths))
        rows = np.repeat(np.arange(len(sets)), lengths)
        bitmap_index = np.zeros((len(uniques), len(sets) // 64 + 1), "<i8")
        np.bitwise_or.at(bitmap_index, (tokens, rows // 64), 1 << rows % 64)
        short_lengths = self._similarity.short_prefix_length(self._sizes)
        postings = bitmap_index[
            tokens[expand_ranges(lengths_to_offsets(lengths)[:-1], short_lengths)]
        ]
        match_bits = np.bitwise_or.reduceat(
            postings, lengths_to_offsets(short_lengths)[:-1]
        ).view(np.uint8)
        return np.unpackbits(
            match_bits, axis=1, count=len(sets), bitorder="little"
        ).view(bool)

    def _verify(
        self, row: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the `candidates` that are similar to `row`, with their Jaccard similarities."""
        if not len(candidates):
            return candidates, np.zeros(0)
        self._marks[self._sets[row]] = True
        is_shared = self._marks[
            np.concatenate([self._sets[other] for other in candidates])
        ]
        self._marks[self._sets[row]] = False
        overlap = np.add.reduceat(
            is_shared, lengths_to_offsets(self._sizes[candidates])[:-1], dtype=np.int64
        )
        union = self._sizes[row] + self._sizes[candidates] - overlap
        is_similar = 100 * overlap >= self._similarity.percent * union
        return candidates[is_similar], (overlap / union)[is_similar]
