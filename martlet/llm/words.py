"""Split batches of text into words and hash word sequences deterministically across executors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from martlet.llm.batches import unflatten_bytes, flatten_bytes, lengths_to_offsets

SPACE = ord(" ")

# Byte translation tables for normalising text. Bytes mapped to a space are word delimiters.
VERBATIM = bytes.maketrans(b"\t\n\v\f\r", b"     ")
CASELESS = VERBATIM.lower()
ALPHANUMERIC = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else SPACE for byte in CASELESS
)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, flattened and dictionary-encoded."""

    ids: np.ndarray  # each word's index in `vocabulary`
    vocabulary: pa.Array
    starts: np.ndarray  # each word's byte offset in the concatenated texts
    lengths: np.ndarray  # in bytes
    bounds: np.ndarray  # text i contains the words in [bounds[i], bounds[i + 1])

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        """Return the row index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def room(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.ids))

    def names(self) -> np.ndarray:
        """Return a 64-bit hash of each word that depends only on its bytes."""
        distinct_words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64)[
            self.ids
        ]


def split_words(texts: pa.Array, translation_table: bytes = VERBATIM) -> Words:
    """Split each full text into words. Null is treated as empty."""
    data, offsets = flatten_bytes(texts)
    data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    in_word = data != SPACE
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    encoded = unflatten_bytes(
        data[in_word], lengths_to_offsets(lengths)
    ).dictionary_encode()
    bounds = np.searchsorted(starts, offsets)
    return Words(
        encoded.indices.to_numpy(), encoded.dictionary, starts, lengths, bounds
    )


def scramble(names: np.ndarray, seed: int = 0) -> np.ndarray:
    """Mix the 64-bit hashes in `names` using the bijective SplitMix64 output function."""
    names = names + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        names ^= names >> shift
        names *= np.uint64(multiplier)
    return names ^ (names >> 31)


def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of hashes into a single hash."""
    return scramble(left * np.uint64(0x9E3779B97F4A7C15) + right)


def hash_windows(names: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` hashes in `names` by combining ever longer spans."""
    hashed_width = 1
    while hashed_width < width:
        step = min(hashed_width, width - hashed_width)
        names = hash_pairs(names[:-step], names[step:])
        hashed_width += step
    return names
