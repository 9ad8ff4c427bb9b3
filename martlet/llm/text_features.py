"""Text quality features that separate prose from junk in any whitespace-delimited language."""

import string

import numpy as np
import pyarrow as pa

from martlet.llm.batches import flatten_bytes, find_run_starts
from martlet.llm.words import CASELESS, Words, split_words, hash_windows

# Byte classes. Any byte not listed here is classified as a symbol.
BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\n\r",
    b".,;:'\"()-",
    b"!?",
    bytes(range(0x80, 0x100)),
)
CLASS_OF_BYTE = bytes(
    next(
        (index for index, members in enumerate(BYTE_CLASSES) if byte in members),
        len(BYTE_CLASSES),
    )
    for byte in range(256)
)

# Inclusive upper bounds of the word length buckets, in bytes.
LENGTH_BANDS = (1, 3, 6, 10, 20)
REPEAT_WIDTHS = (1, 2, 5)

FEATURE_COUNT = (
    2 * (len(BYTE_CLASSES) + len(LENGTH_BANDS) + 2 + 2 * len(REPEAT_WIDTHS)) + 2
)


def text_features(texts: pa.Array) -> pa.ListArray:
    """Compute `FEATURE_COUNT` features in [0, 1] for each full text. Null is treated as empty."""
    data, offsets = flatten_bytes(texts)
    words = split_words(texts, CASELESS)
    byte_classes = np.frombuffer(data.tobytes().translate(CLASS_OF_BYTE), np.uint8)
    length_buckets = np.searchsorted(LENGTH_BANDS, words.lengths)
    proportions = np.column_stack(
        [
            _category_proportions(
                byte_classes, len(BYTE_CLASSES) + 1, np.diff(offsets)
            ),
            _category_proportions(length_buckets, len(LENGTH_BANDS) + 1, words.counts),
            *_repetition_features(words),
        ]
    )
    brevity = 1 / np.sqrt(1 + words.counts)
    # The square root transform makes a linear model sensitive to small proportions.
    features = np.column_stack(
        [proportions, np.sqrt(proportions), brevity, np.sqrt(brevity)]
    )
    feature_offsets = np.arange(len(texts) + 1, dtype=np.int32) * FEATURE_COUNT
    return pa.ListArray.from_arrays(
        feature_offsets, features.astype(np.float32).ravel()
    )


def _category_proportions(
    categories: np.ndarray, n_categories: int, group_sizes: np.ndarray
) -> np.ndarray:
    """Return the proportion of each category within consecutive groups of the given sizes."""
    bins = (
        np.repeat(np.arange(len(group_sizes)) * n_categories, group_sizes) + categories
    )
    counts = np.bincount(bins, minlength=len(group_sizes) * n_categories).reshape(
        -1, n_categories
    )
    return counts / np.maximum(group_sizes, 1)[:, None]


def _repetition_features(words: Words) -> list[np.ndarray]:
    """Return two duplicate ratios per n-gram width: overall, and for the most frequent n-gram."""
    word_hashes = words.names()
    rows = words.rows()
    words_left = words.room()
    n_texts = len(words.counts)
    duplicate_counts = []
    for width in REPEAT_WIDTHS:
        starts = np.flatnonzero(words_left >= width)
        ngram_hashes = (hash_windows(word_hashes, width)[starts] >> 24).astype(np.int64)
        keys = np.sort(rows[starts] << 40 | ngram_hashes)
        run_starts = find_run_starts(keys)
        run_rows = keys[run_starts] >> 40
        repeats = np.diff(run_starts, append=len(keys)) - 1
        max_repeats = np.zeros(n_texts, np.int64)
        np.maximum.at(max_repeats, run_rows, repeats)
        duplicate_counts += [np.bincount(run_rows, repeats, n_texts), max_repeats]
    return [count / np.maximum(words.counts, 1) for count in duplicate_counts]
