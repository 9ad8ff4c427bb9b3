"""Exact substring deduplication: remove long passages that occur more than once in a corpus.

Recompression assigns each word window an anchor symbol, shared by about a dozen neighbouring
windows and by every identical window. Only anchors are counted across the corpus. A unique anchor
proves all its windows unique; windows with a duplicate anchor are candidates, verified in full.

Both passes return the *unique* ranges. This needs an aggregation but no join on the symbol, which
avoids skew: even a passage in a third of all documents becomes one row per task before the shuffle.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.batches import (
    range_coverage_mask,
    unflatten_bytes,
    flatten_bytes,
    group_values_by_row,
    lengths_to_offsets,
    find_run_starts,
    expand_ranges,
    make_struct_array,
    iter_text_chunks,
    limit_arrow_batch_size,
)
from martlet.llm.columns import may_have_duplicate_id, text_or_empty
from martlet.llm.recompression import window_anchors
from martlet.llm.words import Words, split_words, hash_windows

WINDOW_WORDS = 35

# Composite join key that distinguishes rows even when ids are null or duplicated.
ROW_KEY = ["row_id", "checksum"]
WINDOW_RANGE_SCHEMA = "row_id long, checksum long, start int, length int"
RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, kept_text string,"
    " removed array<struct<start: long, length: long>>"
)


def remove_repeated_passages(
    documents: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that occurs more than once.

    Returns each row's `doc_id`, `n_words`, `n_removed`, `kept_text` and the `removed` spans,
    measured in words. Words are split on ASCII whitespace without normalisation, and windows are
    compared by 96-bit hash. All occurrences are removed, including those within one document.
    The remaining text preserves its whitespace.

    Null text is treated as empty. Every row is an occurrence, so duplicate rows match each other.
    Ids may be null or duplicated, other columns are ignored, and empty input gives empty output.
    """
    if window < 1:
        raise ValueError("A window must hold at least one word.")
    limit_arrow_batch_size(documents.sparkSession)
    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    # Unique ids need no checksum, so use the id's sign as a highly compressible placeholder.
    # Spark would constant-fold a literal out of the join keys, causing extra shuffling.
    id_sign = F.shiftright("doc_id", 63)
    checksum = F.when(may_have_duplicate_id(texts), F.xxhash64("text")).otherwise(
        id_sign
    )
    row_id = F.coalesce("doc_id", F.crc32("text"))
    keyed = texts.withColumns({"row_id": row_id, "checksum": checksum})
    anchors = keyed.mapInArrow(
        partial(_emit_anchor_ranges, window), f"symbol long, {WINDOW_RANGE_SCHEMA}"
    )
    screened = keyed.join(
        _find_unique_ranges(anchors, ["symbol"], "cleared"), ROW_KEY, "left"
    )
    candidates = screened.mapInArrow(
        partial(_emit_candidate_windows, window),
        f"name long, word_sum int, {WINDOW_RANGE_SCHEMA}",
    )
    unique = _find_unique_ranges(candidates, ["name", "word_sum"], "verified")
    return screened.join(unique, ROW_KEY, "left").mapInArrow(
        partial(_remove_repeated_windows, window), RESULT_SCHEMA
    )


def _find_unique_ranges(
    window_ranges: DataFrame, hash_columns: list[str], alias: str
) -> DataFrame:
    """Collect, for each row, the window ranges whose hash occurs exactly once in the corpus."""
    location_aggs = [
        F.min(column).alias(column) for column in (*ROW_KEY, "start", "length")
    ]
    counts = window_ranges.groupBy(*hash_columns).agg(
        F.count("*").alias("occurrences"), *location_aggs
    )
    ranges = F.collect_list(F.struct("start", "length")).alias(alias)
    return counts.filter(F.col("occurrences") == 1).groupBy(*ROW_KEY).agg(ranges)


def _emit_anchor_ranges(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per range of consecutive windows that share an anchor."""
    for chunk in iter_text_chunks(batches):
        words = split_words(chunk["text"])
        symbols, positions = window_anchors(words.names(), window)
        windows = np.flatnonzero(words.room() >= window)
        run_starts = find_run_starts(symbols[windows], positions[windows])
        starts = windows[run_starts]
        lengths = np.diff(run_starts, append=len(windows))
        ranges = _window_ranges(chunk, words, starts, lengths)
        yield pa.record_batch({"symbol": symbols[starts].view(np.int64)} | ranges)


def _emit_candidate_windows(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per window with a duplicate anchor, keyed by a hash of the full window."""
    for chunk in iter_text_chunks(batches):
        words = split_words(chunk["text"])
        starts = _windows_outside(words, window, chunk["cleared"])
        word_hashes = words.names()
        prefix_sums = lengths_to_offsets(word_hashes.view(np.int64))
        fingerprint = {
            "name": hash_windows(word_hashes, window)[starts].view(np.int64),
            "word_sum": (prefix_sums[starts + window] - prefix_sums[starts]).astype(
                np.int32
            ),
        }
        yield pa.record_batch(
            fingerprint | _window_ranges(chunk, words, starts, np.ones_like(starts))
        )


def _window_ranges(
    chunk: pa.RecordBatch, words: Words, starts: np.ndarray, lengths: np.ndarray
) -> dict:
    rows = words.rows()[starts]
    return {column: chunk[column].take(rows) for column in ROW_KEY} | {
        "start": (starts - words.bounds[rows]).astype(np.int32),
        "length": lengths.astype(np.int32),
    }


def _windows_outside(words: Words, window: int, *excluded: pa.ListArray) -> np.ndarray:
    """Return the start index of each window outside its row's excluded ranges."""
    remaining = words.room() >= window
    for ranges in excluded:
        start, length = (field.to_numpy() for field in ranges.flatten().flatten())
        row_offsets = np.repeat(
            words.bounds[:-1], ranges.value_lengths().fill_null(0).to_numpy()
        )
        remaining[expand_ranges(row_offsets + start, length)] = False
    return np.flatnonzero(remaining)


def _remove_repeated_windows(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        words = split_words(chunk["text"])
        duplicates = _windows_outside(
            words, window, chunk["cleared"], chunk["verified"]
        )
        is_removed = range_coverage_mask(
            duplicates, duplicates + window, len(words.ids)
        )
        word_rows = words.rows()
        run_starts = find_run_starts(is_removed, word_rows)
        starts = run_starts[is_removed[run_starts]]
        lengths = np.diff(run_starts, append=len(is_removed))[is_removed[run_starts]]
        rows = word_rows[starts]
        spans = make_struct_array(start=starts - words.bounds[rows], length=lengths)

        # Remove each span together with its trailing whitespace.
        data, offsets = flatten_bytes(chunk["text"])
        next_word_starts = np.append(words.starts, len(data))[starts + lengths]
        byte_lengths = (
            np.minimum(next_word_starts, offsets[rows + 1]) - words.starts[starts]
        )
        removed_indices = expand_ranges(words.starts[starts], byte_lengths)
        kept_text = unflatten_bytes(
            np.delete(data, removed_indices),
            offsets - np.searchsorted(removed_indices, offsets),
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": words.counts,
                "n_removed": np.bincount(word_rows[is_removed], minlength=len(chunk)),
                "kept_text": kept_text.cast(chunk["text"].type),
                "removed": group_values_by_row(rows, spans, len(chunk)),
            }
        )
