"""Detect and remove training documents that overlap with a benchmark.

Each task splits its documents into shards, builds a word-level suffix array for each shard, and
binary-searches it for every suffix of every benchmark item. The corpus is never shuffled, and words
are compared exactly, without hashing.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.llm.batches import (
    group_values_by_row,
    map_texts,
    expand_ranges,
    make_struct_array,
)
from martlet.llm.columns import (
    bloom_might_contain,
    get_unused_column_name,
    text_digest,
    text_or_empty,
)
from martlet.llm.suffix_array import SuffixArray
from martlet.llm.words import ALPHANUMERIC, Words, split_words
from martlet.sources.scratch import materialize

WINDOW_WORDS = 13
HIT_PERCENT = 5
SHARD_BYTES = 3 << 20

# Approximate limit on the benchmark text sent to the executors at once.
BLOCK_BYTES = 8 << 20

SEARCH_RESULT_SCHEMA = (
    "n_words long, item_ids array<string>,"
    " matches array<struct<start: long, length: long, item_id: string, item_start: long>>"
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    hit_percent: int = HIT_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Report each document's overlap with `benchmark`, a DataFrame of `item_id` and `text`.

    Words are runs of digits, case-insensitive ASCII letters and non-ASCII characters. A match
    is at least `window` consecutive words of an item, or the whole of a shorter item. Returns:

    - `doc_id`, `text_digest` and `n_words`;
    - `matches`: the maximal matches, with their word offsets in the document and in an item;
    - `item_ids`: the ids of all matched items, as sorted strings;
    - `n_hit`: the number of words covered by matches;
    - `contaminated`: whether `n_hit` is positive and at least `hit_percent` percent of `n_words`.

    A benchmark larger than `block_bytes` is searched in blocks, with one corpus scan per block.
    Null texts have no words and never match. Rows are evaluated independently, regardless of id.
    Duplicate item ids are listed once; items with a null id match but are not listed. Other columns
    are ignored, and an empty benchmark flags no documents.
    """
    block_reports = (
        _search_documents(documents, items, window)
        for items in _iter_benchmark_blocks(benchmark, block_bytes)
    )
    report = next(block_reports)
    for block_report in block_reports:
        report = _merge_matches(report, block_report)
    n_hit = F.col("n_hit")
    return report.withColumns(
        {
            "item_ids": F.array_sort(F.array_compact("item_ids")),
            "n_hit": _count_covered_words("matches"),
        }
    ).withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= hit_percent * F.col("n_words"))
    )


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated, preserving all columns."""
    report = find_contamination(documents, benchmark, **options)
    digest_col = get_unused_column_name(documents, "digest")
    contaminated = (
        report.filter("contaminated")
        .select(F.col("text_digest").alias(digest_col))
        .distinct()
    )
    contaminated = materialize(contaminated)
    is_candidate = bloom_might_contain(text_digest(), contaminated)
    false_positives = documents.filter(is_candidate).join(
        contaminated, text_digest() == F.col(digest_col), "left_anti"
    )
    return documents.filter(~is_candidate).union(false_positives)


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    items = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty().alias("text")
    )
    total_bytes = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()[0]
    num_blocks = ceil((total_bytes or 1) / block_bytes)
    for block in range(num_blocks):
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block
        )
        yield block_items.distinct().toArrow().sort_by(
            [("item_id", "ascending"), ("text", "ascending")]
        )


def _search_documents(documents: DataFrame, items: pa.Table, window: int) -> DataFrame:
    item_words = split_words(items["text"].combine_chunks(), ALPHANUMERIC)
    search = partial(
        _search_shard, item_words, items["item_id"].combine_chunks(), window
    )
    result_col = map_texts(documents, search, SEARCH_RESULT_SCHEMA, SHARD_BYTES).alias(
        "found"
    )
    results = documents.select("doc_id", text_digest().alias("text_digest"), result_col)
    return results.select("doc_id", "text_digest", "found.*")


def _merge_matches(report: DataFrame, block_report: DataFrame) -> DataFrame:
    array_cols = ("item_ids", "matches")
    hits = block_report.select(
        "text_digest", F.explode(F.array(F.struct(*array_cols))).alias("more")
    )
    hits = materialize(
        hits.filter(F.size("more.matches") > 0).dropDuplicates(["text_digest"])
    )
    merged = {
        name: F.array_sort(F.coalesce(F.array_union(name, f"more.{name}"), name))
        for name in array_cols
    }
    return (
        report.join(hits, "text_digest", "left")
        .withColumns(merged)
        .select(*report.columns)
    )


def _count_covered_words(matches_col: str) -> Column:
    """Count the words covered by at least one match. Matches must be sorted by start offset."""

    def add_match(acc: Column, match: Column) -> Column:
        end = F.greatest(acc["end"], match["start"] + match["length"])
        word_count = acc["words"] + end - F.greatest(acc["end"], match["start"])
        return F.struct(word_count.alias("words"), end.alias("end"))

    initial = F.struct(
        *(F.lit(0).cast("long").alias(name) for name in ("words", "end"))
    )
    return F.aggregate(matches_col, initial, add_match)["words"]


def _search_shard(
    items: Words, item_ids: pa.Array, window: int, texts: pa.Array
) -> pa.Array:
    words = split_words(texts, ALPHANUMERIC)
    row_indices = np.arange(len(texts))
    # End each document with a unique negative sentinel so that matches cannot span documents.
    symbols = np.insert(words.ids, words.bounds[1:], -1 - row_indices)
    pos_to_row = np.repeat(row_indices, words.counts + 1)
    row_offsets = words.bounds[:-1] + row_indices
    index = SuffixArray(symbols, depth=items.counts.max(initial=0))
    shard_word_ids = pc.index_in(items.vocabulary, words.vocabulary).fill_null(
        len(words.vocabulary)
    )
    pos_to_item = items.rows()
    min_lengths = np.minimum(items.counts, window)[pos_to_item]

    match_lengths, match_suffixes = np.zeros((2, len(symbols)), np.int64)
    row_item_pairs = [np.zeros((2, 0), np.int64)]
    patterns = shard_word_ids.to_numpy()[items.ids]
    for length, suffixes, low, high in _iter_suffix_matches(
        index, patterns, min_lengths, items.room()
    ):
        # Suffixes with a common prefix share a range, so process each range only once.
        _, unique_idx = np.unique(low, return_index=True)
        positions = index.order[
            expand_ranges(low[unique_idx], (high - low)[unique_idx])
        ]
        match_lengths[positions], match_suffixes[positions] = length, np.repeat(
            suffixes[unique_idx], (high - low)[unique_idx]
        )
        ranges = np.stack([pos_to_item[suffixes], low, high - low])[
            :, min_lengths[suffixes] == length
        ]
        hit_items, range_starts, counts = np.unique(ranges, axis=1)
        row_item_pairs.append(
            np.stack(
                [
                    pos_to_row[index.order[expand_ranges(range_starts, counts)]],
                    np.repeat(hit_items, counts),
                ]
            )
        )

    # Keep only maximal matches: skip any contained in the match starting at the previous word.
    starts = np.flatnonzero(
        (match_lengths > 0) & (match_lengths >= np.roll(match_lengths, 1))
    )
    match_rows = pos_to_row[starts]
    match_items = pos_to_item[match_suffixes[starts]]
    matches = make_struct_array(
        start=starts - row_offsets[match_rows],
        length=match_lengths[starts],
        item_id=item_ids.take(match_items),
        item_start=match_suffixes[starts] - items.bounds[match_items],
    )
    hit_rows, hit_items = np.concatenate(row_item_pairs, axis=1)
    canonical_items = pc.index_in(item_ids, item_ids).to_numpy()
    hit_rows, hit_items = np.unique([hit_rows, canonical_items[hit_items]], axis=1)
    return make_struct_array(
        n_words=words.counts,
        item_ids=group_values_by_row(hit_rows, item_ids.take(hit_items), len(texts)),
        matches=group_values_by_row(match_rows, matches, len(texts)),
    )


def _iter_suffix_matches(
    index: SuffixArray,
    patterns: np.ndarray,
    min_lengths: np.ndarray,
    suffix_lengths: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each match length in order, with the matching item suffixes and their index ranges.

    Suffix i has `suffix_lengths[i]` words and is reported once `min_lengths[i]` of them match.
    """
    suffixes = np.flatnonzero(suffix_lengths >= min_lengths)
    low = np.zeros_like(suffixes)
    high = np.full_like(suffixes, len(index.order))
    length = 0
    while len(suffixes):
        low, high = index.narrow(low, high, length, patterns[suffixes + length])
        length += 1
        is_match = (low < high) & (length >= min_lengths[suffixes])
        if is_match.any():
            yield length, suffixes[is_match], low[is_match], high[is_match]
        can_extend = (low < high) & (length < suffix_lengths[suffixes])
        suffixes = suffixes[can_extend]
        low = low[can_extend]
        high = high[can_extend]
