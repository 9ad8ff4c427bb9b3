"""Column expressions shared by the corpus operators."""

import json
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.sources.scratch import materialize, materialize_and_clean_shuffle

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

# Bloom filters are capped at 8 MB. Below the cap, the false positive rate is about 0.5%.
KEYS_PER_FILTER_WORD = 3
MAX_FILTER_WORDS = 1 << 20
SATURATION_KEYS_PER_WORD = 32


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_digest() -> Column:
    """Return the first 16 bytes of the SHA-256 digest of the `text` column."""
    return F.unhex(F.substring(F.sha2(text_or_empty(), 256), 1, 32))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    Spark otherwise re-evaluates an expression at every use, even for each element of an array.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def constant(value: list | dict, data_type: str) -> Column:
    """Build a nested literal. Encoding it as JSON sends it to Spark in one call at any size."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def bloom_might_contain(key: Column, keys_df: DataFrame) -> Column:
    """Test `key` against a Bloom filter built from the single column of `keys_df`, nulls included.

    Use it to pre-filter a join and reduce the shuffle. The filter size is capped, so very large key
    sets cause more false positives, but never false negatives. Both sides must have the same type.
    """
    num_keys = keys_df.count()
    if not num_keys:
        return F.lit(False)
    if num_keys > SATURATION_KEYS_PER_WORD * MAX_FILTER_WORDS:
        return F.lit(True)
    num_words = min(num_keys // KEYS_PER_FILTER_WORD + 1, MAX_FILTER_WORDS)

    def hash_to_word_and_mask(value: Column) -> tuple[Column, Column]:
        hashed = F.xxhash64(value)
        one = F.lit(1).cast("long")
        bits = (
            F.call_function("shiftleft", one, F.shiftright(hashed, n) % 64)
            for n in (0, 6, 12)
        )
        return F.pmod(F.shiftright(hashed, 18), num_words), reduce(
            lambda a, b: a.bitwiseOR(b), bits
        )

    zero_words = keys_df.sparkSession.range(num_words, numPartitions=1).select(
        "id", F.lit(0)
    )
    key_masks = (
        keys_df.select(*hash_to_word_and_mask(keys_df[0]))
        .union(zero_words)
        .toDF("word", "bits")
    )
    filter_words = key_masks.groupBy("word").agg(F.bit_or("bits").alias("bits"))
    bit_array = F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"]
    bloom_filter = materialize(filter_words.agg(bit_array.alias("words")))
    word_index, mask = hash_to_word_and_mask(key)
    return bloom_filter.scalar()[word_index].bitwiseAND(mask) == mask


def may_have_duplicate_id(rows: DataFrame) -> Column:
    """Return a predicate matching every null or duplicate `doc_id`, with a few false positives."""
    ids = rows.groupBy("doc_id").count().filter("doc_id IS NULL OR count > 1")
    return bloom_might_contain(
        F.col("doc_id"), materialize_and_clean_shuffle(ids.select("doc_id"))
    )


def get_unused_column_name(rows: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of `rows`."""
    existing_names = {name.lower() for name in rows.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate
