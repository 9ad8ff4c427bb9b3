"""Split a corpus into shards of nearly equal byte size using sample-based range partitioning.

A record's key is its text hash followed by its id hash, so shards are well shuffled and identical
texts are adjacent. Quantiles of a size-weighted key sample partition the key space into many small
ranges. Each range is then measured exactly, and oversized ones are resampled and split again.
A shard is a contiguous sequence of ranges. Rows are processed only by built-in Spark functions.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from martlet.llm.columns import constant, let, get_unused_column_name, text_or_empty
from martlet.sources.scratch import materialize

RECORD_OVERHEAD_BYTES = 8
TOLERANCE = 0.04
MAX_RANGE_BYTES = 4 << 30

# Target a range size of the limit divided by HEADROOM, with about SAMPLES_PER_RANGE samples each.
HEADROOM = 2
SAMPLES_PER_RANGE = 12

HASH_DIGITS = 16
MAX_KEY_SENTINEL = "~"


class _RangePartitioning(NamedTuple):
    splitters: list[str]
    ranges: list[Row]
    crowded_keys: list[
        str
    ]  # hot keys, each with enough rows to exceed the range size limit


def assign_shards(
    documents: DataFrame, num_shards: int, tolerance: float = TOLERANCE
) -> DataFrame:
    """Add each row's `size`, zero-based `shard`, and contiguous zero-based `slot` within the shard.

    The size is the text's UTF-8 byte length plus 8. A shard's total size differs from the mean by
    at most `tolerance` times the mean, or by the largest record. Identical texts share a shard
    unless there are too many to meet that tolerance.

    Null text is treated as empty, and ids may be null. Rows with the same id and text get
    consecutive slots unless there are too many, in which case their keys are salted in read order
    to spread them out. Only then does the result depend on the input partitioning. Other columns
    are preserved, but existing columns with any of the three output names are overwritten. Empty
    input produces empty output, and with fewer records than shards some shards stay empty.
    """
    if num_shards < 1 or tolerance <= 0:
        raise ValueError("There must be at least one shard, and a positive tolerance.")
    size = F.octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD_BYTES
    key_col, range_col, task_col = (
        get_unused_column_name(documents, n) for n in ("key", "range", "task")
    )
    keyed_df = documents.withColumns(
        {"size": size, key_col: _hash_key(F.col("doc_id"))}
    )
    splitters, ranges, hot_keys = _compute_balanced_ranges(
        keyed_df, key_col, tolerance / num_shards
    )
    if hot_keys:
        keyed_df = _disambiguate_hot_keys(keyed_df, key_col, hot_keys)
        splitters, ranges, _ = _compute_balanced_ranges(
            keyed_df, key_col, tolerance / num_shards
        )

    num_tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    assignments = _assign_ranges_to_shards(
        ranges, len(splitters) + 1, num_shards, num_tasks
    )
    assignment = constant(
        assignments, "array<struct<shard: int, slot: long, task: int>>"
    )[F.col(range_col)]
    # Each task numbers the rows of consecutive ranges, so no task has to sort a whole shard.
    row_number = F.row_number().over(
        Window.partitionBy(task_col, range_col).orderBy(key_col)
    )
    return (
        keyed_df.withColumn(range_col, _range_index(F.col(key_col), splitters))
        .withColumn(task_col, assignment["task"])
        .repartitionById(num_tasks, task_col)
        .withColumns(
            {"shard": assignment["shard"], "slot": assignment["slot"] + row_number - 1}
        )
        .drop(key_col, range_col, task_col)
    )


def write_shards(documents: DataFrame, folder: str, num_shards: int) -> None:
    """Write the rows to `folder/shard=N` as Parquet files whose names sort in slot order.

    The folder must not exist yet.
    """
    sharded_df = assign_shards(documents, num_shards).sortWithinPartitions(
        "shard", "slot"
    )
    sharded_df.write.partitionBy("shard").parquet(folder)


def _hash_key(*id_cols: Column) -> Column:
    hashes = (F.xxhash64(text_or_empty()), F.xxhash64(*id_cols))
    return F.concat(*(F.lpad(F.hex(hashed), HASH_DIGITS, "0") for hashed in hashes))


def _disambiguate_hot_keys(
    keyed_df: DataFrame, key_col: str, hot_keys: list[str]
) -> DataFrame:
    """Salt hot keys with a unique row id, materializing them so they stay stable across retries."""
    is_hot_key = F.col(key_col).isin(hot_keys)
    salted_key = _hash_key(F.col("doc_id"), F.monotonically_increasing_id())
    salted_df = materialize(keyed_df.filter(is_hot_key).withColumn(key_col, salted_key))
    return keyed_df.filter(~is_hot_key).union(salted_df)


def _range_index(key: Column, splitters: list[str]) -> Column:
    """Count the sorted splitters less than or equal to the key, using binary search."""
    splitter_array = constant(splitters, "array<string>")
    steps = [1 << power for power in reversed(range(len(splitters).bit_length()))]

    def binary_search(target: Column) -> Column:
        def advance(idx: Column, step: Column) -> Column:
            return F.when(
                F.get(splitter_array, idx + step - 1) <= target, idx + step
            ).otherwise(idx)

        return F.aggregate(constant(steps, "array<int>"), F.lit(0), advance)

    return let(key, binary_search)


def _compute_balanced_ranges(
    keyed_df: DataFrame, key_col: str, max_fraction: float
) -> _RangePartitioning:
    """Partition the keys so that no splittable range exceeds `max_fraction` of the total bytes.

    The data collected to the driver scales with the number of ranges, not the number of rows.
    """
    keys_df = materialize(keyed_df.select(F.col(key_col).alias("key"), "size"))
    total_bytes, num_rows = keys_df.agg(F.sum("size"), F.count("*")).first()
    if not num_rows:
        return _RangePartitioning([], [], [])
    max_weight = min(total_bytes * max_fraction, MAX_RANGE_BYTES)
    target_weight = max_weight / HEADROOM
    # Floor each record's weight at the mean size, which also bounds the row count per range.
    weighted_df = keys_df.withColumn(
        "weight", F.greatest("size", F.lit(total_bytes // num_rows))
    )
    splitters: list[str] = []
    for iteration in count():
        ranged_df = weighted_df.withColumn(
            "range", _range_index(F.col("key"), splitters)
        )
        ranges = _collect_range_stats(ranged_df)
        oversized = [
            stats
            for stats in ranges
            if stats.weight > max_weight and stats.low != stats.high
        ]
        if not oversized:
            hot_keys = [
                stats.low
                for stats in ranges
                if stats.weight > max_weight and stats.rows > 1
            ]
            return _RangePartitioning(splitters, ranges, hot_keys)
        oversized_ids = {stats.range for stats in oversized}
        is_oversized = constant(
            [n in oversized_ids for n in range(len(splitters) + 1)], "array<boolean>"
        )
        samples = _sample_keys(
            ranged_df.filter(is_oversized[F.col("range")]),
            target_weight / SAMPLES_PER_RANGE,
            iteration,
        )
        new_splitters = (
            key
            for stats in oversized
            for key in _choose_splitters(stats, samples[stats.range], target_weight)
        )
        splitters = sorted({*splitters, *new_splitters})


def _collect_range_stats(ranged_df: DataFrame) -> list[Row]:
    stats_df = ranged_df.groupBy("range").agg(
        F.count("*").alias("rows"),
        F.sum("size").alias("size"),
        F.sum("weight").alias("weight"),
        F.min("key").alias("low"),
        F.max("key").alias("high"),
    )
    return sorted(stats_df.collect())


def _sample_keys(
    ranged_df: DataFrame, interval: float, seed: int
) -> dict[int, list[tuple[str, float]]]:
    """Sample about one key per `interval` bytes, returning (key, estimated weight) pairs by range."""
    uniform_hash = F.pmod(F.xxhash64("key", F.lit(seed)), 2**53) / 2**53
    grouped_sample = ranged_df.filter(
        uniform_hash * interval < F.col("weight")
    ).groupBy("range", "key")
    samples = defaultdict(list)
    for range_id, key, weight in grouped_sample.agg(
        F.sum(F.greatest("weight", F.lit(interval)))
    ).collect():
        samples[range_id].append((key, weight))
    return samples


def _choose_splitters(
    stats: Row, sample: Iterable[tuple[str, float]], target_weight: float
) -> set[str]:
    """Choose splitters at a range's sample quantiles, separating identical texts as a last resort."""
    is_single_text = stats.low[:HASH_DIGITS] == stats.high[:HASH_DIGITS]
    prefix_len = 2 * HASH_DIGITS if is_single_text else HASH_DIGITS
    weights: Counter[str] = Counter()
    for key, weight in sorted(sample):
        weights[key[:prefix_len]] += weight

    # The initial splitter guarantees that the range is split even if its sample is empty.
    splitters = {stats.high[:prefix_len]}
    running_weight = 0.0
    for key, weight in weights.items():
        running_weight += weight
        if weight >= target_weight:
            splitters.add(key + MAX_KEY_SENTINEL)
        if running_weight >= target_weight:
            splitters.add(key)
            running_weight = weight if weight < target_weight else 0.0
    return splitters


def _assign_ranges_to_shards(
    ranges: list[Row], num_ranges: int, num_shards: int, num_tasks: int
) -> list:
    """Assign each range the shard containing its middle byte, a starting slot, and a task."""
    total_bytes, total_weight = (
        sum(stats[name] for stats in ranges) for name in ("size", "weight")
    )
    assignments: list[dict | None] = [None] * num_ranges
    byte_offset = 0
    weight_offset = 0
    next_slot = Counter()
    for stats in ranges:
        shard = (2 * byte_offset + stats.size) * num_shards // (2 * total_bytes)
        task = weight_offset * num_tasks // total_weight
        assignments[stats.range] = {
            "shard": shard,
            "slot": next_slot[shard],
            "task": task,
        }
        byte_offset += stats.size
        weight_offset += stats.weight
        next_slot[shard] += stats.rows
    return assignments
