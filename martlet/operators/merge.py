"""Key-based deduplication and upserts."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by `order_by` with nulls first.

    Uses an aggregate rather than a window, so each task reduces a hot key to one row before the
    shuffle.
    """
    value_cols = [column for column in df.columns if column not in key]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("newest")
    return df.groupBy(*key).agg(latest).select(*key, "newest.*").select(*df.columns)


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by `key`, no matter how late the duplicates arrive.

    There is no watermark, so every key stays in state indefinitely.
    """
    return latest_per_key_in_batch(stream, key).dropDuplicates([key])


def latest_per_key_in_batch(
    stream: DataFrame, key: str, order_by: Sequence[str] = ()
) -> DataFrame:
    """Keep the last row per `key` within each Arrow batch, ordered by `order_by`.

    Stateful streaming operators do no map-side aggregation. Without this step, one task would
    receive every row of a hot key, such as a record resent in a retry loop.
    """
    sort_keys = [(column, "descending") for column in order_by]

    # Nested so that it is pickled by value and executors do not need this package installed.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_batch = batch.sort_by(sort_keys) if sort_keys else batch
            yield sorted_batch.take(
                pc.index_in(sorted_batch[key].unique(), sorted_batch[key])
            )

    return stream.mapInArrow(deduplicate_batches, stream.schema)


def upsert(stored: DataFrame, updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return `updates` plus the rows of `stored` whose key is not in `updates`.

    Only the key columns of `updates` are joined, so Spark can avoid shuffling `stored` when they
    are small enough to broadcast.
    """
    unchanged = stored.join(updates.select(*key), list(key), "left_anti")
    return unchanged.select(*stored.columns).unionByName(updates)


def filter_by_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Filter `df` with a null-safe semi or anti join on all columns of `keys_df`."""
    renamed_keys = keys_df.toDF(*(f"wanted_{name}" for name in keys_df.columns))
    return df.join(
        renamed_keys,
        [F.col(c).eqNullSafe(F.col(f"wanted_{c}")) for c in keys_df.columns],
        how,
    )
