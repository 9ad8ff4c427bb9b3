"""Data skew mitigation for hot keys.

Spark already handles skew in aggregations (partial aggregation before the shuffle) and in ordinary
joins (adaptive query execution splits skewed partitions). These functions cover the other cases.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.sources.scratch import materialize_small

HOT_KEY_ROWS = 100_000

# Expected number of sampled rows for a key at the hot-key threshold. Sets the sampling fraction.
SAMPLES_PER_HOT_KEY = 64

type Step = Callable[[DataFrame], DataFrame]


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame | None:
    """Return the keys with more than roughly `max_rows` rows, or None if there are none.

    `pieces` is the number of `max_rows`-sized splits that each key needs. Counts are estimated from
    a sample, so they may influence the plan but must never affect results. A broadcast hint is
    added only if the hot keys were counted and found to be few.
    """
    fraction = min(1.0, SAMPLES_PER_HOT_KEY / max_rows)
    num_splits = F.ceil(F.count("*") / (fraction * max_rows)).alias("pieces")
    key_splits = (
        df.select(*keys).sample(fraction, seed=0).groupBy(*keys).agg(num_splits)
    )
    hot_keys = materialize_small(key_splits.filter(F.col("pieces") > 1))
    if hot_keys.isEmpty():
        return None
    return F.broadcast(hot_keys) if hot_keys.isLocal() else hot_keys


def split_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    *,
    ordinary: Step,
    hot: Step,
    max_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Route each whole group to one of two equivalent transforms and union the results.

    `ordinary` receives groups of up to roughly `max_rows` rows and may process each in one task.
    `hot` receives the rest and must distribute them across tasks. Keys must not be null.
    """
    hot_keys = find_hot_keys(df, keys, max_rows)
    if hot_keys is None:
        return ordinary(df)
    regular_df, hot_df = (
        df.join(hot_keys, list(keys), how) for how in ("left_anti", "left_semi")
    )
    return ordinary(regular_df.select(*df.columns)).unionByName(hot(hot_df))


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], max_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Inner join on `keys`, salting hot keys in `left` and replicating their matches in `right`.

    Use this for joins with high fan-out. Spark detects skew from the size of the join input, so it
    misses keys that are hot only in the output.
    """
    hot_keys = find_hot_keys(left, keys, max_rows)
    if hot_keys is None:
        return left.join(right, list(keys))
    num_salts = F.coalesce("pieces", F.lit(1))
    salts = (
        F.pmod(F.xxhash64(*left.columns), num_salts),
        F.explode(F.sequence(F.lit(0), num_salts - 1)),
    )
    salted_left, replicated_right = (
        df.join(hot_keys, list(keys), "left").select(*df.columns, salt.alias("salt"))
        for df, salt in zip((left, right), salts, strict=True)
    )
    return salted_left.join(replicated_right, [*keys, "salt"]).drop("salt")


def semi_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the rows of `left` whose key occurs in `right`, tolerating skew on either side.

    Intended for selective joins. Spark does not split a skewed join if the next operator relies on
    its output partitioning, so the result is rebalanced.
    """
    distinct_keys = as_lookup(right.select(key).distinct())
    return (
        left.join(distinct_keys, key, "left_semi")
        .select(*left.columns)
        .hint("rebalance")
    )


def as_lookup(agg_df: DataFrame) -> DataFrame:
    """Prepare a per-key aggregate for a join with potentially skewed detail rows.

    Spark would otherwise feed the aggregate into the join without a shuffle, which prevents skew
    join optimization. The extra shuffle lets it measure the aggregate, then either broadcast it if
    it is small or split the skewed partitions of the detail rows.
    """
    return agg_df.hint("rebalance")
