"""Exact co-occurrence counts for item pairs found in multiple baskets, for any basket size.

Enumerating all pairs in a basket is quadratic, so it is done only for small baskets. In a large
basket, nearly all pairs occur nowhere else. Each item is instead joined to its other baskets and
paired only with the items it also co-occurs with there, so every such pair is a result. Items that
occur in at least as many baskets as this basket has items are paired directly. This follows the
four-cycle algorithm of Chiba and Nishizeki (1985): always scan the shorter adjacency list.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.operators.skew import as_lookup, salted_join, semi_join, split_hot_keys
from martlet.sources.scratch import materialize

MAX_SMALL_BASKET_SIZE = 256
PAIR = ("item_a", "item_b")

# Pairs the items that a basket shares with another basket (its `witness`), given a tile size.
type PairUp = Callable[[DataFrame, int], DataFrame]


def repeated_pairs(
    members: DataFrame, size_threshold: int = MAX_SMALL_BASKET_SIZE
) -> DataFrame:
    """Return the item pairs that occur in at least two baskets.

    `members` has `basket` and `item` columns and may contain duplicates. The result has `item_a`
    (the smaller item), `item_b` and the count of `baskets`. `size_threshold` separates small
    baskets from large ones; it affects only the execution strategy, never the result.
    """
    return _count_repeated_pairs(members, size_threshold, _all_pairs)


def connecting_pairs(
    members: DataFrame, size_threshold: int = MAX_SMALL_BASKET_SIZE
) -> DataFrame:
    """Return a subset of `repeated_pairs` with the same connected components.

    The n items that a large basket shares with another yield n - 1 pairs instead of n(n - 1) / 2.
    """
    return _count_repeated_pairs(members, size_threshold, _star_pairs).select(*PAIR)


def _count_repeated_pairs(
    members: DataFrame, size_threshold: int, pair_up: PairUp
) -> DataFrame:
    pairs = split_hot_keys(
        members,
        ["basket"],
        ordinary=_pairs_in_small_baskets,
        hot=partial(
            _pairs_in_large_baskets,
            members=members,
            tile=size_threshold,
            pair_up=pair_up,
        ),
        max_rows=size_threshold,
    )
    return (
        pairs.groupBy(*PAIR)
        .agg(F.count("*").alias("baskets"))
        .filter(F.col("baskets") > 1)
    )


def _pairs_in_small_baskets(small: DataFrame) -> DataFrame:
    later_items = F.slice("items", F.col("index") + 2, F.size("items"))
    return (
        small.groupBy("basket")
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
        .select("items", F.posexplode("items").alias("index", "item_a"))
        .select("item_a", F.explode(later_items).alias("item_b"))
    )


def _pairs_in_large_baskets(
    large: DataFrame, members: DataFrame, tile: int, pair_up: PairUp
) -> DataFrame:
    """Return one row per large basket and pair, pruning only pairs found in no other basket."""
    large = materialize(large.distinct())
    item_baskets = materialize(semi_join(members, large, "item").distinct())
    candidates = materialize(
        large.join(_count_repeated_keys(item_baskets, "item", "support"), "item")
        .join(_count_repeated_keys(large, "basket", "size"), "basket")
        .select(
            "basket", "item", "size", (F.col("support") < F.col("size")).alias("rare")
        )
    )
    rare_items = candidates.filter("rare")
    frequent_items = candidates.filter(~F.col("rare"))
    witnesses = item_baskets.withColumnRenamed("basket", "witness")
    shared = salted_join(witnesses, rare_items, ["item"], tile).filter(
        "basket != witness"
    )
    overlap_pairs = pair_up(
        materialize(shared.select("basket", "witness", "item")), tile
    )
    direct_pairs = _tiled_join(
        frequent_items,
        candidates,
        ["basket"],
        _is_canonical_pair() | F.col("other.rare"),
        tile,
    )
    return direct_pairs.select(*PAIR).unionByName(overlap_pairs)


def _is_canonical_pair() -> Column:
    """Require the smaller item on the left, so that a self-join emits each pair only once."""
    return F.col("one.item") < F.col("other.item")


def _all_pairs(shared: DataFrame, tile: int) -> DataFrame:
    overlaps = materialize(_find_basket_overlaps(shared))
    pairs = _tiled_join(
        overlaps, overlaps, ["basket", "witness"], _is_canonical_pair(), tile
    )
    return pairs.distinct().select(*PAIR)


def _star_pairs(shared: DataFrame, tile: int) -> DataFrame:
    """Pair each overlap's smallest item with its other items, once for each of the two baskets."""
    min_items = as_lookup(
        shared.groupBy("basket", "witness").agg(F.min("item").alias("item_a"))
    )
    pairs = shared.join(min_items, ["basket", "witness"]).filter("item_a != item")
    basket_pairs = pairs.withColumn("holder", F.explode(F.array("basket", "witness")))
    return basket_pairs.select("item_a", F.col("item").alias("item_b"))


def _count_repeated_keys(members: DataFrame, key: str, count_col: str) -> DataFrame:
    return as_lookup(
        members.groupBy(key)
        .agg(F.count("*").alias(count_col))
        .filter(F.col(count_col) > 1)
    )


def _tiled_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: list[str],
    condition: Column,
    tile: int,
) -> DataFrame:
    """Pair rows on `join_keys`, splitting large groups into tiles to spread them across tasks."""
    num_tiles = F.ceil(F.col("size") / tile)
    left = left.withColumn(
        "tile", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    ).alias("one")
    right = right.withColumn("tile", F.pmod(F.xxhash64("item"), num_tiles)).alias(
        "other"
    )
    return (
        left.join(right, [*join_keys, "tile"])
        .filter(condition)
        .select(
            "basket",
            F.least("one.item", "other.item").alias("item_a"),
            F.greatest("one.item", "other.item").alias("item_b"),
        )
    )


def _find_basket_overlaps(shared: DataFrame) -> DataFrame:
    """Group each basket's rare items by `witness`, another basket that also contains them.

    Near-duplicate baskets would generate the same pairs repeatedly, so a basket's overlaps are
    merged into their union when that yields fewer pairs.
    """
    overlap_sizes = (
        shared.groupBy("basket", "witness")
        .agg(F.count("*").alias("size"))
        .filter("size > 1")
    )
    overlap_costs = overlap_sizes.groupBy("basket").agg(
        F.sum(F.pow("size", 2)).alias("separate_cost")
    )
    union_sizes = shared.groupBy("basket").agg(F.count_distinct("item").alias("size"))
    to_merge = union_sizes.join(overlap_costs, "basket").filter(
        F.pow("size", 2) < F.col("separate_cost")
    )
    to_merge = materialize(to_merge.select("basket", "size"))

    unmerged = shared.join(to_merge, "basket", "left_anti").join(
        as_lookup(overlap_sizes), ["basket", "witness"]
    )
    merged = (
        shared.withColumn("witness", F.col("basket"))
        .join(to_merge, "basket")
        .distinct()
    )
    return unmerged.unionByName(merged)
