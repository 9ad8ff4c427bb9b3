"""Compare operators with brute-force references, using low thresholds to force hot-key splitting."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from martlet.operators.components import connected_components
from martlet.operators.cooccurrence import connecting_pairs, repeated_pairs
from martlet.operators.frames import literal_rows
from martlet.operators.merge import latest_per_key, upsert, deduplicate_stream
from martlet.operators.pagerank import pagerank
from martlet.operators.percentiles import agg_with_percentiles
from martlet.operators.ranking import top_k, top_k_per_group
from martlet.operators.running import Lead, Lag, RunningSum, row_number, running
from martlet.operators.skew import find_hot_keys, salted_join
from tests.support.compare import (
    assert_same_rows,
    collect_by_key,
    get_physical_plan,
    rows_of,
)


def test_only_hot_keys_are_reported(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 1000)
    df = spark.range(300_000).select(key.alias("key"))
    assert rows_of(find_hot_keys(df, ["key"], 10_000)) == [
        (-1, pytest.approx(10, abs=2))
    ]
    assert find_hot_keys(df, ["key"], 200_000) is None


def test_salted_join_distributes_hot_key_and_matches_regular_join(cluster):
    left_df = cluster.range(400).withColumn("key", F.least("id", F.lit(5)))
    right_df = cluster.range(3, 30).selectExpr("id % 9 AS key", "id AS match")
    joined = salted_join(left_df, right_df, ["key"], max_rows=20)
    assert_same_rows(joined, left_df.join(right_df, "key"))
    assert (
        joined.filter("key = 5").select(F.spark_partition_id()).distinct().count() == 4
    )


@pytest.mark.parametrize(
    ("keys", "max_rows"), [(["key"], 10_000), (["key"], 10), ([], 10)]
)
def test_running_measures_match_window_functions(cluster, keys, max_rows):
    rng = Random(1)
    data = [
        (
            rng.choice(["hot", "warm", f"key{n % 40}"]),
            n,
            rng.choice([None, None, -3, 1, 8]),
        )
        for n in rng.sample(range(1000), 300)
    ]
    df = literal_rows(cluster, data, "key string, step int, amount int")
    measures = {
        "number": row_number(),
        "total": RunningSum("amount"),
        "before": Lag("amount"),
        "after": Lead("amount"),
    }
    window = Window.partitionBy(*keys).orderBy(F.desc("step"))
    expected = {
        "number": F.count("*").over(window),
        "total": F.coalesce(F.sum("amount").over(window), F.lit(0)),
        "before": F.lag("amount").over(window),
        "after": F.lead("amount").over(window),
    }
    actual = running(df, keys, [-F.col("step")], measures, max_rows)
    assert_same_rows(actual, df.withColumns(expected))


@pytest.mark.parametrize("max_values", [3, 10_000])
def test_percentiles_are_exact_across_distributions(cluster, max_values):
    rng = Random(2)
    groups = {
        "even": [rng.uniform(-5, 5) for _ in range(200)],
        "odd": [rng.expovariate(1) for _ in range(101)],
        "far outliers": [-1e9, 1e12, *(rng.random() / 1000 for _ in range(150))],
        "ties": [float(rng.randrange(3)) for _ in range(90)],
        "two halves": [1.0] * 20 + [9.0] * 20,
        "constant": [7.0] * 30,
        "single": [2.5],
    }
    data = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = literal_rows(
        cluster, data + [("only nulls", None)] * 9, "key string, value double"
    )
    percentiles = {f"at_{n}": ("value", q) for n, q in enumerate((0.0, 0.5, 0.9, 1.0))}

    result = agg_with_percentiles(
        df, ["key"], percentiles, F.count("*"), max_values=max_values
    )
    actual = collect_by_key(result, *result.columns)
    assert actual.pop("only nulls") == (9, None, None, None, None)
    assert actual == {
        key: pytest.approx(
            (len(values) + 1, *np.quantile(values, [0, 0.5, 0.9, 1])), rel=1e-12
        )
        for key, values in groups.items()
    }


def test_global_median_of_large_table_avoids_joins(spark):
    squares = spark.range(1000).selectExpr("double(id * id) AS value")
    median = agg_with_percentiles(
        squares, [], {"median": ("value", 0.5)}, max_values=10
    )
    assert rows_of(median) == [((499**2 + 500**2) / 2,)]
    assert "Join" not in get_physical_plan(median)


@pytest.mark.parametrize("small_basket", [1, 5, 1000])
def test_repeated_pairs_match_brute_force_across_basket_sizes(spark, small_basket):
    rng = Random(3)
    baskets = [[0, *rng.choices(range(80), k=rng.randrange(5))] for _ in range(90)]
    near_duplicates = [rng.sample(range(100, 130), 27) for _ in range(4)]
    baskets += [list(range(110)), [0, 1, 2, 3, 4, 5, 6], *near_duplicates, [200] * 20]
    basket_items = [
        (basket, item) for basket, items in enumerate(baskets) for item in items
    ]

    pair_counts = Counter(
        pair for items in baskets for pair in combinations(sorted(set(items)), 2)
    )
    basket_items = literal_rows(spark, basket_items, "basket int, item int")
    actual = rows_of(repeated_pairs(basket_items, small_basket))
    assert actual == sorted(
        (*pair, count) for pair, count in pair_counts.items() if count > 1
    )
    assert reference_connected_components(
        rows_of(connecting_pairs(basket_items, small_basket))
    ) == reference_connected_components(actual)


def reference_connected_components(edges):
    components = {}
    for a, b, *_ in edges:
        merged = components.get(a, frozenset([a])) | components.get(b, frozenset([b]))
        components |= dict.fromkeys(merged, merged)
    return components


def test_two_identical_large_baskets_produce_star_graph(spark):
    basket_items = spark.range(4000).selectExpr("id % 2 AS basket", "id DIV 2 AS item")
    assert rows_of(connecting_pairs(basket_items)) == [
        (0, item) for item in range(1, 2000)
    ]


def test_connected_components_handles_long_chains(cluster):
    rng = Random(4)
    chain = rng.sample(range(600), 600)
    star = range(1000, 1200)
    pair = [2000, 2001]
    edges = [
        *pairwise(chain),
        *((leaf, star[0]) for leaf in star[1:]),
        pair,
        pair[::-1],
    ]
    rng.shuffle(edges)

    components = defaultdict(set)
    result = connected_components(
        literal_rows(cluster, edges, "a int, b int"), edges_per_task=20
    )
    for node, component in rows_of(result):
        components[component].add(node)
    assert sorted(components.values(), key=min) == [set(chain), set(star), set(pair)]


def test_pagerank_is_unchanged_by_sharding_a_hub(cluster):
    edges = [*((0, leaf, leaf) for leaf in range(1, 12)), (1, 2, 5), (12, 13, 2)]
    weights = np.zeros((14, 14))
    for a, b, weight in edges:
        weights[a, b] = weights[b, a] = weight
    scores = np.full(14, 1 / 14)
    for _ in range(7):
        scores = 0.15 / 14 + 0.85 * weights @ (scores / weights.sum(axis=0))

    graph = literal_rows(cluster, edges, "a int, b int, weight int")
    ranked = pagerank(graph, iterations=7, edges_per_shard=3)
    assert collect_by_key(ranked, "node", "score") == pytest.approx(
        dict(enumerate(scores))
    )


def test_top_k_breaks_ties_by_secondary_sort_columns(spark):
    df = spark.sql("VALUES ('b', 9, 1), ('a', 9, 1), ('c', 1, 2) AS (id, n, team)")
    assert rows_of(top_k(df, 1, F.desc("n"), "id"), "position", "id") == [(1, "a")]
    assert rows_of(top_k_per_group(df, ["team"], 1, F.desc("n"), "id"), "id") == [
        ("a",),
        ("c",),
    ]


def test_upsert_replaces_all_matching_rows_with_latest_update(spark):
    schema = "version int, id string, text string"
    target = literal_rows(spark, [(0, "a", "x"), (0, "a", "y"), (0, None, "z")], schema)
    updates = literal_rows(
        spark, [(2, "a", None), (1, "a", "old"), (None, "b", "new")], schema
    )
    merged = upsert(target, latest_per_key(updates, ["id"], ["version"]), ["id"])
    assert rows_of(merged) == [(None, "b", "new"), (0, None, "z"), (2, "a", None)]


def test_removes_duplicates_within_and_across_arrow_batches(spark):
    key = F.when(F.col("id") % 3 > 0, F.col("id") % 7)
    df = spark.range(50_000, numPartitions=2).select(
        key.alias("key"), (key * 2).alias("value")
    )
    assert_same_rows(deduplicate_stream(df, "key"), df.distinct())
