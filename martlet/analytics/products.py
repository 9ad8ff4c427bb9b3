"""Product revenue rankings and market basket analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.functions.measures import money_total, ratio
from martlet.operators.components import connected_components
from martlet.operators.cooccurrence import connecting_pairs, repeated_pairs
from martlet.operators.pagerank import pagerank
from martlet.operators.ranking import POSITION, top_k_per_group
from martlet.operators.running import RunningSum, row_number, running
from martlet.operators.skew import as_lookup
from martlet.sources.scratch import materialize

CLASS_A_PERCENT, CLASS_B_PERCENT = 80, 95


def product_sales(lines: DataFrame) -> DataFrame:
    """Aggregate units and revenue per product sold, including those missing from the catalog."""
    return (
        lines.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count("*").alias("units"), money_total("item_total").alias("revenue"))
    )


def top_products_per_category(
    lines: DataFrame, products: DataFrame, limit: int = 5
) -> DataFrame:
    """Return each category's top products by revenue, with their share of category revenue."""
    sales = materialize(
        product_sales(lines)
        .join(products.select("product_id", "product_category"), "product_id")
        .groupBy("product_category", "product_id")
        .agg(F.sum("units").alias("units"), money_total("revenue").alias("revenue"))
    )
    totals = sales.groupBy("product_category").agg(
        F.sum("revenue").alias("category_revenue")
    )
    top_products = top_k_per_group(
        sales, ["product_category"], limit, F.desc("revenue"), "product_id"
    )
    return top_products.join(totals, "product_category").select(
        "product_category",
        POSITION,
        "product_id",
        "units",
        "revenue",
        ratio("revenue", "category_revenue").alias("category_share"),
    )


def product_abc_classes(lines: DataFrame) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by cumulative revenue share.

    A product is 'A' if higher-ranked products total under 80% of revenue, 'B' under 95%, else 'C'.
    """
    sales = materialize(product_sales(lines).filter(F.col("revenue") > 0).drop("units"))
    ranked = running(
        sales,
        [],
        [-F.col("revenue"), "product_id"],
        {POSITION: row_number(), "revenue_so_far": RunningSum("revenue")},
    ).withColumn("all_revenue", sales.agg(F.sum("revenue")).scalar())
    preceding_revenue = F.col("revenue_so_far") - F.col("revenue")
    total = F.col("all_revenue")
    abc_class = (
        F.when(preceding_revenue * 100 < total * CLASS_A_PERCENT, "A")
        .when(preceding_revenue * 100 < total * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        POSITION,
        "revenue",
        ratio("revenue_so_far", total).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with confidence and lift."""
    basket_items = _basket_items(lines)
    basket_count = basket_items.agg(F.count_distinct("basket")).scalar()
    support = as_lookup(basket_items.groupBy("item").agg(F.count_distinct("basket")))
    confidence = ratio("pair_orders", "orders_a")
    return (
        repeated_pairs(basket_items)
        .toDF("product_a", "product_b", "pair_orders")
        .join(support.toDF("product_a", "orders_a"), "product_a")
        .join(support.toDF("product_b", "orders_b"), "product_b")
        .select(
            "product_a",
            "product_b",
            "pair_orders",
            "orders_a",
            "orders_b",
            confidence.alias("confidence"),
            (confidence / ratio("orders_b", basket_count)).alias("lift"),
        )
    )


def product_affinity_groups(lines: DataFrame) -> DataFrame:
    """Group products by connected component in the graph of repeated co-purchases.

    The group id is the smallest `product_id` in the group. Isolated products form singleton groups.
    """
    basket_items = _basket_items(lines)
    edges = materialize(connecting_pairs(basket_items).toDF("a", "b"))
    product_components = materialize(
        basket_items.select(F.col("item").alias("node"))
        .distinct()
        .join(connected_components(edges), "node", "left")
        .select("node", F.coalesce("component", "node"))
        .toDF("product_id", "component")
    )
    groups = product_components.groupBy("component").agg(
        F.min("product_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return product_components.join(as_lookup(groups), "component").drop("component")


def product_centrality(lines: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute product PageRank over the graph of repeated co-purchases. Scores sum to 1."""
    edges = materialize(repeated_pairs(_basket_items(lines)).toDF("a", "b", "weight"))
    return pagerank(edges, iterations).withColumnRenamed("node", "product_id")


def _basket_items(lines: DataFrame) -> DataFrame:
    items = lines.select(
        F.col("order_id").alias("basket"), F.col("product_id").alias("item")
    )
    return items.filter(F.col("item").isNotNull())
