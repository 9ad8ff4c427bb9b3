"""Recommend products based on co-purchases and overall popularity.

The anchor of an order or a customer's history is its product with the most buyers. Each product has
a candidate list of co-purchased products, ranked by frequency and counting only pairs that include
the order's anchor. A catalog-wide list ranks products by buyer count. Customers are recommended the
top products they have not purchased from their anchor's list and the catalog-wide list.

An order of n products adds 2(n - 1) candidate entries, and the top k for a customer with n products
are within the first n + k of a list. The cost is therefore linear without pruning any product.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.marts.selections import PERSON
from martlet.operators.ranking import POSITION, top_k_per_group
from martlet.operators.running import row_number, running
from martlet.operators.skew import HOT_KEY_ROWS, as_lookup, salted_join
from martlet.sources.scratch import materialize

# Pseudo-count added to a product's buyer count to shrink the co-purchase scores of rare products.
SHRINKAGE = 5

# Candidate lists are paginated. The first page covers customers with up to this many purchases.
MAX_SHORT_HISTORY = 50
CANDIDATE_LIST_KEY = ["is_catalog", "anchor"]


def recommend_products(
    purchases: DataFrame,
    items: DataFrame,
    k: int = 10,
    short_history: int = MAX_SHORT_HISTORY,
) -> DataFrame:
    """Return the top `k` products per customer, among those only other customers have purchased.

    `score` estimates the share of comparable purchases that include the product. `short_history`
    only selects the execution strategy for each customer and does not affect the result.
    """
    baskets = items.select("order_id", "product_id").dropna().distinct()
    history = materialize(
        baskets.join(purchases.select("order_id", PERSON), "order_id")
    )
    buyer_counts = materialize(
        history.groupBy("product_id").agg(F.count_distinct(PERSON).alias("buyers"))
    )

    page_size = short_history + k
    scored = materialize(
        _score_co_purchases(history, buyer_counts).unionByName(
            _score_best_sellers(buyer_counts)
        )
    )
    ranked = running(
        scored,
        CANDIDATE_LIST_KEY,
        [-F.col("score"), "product_id"],
        {"place": row_number()},
    )
    candidates = materialize(ranked.withColumn("page", _page_index("place", page_size)))

    heavy_buyers = materialize(
        history.groupBy(PERSON).count().filter(F.col("count") > short_history)
    )
    short_histories, long_histories = (
        history.join(heavy_buyers, PERSON, how).join(buyer_counts, "product_id")
        for how in ("left_anti", "left_semi")
    )
    recs = _recommend_from_first_pages(short_histories, candidates, k)
    return recs.unionByName(
        _recommend_from_all_pages(long_histories, candidates, k, page_size)
    )


def _anchor_product() -> Column:
    return F.max(F.struct("buyers", "product_id"))


def _page_index(rank_col: str, page_size: int) -> Column:
    return F.floor((F.col(rank_col) - 1) / page_size)


def _score_co_purchases(history: DataFrame, buyer_counts: DataFrame) -> DataFrame:
    """Score each product's candidates by smoothed co-purchase rate."""
    history_with_counts = history.join(buyer_counts, "product_id")
    order_anchors = as_lookup(
        history_with_counts.groupBy("order_id").agg(_anchor_product().alias("top"))
    )
    product = F.struct("buyers", "product_id")
    anchor = F.col("top")
    return (
        history_with_counts.join(order_anchors, "order_id")
        .filter(product != anchor)
        .select(
            F.stack(F.lit(2), product, anchor, anchor, product).alias("owner", "entry")
        )
        .groupBy(F.col("owner.product_id").alias("anchor"), "entry.product_id")
        .agg((F.count("*") / (F.max("owner.buyers") + SHRINKAGE)).alias("score"))
        .withColumn("is_catalog", F.lit(False))
    )


def _score_best_sellers(buyer_counts: DataFrame) -> DataFrame:
    """Score the catalog-wide candidates by normalized buyer count."""
    return buyer_counts.select(
        F.lit("").alias("anchor"),
        "product_id",
        (F.col("buyers") / buyer_counts.agg(F.sum("buyers")).scalar()).alias("score"),
        F.lit(True).alias("is_catalog"),
    )


def _recommend_from_first_pages(
    history: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    """Recommend products for customers with short purchase histories.

    A customer's products and the first page of both candidate lists fit in a single row.
    """
    sorted_candidates = F.sort_array(
        F.collect_list(F.struct(-F.col("score"), "product_id", "score"))
    )
    first_pages = candidates.filter(F.col("page") == 0)
    catalog_page = first_pages.filter("is_catalog").agg(sorted_candidates).scalar()
    anchor_pages = (
        first_pages.filter(~F.col("is_catalog"))
        .groupBy("anchor")
        .agg(sorted_candidates.alias("own"))
    )

    truncated_pages = (
        F.slice(page, 1, F.size("owned") + k) for page in ("own", "catalog")
    )
    candidate_ids = F.col("offers.product_id")
    merged_candidates = F.col("offers")
    return (
        history.groupBy(PERSON)
        .agg(
            _anchor_product()["product_id"].alias("anchor"),
            F.collect_set("product_id").alias("owned"),
        )
        .join(as_lookup(anchor_pages), "anchor", "left")
        .withColumn("catalog", catalog_page)
        .withColumn(
            "offers",
            F.sort_array(F.flatten(F.array_compact(F.array(*truncated_pages)))),
        )
        .select(
            PERSON,
            merged_candidates,
            F.posexplode(F.slice(F.array_except(candidate_ids, "owned"), 1, k)),
        )
        .select(
            PERSON,
            (F.col("pos") + 1).alias(POSITION),
            F.col("col").alias("product_id"),
            merged_candidates[F.array_position(candidate_ids, F.col("col")) - 1][
                "score"
            ].alias("score"),
        )
    )


def _recommend_from_all_pages(
    history: DataFrame, candidates: DataFrame, k: int, page_size: int
) -> DataFrame:
    """Recommend products for purchase histories of any length.

    Uses one row per customer and product, so no single task has to hold a customer's full history.
    """
    max_rank = F.count_distinct("product_id") + k
    page_requests = (
        materialize(
            history.groupBy(PERSON).agg(
                _anchor_product().alias("top"), max_rank.alias("depth")
            )
        )
        .withColumn("is_catalog", F.explode(F.lit([False, True])))
        .withColumn(
            "anchor", F.when(F.col("is_catalog"), "").otherwise(F.col("top.product_id"))
        )
        .withColumn(
            "page", F.explode(F.sequence(F.lit(0), _page_index("depth", page_size)))
        )
    )
    customer_candidates = (
        salted_join(
            page_requests,
            candidates,
            [*CANDIDATE_LIST_KEY, "page"],
            HOT_KEY_ROWS // page_size,
        )
        .filter(F.col("place") <= F.col("depth"))
        .select(PERSON, "product_id", "score")
    )
    # Union in purchased products with a null score, so one shuffle deduplicates and excludes them.
    unpurchased = (
        customer_candidates.unionByName(
            history.select(PERSON, "product_id"), allowMissingColumns=True
        )
        .groupBy(PERSON, "product_id")
        .agg(
            F.max("score").alias("score"),
            F.bool_or(F.col("score").isNull()).alias("owned"),
        )
        .filter(~F.col("owned"))
    )
    top_products = top_k_per_group(
        unpurchased, [PERSON], k, F.desc("score"), "product_id"
    )
    return top_products.select(PERSON, POSITION, "product_id", "score")
