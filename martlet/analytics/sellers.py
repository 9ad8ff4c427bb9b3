"""Seller delivery performance and revenue concentration."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions.commerce import is_timed_delivery
from martlet.functions.measures import boolean_rate, money_total, ratio, zero_fill
from martlet.functions.time import days
from martlet.marts.facts import join_order_header, order_review_summary, with_timing
from martlet.marts.selections import deliveries, with_known_state
from martlet.operators.running import RunningSum, running
from martlet.schemas import DELIVERY_TS, CARRIER_HANDOVER_TS, PURCHASE_TS
from martlet.sources.scratch import cached, materialize, materialize_small

CELLS_PER_TASK = 1_000_000


def order_seller_pairs(lines: DataFrame) -> DataFrame:
    """Return distinct (order_id, seller_id) pairs, excluding null sellers."""
    return (
        lines.filter(F.col("seller_id").isNotNull())
        .select("order_id", "seller_id")
        .distinct()
    )


def seller_scorecard(
    sellers: DataFrame, lines: DataFrame, orders: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return sales, on-time rate, late handover rate and average review score for every seller.

    Handover deadlines are set and evaluated per order line. On-time delivery and reviews are
    order-level metrics, so an order counts once for each of its sellers.
    """
    is_on_time = F.when(is_timed_delivery(), F.col("delivered_on_time"))
    order_headers = with_timing(orders).withColumn("on_time", is_on_time)
    is_late_handover = F.col(CARRIER_HANDOVER_TS) > F.col("shipping_limit_ts")
    seller_metrics = (
        join_order_header(lines, order_headers, CARRIER_HANDOVER_TS, "on_time")
        .groupBy("order_id", "seller_id", "on_time")
        .agg(
            F.count("*").alias("lines"),
            F.sum("item_total").alias("revenue"),
            F.count(is_late_handover).alias("deadlines"),
            F.count_if(is_late_handover).alias("missed"),
        )
        .join(order_review_summary(reviews), "order_id", "left")
        .groupBy("seller_id")
        .agg(
            F.sum("lines").alias("lines"),
            F.count("*").alias("orders"),
            money_total("revenue").alias("revenue"),
            boolean_rate("on_time").alias("on_time_rate"),
            ratio(F.sum("missed"), F.sum("deadlines")).alias("late_handover_rate"),
            F.avg("avg_review_score").alias("avg_review_score"),
        )
    )
    return sellers.join(seller_metrics, "seller_id", "left").select(
        "seller_id",
        "seller_state",
        *(zero_fill(name).alias(name) for name in ("lines", "orders", "revenue")),
        "on_time_rate",
        "late_handover_rate",
        "avg_review_score",
    )


def seller_concentration(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return seller count, top seller share and revenue concentration per category.

    `effective_sellers` is the inverse Herfindahl index: the number of equal-sized sellers that
    would give the same concentration. Only sellers with positive revenue in the category count.
    """
    seller_revenue = F.col("earned")
    category_revenue = F.sum("earned")
    return (
        lines.filter(F.col("seller_id").isNotNull())
        .join(products.select("product_id", "product_category"), "product_id")
        .groupBy("product_category", "seller_id")
        .agg(money_total("item_total").alias("earned"))
        .filter(seller_revenue > 0)
        .groupBy("product_category")
        .agg(
            F.count("*").alias("sellers"),
            money_total(seller_revenue).alias("revenue"),
            F.min_by("seller_id", F.struct(-seller_revenue, "seller_id")).alias(
                "top_seller_id"
            ),
            ratio(F.max(seller_revenue), category_revenue).alias("top_seller_share"),
            ratio(category_revenue**2, F.sum(seller_revenue**2)).alias(
                "effective_sellers"
            ),
        )
    )


def seller_track_record(
    lines: DataFrame, orders: DataFrame, lookback_days: int = 90
) -> DataFrame:
    """Return each seller's delivery metrics over the lookback window before each purchase.

    A range join of purchases to deliveries would be quadratic per seller. Instead, each delivery
    increments a running count and decrements it `lookback_days` later, and the count is read at
    each purchase. Purchases sort first on ties, so the window is start-inclusive and end-exclusive.
    """
    delivery_outcomes = with_timing(
        orders.filter(F.col(PURCHASE_TS).isNotNull())
    ).select(
        "order_id",
        PURCHASE_TS,
        F.when(is_timed_delivery(), F.col(DELIVERY_TS)).alias(DELIVERY_TS),
        "delivered_on_time",
    )
    event_structs = [
        _event_struct(F.col(PURCHASE_TS), 0),
        _event_struct(F.col(DELIVERY_TS), 1),
        _event_struct(F.col(DELIVERY_TS) + days(lookback_days), -1),
    ]
    events = (
        materialize(order_seller_pairs(lines).join(delivery_outcomes, "order_id"))
        .select(
            "seller_id",
            "order_id",
            "delivered_on_time",
            F.inline(F.array(*event_structs)),
        )
        .filter(F.col("moment").isNotNull())
    )
    delta = F.col("step")
    measures = {
        "prior_deliveries": RunningSum(delta),
        "prior_on_time": RunningSum(F.when(F.col("delivered_on_time"), delta)),
    }
    running_counts = running(
        events, ["seller_id"], ["moment", F.abs(delta), "order_id"], measures
    )
    return running_counts.filter(delta == 0).select(
        "order_id",
        "seller_id",
        "prior_deliveries",
        "prior_on_time",
        ratio("prior_on_time", "prior_deliveries").alias("prior_on_time_rate"),
    )


def seller_delay_effects(
    lines: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    n_iter: int = 10,
    shrinkage: int = 10,
) -> DataFrame:
    """Estimate the days each seller adds to delivery time, controlling for destination state.

    Seller and state effects are fitted alternately (backfitting). Both are shrunk toward 0 as if
    there were `shrinkage` extra average deliveries, so outliers don't dominate low-volume sellers.
    The fit only needs totals per seller and state. These are partitioned by seller once, so each
    iteration shuffles just one row per task and state.
    """
    totals = materialize(
        order_seller_pairs(lines)
        .join(with_known_state(deliveries(orders), customers), "order_id")
        .groupBy("seller_id", "customer_state")
        .agg(F.count("*").alias("orders"), F.sum("days_to_delivery").alias("days"))
    )
    mean_days, row_count = totals.agg(
        ratio(F.sum("days"), F.sum("orders")), F.count("*")
    ).first()
    # Spark does not coalesce small cached partitions, so each would add overhead per iteration.
    num_tasks = max(
        row_count // CELLS_PER_TASK, totals.sparkSession.sparkContext.defaultParallelism
    )

    def sum_residuals(other_effect_col: str) -> Column:
        return F.sum(
            F.col("days") - F.col("orders") * (F.col(other_effect_col) + mean_days)
        )

    window = Window.partitionBy("seller_id")
    weight = F.sum("orders")
    seller_effect = sum_residuals("state_effect").over(window) / (
        weight.over(window) + shrinkage
    )
    state_effect = sum_residuals("seller_effect") / (weight + shrinkage)

    states = (
        totals.select("customer_state")
        .distinct()
        .withColumn("state_effect", F.lit(0.0))
    )
    states = materialize_small(states)
    partitioned = totals.repartition(num_tasks, "seller_id").sortWithinPartitions(
        "seller_id"
    )
    with cached(partitioned):
        # The final iteration only fits seller effects, so it skips the state update.
        for _ in range(n_iter - 1):
            states = materialize_small(
                partitioned.join(states, "customer_state")
                .withColumn("seller_effect", seller_effect)
                .groupBy("customer_state")
                .agg(state_effect.alias("state_effect"))
            )
    with_state_effects = totals.join(states, "customer_state")
    return with_state_effects.groupBy("seller_id").agg(
        weight.alias("orders"),
        (F.sum("days") / weight).alias("avg_days"),
        (sum_residuals("state_effect") / (weight + shrinkage)).alias("delay_effect"),
    )


def _event_struct(event_ts: Column, delta: int) -> Column:
    return F.struct(event_ts.alias("moment"), F.lit(delta).alias("step"))
