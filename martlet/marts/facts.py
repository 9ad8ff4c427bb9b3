"""The four fact tables. Each keeps every source row; data quality checks report invalid ones."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.functions.commerce import (
    has_text,
    installment_flag,
    item_total,
    on_time_flag,
    review_sentiment,
    surrogate_key,
)
from martlet.functions.measures import zero_fill
from martlet.functions.time import elapsed_days, elapsed_hours
from martlet.operators.skew import split_hot_keys
from martlet.schemas import APPROVAL_TS, DELIVERY_TS, ESTIMATED_DELIVERY_TS, PURCHASE_TS

ORDER_HEADER = ("customer_id", "order_status", PURCHASE_TS)

# Orders with up to roughly this many lines use `collect_set` to count distinct ids.
LARGE_ORDER_LINES = 20_000


def with_timing(orders: DataFrame) -> DataFrame:
    """Add approval time, delivery time, delay against the estimate and an on-time flag."""
    return orders.withColumns(
        {
            "hours_to_approval": elapsed_hours(PURCHASE_TS, APPROVAL_TS),
            "days_to_delivery": elapsed_days(PURCHASE_TS, DELIVERY_TS),
            "days_late_vs_estimate": elapsed_days(ESTIMATED_DELIVERY_TS, DELIVERY_TS),
            "delivered_on_time": on_time_flag(DELIVERY_TS, ESTIMATED_DELIVERY_TS),
        }
    )


def with_item_total(items: DataFrame) -> DataFrame:
    return items.withColumn("item_total", item_total("price", "freight_value"))


def order_item_totals(
    items: DataFrame, large_order: int = LARGE_ORDER_LINES
) -> DataFrame:
    """Aggregate line count, distinct product and seller counts, price and freight per order.

    Two `count_distinct` aggregates triple the shuffled rows and add a second shuffle, whereas
    `collect_set` needs one small shuffle. Only orders with more than `large_order` lines therefore
    use `count_distinct`. Pass 0 to use it for all orders and skip the hot key detection scan.
    """

    def aggregate_items(
        df: DataFrame, count_distinct: Callable[[str], Column]
    ) -> DataFrame:
        return df.groupBy("order_id").agg(
            F.count("*").alias("item_count"),
            count_distinct("product_id").cast("long").alias("distinct_product_count"),
            count_distinct("seller_id").cast("long").alias("distinct_seller_count"),
            F.sum("price").alias("items_subtotal"),
            F.sum("freight_value").alias("freight_total"),
        )

    if large_order == 0:
        return aggregate_items(items, F.count_distinct)
    return split_hot_keys(
        items,
        ["order_id"],
        ordinary=lambda df: aggregate_items(
            df, lambda column: F.size(F.collect_set(column))
        ),
        # Spark 4.1 can plan a join incorrectly on the union of two co-partitioned inputs.
        hot=lambda df: aggregate_items(df, F.count_distinct).hint("rebalance"),
        max_rows=large_order,
    )


def order_payment_totals(payments: DataFrame) -> DataFrame:
    """Aggregate payment count, payment total and maximum installments per order."""
    return payments.groupBy("order_id").agg(
        F.count("*").alias("payment_count"),
        F.sum("payment_value").alias("payment_total"),
        F.max("payment_installments").alias("max_installments"),
    )


def order_review_summary(reviews: DataFrame) -> DataFrame:
    """Aggregate average score, maximum score and review count per order.

    Despite its name, `latest_review_score` is the highest score, not the most recent one.
    """
    return reviews.groupBy("order_id").agg(
        F.avg("review_score").alias("avg_review_score"),
        F.max("review_score").alias("latest_review_score"),
        F.count("*").alias("review_count"),
    )


def join_order_rollups(orders: DataFrame, *rollups: DataFrame) -> DataFrame:
    """Left join per-order aggregates. Unmatched orders get 0 for counts and null for the rest.

    Aggregating before the join prevents fan-out between child tables, reduces skewed orders to
    one row, and lets all joins reuse the same partitioning by `order_id`.
    """
    for rollup in rollups:
        orders = orders.join(rollup, "order_id", "left")
    count_cols = [
        name for rollup in rollups for name in rollup.columns if name.endswith("_count")
    ]
    return orders.withColumns({name: zero_fill(name) for name in count_cols})


def with_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Add only the payment columns of `fct_orders` to the orders."""
    return join_order_rollups(orders, order_payment_totals(payments))


def join_order_header(
    child_df: DataFrame, orders: DataFrame, *columns: str
) -> DataFrame:
    """Left join order columns onto a child table. Orphan rows are kept, with nulls."""
    return child_df.join(orders.select("order_id", *columns), "order_id", "left")


def fct_orders(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
    large_order: int = LARGE_ORDER_LINES,
) -> DataFrame:
    """Return one row per order, with timing columns and item, payment and review aggregates."""
    return join_order_rollups(
        with_timing(orders),
        order_item_totals(items, large_order),
        order_payment_totals(payments),
        order_review_summary(reviews),
    )


def fct_order_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per order line, with a surrogate key, order header and item total."""
    return join_order_header(with_item_total(items), orders, *ORDER_HEADER).select(
        surrogate_key("order_id", "order_item_id").alias("order_item_key"),
        "order_id",
        "order_item_id",
        "customer_id",
        "product_id",
        "seller_id",
        "order_status",
        PURCHASE_TS,
        "shipping_limit_ts",
        "price",
        "freight_value",
        "item_total",
    )


def fct_payments(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per payment, with a surrogate key, order header and installment flag."""
    return join_order_header(payments, orders, *ORDER_HEADER).select(
        surrogate_key("order_id", "payment_sequential").alias("payment_key"),
        "order_id",
        "payment_sequential",
        *ORDER_HEADER,
        "payment_type",
        "payment_installments",
        "payment_value",
        installment_flag("payment_installments").alias("is_installment_plan"),
    )


def with_review_labels(reviews: DataFrame) -> DataFrame:
    """Add the `fct_reviews` columns that do not require a join to orders."""
    return reviews.withColumns(
        {
            "review_key": surrogate_key("review_id", "order_id"),
            "review_sentiment": review_sentiment("review_score"),
            "has_comment_title": has_text("review_comment_title"),
            "hours_to_response": elapsed_hours(
                "review_creation_ts", "review_answer_ts"
            ),
        }
    )


def fct_reviews(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per review and order, with sentiment and days from delivery to review."""
    header = ("customer_id", "order_status")
    return with_review_labels(
        join_order_header(reviews, orders, *header, DELIVERY_TS)
    ).select(
        "review_key",
        "review_id",
        "order_id",
        *header,
        "review_score",
        "review_sentiment",
        "review_comment_title",
        "has_comment_title",
        "review_creation_ts",
        "review_answer_ts",
        "hours_to_response",
        elapsed_days(DELIVERY_TS, "review_creation_ts").alias("days_after_delivery"),
    )
