"""Executive overview reports.

Each report defines revenue differently, so their totals may not match: payments for delivered
orders, billable orders or orders with a known state, or price plus freight for all line items.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.functions.commerce import DELIVERED, has_status
from martlet.functions.measures import boolean_rate, money_total, ratio, share_of_total
from martlet.functions.time import month_start
from martlet.marts.selections import billable_orders, with_known_state
from martlet.operators.ranking import top_k, with_positions
from martlet.schemas import PURCHASE_TS


def executive_kpis(order_facts: DataFrame) -> DataFrame:
    """Return one row of headline KPIs for delivered orders.

    `total_customers` counts customer records, so a repeat customer counts once per order. Order
    value and review score are averaged over the orders that have a payment or a score, respectively.
    """
    return order_facts.filter(has_status(DELIVERED)).agg(
        F.count("*").alias("total_orders"),
        F.count_distinct("customer_id").alias("total_customers"),
        money_total("payment_total").alias("total_revenue"),
        ratio(F.sum("payment_total"), F.count("payment_total")).alias(
            "avg_order_value"
        ),
        boolean_rate("delivered_on_time").alias("on_time_rate"),
        F.avg("days_to_delivery").alias("avg_days_to_delivery"),
        F.avg("avg_review_score").alias("avg_review_score"),
    )


def monthly_revenue(order_facts: DataFrame) -> DataFrame:
    """Aggregate billable orders and payments by purchase month, omitting months without orders."""
    monthly_totals = (
        billable_orders(order_facts)
        .groupBy(month_start(PURCHASE_TS).alias("month"))
        .agg(
            F.count("*").alias("orders"), money_total("payment_total").alias("revenue")
        )
    )
    return with_positions(monthly_totals, "month")


def top_categories(
    order_items: DataFrame, products: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top categories by revenue, over all line items with a known product."""
    category_columns = ("product_category", "category_group")
    category_totals = (
        order_items.join(products.select("product_id", *category_columns), "product_id")
        .groupBy(*category_columns)
        .agg(
            F.count_distinct("order_id").alias("orders"),
            money_total("item_total").alias("revenue"),
        )
    )
    return top_k(category_totals, limit, F.desc("revenue"), *category_columns)


def state_orders(order_facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate orders of any status and their payments by customer state, highest volume first."""
    state_totals = (
        with_known_state(order_facts, customers)
        .groupBy("customer_state")
        .agg(
            F.count("*").alias("orders"), money_total("payment_total").alias("revenue")
        )
    )
    return with_positions(state_totals, F.desc("orders"), "customer_state")


def leading_state_share(state_totals: DataFrame) -> DataFrame:
    """Return the top state and its percentage of all orders, given `orders` per `customer_state`."""
    share_pct = share_of_total("orders") * 100
    state_shares = state_totals.select(
        "customer_state", "orders", share_pct.alias("share_pct")
    )
    return state_shares.orderBy(F.desc("orders"), "customer_state").limit(1)
