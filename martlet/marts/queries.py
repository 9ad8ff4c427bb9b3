"""Queries that build the marts and their intermediate datasets from a directory of input tables.

Marts are written to the warehouse and returned as stored.
"""

from pyspark.sql import DataFrame, SparkSession

from martlet.marts import facts, selections
from martlet.marts.catalog import MARTS, prunable_marts
from martlet.sources.raw import RawData
from martlet.sources.warehouse import Warehouse


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension, with one row per customer record.

    Each order has its own record, which holds the shipping address. To count unique customers, use
    `dim_customers_unique`.
    """
    return _stored_mart(spark, data_dir, "dim_customers")


def dim_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the seller dimension.

    One row per seller with its address, including sellers with no sales.
    """
    return _stored_mart(spark, data_dir, "dim_sellers")


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension, with display categories and volume.

    A lookup table maps manually entered categories to standard reporting labels. Unmapped
    categories default to 'Unknown'.
    """
    return _stored_mart(spark, data_dir, "dim_products")


def dim_customers_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build customer profiles with order counts, spend, days active and latest location.

    One row per unique customer with an order of any status. Use this table for lifetime value and
    repeat purchase analysis.
    """
    profiles = prunable_marts(RawData(spark, data_dir))("dim_customers_unique")
    return Warehouse.fresh(spark, "dim_customers_unique").store(
        "dim_customers_unique", profiles
    )


def fct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order fact table, with timing and item, payment and review aggregates.

    One row per order. Both dashboards read from it to avoid joining the child tables.
    """
    return _stored_mart(spark, data_dir, "fct_orders")


def fct_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order line fact table.

    One row per unit sold, with order header columns, for reporting revenue by product or seller.
    """
    return _stored_mart(spark, data_dir, "fct_order_items")


def fct_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the payment fact table.

    One row per payment, with order header columns and an installment flag.
    """
    return _stored_mart(spark, data_dir, "fct_payments")


def fct_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the review fact table.

    One row per review and order, with sentiment, response time and days from delivery to review.
    """
    return _stored_mart(spark, data_dir, "fct_reviews")


def order_item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item totals per order id, including ids missing from the orders table."""
    return facts.order_item_totals(RawData(spark, data_dir).items)


def order_payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment totals per order id, including ids missing from the orders table."""
    return facts.order_payment_totals(RawData(spark, data_dir).payments)


def order_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review scores per order id, including ids missing from the orders table."""
    return facts.order_review_summary(RawData(spark, data_dir).reviews)


def billable_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders included in monthly revenue, with their payment totals."""
    raw = RawData(spark, data_dir)
    orders = selections.billable_orders(facts.with_payments(raw.orders, raw.payments))
    return orders.select("order_id", *facts.ORDER_HEADER, "payment_total")


def _stored_mart(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return Warehouse.fresh(spark, name).store(
        name, MARTS[name].plan(RawData(spark, data_dir).read)
    )
