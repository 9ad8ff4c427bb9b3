"""Dashboard reports computed directly from an input directory, reading only the required tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.marts import dimensions, facts
from martlet.marts.selections import deliveries, with_known_state
from martlet.reports import delivery, executive
from martlet.sources.raw import RawData


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, revenue, order value, on-time rate and review score for delivered orders.

    One row, for the executive dashboard tiles. Revenue is the sum of payments for these orders.
    """
    raw = RawData(spark, data_dir)
    order_facts = facts.join_order_rollups(
        facts.with_timing(raw.orders),
        facts.order_payment_totals(raw.payments),
        facts.order_review_summary(raw.reviews),
    )
    return executive.executive_kpis(order_facts)


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate billable orders and their revenue by purchase month.

    An order is billable unless it is canceled or has no purchase date. Revenue is total payments.
    """
    raw = RawData(spark, data_dir)
    return executive.monthly_revenue(facts.with_payments(raw.orders, raw.payments))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten product categories by line item revenue.

    Revenue here is price plus freight for line items with a known product, regardless of status.
    """
    raw = RawData(spark, data_dir)
    products = dimensions.dim_products(raw.products, raw.category_map)
    return executive.top_categories(facts.with_item_total(raw.items), products)


def state_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and revenue by customer state.

    Sorted by order count, descending. Includes orders of any status; revenue is total payments.
    """
    raw = RawData(spark, data_dir)
    return executive.state_orders(
        facts.with_payments(raw.orders, raw.payments), raw.customers
    )


def leading_state_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state with the most orders and its share of orders with a known state.

    One row, which shows how much the business depends on a single region.
    """
    raw = RawData(spark, data_dir)
    by_state = with_known_state(raw.orders, raw.customers).groupBy("customer_state")
    return executive.leading_state_share(by_state.agg(F.count("*").alias("orders")))


def delivered_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort of delivered orders used by all delivery reports.

    One row per delivered order with purchase and delivery timestamps, for drill-down analysis.
    """
    raw = RawData(spark, data_dir)
    return delivery.delivered_cohort(raw.orders, raw.customers)


def delivery_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headline delivery KPIs, including the exact median delivery time.

    One row, for the delivery dashboard tiles.
    """
    return delivery.delivery_kpis(deliveries(RawData(spark, data_dir).orders))


def late_shipment_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, percentage and average delay of late deliveries.

    One row. A delivery is late if it arrived after its estimate, by any margin.
    """
    return delivery.late_shipment_kpis(deliveries(RawData(spark, data_dir).orders))


def delivery_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of delivery times up to 60 days, in one-day bins.

    Empty bins are omitted. `delivery_tail` counts the slower deliveries.
    """
    return delivery.delivery_histogram(deliveries(RawData(spark, data_dir).orders))


def delivery_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries that took more than 60 days.

    One row, covering the orders excluded from the histogram.
    """
    return delivery.delivery_tail(deliveries(RawData(spark, data_dir).orders))


def state_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 15 highest-volume states by on-time percentage.

    The lowest comes first. Low-volume states are excluded because their rates are noisy.
    """
    return delivery.state_on_time(delivered_cohort(spark, data_dir))


def state_delivery_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 15 highest-volume states by mean delivery time.

    The slowest comes first. The states are the same as in `state_on_time`.
    """
    return delivery.state_delivery_days(delivered_cohort(spark, data_dir))


def lateness_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries in six lateness buckets.

    Includes every bucket, even empty ones, to distinguish minor delays from severe ones.
    """
    return delivery.lateness_buckets(deliveries(RawData(spark, data_dir).orders))


def worst_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 sellers with the lowest on-time rates and at least 50 delivered orders.

    Use this to prioritize seller follow-up. The minimum filters out noisy rates from small samples.
    """
    raw = RawData(spark, data_dir)
    return delivery.worst_sellers(raw.items, deliveries(raw.orders))
