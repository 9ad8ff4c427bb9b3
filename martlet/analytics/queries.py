"""Entry points that run each analysis directly on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from martlet.analytics import (
    customers,
    fulfilment,
    geography,
    loyalty,
    products,
    revenue,
    reviews,
    sellers,
    sketches,
)
from martlet.marts.dimensions import dim_products
from martlet.marts.facts import with_item_total, with_payments
from martlet.marts.selections import deliveries, paid_purchases, purchases
from martlet.reports.delivery import delivered_cohort
from martlet.sources.raw import RawData
from martlet.sources.scratch import materialize
from martlet.sources.warehouse import Warehouse


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly retention rate of each first-purchase cohort.

    Returns one row per cohort and active month, for comparing older and newer cohorts.
    """
    raw = RawData(spark, data_dir)
    return customers.cohort_retention(purchases(raw.orders, raw.customers))


def cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative revenue per customer for each first-purchase cohort.

    Returns one row per cohort and month offset, showing when acquisition cost is paid back.
    """
    return customers.cohort_lifetime_value(_load_paid_purchases(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer on recency, frequency and monetary value (RFM).

    Scores range from 1 to 5, with 5 for the top quintile. Useful for campaign targeting.
    """
    return customers.customer_rfm(_load_paid_purchases(spark, data_dir))


def repeat_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's orders and compute the gaps between them.

    The gaps indicate when to send a purchase reminder.
    """
    return customers.repeat_purchase_gaps(_load_paid_purchases(spark, data_dir))


def customer_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and lapsed customers per month.

    Separates growth driven by acquisition from growth driven by retention.
    """
    raw = RawData(spark, data_dir)
    return loyalty.customer_growth(purchases(raw.orders, raw.customers))


def repeat_rate_by_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the repeat purchase rate by the lateness of each customer's first order.

    Returns six rows, one per lateness band, showing the impact of late delivery on repeat orders.
    """
    raw = RawData(spark, data_dir)
    return loyalty.repeat_rate_by_lateness(purchases(raw.orders, raw.customers))


def customer_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each customer's addresses with their validity periods.

    Supports point-in-time joins, so reports can use historical rather than current addresses.
    """
    raw = RawData(spark, data_dir)
    addresses = geography.customer_address_history(raw.orders, raw.customers)
    return Warehouse.fresh(spark, "addresses").store(
        "dim_customer_addresses", addresses
    )


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per state, with trailing 7-day and 28-day totals.

    Days without orders are zero-filled so that charts and trailing totals have no gaps.
    """
    raw = RawData(spark, data_dir)
    return revenue.daily_revenue_trend(
        with_payments(raw.orders, raw.payments), raw.customers
    )


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line revenue by month, state and category group, with all subtotals.

    Distinct order counts are non-additive, so each dashboard filter needs its own cube row.
    """
    raw = RawData(spark, data_dir)
    catalog = dim_products(raw.products, raw.category_map)
    return revenue.revenue_cube(
        with_item_total(raw.items), raw.orders, raw.customers, catalog
    )


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose month-over-month sales changes into volume, price and products gained or lost."""
    raw = RawData(spark, data_dir)
    catalog = dim_products(raw.products, raw.category_map)
    return revenue.revenue_bridge(raw.items, raw.orders, catalog)


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize monthly usage of each payment method.

    Returns one row per purchase month and method, with payment value share and installment usage.
    """
    raw = RawData(spark, data_dir)
    return revenue.payment_method_mix(raw.payments, raw.orders)


def installment_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the installments due in each month.

    Models cash flow by allocating each payment across its installment months, exact to the cent.
    """
    raw = RawData(spark, data_dir)
    return revenue.installment_schedule(raw.payments, raw.orders)


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue in each category.

    Their shares show whether a category's revenue is concentrated in a few products.
    """
    raw = RawData(spark, data_dir)
    catalog = dim_products(raw.products, raw.category_map)
    return products.top_products_per_category(with_item_total(raw.items), catalog)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes.

    Class A covers the first 80% of revenue and B the next 15%. Useful for prioritizing inventory.
    """
    return products.product_abc_classes(with_item_total(RawData(spark, data_dir).items))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-purchased product pairs for cross-selling.

    Returns one row per pair seen in at least two orders. Lift over 1 means more often than chance.
    """
    return products.products_bought_together(RawData(spark, data_dir).items)


def product_affinity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products connected by co-purchases, for bundling and stock placement.

    Returns one row per product sold. Two products are connected if they share at least two orders.
    """
    return products.product_affinity_groups(RawData(spark, data_dir).items)


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's centrality in the co-purchase graph.

    Products with a high PageRank drive sales of other products and should be kept in stock.
    """
    return products.product_centrality(RawData(spark, data_dir).items)


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales, on-time performance and reviews in one row per seller.

    Includes sellers with no sales, so it can serve as the basis for seller evaluations.
    """
    raw = RawData(spark, data_dir)
    lines = with_item_total(raw.items)
    return sellers.seller_scorecard(raw.sellers, lines, raw.orders, raw.reviews)


def seller_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure revenue concentration among the sellers in each category."""
    raw = RawData(spark, data_dir)
    catalog = dim_products(raw.products, raw.category_map)
    return sellers.seller_concentration(with_item_total(raw.items), catalog)


def seller_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every order, its sellers' deliveries in the 90 days before it.

    It holds only what was known at the purchase, so it can be used to judge or train predictions.
    """
    raw = RawData(spark, data_dir)
    return sellers.seller_track_record(raw.items, raw.orders)


def seller_delay_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each seller's effect on delivery delays, controlling for destination state.

    This avoids penalizing sellers whose customers live far away.
    """
    raw = RawData(spark, data_dir)
    return sellers.seller_delay_effects(raw.items, raw.orders, raw.customers)


def fulfilment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order count and median duration of each fulfilment stage by purchase month.

    The medians show whether a delay arises at approval, with the seller or with the carrier.
    """
    return fulfilment.fulfilment_funnel(RawData(spark, data_dir).orders)


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open and overdue orders per day.

    Shows how the backlog grows after a sales event and how quickly it clears.
    """
    return fulfilment.open_order_backlog(RawData(spark, data_dir).orders)


def delivery_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of orders delivered within N days by state, accounting for open orders."""
    raw = RawData(spark, data_dir)
    return fulfilment.delivery_curves(raw.orders, raw.customers)


def order_activity_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine order milestones and review events into a single event log.

    Returns one row per event, in the format that timelines and process mining tools expect.
    """
    raw = RawData(spark, data_dir)
    return fulfilment.order_activity_log(raw.orders, raw.reviews)


def review_score_by_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review scores by lateness band.

    Returns six rows, showing how many days of delay customers tolerate.
    """
    raw = RawData(spark, data_dir)
    return reviews.review_score_by_lateness(deliveries(raw.orders), raw.reviews)


def review_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly review volume, sentiment and response time.

    Returns one row per month in which a review was written.
    """
    return reviews.review_sentiment_trend(RawData(spark, data_dir).reviews)


def zip_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the location dimension, with one row per zip prefix.

    The source has many noisy points per prefix, so joining it directly would cause fan-out.
    """
    geolocation = RawData(spark, data_dir).geolocation
    return geography.store_zip_locations(
        geolocation, Warehouse.fresh(spark, "locations")
    )


def delivery_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate freight, delivery time and on-time rate in 250 km distance bands.

    Distance is measured between the seller and customer zip prefixes.
    """
    raw = RawData(spark, data_dir)
    locations = materialize(geography.zip_locations(raw.geolocation))
    return geography.delivery_by_distance(
        raw.items, raw.orders, raw.customers, raw.sellers, locations
    )


def shipping_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, freight and delivery times by seller state and customer state.

    The median and 90th percentile help set delivery estimates for each lane.
    """
    raw = RawData(spark, data_dir)
    return geography.shipping_lanes(raw.items, raw.orders, raw.customers, raw.sellers)


def approx_delivery_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail delivery times, per state and overall.

    Requires a single pass over the orders, whereas exact percentiles take several.
    """
    raw = RawData(spark, data_dir)
    return sketches.approx_delivery_quantiles(
        delivered_cohort(raw.orders, raw.customers)
    )


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active customers from persisted monthly sketches.

    Returns monthly, trailing-year and cumulative counts.
    """
    raw = RawData(spark, data_dir)
    monthly = sketches.monthly_customer_sketches(purchases(raw.orders, raw.customers))
    stored_sketches = Warehouse.fresh(spark, "sketches").store(
        "customer_sketches", monthly
    )
    return sketches.approx_distinct_customers(stored_sketches)


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sellers and products that account for a large share of order lines.

    These hot keys are both critical to the business and a source of join skew.
    """
    return sketches.approx_heavy_hitters(RawData(spark, data_dir).items)


def _load_paid_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawData(spark, data_dir)
    return paid_purchases(raw.orders, raw.customers, raw.payments)
