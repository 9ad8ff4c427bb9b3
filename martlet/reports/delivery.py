"""Delivery operations reports, all based on the same cohort of delivered orders."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions.measures import (
    boolean_rate,
    bucketize,
    percent,
    ratio,
    round_half_even,
    share_of_total,
    zero_fill,
)
from martlet.marts.selections import deliveries, with_customer
from martlet.operators.frames import literal_rows
from martlet.operators.percentiles import MEDIAN, agg_with_percentiles
from martlet.operators.ranking import POSITION, top_k, with_positions

# Lateness bucket labels and inclusive upper bounds in days. The last bucket is unbounded.
LATENESS_LABELS = (
    "On-time / early",
    "1–3 days late",
    "4–7 days late",
    "8–14 days late",
    "15–30 days late",
    "30+ days late",
)
LATENESS_BOUNDS = (0, 3, 7, 14, 30)
TAIL_AFTER_DAYS = 60


def delivered_cohort(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return delivered orders with their timing metrics and customer state, which may be null."""
    return with_customer(deliveries(orders), customers, "customer_state").select(
        "order_id",
        "customer_state",
        "hours_to_approval",
        "days_to_delivery",
        "days_late_vs_estimate",
        "delivered_on_time",
    )


def delivery_kpis(cohort: DataFrame) -> DataFrame:
    """Return one row: volume, on-time rate, mean and exact median delivery time, approval time."""
    kpis = agg_with_percentiles(
        cohort,
        [],
        {"median_days_to_delivery": ("days_to_delivery", MEDIAN)},
        F.count("*").alias("delivered_orders"),
        boolean_rate("delivered_on_time").alias("on_time_rate"),
        F.avg("days_to_delivery").alias("avg_days_to_delivery"),
        F.avg("hours_to_approval").alias("avg_hours_to_approval"),
    )
    return kpis.select(
        "delivered_orders",
        "on_time_rate",
        "avg_days_to_delivery",
        "median_days_to_delivery",
        "avg_hours_to_approval",
    )


def late_shipment_kpis(cohort: DataFrame) -> DataFrame:
    """Return one row with the count, percentage and average delay in days of late deliveries.

    A delivery without an estimate is neither late nor on time.
    """
    days_late = F.when(
        F.col("days_late_vs_estimate") > 0, F.col("days_late_vs_estimate")
    )
    return cohort.agg(
        F.count(days_late).alias("late_orders"),
        percent(F.count(days_late), F.count("*")).alias("late_pct"),
        F.avg(days_late).alias("avg_days_late"),
    )


def delivery_histogram(cohort: DataFrame, max_days: int = TAIL_AFTER_DAYS) -> DataFrame:
    """Count orders by delivery time in one-day bins. The last bin includes exactly `max_days`."""
    bin_start = F.least(F.floor("days_to_delivery"), F.lit(max_days - 1)).cast("int")
    return (
        cohort.filter(F.col("days_to_delivery") <= max_days)
        .groupBy(bin_start.alias("bin_start"))
        .agg(F.count("*").alias("orders"))
    )


def delivery_tail(cohort: DataFrame, max_days: int = TAIL_AFTER_DAYS) -> DataFrame:
    """Return one row with the count and percentage of deliveries beyond the histogram's range."""
    tail_count = F.count_if(F.col("days_to_delivery") > max_days)
    return cohort.agg(
        tail_count.alias("tail_orders"),
        percent(tail_count, F.count("*")).alias("tail_pct"),
    )


def top_states_by_deliveries(cohort: DataFrame, limit: int = 15) -> DataFrame:
    """Return the on-time rate and mean delivery time of the states with the most deliveries."""
    order_count = F.count("*")
    on_time_count = F.count_if("delivered_on_time")
    return (
        cohort.filter(F.col("customer_state").isNotNull())
        .groupBy("customer_state")
        .agg(
            order_count.alias("orders"),
            ratio(on_time_count, order_count).alias("on_time_rate"),
            round_half_even(on_time_count * 100, order_count).alias("on_time_pct"),
            F.avg("days_to_delivery").alias("avg_days"),
        )
        .orderBy(F.desc("orders"), "customer_state")
        .limit(limit)
    )


def state_on_time(cohort: DataFrame, limit: int = 15) -> DataFrame:
    """Rank the highest-volume states by on-time percentage, lowest first."""
    return with_positions(
        top_states_by_deliveries(cohort, limit), "on_time_pct", "customer_state"
    )


def state_delivery_days(cohort: DataFrame, limit: int = 15) -> DataFrame:
    """Rank the highest-volume states, slowest first. Other states are excluded even if slower."""
    states = top_states_by_deliveries(cohort, limit).select(
        "customer_state", "orders", "avg_days"
    )
    return with_positions(states, F.desc("avg_days"), "customer_state")


def lateness_band() -> Column:
    """Return an order's lateness bucket number, or null if it has no delivery estimate."""
    return bucketize("days_late_vs_estimate", LATENESS_BOUNDS)


def lateness_bands(spark: SparkSession) -> DataFrame:
    """Return every lateness bucket's number and label, so reports can include empty buckets."""
    return literal_rows(spark, enumerate(LATENESS_LABELS, 1), "band int, bucket string")


def lateness_buckets(cohort: DataFrame) -> DataFrame:
    """Count orders per lateness bucket, with its percentage of all orders that have an estimate."""
    counts = cohort.groupBy(lateness_band().alias("band")).count()
    order_count = zero_fill("count")
    return (
        lateness_bands(cohort.sparkSession)
        .join(counts, "band", "left")
        .select(
            F.col("band").alias(POSITION),
            "bucket",
            order_count.alias("orders"),
            (share_of_total(order_count) * 100).alias("share_pct"),
        )
        .orderBy(POSITION)
    )


def worst_sellers(
    order_items: DataFrame, cohort: DataFrame, min_orders: int = 50, limit: int = 15
) -> DataFrame:
    """Return the sellers with the lowest on-time rates and at least `min_orders` delivered orders.

    `min_orders` counts distinct orders, while on-time rate and delivery time are weighted by the
    seller's line item count in each order. Sellers are ranked by their unrounded rate.
    """
    shipments = (
        order_items.filter(F.col("seller_id").isNotNull())
        .groupBy("order_id", "seller_id")
        .agg(F.count("*").alias("weight"))
    )
    weight = F.col("weight")
    seller_totals = (
        shipments.join(cohort, "order_id")
        .groupBy("seller_id")
        .agg(
            F.count("*").alias("orders"),
            F.sum(weight).alias("lines"),
            F.sum(weight * F.col("delivered_on_time").cast("int")).alias(
                "lines_on_time"
            ),
            F.sum(weight * F.col("days_to_delivery")).alias("line_days"),
        )
        .filter(F.col("orders") >= min_orders)
    )
    return top_k(
        seller_totals, limit, ratio("lines_on_time", "lines"), "seller_id"
    ).select(
        POSITION,
        "seller_id",
        "orders",
        round_half_even(F.col("lines_on_time") * 100, "lines").alias("on_time_pct"),
        round_half_even("line_days", "lines").alias("avg_days"),
    )
