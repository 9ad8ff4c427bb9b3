"""Order fulfilment analyses: funnel, backlog, delivery curves and activity log."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions.commerce import (
    CANCELED,
    DELIVERED,
    OPEN_STATUSES,
    has_status,
    is_timed_delivery,
)
from martlet.functions.time import as_date, elapsed_days, elapsed_hours, month_start
from martlet.marts.facts import join_order_header
from martlet.marts.selections import billable_orders, with_known_state
from martlet.operators.percentiles import MEDIAN, agg_with_percentiles
from martlet.schemas import (
    APPROVAL_TS,
    DELIVERY_TS,
    ESTIMATED_DELIVERY_TS,
    CARRIER_HANDOVER_TS,
    PURCHASE_TS,
)

ORDER_ACTIVITIES = {
    "purchased": PURCHASE_TS,
    "approved": APPROVAL_TS,
    "shipped": CARRIER_HANDOVER_TS,
    "delivered": DELIVERY_TS,
}
REVIEW_ACTIVITIES = {
    "review_created": "review_creation_ts",
    "review_answered": "review_answer_ts",
}


def fulfilment_funnel(orders: DataFrame) -> DataFrame:
    """Compute the order count and median duration of each fulfilment stage by purchase month."""
    durations = {
        "hours_to_approval": elapsed_hours(PURCHASE_TS, APPROVAL_TS),
        "days_to_carrier": elapsed_days(APPROVAL_TS, CARRIER_HANDOVER_TS),
        "days_in_transit": elapsed_days(CARRIER_HANDOVER_TS, DELIVERY_TS),
    }
    dated_orders = orders.filter(F.col(PURCHASE_TS).isNotNull()).withColumn(
        "month", month_start(PURCHASE_TS)
    )
    return agg_with_percentiles(
        dated_orders.withColumns(durations),
        ["month"],
        {f"median_{name}": (name, MEDIAN) for name in durations},
        F.count("*").alias("orders"),
        F.count(APPROVAL_TS).alias("approved"),
        F.count(CARRIER_HANDOVER_TS).alias("shipped"),
        F.count(DELIVERY_TS).alias("delivered"),
        F.count_if(has_status(CANCELED)).alias("canceled"),
    )


def open_order_backlog(orders: DataFrame) -> DataFrame:
    """Count open and overdue orders for each day from the first purchase to the last.

    Orders marked delivered with no delivery timestamp are excluded, as they would never close.
    To avoid a row per order per open day, each order emits +1 on the day it enters a count and -1
    on the day it exits. The backlog is the running sum of the daily deltas.
    """
    purchase_date = as_date(PURCHASE_TS)
    delivery_date = as_date(DELIVERY_TS)
    due_date = as_date(ESTIMATED_DELIVERY_TS)
    overdue_from = F.when(due_date.isNotNull(), F.greatest(purchase_date, due_date))

    def get_exit_date(entry_date: Column) -> Column:
        return F.when(
            entry_date.isNotNull() & delivery_date.isNotNull(),
            F.greatest(entry_date, delivery_date),
        )

    deltas = [
        _backlog_delta(purchase_date, opened=1),
        _backlog_delta(get_exit_date(purchase_date), opened=-1),
        _backlog_delta(overdue_from, overdue=1),
        _backlog_delta(get_exit_date(overdue_from), overdue=-1),
    ]
    daily_deltas = (
        billable_orders(orders)
        .filter(~(has_status(DELIVERED) & delivery_date.isNull()))
        .select(F.inline(F.array(*deltas)))
        .filter(F.col("day").isNotNull())
        .groupBy("day")
        .agg(
            F.sum("opened").alias("opened"),
            F.sum("overdue").alias("overdue"),
            F.bool_or(F.col("opened") == 1).alias("has_purchase"),
        )
    )
    day_window = Window.orderBy("day")
    last_purchase = F.max(F.when(F.col("has_purchase"), F.col("day"))).over(
        Window.partitionBy()
    )
    return (
        daily_deltas.select(
            "day",
            F.least(F.date_sub(F.lead("day").over(day_window), 1), last_purchase).alias(
                "holds_until"
            ),
            F.sum("opened").over(day_window).alias("open_orders"),
            F.sum("overdue").over(day_window).alias("overdue_orders"),
        )
        .filter(F.col("day") <= F.col("holds_until"))
        .withColumn("day", F.explode(F.sequence("day", "holds_until")))
        .drop("holds_until")
    )


def delivery_curves(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimate the share of orders delivered within each number of calendar `days`, by state.

    Using only delivered orders is optimistic, because slow orders are still in transit. This
    Kaplan-Meier estimate includes open orders in the risk set (`waiting`), right-censored at the
    latest purchase or delivery date. Only durations with at least one delivery get a row.
    """
    as_of_date = orders.agg(
        as_date(F.max(F.greatest(PURCHASE_TS, DELIVERY_TS)))
    ).scalar()
    is_open = F.col("order_status").isin(*OPEN_STATUSES) & F.col(DELIVERY_TS).isNull()
    age_days = F.date_diff(
        F.coalesce(as_date(DELIVERY_TS), as_of_date), as_date(PURCHASE_TS)
    )

    state_window = Window.partitionBy("customer_state")
    survival_prob = F.product(1 - F.col("delivered") / F.col("waiting"))
    return (
        with_known_state(orders.filter(is_timed_delivery() | is_open), customers)
        .withColumn("days", age_days)
        .filter(F.col("days") >= 0)
        .groupBy("customer_state", "days")
        .agg(
            F.sum(F.count("*"))
            .over(state_window.orderBy(F.desc("days")))
            .alias("waiting"),
            F.count(DELIVERY_TS).alias("delivered"),
        )
        .filter(F.col("delivered") > 0)
        .withColumn(
            "delivered_share", 1 - survival_prob.over(state_window.orderBy("days"))
        )
    )


def order_activity_log(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return one row per order or review event, with the hours elapsed since purchase."""
    review_events = _unpivot_activities(
        join_order_header(reviews, orders, PURCHASE_TS), REVIEW_ACTIVITIES
    )
    return _unpivot_activities(orders, ORDER_ACTIVITIES).unionByName(review_events)


def _backlog_delta(day: Column, opened: int = 0, overdue: int = 0) -> Column:
    delta_cols = (F.lit(opened).alias("opened"), F.lit(overdue).alias("overdue"))
    return F.struct(day.alias("day"), *delta_cols)


def _unpivot_activities(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    timestamp_cols = [
        F.col(column).alias(activity) for activity, column in columns.items()
    ]
    return (
        df.unpivot(["order_id", PURCHASE_TS], timestamp_cols, "activity", "activity_ts")
        .filter(F.col("activity_ts").isNotNull())
        .withColumn("hours_since_purchase", elapsed_hours(PURCHASE_TS, "activity_ts"))
        .drop(PURCHASE_TS)
    )
