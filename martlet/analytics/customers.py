"""Customer retention, lifetime value, RFM scores and repeat purchases.

All functions take `purchases`: billable orders with their `PERSON` key, from `marts.selections`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions.measures import as_money, money_total, ratio
from martlet.functions.time import (
    as_date,
    elapsed_days,
    month_start,
    calendar_months_between,
)
from martlet.marts.selections import PERSON
from martlet.operators.running import Lag, RunningSum, row_number, running
from martlet.schemas import PURCHASE_TS
from martlet.sources.scratch import materialize

RFM_LEVELS = 5


def cohort_retention(purchases: DataFrame) -> DataFrame:
    """Compute the monthly retention rate of each first-purchase cohort."""
    return _aggregate_cohort_months(purchases, amount=F.lit(0)).select(
        "cohort_month",
        "month_offset",
        "cohort_size",
        "active_customers",
        ratio("active_customers", "cohort_size").alias("retention_rate"),
    )


def cohort_lifetime_value(purchases: DataFrame) -> DataFrame:
    """Compute monthly revenue per cohort, gap-filled through the last month in the data."""
    offset = F.col("month_offset")
    cohort_window = Window.partitionBy("cohort_month").orderBy(offset)
    last_month = F.max(F.add_months("cohort_month", offset)).over(Window.partitionBy())

    # Fill gaps by exploding each active month over the inactive months that follow it.
    next_active_offset = F.coalesce(
        F.lead(offset).over(cohort_window),
        calendar_months_between("cohort_month", last_month) + 1,
    )
    return (
        _aggregate_cohort_months(purchases, amount=F.col("payment_total"))
        .withColumn(
            "cumulative_revenue", as_money(F.sum("revenue").over(cohort_window))
        )
        .withColumn("next_active", next_active_offset)
        .withColumn("filled", F.explode(F.sequence(offset, F.col("next_active") - 1)))
        .select(
            "cohort_month",
            F.col("filled").alias("month_offset"),
            "cohort_size",
            F.when(F.col("filled") == offset, F.col("revenue"))
            .otherwise(0)
            .alias("revenue"),
            "cumulative_revenue",
            ratio("cumulative_revenue", "cohort_size").alias("value_per_customer"),
        )
    )


def rfm_values(purchases: DataFrame) -> DataFrame:
    """Compute days since last purchase, order count and total spend per customer.

    Recency is relative to the latest purchase in the data, so it does not depend on the run date.
    """
    customer_stats = materialize(
        purchases.groupBy(PERSON).agg(
            as_date(F.max(PURCHASE_TS)).alias("last_day"),
            F.count("*").alias("frequency"),
            money_total("payment_total").alias("monetary"),
        )
    )
    recency = F.date_diff(customer_stats.agg(F.max("last_day")).scalar(), "last_day")
    return customer_stats.select(
        PERSON, recency.alias("recency_days"), "frequency", "monetary"
    )


def customer_rfm(purchases: DataFrame) -> DataFrame:
    """Assign RFM scores from 1 to 5 by the exact fraction of customers with a worse value.

    Only distinct values are ranked, yielding at most 15 thresholds used to score the customers.
    Ties therefore get the same score, and the customer rows never need to be sorted.
    """
    rfm = rfm_values(purchases)
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    values = rfm.withColumns(metrics).unpivot([], list(metrics), "name", "merit")
    counts = materialize(values.groupBy("name", "merit").count())
    ranked = running(counts, ["name"], ["merit"], {"no_better": RunningSum("count")})
    level = F.expr(f"{RFM_LEVELS} * (no_better - count) div {max(rfm.count(), 1)} + 1")
    thresholds = ranked.groupBy("name", level).agg(F.min("merit")).collect()

    scores = dict.fromkeys(metrics, F.lit(1))
    for name, score, threshold in thresholds:
        scores[name] = F.greatest(
            scores[name], F.when(metrics[name] >= threshold, score)
        )
    return rfm.withColumns(scores)


def repeat_purchase_gaps(purchases: DataFrame) -> DataFrame:
    """Number each customer's orders, with days since the previous order and cumulative spend."""
    history = running(
        materialize(purchases.select(PERSON, PURCHASE_TS, "order_id", "payment_total")),
        [PERSON],
        [PURCHASE_TS, "order_id"],
        {
            "order_number": row_number(),
            "previous_order_id": Lag("order_id"),
            "previous_ts": Lag(PURCHASE_TS),
            "paid_so_far": RunningSum("payment_total"),
        },
    )
    return history.select(
        "order_id",
        PERSON,
        "order_number",
        "previous_order_id",
        elapsed_days("previous_ts", PURCHASE_TS).alias("days_since_previous"),
        as_money(F.col("paid_so_far")).alias("paid_so_far"),
    )


def _aggregate_cohort_months(purchases: DataFrame, amount: Column) -> DataFrame:
    """Aggregate buyers and revenue by cohort and month, windowing over customer-month rows."""
    cohort = F.min("month").over(Window.partitionBy(PERSON))
    # The whole cohort is active in its first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        purchases.groupBy(PERSON, month_start(PURCHASE_TS).alias("month"))
        .agg(F.sum(amount).alias("paid"))
        .withColumn("cohort_month", cohort)
        .groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "month").alias("month_offset"),
        )
        .agg(
            F.count("*").alias("active_customers"), money_total("paid").alias("revenue")
        )
        .withColumn("cohort_size", cohort_size)
    )
