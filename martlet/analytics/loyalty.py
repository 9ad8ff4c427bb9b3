"""Customer loyalty: monthly growth accounting and repeat rates by first-delivery lateness.

Both functions take `purchases` from `marts.selections`. Rows are reduced to one per customer and
month or day before windowing, so partitions stay small even for the most active customers.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions.commerce import is_timed_delivery
from martlet.functions.measures import ratio, zero_fill
from martlet.functions.time import as_date, month_start, calendar_months_between
from martlet.marts.facts import with_timing
from martlet.marts.selections import PERSON
from martlet.reports.delivery import lateness_band, lateness_bands
from martlet.schemas import DELIVERY_TS, PURCHASE_TS
from martlet.sources.scratch import materialize


def customer_growth(purchases: DataFrame) -> DataFrame:
    """Count customers by lifecycle status for each month from the first purchase to the last.

    Active customers are new, retained from the previous month, or returning after a gap. Lapsed
    customers bought in the previous month but not the current one, so
    active = previous active + new + returning - lapsed.
    """
    previous_month = F.lag("month").over(Window.partitionBy(PERSON).orderBy("month"))
    months_since_last = F.col("months_since_last")
    monthly_counts = (
        purchases.select(PERSON, month_start(PURCHASE_TS).alias("month"))
        .distinct()
        .withColumn(
            "months_since_last", calendar_months_between(previous_month, "month")
        )
        .groupBy("month")
        .agg(
            F.count("*").alias("active_customers"),
            F.count_if(months_since_last.isNull()).alias("new_customers"),
            F.count_if(months_since_last == 1).alias("retained_customers"),
            F.count_if(months_since_last > 1).alias("returning_customers"),
        )
    )
    # Fill in months with no purchases, since customers lapse in the first month of a gap.
    month_window = Window.orderBy("month")
    count_cols = monthly_counts.columns[1:]
    gap_end = F.coalesce(F.add_months(F.lead("month").over(month_window), -1), "month")
    is_observed = F.col("offset") == 0
    gap_filled = (
        monthly_counts.withColumn(
            "months", F.sequence("month", gap_end, F.expr("INTERVAL 1 MONTH"))
        )
        .select(*count_cols, F.posexplode("months").alias("offset", "month"))
        .select(
            "month",
            *(
                zero_fill(F.when(is_observed, F.col(name))).alias(name)
                for name in count_cols
            )
        )
    )
    previous_active = F.lag("active_customers", default=0).over(month_window)
    return gap_filled.withColumn(
        "lapsed_customers", previous_active - F.col("retained_customers")
    )


def repeat_rate_by_lateness(
    purchases: DataFrame, follow_up_days: int = 180
) -> DataFrame:
    """Compute the repeat purchase rate by the lateness band of each customer's first order.

    A repeat purchase falls 1 to `follow_up_days` days after that order's delivery. Customers whose
    follow-up ends after the last purchase in the data are excluded to avoid a downward bias.
    """
    outcome = F.struct(
        PURCHASE_TS,
        "order_id",
        F.when(is_timed_delivery(), lateness_band()).alias("band"),
        as_date(F.greatest(PURCHASE_TS, DELIVERY_TS)).alias("delivery_day"),
    )
    customer_days = materialize(
        with_timing(purchases)
        .groupBy(PERSON, as_date(PURCHASE_TS).alias("day"))
        .agg(F.min(outcome).alias("first"))
    )
    last_day = customer_days.agg(F.max("day")).scalar()
    is_repeat_purchase = F.date_diff("day", "first.delivery_day").between(
        1, follow_up_days
    )
    band_counts = (
        customer_days.withColumn(
            "first", F.min("first").over(Window.partitionBy(PERSON))
        )
        .filter(F.date_add("first.delivery_day", follow_up_days) <= last_day)
        .groupBy(PERSON, "first.band")
        .agg(F.bool_or(is_repeat_purchase).alias("came_back"))
        .groupBy("band")
        .agg(
            F.count("*").alias("customers"),
            F.count_if("came_back").alias("repeat_customers"),
        )
    )
    return (
        lateness_bands(purchases.sparkSession)
        .join(band_counts, "band", "left")
        .fillna(0)
        .withColumn("repeat_rate", ratio("repeat_customers", "customers"))
    )
