"""Revenue analytics by time period, dimension and payment method."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions.commerce import default_label, installment_flag
from martlet.functions.measures import (
    as_money,
    money_total,
    ratio,
    share_of_total,
    zero_fill,
)
from martlet.functions.time import as_date, month_start
from martlet.marts.selections import billable_orders, with_customer, with_known_state
from martlet.schemas import PURCHASE_TS
from martlet.sources.scratch import materialize

TRAILING_DAYS = (7, 28)
MAX_INSTALLMENTS = 120
CENT = Decimal("0.01")


def daily_revenue_trend(order_facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Return daily billable orders, revenue and trailing revenue per state, zero-filling gaps."""
    daily = materialize(
        with_known_state(billable_orders(order_facts), customers)
        .groupBy("customer_state", as_date(PURCHASE_TS).alias("day"))
        .agg(
            F.count("*").alias("orders"), money_total("payment_total").alias("revenue")
        )
    )
    date_range = daily.agg(F.sequence(F.min("day"), F.max("day"))).scalar()
    date_spine = (
        daily.select("customer_state")
        .distinct()
        .withColumn("days", date_range)
        .select("customer_state", F.explode("days").alias("day"))
    )
    state_window = Window.partitionBy("customer_state").orderBy("day")
    trailing_totals = {
        f"revenue_{days}d": as_money(
            F.sum("revenue").over(state_window.rowsBetween(1 - days, 0))
        )
        for days in TRAILING_DAYS
    }
    return (
        date_spine.join(daily, ["customer_state", "day"], "left")
        .withColumns({"orders": zero_fill("orders"), "revenue": zero_fill("revenue")})
        .withColumns(trailing_totals)
    )


def revenue_cube(
    lines: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Build a cube of line counts, distinct orders and revenue by month, state and category group.

    Rolled-up dimensions are null and flagged in the `level` bitmask (month 4, state 2, group 1).

    Each order has one month and one state, so distinct order counts are additive across both. Only
    category group must be rolled up per order; the other subtotals derive from the finest grain.
    """
    sum_exprs = [F.sum("lines").alias("lines"), money_total("revenue").alias("revenue")]
    order_totals = (
        lines.join(
            products.select("product_id", "category_group"), "product_id", "left"
        )
        .withColumn("category_group", default_label("category_group"))
        .groupingSets(
            [["order_id", "category_group"], ["order_id"]], "order_id", "category_group"
        )
        .agg(F.count("*").alias("lines"), F.sum("item_total").alias("revenue"))
    )
    order_headers = with_customer(
        billable_orders(orders), customers, "customer_state"
    ).select(
        "order_id",
        month_start(PURCHASE_TS).alias("month"),
        default_label("customer_state").alias("customer_state"),
    )
    month, state, group = dimensions = ("month", "customer_state", "category_group")
    level = sum(
        F.col(name).isNull().cast("int") * bit
        for name, bit in zip(dimensions, (4, 2, 1))
    )
    return (
        order_totals.join(order_headers, "order_id")
        .groupBy(*dimensions)
        .agg(F.count("*").alias("orders"), *sum_exprs)
        .groupingSets(
            [[month, state, group], [month, group], [state, group], [group]],
            *dimensions,
        )
        .agg(F.sum("orders").alias("orders"), *sum_exprs)
        .select(level.alias("level"), *dimensions, "lines", "orders", "revenue")
    )


def revenue_bridge(
    lines: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Decompose each category group's month-over-month sales change, excluding freight.

    Four components sum exactly to the change. For products sold in both months, `volume_effect` is
    the change in units at the previous month's average price, and `price_effect` is the residual.
    `gained` and `lost` cover products sold only in the current or previous month, respectively.
    """
    monthly_sales = materialize(
        lines.filter(F.col("price").isNotNull())
        .join(_purchase_months(orders), "order_id")
        .groupBy("product_id", "month")
        .agg(F.count("*").alias("units"), money_total("price").alias("sales"))
    )
    lagged_sales = monthly_sales.select(
        "product_id",
        F.add_months("month", 1).alias("month"),
        F.col("units").alias("previous_units"),
        F.col("sales").alias("previous_sales"),
    ).filter(F.col("month") <= monthly_sales.agg(F.max("month")).scalar())
    measures = ("units", "sales", "previous_units", "previous_sales")
    month_over_month = (
        monthly_sales.unionByName(lagged_sales, allowMissingColumns=True)
        .groupBy("product_id", "month")
        .agg(*(F.max(name).alias(name) for name in measures))
    )

    units, sales, prev_units, prev_sales = map(F.col, measures)
    volume_effect = _divide_truncated_to_cents(
        (units - prev_units) * prev_sales, prev_units
    )
    return (
        month_over_month.join(
            products.select("product_id", "category_group"), "product_id", "left"
        )
        .groupBy("month", default_label("category_group").alias("category_group"))
        .agg(
            money_total(prev_sales).alias("previous_sales"),
            money_total(volume_effect).alias("volume_effect"),
            money_total(sales - prev_sales - volume_effect).alias("price_effect"),
            money_total(F.when(prev_sales.isNull(), sales)).alias("gained"),
            money_total(F.when(sales.isNull(), -prev_sales)).alias("lost"),
            money_total(sales).alias("sales"),
        )
    )


def payment_method_mix(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Return usage, share of value and installment metrics per purchase month and payment type."""
    payment_type = default_label("payment_type").alias("payment_type")
    order_totals = payments.groupBy("order_id", payment_type).agg(
        F.count("*").alias("payments"),
        F.sum("payment_value").alias("value"),
        F.count_if(installment_flag("payment_installments")).alias("plans"),
        F.sum("payment_installments").alias("installments"),
        F.count("payment_installments").alias("with_installments"),
    )
    return (
        order_totals.join(_purchase_months(orders), "order_id")
        .groupBy("month", "payment_type")
        .agg(
            F.sum("payments").alias("payments"),
            F.count("*").alias("orders"),
            money_total("value").alias("payment_total"),
            share_of_total(money_total("value"), "month").alias("value_share"),
            ratio(F.sum("plans"), F.sum("payments")).alias("installment_rate"),
            ratio(F.sum("installments"), F.sum("with_installments")).alias(
                "avg_installments"
            ),
        )
    )


def installment_schedule(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the amount due each month and the portion carried over from earlier purchases.

    Later installments are truncated to cents and the remainder is added to the first, so totals
    reconcile exactly. A null or out-of-range installment count is treated as 1. Payments are
    pre-aggregated by month and installment count before being exploded into due months.
    """
    installments = F.col("payment_installments")
    term_months = F.when(
        installments.between(1, MAX_INSTALLMENTS), installments
    ).otherwise(1)
    base_amount = F.expr("payment_value * 100 div parts") * F.lit(CENT)
    plan_totals = (
        payments.filter(F.col("payment_value").isNotNull())
        .join(_purchase_months(orders), "order_id")
        .withColumn("parts", term_months)
        .groupBy("month", "parts")
        .agg(
            F.count("*").alias("payments"),
            money_total(F.col("payment_value") - base_amount * (term_months - 1)).alias(
                "first_parts"
            ),
            money_total(base_amount).alias("later_parts"),
        )
    )
    carried_amount = F.when(F.col("delay") > 0, F.col("later_parts"))
    return (
        plan_totals.withColumn(
            "delay", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
        )
        .groupBy(F.add_months("month", "delay").alias("due_month"))
        .agg(
            F.sum("payments").alias("installments"),
            money_total(F.coalesce(carried_amount, "first_parts")).alias("amount_due"),
            money_total(carried_amount).alias("carried_amount"),
        )
    )


def _purchase_months(orders: DataFrame) -> DataFrame:
    return billable_orders(orders).select(
        "order_id", month_start(PURCHASE_TS).alias("month")
    )


def _divide_truncated_to_cents(amount: Column, divisor: Column) -> Column:
    """Divide and truncate toward zero. Subtracting the remainder first keeps the division exact."""
    return as_money((amount - amount % (divisor * F.lit(CENT))) / divisor)
