"""Audits beyond single-column checks: payment mismatches, timestamp and volume anomalies."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions.commerce import DELIVERED, has_status, item_total
from martlet.functions.measures import as_money, money_total, ratio, zero_fill
from martlet.functions.time import as_date, elapsed_hours
from martlet.operators.frames import union_all
from martlet.operators.percentiles import MEDIAN, agg_with_percentiles
from martlet.operators.skew import as_lookup
from martlet.schemas import (
    APPROVAL_TS,
    DELIVERY_TS,
    ESTIMATED_DELIVERY_TS,
    CARRIER_HANDOVER_TS,
    PURCHASE_TS,
)

# Maps each anomaly to a pair of timestamp columns in their expected chronological order.
EXPECTED_SEQUENCE = {
    "approved_before_purchase": (PURCHASE_TS, APPROVAL_TS),
    "carrier_before_approval": (APPROVAL_TS, CARRIER_HANDOVER_TS),
    "delivered_before_carrier": (CARRIER_HANDOVER_TS, DELIVERY_TS),
    "delivered_before_purchase": (PURCHASE_TS, DELIVERY_TS),
}


def payment_reconciliation(
    orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return order IDs whose order, items and payments do not reconcile exactly, with the issue."""
    headers = orders.select("order_id", "order_status", F.lit(True).alias("has_order"))
    billed = zero_fill("charges")
    paid = zero_fill("receipts")
    issue = (
        F.when(F.col("has_order").isNull(), "no_order")
        .when(F.col("charges").isNull(), "no_items")
        .when(F.col("receipts").isNull(), "no_payment")
        .when(paid > billed, "overpaid")
        .when(paid < billed, "underpaid")
    )
    order_totals = headers.join(
        _order_charges_and_receipts(items, payments), "order_id", "full"
    )
    return order_totals.filter(issue.isNotNull()).select(
        "order_id",
        "order_status",
        as_money(billed).alias("billed"),
        as_money(paid).alias("paid"),
        as_money(paid - billed).alias("difference"),
        issue.alias("issue"),
    )


def order_time_anomalies(orders: DataFrame) -> DataFrame:
    """Return one row per order and missing or out-of-order timestamp, with any gap in hours."""
    null_checks = {
        "no_purchase_time": F.col(PURCHASE_TS).isNull(),
        "no_estimate": F.col(ESTIMATED_DELIVERY_TS).isNull(),
        "no_delivery_time": has_status(DELIVERED) & F.col(DELIVERY_TS).isNull(),
    }
    anomalies = [
        *(
            _anomaly_struct(
                name,
                F.col(end_col) < F.col(start_col),
                elapsed_hours(end_col, start_col),
            )
            for name, (start_col, end_col) in EXPECTED_SEQUENCE.items()
        ),
        *(
            _anomaly_struct(name, condition, F.lit(None).cast("double"))
            for name, condition in null_checks.items()
        ),
    ]
    return (
        orders.select("order_id", F.inline(F.array(*anomalies)))
        .filter("applies")
        .drop("applies")
    )


def copied_child_rows(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the count and total amount of exact duplicate rows per table and order.

    The marts do not deduplicate these rows, so if they are errors, revenue is overstated by this
    amount.
    """
    sources = {
        "raw_order_items": (items, item_total("price", "freight_value")),
        "raw_payments": (payments, F.col("payment_value")),
    }
    duplicate_count = F.col("count") - 1
    return union_all(
        df.groupBy(*df.columns)
        .count()
        .filter(duplicate_count > 0)
        .groupBy(F.lit(name).alias("table_name"), "order_id")
        .agg(
            F.sum(duplicate_count).alias("extra_rows"),
            money_total(amount * duplicate_count).alias("extra_amount"),
        )
        for name, (df, amount) in sources.items()
    )


def price_outliers(
    items: DataFrame, factor: float = 2, min_lines: int = 5
) -> DataFrame:
    """Return line items priced more than `factor` times above or below their product's median.

    These are usually data entry errors, and they distort every revenue metric. Products with fewer
    than `min_lines` priced line items have no reliable baseline and are skipped.
    """
    priced_items = items.dropna(subset=["product_id", "price"])
    median_prices = agg_with_percentiles(
        priced_items.withColumn("price", F.col("price").cast("double")),
        ["product_id"],
        {"usual_price": ("price", MEDIAN)},
        F.count("*").alias("priced_lines"),
    ).filter((F.col("priced_lines") >= min_lines) & (F.col("usual_price") > 0))
    return (
        priced_items.join(as_lookup(median_prices), "product_id")
        .select(
            "order_id",
            "order_item_id",
            "product_id",
            "seller_id",
            "price",
            "usual_price",
        )
        .withColumn("price_ratio", ratio("price", "usual_price"))
        .filter(~F.col("price_ratio").between(1 / factor, factor))
    )


def unusual_order_days(
    orders: DataFrame,
    factor: float = 3,
    min_difference: int = 10,
    history_days: int = 28,
) -> DataFrame:
    """Return the days whose order count is far above or below the trailing median.

    A 'surge' indicates a promotion or a duplicate load, and a 'drop' is often a missing export.
    The median excludes days without orders, so an outage stays flagged however long it lasts.
    """
    day_window = Window.orderBy("day")
    order_count = F.col("orders")
    baseline = F.col("usual_orders")
    gap_end = F.coalesce(F.date_sub(F.lead("day").over(day_window), 1), "day")
    # Spark's `median` does not support sliding frames, so sort the few counts in the frame instead.
    recent_counts = F.sort_array(
        F.collect_list("count").over(day_window.rowsBetween(1 - history_days, 0))
    )
    mid_index = (F.size("recent") - 1) / 2
    median = (
        sum(
            F.get("recent", round_fn(mid_index).cast("int"))
            for round_fn in (F.floor, F.ceil)
        )
        / 2
    )
    is_gap_day = F.col("offset") > 0
    return (
        orders.filter(F.col(PURCHASE_TS).isNotNull())
        .groupBy(as_date(PURCHASE_TS).alias("day"))
        .count()
        .withColumns({"recent": recent_counts, "days": F.sequence("day", gap_end)})
        .withColumn("median_before", F.lag(median).over(day_window))
        .select(
            "count",
            "recent",
            "median_before",
            F.posexplode("days").alias("offset", "day"),
        )
        .select(
            "day",
            F.when(is_gap_day, 0).otherwise(F.col("count")).alias("orders"),
            F.when(is_gap_day, median)
            .otherwise(F.col("median_before"))
            .alias("usual_orders"),
        )
        .filter(~order_count.between(baseline / factor, baseline * factor))
        .filter(F.abs(order_count - baseline) >= min_difference)
        .withColumn("change", F.when(order_count > baseline, "surge").otherwise("drop"))
    )


def _order_charges_and_receipts(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Sum `charges` and `receipts` per order ID. A total is null only if it has no source rows."""
    charge = zero_fill("price") + zero_fill("freight_value")
    entries = items.select("order_id", charge.alias("charges")).unionByName(
        payments.select("order_id", zero_fill("payment_value").alias("receipts")),
        allowMissingColumns=True,
    )
    return entries.groupBy("order_id").agg(
        *(F.sum(n).alias(n) for n in ("charges", "receipts"))
    )


def _anomaly_struct(name: str, condition: Column, gap_hours: Column) -> Column:
    return F.struct(
        F.lit(name).alias("anomaly"),
        gap_hours.alias("gap_hours"),
        condition.alias("applies"),
    )
