"""Approximate aggregations using fixed-size sketches, for when exact results are too expensive."""

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions.commerce import default_label
from martlet.functions.time import month_start
from martlet.marts.selections import PERSON
from martlet.schemas import PURCHASE_TS

QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}

# Rank error is at most 1 / 10,000 of the row count.
QUANTILE_ACCURACY = 10_000

# 2^14 registers give a standard error of 0.8% in at most 16 KB.
HLL_LG_CONFIG_K = 14

# Number of IDs tracked per potential heavy hitter. This keeps the error in estimated shares below
# one third of `min_share`.
TRACKED_ITEMS_PER_HEAVY_HITTER = 15
MAX_TRACKED_IDS = 1_000_000


def approx_delivery_quantiles(cohort: DataFrame) -> DataFrame:
    """Estimate median and tail delivery times per state, plus a rollup row with scope 'all'."""
    is_total = F.grouping("state") == 1
    quantiles = F.percentile_approx(
        "days_to_delivery", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        cohort.withColumn("state", default_label("customer_state"))
        .rollup("state")
        .agg(
            F.when(is_total, "all").otherwise("state").alias("scope"),
            F.when(is_total, "all").otherwise(F.col("state")).alias("customer_state"),
            F.count("*").alias("orders"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
        .drop("state")
    )


def monthly_customer_sketches(purchases: DataFrame) -> DataFrame:
    """Return the order count and a HyperLogLog sketch of customers for each month."""
    # Hash the ID first because the sketch ignores empty strings.
    customer_sketch = F.hll_sketch_agg(F.xxhash64(PERSON), HLL_LG_CONFIG_K)
    return purchases.groupBy(month_start(PURCHASE_TS).alias("month")).agg(
        F.count("*").alias("orders"), customer_sketch.alias("buyers")
    )


def approx_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Estimate monthly, trailing 12-month and cumulative distinct customers by merging sketches."""
    month_window = Window.orderBy(F.year("month") * 12 + F.month("month"))
    windows = {
        "customers_month": month_window.rangeBetween(0, 0),
        "customers_12m": month_window.rangeBetween(-11, 0),
        "customers_to_date": month_window.rangeBetween(Window.unboundedPreceding, 0),
    }
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg("buyers").over(window)).alias(name)
        for name, window in windows.items()
    ]
    return sketches.select("month", "orders", *estimates)


def approx_heavy_hitters(lines: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return sellers and products estimated to account for at least `min_share` of order lines.

    Builds a frequent-items sketch per entity type in one pass, without shuffling by ID. With the
    default threshold, every ID with at least 0.2% of lines is included and none below 0.1% is.
    Raises `ValueError` if `min_share` is too small for Spark's maximum sketch size.
    """
    if min_share * MAX_TRACKED_IDS < TRACKED_ITEMS_PER_HEAVY_HITTER:
        raise ValueError(
            f"No sketch can find a share of {min_share}: count the ids exactly"
        )
    max_items_tracked = ceil(TRACKED_ITEMS_PER_HEAVY_HITTER / min_share)
    k = ceil(2 / min_share)
    id_columns = [
        F.col("seller_id").alias("seller"),
        F.col("product_id").alias("product"),
    ]
    top_k = F.call_function(
        "approx_top_k", F.col("id"), F.lit(k), F.lit(max_items_tracked)
    )
    return (
        lines.unpivot([], id_columns, "kind", "id")
        .filter(F.col("id").isNotNull())
        .groupBy("kind")
        .agg(top_k.alias("leaders"), F.count("*").alias("total_lines"))
        .select(
            "kind",
            F.inline("leaders").alias("entity_id", "estimated_lines"),
            "total_lines",
        )
        .filter(F.col("estimated_lines") >= min_share * F.col("total_lines"))
    )
