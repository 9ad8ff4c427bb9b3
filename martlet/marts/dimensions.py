"""The four dimension tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.functions.commerce import (
    CANCELED,
    DELIVERED,
    category_key,
    default_label,
    has_status,
    product_volume,
)
from martlet.functions.measures import as_money
from martlet.functions.time import elapsed_days
from martlet.schemas import CUSTOMERS, PRODUCTS, PURCHASE_TS, SELLERS

PRODUCT_MEASURES = PRODUCTS.names[2:]
CUSTOMER_LOCATION = ("customer_state", "customer_city", "customer_zip_code_prefix")
ORDER_AMOUNTS = ("items_subtotal", "freight_total", "payment_total")


def dim_customers(customers: DataFrame) -> DataFrame:
    """One row per customer record. Each order gets its own; `customer_unique_id` is the person."""
    return customers.select(*CUSTOMERS.names)


def dim_sellers(sellers: DataFrame) -> DataFrame:
    """Build the seller dimension, with one row per seller."""
    return sellers.select(*SELLERS.names)


def dim_products(products: DataFrame, category_map: DataFrame) -> DataFrame:
    """Build the product dimension, adding display category, category group and volume.

    Duplicate lookup keys produce duplicate product rows, which the uniqueness checks report.
    """
    lookup = category_map.select(
        category_key("product_category_raw").alias("lookup_key"),
        "category_clean",
        "category_group",
    )
    joined = products.join(
        lookup, category_key("product_category") == lookup.lookup_key, "left"
    )
    volume = product_volume(
        "product_length_cm", "product_height_cm", "product_width_cm"
    )
    return joined.select(
        "product_id",
        F.col("product_category").alias("product_category_raw"),
        default_label("category_clean").alias("product_category"),
        default_label("category_group").alias("category_group"),
        *PRODUCT_MEASURES,
        volume.alias("product_volume_cm3"),
    )


def dim_customers_unique(customers: DataFrame, order_facts: DataFrame) -> DataFrame:
    """Build one lifetime profile per unique customer with an order of any status.

    The latest location comes from the most recent order, even if it is null. Null timestamps sort
    as oldest, and ties are broken by the highest `order_id`. Records with a null
    `customer_unique_id` are grouped into one profile.
    """
    first_order_ts = F.min(PURCHASE_TS)
    last_order_ts = F.max(PURCHASE_TS)
    latest_location = F.max_by(
        F.struct(*CUSTOMER_LOCATION), F.struct(PURCHASE_TS, "order_id")
    )
    # States have low cardinality, so use `collect_set` to avoid `count_distinct`'s extra shuffle.
    state_count = F.size(F.collect_set("customer_state")).cast("long")
    return (
        order_facts.join(customers, "customer_id")
        .groupBy("customer_unique_id")
        .agg(
            F.count("order_id").alias("total_orders"),
            F.count_if(has_status(DELIVERED)).alias("delivered_orders"),
            F.count_if(has_status(CANCELED)).alias("canceled_orders"),
            first_order_ts.alias("first_order_ts"),
            last_order_ts.alias("last_order_ts"),
            elapsed_days(first_order_ts, last_order_ts).alias("days_active"),
            F.sum("item_count").alias("lifetime_item_count"),
            *(
                as_money(F.sum(name)).alias(f"lifetime_{name}")
                for name in ORDER_AMOUNTS
            ),
            *(
                latest_location[name].alias(f"latest_{name}")
                for name in CUSTOMER_LOCATION
            ),
            state_count.alias("distinct_states_ordered_from"),
        )
    )
