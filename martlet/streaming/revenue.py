"""Monthly revenue per customer state, updated incrementally as payments arrive."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martlet.functions.commerce import default_label, is_billable
from martlet.functions.measures import money_total
from martlet.functions.time import month_start
from martlet.marts.facts import order_payment_totals
from martlet.marts.selections import with_customer
from martlet.operators.skew import as_lookup
from martlet.schemas import PURCHASE_TS
from martlet.sources.scratch import cached
from martlet.sources.warehouse import Table, Warehouse
from martlet.streaming.runner import add_to_totals, start_stream

STATE_REVENUE = "state_revenue"
UNKNOWN_ORDER_PAYMENTS = "unknown_order_payments"
ORDER_LOOKUP = "order_lookup"
ORDERS_PER_BUCKET = 500_000


class OrderLookup:
    """Materialized lookup of each order's customer state and billable month, bucketed by order ID.

    A stored lookup is reused if it was built from the same `version` of orders and customers.
    """

    def __init__(
        self,
        table: Table,
        orders: DataFrame,
        customers: DataFrame,
        version: str | None = None,
        per_bucket: int = ORDERS_PER_BUCKET,
    ) -> None:
        num_buckets = max(ceil(orders.count() / per_bucket), 1)
        self._bucket = F.pmod(F.xxhash64("order_id"), num_buckets)
        lookup_df = with_customer(orders, customers, "customer_state").select(
            "order_id",
            F.when(is_billable(), month_start(PURCHASE_TS)).alias("month"),
            default_label("customer_state").alias("customer_state"),
            self._bucket.alias("bucket"),
        )
        table.replace_partitions(
            lookup_df, "bucket", tag=version and f"{version}-{num_buckets}"
        )
        self._entries = table.read()

    def around(self, df: DataFrame) -> DataFrame:
        """Read the buckets containing the orders in `df`, pruning all other partitions."""
        bucket_ids = [
            bucket for (bucket,) in df.select(self._bucket).distinct().collect()
        ]
        return self._entries.filter(F.col("bucket").isin(bucket_ids))


def start_state_revenue(
    payments: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    version: str | None = None,
) -> StreamingQuery:
    """Add payments for billable orders to running totals and store unmatched payments separately.

    Orders and customers are read when the stream starts, and are not reloaded after a restart with
    the same `version`, which can be any string that changes whenever those tables do.
    """
    totals_table = warehouse.table(STATE_REVENUE)
    unmatched_table = warehouse.table(UNKNOWN_ORDER_PAYMENTS)
    lookup = OrderLookup(warehouse.table(ORDER_LOOKUP), orders, customers, version)

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        with cached(
            order_payment_totals(batch_df).join(lookup.around(batch_df), "order_id")
        ) as matched_df:
            increments = (
                matched_df.filter(F.col("month").isNotNull())
                .groupBy("month", "customer_state")
                .agg(
                    F.sum("payment_count").alias("payments"),
                    money_total("payment_total").alias("revenue"),
                )
            )
            totals_table.replace(
                add_to_totals(totals_table, increments, ["month", "customer_state"]),
                tag,
            )
            matched_order_ids = as_lookup(matched_df.select("order_id"))
            unmatched_table.append(
                batch_df.join(matched_order_ids, "order_id", "left_anti"), tag
            )

    return start_stream(payments, warehouse, STATE_REVENUE, write_batch, every)


def state_revenue(warehouse: Warehouse) -> DataFrame:
    """Return the current payment count and revenue per purchase month and customer state."""
    return warehouse.read(STATE_REVENUE)
