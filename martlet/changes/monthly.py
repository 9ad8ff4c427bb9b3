"""Order tables partitioned by purchase month, so changes only rewrite the affected partitions."""

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.changes.feed import is_delete, get_latest_changes, filter_by_order_ids
from martlet.functions.commerce import DELIVERED, has_status
from martlet.functions.measures import money_total
from martlet.functions.time import month_start
from martlet.marts.facts import fct_orders
from martlet.operators.frames import literal_rows
from martlet.schemas import ORDERS, PURCHASE_TS
from martlet.sources.raw import InputTables
from martlet.sources.scratch import materialize
from martlet.sources.warehouse import Warehouse

MONTH = "purchase_month"
ORDER_TABLE = "orders_by_month"
FACT_TABLE = "fct_orders_by_month"

type Months = Collection[date | None]


def upsert_orders(changes: DataFrame, raw: InputTables, warehouse: Warehouse) -> Months:
    """Merge a batch of changes into the order table and return the rewritten months.

    The first call initializes the table from the raw orders, which must predate all changes.
    """

    def to_orders(upserts: DataFrame) -> DataFrame:
        return upserts.select(*ORDERS.names, F.col("change_id").alias("last_change_id"))

    table = warehouse.table(ORDER_TABLE)
    if not table.exists():
        initial_orders = to_orders(
            raw.orders.withColumn("change_id", F.lit(None).cast("long"))
        )
        table.replace_partitions(_with_purchase_month(initial_orders), MONTH)
    return _merge_changes(changes, warehouse, ORDER_TABLE, to_orders)


def refresh_order_facts(
    changes: DataFrame, raw: InputTables, warehouse: Warehouse
) -> Months:
    """Merge a batch of changes into the order fact table and return the rewritten months.

    The first call does a full build from the raw tables. Later calls only aggregate child records
    of changed orders, including records that were orphaned until their order arrived.
    """
    child_tables = (raw.items, raw.payments, raw.reviews)

    def to_facts(upserts: DataFrame) -> DataFrame:
        items, payments, reviews = (
            filter_by_order_ids(df, upserts) for df in child_tables
        )
        # Materialize the items because they are read twice, first to detect large orders.
        return fct_orders(
            upserts.select(*ORDERS.names), materialize(items), payments, reviews
        )

    table = warehouse.table(FACT_TABLE)
    if not table.exists():
        table.replace_partitions(
            _with_purchase_month(fct_orders(raw.orders, *child_tables)), MONTH
        )
    return _merge_changes(changes, warehouse, FACT_TABLE, to_facts)


def month_summary(order_facts: DataFrame, rewritten_months: Months) -> DataFrame:
    """Return totals per month, including rewritten months that no longer contain any orders."""
    marker_rows = [(month, True) for month in rewritten_months]
    markers = literal_rows(
        order_facts.sparkSession, marker_rows, f"{MONTH} date, mark boolean"
    )
    return (
        order_facts.unionByName(markers, allowMissingColumns=True)
        .groupBy(F.col(MONTH).alias("month"))
        .agg(
            (F.count("mark") > 0).alias("rewritten"),
            F.count("order_id").alias("orders"),
            F.count_if(has_status(DELIVERED)).alias("delivered_orders"),
            F.count_if("delivered_on_time").alias("on_time_orders"),
            money_total("payment_total").alias("payment_total"),
        )
    )


def _with_purchase_month(orders: DataFrame) -> DataFrame:
    return orders.withColumn(MONTH, month_start(PURCHASE_TS))


def _merge_changes(
    changes: DataFrame,
    warehouse: Warehouse,
    name: str,
    transform: Callable[[DataFrame], DataFrame],
) -> Months:
    """Upsert or delete each order in `changes` according to its latest change across all batches.

    The latest changes, including delete tombstones, are kept in a state table so that a stale,
    late-arriving change cannot overwrite a newer one or restore a deleted order. The state table is
    written first: if the job fails before writing the target table, a retry completes the merge.
    """
    state_table = warehouse.table(f"{name}_latest_changes")
    if state_table.exists():
        changes = changes.unionByName(filter_by_order_ids(state_table.read(), changes))
    latest = materialize(get_latest_changes(changes))
    state_table.upsert(latest, ["order_id"])

    target = warehouse.read(name)
    upserts = latest.filter(~is_delete())
    old_months = filter_by_order_ids(target, latest).select(MONTH)
    new_months = _with_purchase_month(upserts).select(MONTH)
    months = [row[MONTH] for row in old_months.union(new_months).distinct().collect()]

    is_affected = F.col(MONTH).isin(months) | (
        F.col(MONTH).isNull() & F.lit(None in months)
    )
    unchanged = target.filter(is_affected).join(
        latest.select("order_id"), "order_id", "left_anti"
    )
    merged = unchanged.unionByName(_with_purchase_month(transform(upserts)))
    warehouse.table(name).replace_partitions(merged, MONTH, only=months)
    return months
