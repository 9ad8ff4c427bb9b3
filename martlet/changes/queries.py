"""Queries that apply a data directory's change feed to copies of its input tables."""

from pyspark.sql import DataFrame, SparkSession

from martlet.changes import diff, feed, history, monthly
from martlet.sources.raw import RawData
from martlet.sources.warehouse import Warehouse


def upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order table after applying the feed's inserts, updates and deletes.

    Each order reflects its latest change, even if changes are duplicated or arrive out of order.
    """
    raw = RawData(spark, data_dir)
    warehouse = Warehouse.fresh(spark, "orders")
    monthly.upsert_orders(raw.order_changes, raw, warehouse)
    return warehouse.read(monthly.ORDER_TABLE).drop(monthly.MONTH)


def incremental_order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the order fact table from the change feed and return totals per purchase month.

    Only the old and new partitions of changed orders are rewritten; the result flags those months.
    """
    raw = RawData(spark, data_dir)
    warehouse = Warehouse.fresh(spark, "order_facts")
    rewritten_months = monthly.refresh_order_facts(raw.order_changes, raw, warehouse)
    return monthly.month_summary(warehouse.read(monthly.FACT_TABLE), rewritten_months)


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the order status history, with one row per validity period.

    Supports point-in-time status lookups. Late-arriving changes correct the stored periods.
    """
    warehouse = Warehouse.fresh(spark, "history")
    history.update_status_history(RawData(spark, data_dir).order_changes, warehouse)
    return warehouse.read(history.STATUS_HISTORY)


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each status transition's frequency and average hours spent in the source status."""
    changes = RawData(spark, data_dir).order_changes
    return history.status_transitions(history.change_states(changes))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that differ between snapshots stored before and after applying the feed.

    Use this to preview the effect of a refresh before publishing the new snapshot.
    """
    raw = RawData(spark, data_dir)
    warehouse = Warehouse.fresh(spark, "order_snapshots")
    updated_orders = feed.apply_changes(raw.orders, raw.order_changes)
    warehouse.store_all({"before": raw.orders, "after": updated_orders})
    return diff.snapshot_diff(warehouse.read("before"), warehouse.read("after"))
