"""Job that updates all tables derived from the change feed."""

from pyspark.sql import DataFrame

from martlet.changes import history, monthly
from martlet.session import run_concurrently
from martlet.sources.raw import InputTables
from martlet.sources.warehouse import Warehouse


def apply_feed(changes: DataFrame, raw: InputTables, warehouse: Warehouse) -> None:
    """Apply a batch of changes to the order, order fact and status history tables.

    Batches may overlap and arrive out of order, so an interrupted run is safe to retry.
    """
    jobs = [
        lambda: monthly.upsert_orders(changes, raw, warehouse),
        lambda: monthly.refresh_order_facts(changes, raw, warehouse),
        lambda: history.update_status_history(changes, warehouse),
    ]
    run_concurrently(warehouse.spark, jobs)
