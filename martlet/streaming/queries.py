"""Queries that run a stream over all data in an input directory and return its result table."""

from pyspark.sql import DataFrame, SparkSession

from martlet.sources.raw import RawData
from martlet.sources.warehouse import Warehouse
from martlet.streaming.catalog import run_stream


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the export as a stream and return loaded and rejected record counts per file.

    Every file is appended to the raw tables exactly once, even across restarts.
    """
    return _run(spark, data_dir, "csv_ingest")


def stream_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current status of every order in the change feed, one row per order.

    Deleted orders are kept as tombstones, so an out-of-order change cannot restore them.
    """
    return _run(spark, data_dir, "order_state")


def stream_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes per hour and state, excluding duplicates and changes over 48 hours late.

    Changes that arrive too late are written to a separate table.
    """
    return _run(spark, data_dir, "status_counts")


def stream_delivery_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on-time KPIs per delivery date, after applying all corrections in the change feed.

    A delivery that is later corrected, canceled or deleted is retracted from its daily totals.
    """
    return _run(spark, data_dir, "delivery_kpis")


def stream_state_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment counts and revenue per purchase month and customer state.

    Payments are read as a stream. Those with no matching order are written to a separate table.
    """
    return _run(spark, data_dir, "state_revenue")


def stream_order_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return negative reviews written within 30 days of a late delivery.

    These are alerts for the support team. Either the order or its review may arrive first.
    """
    return _run(spark, data_dir, "order_reviews")


def stream_stalled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes after which an open order was inactive for seven days.

    Alerts are raised as time advances in the feed, and retracted if a late change invalidates them.
    """
    return _run(spark, data_dir, "stalled_orders")


def _run(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return run_stream(name, RawData(spark, data_dir), Warehouse.fresh(spark, name))
