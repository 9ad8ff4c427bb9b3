"""Refresh all tables for a dashboard page in one run, from the same set of marts."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.functions.columns import ColumnOrName, as_column
from martlet.marts.catalog import TableReader
from martlet.operators.frames import union_all
from martlet.reports import delivery, executive
from martlet.session import run_concurrently
from martlet.sources.scratch import cached
from martlet.sources.warehouse import Warehouse

EXECUTIVE_MARTS = ("fct_orders", "fct_order_items", "dim_customers", "dim_products")
DELIVERY_MARTS = ("fct_orders", "fct_order_items", "dim_customers")
STATES_SHOWN = 15


def refresh_dashboards(
    load_mart: TableReader, reports: Warehouse, run_id: str | None = None
) -> None:
    """Refresh the executive and delivery dashboard tables concurrently."""
    refresh_fns = (refresh_executive, refresh_delivery)
    run_concurrently(
        reports.spark, [partial(fn, load_mart, reports, run_id) for fn in refresh_fns]
    )


def refresh_executive(
    load_mart: TableReader, reports: Warehouse, run_id: str | None = None
) -> None:
    """Overwrite the five executive dashboard tables. Fails before writing if a mart is missing."""
    orders, items, customers, products = map(load_mart, EXECUTIVE_MARTS)
    tables = {
        "executive_kpis": executive.executive_kpis(orders),
        "monthly_revenue": executive.monthly_revenue(orders),
        "top_categories": executive.top_categories(items, products),
        "state_orders": executive.state_orders(orders, customers),
    }
    reports.store_all(tables, run_id)
    top_state = executive.leading_state_share(reports.read("state_orders"))
    reports.table("leading_state_share").replace(top_state, run_id)


def executive_panels(reports: Warehouse) -> DataFrame:
    """Return the executive dashboard's order counts and revenue, one row per panel and position."""

    def build_panel(name: str, report: DataFrame, label: ColumnOrName) -> DataFrame:
        return report.select(*_labels(name, label), "position", "orders", "revenue")

    kpis = reports.read("executive_kpis").withColumns(
        {
            "position": F.lit(1),
            "orders": F.col("total_orders"),
            "revenue": F.col("total_revenue"),
        }
    )
    states = reports.read("state_orders").filter(F.col("position") <= STATES_SHOWN)
    panels = [
        build_panel("kpis", kpis, F.lit("delivered")),
        build_panel(
            "months", reports.read("monthly_revenue"), F.date_format("month", "yyyy-MM")
        ),
        build_panel("categories", reports.read("top_categories"), "product_category"),
        build_panel("states", states, "customer_state"),
    ]
    return union_all(panels).select("panel", "position", "label", "orders", "revenue")


def refresh_delivery(
    load_mart: TableReader, reports: Warehouse, run_id: str | None = None
) -> None:
    """Overwrite the eight delivery dashboard tables, computing their shared cohort once."""
    orders, items, customers = map(load_mart, DELIVERY_MARTS)
    builders = {
        "delivery_kpis": delivery.delivery_kpis,
        "late_shipment_kpis": delivery.late_shipment_kpis,
        "delivery_histogram": delivery.delivery_histogram,
        "delivery_tail": delivery.delivery_tail,
        "state_on_time": delivery.state_on_time,
        "state_delivery_days": delivery.state_delivery_days,
        "lateness_buckets": delivery.lateness_buckets,
        "worst_sellers": lambda cohort: delivery.worst_sellers(items, cohort),
    }
    if all(reports.table(name).has_tag(run_id) for name in builders):
        return
    with cached(delivery.delivered_cohort(orders, customers)) as cohort:
        reports.store_all(
            {name: build(cohort) for name, build in builders.items()}, run_id
        )


def delivery_panels(reports: Warehouse) -> DataFrame:
    """Return the order count and primary metric for each row on the delivery dashboard."""

    def build_panel(
        name: str,
        table_name: str,
        label: ColumnOrName,
        value: ColumnOrName,
        orders_col: str = "orders",
    ) -> DataFrame:
        return reports.read(table_name).select(
            *_labels(name, label),
            F.col(orders_col).alias("orders"),
            as_column(value).cast("double").alias("value"),
        )

    all_label = F.lit("all")
    panels = [
        build_panel(
            "kpis",
            "delivery_kpis",
            all_label,
            "median_days_to_delivery",
            "delivered_orders",
        ),
        build_panel("late", "late_shipment_kpis", all_label, "late_pct", "late_orders"),
        build_panel("histogram", "delivery_histogram", "bin_start", F.lit(None)),
        build_panel("tail", "delivery_tail", all_label, "tail_pct", "tail_orders"),
        build_panel("state_on_time", "state_on_time", "customer_state", "on_time_pct"),
        build_panel("state_days", "state_delivery_days", "customer_state", "avg_days"),
        build_panel("buckets", "lateness_buckets", "bucket", "share_pct"),
        build_panel("sellers", "worst_sellers", "seller_id", "on_time_pct"),
    ]
    return union_all(panels)


def _labels(panel: str, label: ColumnOrName) -> list[Column]:
    return [F.lit(panel).alias("panel"), as_column(label).cast("string").alias("label")]
