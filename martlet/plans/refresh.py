"""End-to-end jobs: a full refresh from CSV files and an incremental update from a new export."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions.measures import as_money, money_total, zero_fill
from martlet.functions.time import month_start
from martlet.ingest.load import CSV_TABLES, load_csv_files
from martlet.ingest.merge import MERGE_KEYS, merge_export
from martlet.marts.catalog import MARTS, TableReader
from martlet.plans.build import LOOKUP, build_marts, check_stored_marts
from martlet.plans.dashboards import refresh_dashboards
from martlet.plans.incremental import update_marts
from martlet.plans.runs import resumable_run
from martlet.plans.serving import MartSource, export_snapshots
from martlet.quality.checks import Outcome
from martlet.schemas import PURCHASE_TS, raw_name
from martlet.sources import files
from martlet.sources.raw import InputTables, RawData
from martlet.sources.warehouse import Warehouse


class Project:
    """The storage layers that the end-to-end jobs write under one output folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.raw = Warehouse(spark, f"{folder}/raw")
        self.marts = Warehouse(spark, f"{folder}/marts")
        self.snapshots = Warehouse(spark, f"{folder}/snapshots")
        self.reports = Warehouse(spark, f"{folder}/reports")
        self.sources = RawData(spark, self.raw.root)
        self.load_snapshot = MartSource(spark, self.snapshots.root).load_mart

    def has_current_marts(self) -> bool:
        """Return whether the same run wrote all marts and their upstream raw tables."""
        tables = [self.raw.table(raw_name(source)) for source in MERGE_KEYS]
        tables += map(self.marts.table, MARTS)
        run_ids = {table.latest_commit().tag for table in tables}
        return len(run_ids) == 1 and None not in run_ids


def full_refresh(
    spark: SparkSession,
    csv_folder: str,
    output_folder: str,
    renames: Mapping[str, str] | None = None,
) -> Outcome:
    """Load CSVs into raw tables, build and validate marts, and refresh snapshots and dashboards.

    Failed checks are stored and returned but do not fail the job. A resumed run skips the tables
    that were already written, unless the CSV files have changed. `renames` maps CSV header names
    to schema column names.
    """
    project = Project(spark, output_folder)
    fingerprint = files.fingerprint(spark, [f"{csv_folder}/*.csv"])
    with resumable_run(spark, output_folder, "refresh", fingerprint) as run_id:
        load_csv_files(csv_folder, project.raw, run_id, renames)
        build_marts(project.sources, project.marts, run_id=run_id)
        outcome = check_stored_marts(project.marts, run_id)
        export_snapshots(project.marts.read, project.snapshots, run_id=run_id)
        refresh_dashboards(project.load_snapshot, project.reports, run_id)
    return outcome


def apply_export(
    export: InputTables, existing: InputTables, output_folder: str
) -> None:
    """Upsert `export.csv_records` into the `existing` raw tables, and update the marts.

    To update a project in place, pass its own `sources` as `existing`. If its marts are current,
    only the rows affected by the export are rebuilt. A resumed run skips the tables that were
    already written and fully rebuilds the remaining marts.
    """
    project = Project(existing.spark, output_folder)
    existing.verify([LOOKUP, *map(raw_name, MERGE_KEYS)])
    export.verify(["csv_records"])
    in_place = existing == project.sources
    is_incremental = in_place and project.has_current_marts()
    fingerprint = export.fingerprint(["csv_records"])
    if not in_place:
        fingerprint += existing.fingerprint(CSV_TABLES)
    with resumable_run(existing.spark, output_folder, "merge", fingerprint) as run_id:
        changes = merge_export(export.csv_records, existing, project.raw, run_id)
        project.raw.table(LOOKUP).replace(existing.category_map, run_id)
        if is_incremental:
            update_marts(project.sources, project.marts, changes, run_id)
        else:
            build_marts(project.sources, project.marts, run_id=run_id)


def monthly_totals(load_mart: TableReader) -> DataFrame:
    """Return volumes, amounts and new customers per purchase month, for reconciling refreshes."""

    def load_with_month(mart: str, timestamp_col: str, *columns: str) -> DataFrame:
        df = load_mart(mart).filter(F.col(timestamp_col).isNotNull())
        return df.select(
            month_start(timestamp_col).alias("month"),
            F.lit(mart).alias("mart"),
            *columns,
        )

    metric_cols = ("delivered_on_time", "item_count", "payment_total", "review_count")
    orders = load_with_month("fct_orders", PURCHASE_TS, *metric_cols)
    items = load_with_month("fct_order_items", PURCHASE_TS, "item_total")
    new_customers = load_with_month(
        "dim_customers_unique", "first_order_ts", "customer_unique_id"
    )
    return (
        orders.unionByName(items, allowMissingColumns=True)
        .unionByName(new_customers, allowMissingColumns=True)
        .groupBy("month")
        .agg(
            F.count_if(F.col("mart") == "fct_orders").alias("orders"),
            F.count_if("delivered_on_time").alias("on_time_orders"),
            F.sum("item_count").alias("item_lines"),
            as_money(zero_fill(F.sum("item_total"))).alias("item_revenue"),
            money_total("payment_total").alias("payment_total"),
            F.sum("review_count").alias("reviews"),
            F.count("customer_unique_id").alias("new_customers"),
        )
        .filter(F.col("orders") > 0)
    )
