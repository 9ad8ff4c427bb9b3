"""Queries that load and merge the CSV export in a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from martlet.ingest import load, merge
from martlet.sources.raw import RawData
from martlet.sources.warehouse import Warehouse


def load_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all eight sources of the export and return their record counts.

    Writes a typed table per source, a quarantine table and a load ledger. The result has one row
    per source, where the loaded and rejected counts add up to the total record count.
    """
    warehouse = Warehouse.fresh(spark, "load")
    load.load_records(RawData(spark, data_dir).csv_records, warehouse)
    return load.summarize_load(warehouse.read(load.LEDGER))


def stage_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export's parsed orders and register them as the view `stg_orders`.

    Duplicates and implausible values are left for the data quality checks. Only unparseable
    records are quarantined, with a rejection reason.
    """
    records = RawData(spark, data_dir).csv_records
    return load.stage_records(records, "orders", Warehouse.fresh(spark, "staging"))


def stage_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export's parsed reviews and register them as the view `stg_order_reviews`.

    Commas, quotes and line breaks in titles are preserved. Unparseable records are quarantined,
    with a rejection reason.
    """
    records = RawData(spark, data_dir).csv_records
    return load.stage_records(
        records, "order_reviews", Warehouse.fresh(spark, "staging")
    )


def merge_product_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert exported products and return the product catalog with each row's merge action.

    The latest record for a product replaces its entire row and nothing is deleted, so the upsert
    is idempotent.
    """
    raw = RawData(spark, data_dir)
    return merge.merge_products(
        raw.csv_records, raw.products, Warehouse.fresh(spark, "catalog")
    )
