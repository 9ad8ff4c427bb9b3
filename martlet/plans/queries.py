"""Multi-step jobs that read a folder of input tables and write to a new output folder."""

from pyspark.sql import DataFrame, SparkSession

from martlet.ingest.merge import summarize_merge
from martlet.marts.catalog import lazy_marts, prunable_marts
from martlet.plans import build, dashboards, refresh
from martlet.plans.clean_build import CleanBuild
from martlet.sources.raw import RawData
from martlet.sources.scratch import new_output_path
from martlet.sources.warehouse import Warehouse

# Deduplicate labels per order on both sides of the join so line items cannot fan out reviews.
SENTIMENT_BY_CATEGORY_GROUP = """
    WITH order_groups AS (
        SELECT DISTINCT order_id, category_group
        FROM fct_order_items JOIN dim_products USING (product_id)
    ),
    order_sentiments AS (
        SELECT DISTINCT order_id, review_sentiment
        FROM fct_reviews
        WHERE review_sentiment IS NOT NULL
    )
    SELECT category_group, review_sentiment, count(*) AS orders
    FROM order_groups JOIN order_sentiments USING (order_id)
    GROUP BY category_group, review_sentiment
"""

# Marts are published with lowercase identifiers, which some databases resolve only when quoted.
PAYMENTS_BY_INSTALLMENTS = """
    SELECT
        "payment_installments",
        CAST(COUNT(*) AS BIGINT) AS "payments",
        CAST(SUM(CAST("payment_value" AS DECIMAL(28, 2))) AS DECIMAL(28, 2)) AS "payment_total",
        MIN("order_purchase_ts") AS "first_purchase_ts",
        MAX("order_purchase_ts") AS "last_purchase_ts"
    FROM "fct_payments"
    GROUP BY "payment_installments"
"""


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and validate all eight marts, and return their control totals.

    Failed checks are recorded but do not fail the job. Use the totals to reconcile two builds.
    """
    warehouse = Warehouse.fresh(spark, "marts")
    build.build_star_schema(RawData(spark, data_dir), warehouse)
    return build.control_totals(warehouse)


def strict_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts with blocking quality checks, and return each table's status.

    A mart is skipped if an upstream table failed a check, so bad data does not propagate.
    """
    outcome = build.strict_build(
        RawData(spark, data_dir), Warehouse.fresh(spark, "marts")
    )
    return build.table_statuses(spark, outcome)


def quarantine_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build marts that pass every check, and return counts of valid and quarantined source rows.

    Invalid, orphaned, duplicate and conflicting rows are quarantined along with their child rows.
    """
    job = CleanBuild(RawData(spark, data_dir), new_output_path(spark, "clean"))
    job.run()
    return job.summary()


def apply_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the export into copies of the raw tables, rebuild the marts, and return a summary.

    For each key, the export's last record replaces the existing rows. The summary counts the
    rejected, superseded, inserted and replaced records per source.
    """
    raw = RawData(spark, data_dir)
    folder = new_output_path(spark, "project")
    refresh.apply_export(raw, raw, folder)
    return summarize_merge(refresh.Project(spark, folder).raw)
