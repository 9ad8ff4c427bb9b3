"""Data quality checks, profiles and audits over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from martlet.marts.catalog import prunable_marts
from martlet.marts.facts import with_review_labels
from martlet.plans.build import build_marts
from martlet.quality import (
    audits,
    categories,
    checks,
    cities,
    reconciliation,
    violations,
)
from martlet.quality.profile import profile_tables
from martlet.quality.rules import LOOKUP_REFERENCES
from martlet.schemas import RAW_TABLES
from martlet.sources.raw import RawData
from martlet.sources.warehouse import Warehouse


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all declared checks on the marts and category lookup and return the stored results.

    One row per check with its failure count. The `check_` queries list the underlying violations.
    """
    warehouse = Warehouse.fresh(spark, "quality")
    checks.run_checks(prunable_marts(RawData(spark, data_dir)), warehouse)
    return warehouse.read(checks.CHECK_RESULTS).drop("distinct_values")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows with a null in a required column.

    One row per null value, with the order ID or key that identifies the source row.
    """
    return violations.check_not_null(prunable_marts(RawData(spark, data_dir)))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate key values.

    One row per table and value. A duplicate key causes fan-out in every join on it.
    """
    return violations.check_unique(prunable_marts(RawData(spark, data_dir)))


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact rows that reference a missing order, product, seller or customer.

    Orphan rows are silently dropped by any report that joins them to their parent.
    """
    return violations.check_relationships(prunable_marts(RawData(spark, data_dir)))


def check_lookup_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zip prefixes and categories missing from their lookup tables.

    One row per column and missing value, with the count of rows left without a location or label.
    """
    return violations.missing_references(
        RawData(spark, data_dir).read, LOOKUP_REFERENCES
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find review scores and sentiments outside their accepted values.

    One row per column and value, with its row count.
    """
    tables = {"fct_reviews": with_review_labels(RawData(spark, data_dir).reviews)}
    return violations.check_accepted_values(tables.get)


def mart_reconciliation(
    spark: SparkSession, data_dir: str, marts_folder: str | None = None
) -> DataFrame:
    """Reconcile the totals in the marts against their detail rows.

    Also reports the orphan row counts and amounts excluded from the totals. Reads the marts from
    `marts_folder` if given; otherwise builds and stores them first.
    """
    marts = (
        Warehouse(spark, marts_folder)
        if marts_folder
        else Warehouse.fresh(spark, "marts")
    )
    if not marts_folder:
        build_marts(RawData(spark, data_dir), marts, reconciliation.RECONCILED_MARTS)
    return reconciliation.reconcile_marts(marts.read)


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, empty strings and distinct values in every column of the eight raw tables.

    Run before a build to inspect a new load. Fails if a table or column is missing.
    """
    raw = RawData(spark, data_dir)
    raw.verify(RAW_TABLES)
    return profile_tables({name: raw.read(name) for name in RAW_TABLES})


def unmapped_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw categories missing from the lookup, with their revenue.

    Reports show these sales as 'Unknown', so add the highest-revenue ones to the lookup first.
    """
    raw = RawData(spark, data_dir)
    return categories.unmapped_categories(raw.products, raw.category_map, raw.items)


def suggest_category_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a display name and group for each raw category missing from the lookup.

    Each suggestion includes its evidence and confidence for manual review.
    """
    raw = RawData(spark, data_dir)
    return categories.suggest_category_mapping(
        raw.products, raw.category_map, raw.items
    )


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose payment and line item totals differ, and amounts with no matching order.

    One row per order ID that is off by a cent or more or has missing records, for finance to review.
    """
    raw = RawData(spark, data_dir)
    return audits.payment_reconciliation(raw.orders, raw.items, raw.payments)


def order_time_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose lifecycle timestamps are missing or out of sequence.

    One row per order and anomaly. These orders distort delivery metrics or are excluded from them.
    """
    return audits.order_time_anomalies(RawData(spark, data_dir).orders)


def copied_child_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose line items or payments were loaded twice, with the overstated amount."""
    raw = RawData(spark, data_dir)
    return audits.copied_child_rows(raw.items, raw.payments)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find line items priced far above or below their product's typical price."""
    return audits.price_outliers(RawData(spark, data_dir).items)


def unusual_order_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when order volume spiked or dropped, e.g. due to a sale or a missing export."""
    return audits.unusual_order_days(RawData(spark, data_dir).orders)


def city_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find misspelled city names across all addresses, each with its canonical spelling."""
    raw = RawData(spark, data_dir)
    return cities.city_spellings(raw.customers, raw.sellers, raw.geolocation)
