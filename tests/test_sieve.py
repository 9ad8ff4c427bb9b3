"""Tests for the pre-filter and the checks that use it to avoid shuffling valid rows."""

import pytest
from pyspark.sql import functions as F
from martlet.quality import checks, quarantine
from martlet.quality.rules import Unique
from martlet.sources.scratch import materialize
from tests.support.compare import collect_by_key, rows_of
from tests.support.plans import watching_plans


def test_classify_rows_materializes_only_candidate_violations(spark, monkeypatch):
    materialized_counts = []

    def materialize_spy(df):
        materialized_df = materialize(df)
        materialized_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(quarantine, "materialize", materialize_spy)
    valid_df = spark.range(10_000).selectExpr("id", "id AS parent")
    invalid_df = spark.sql(
        "VALUES (1, 1), (2, 3), (4, -1), (-1, -1), (-2, NULL), (NULL, 5)"
    )
    spec = quarantine.ValidationSpec("id", ["id"], {"parent": "parents"})
    classified_df = quarantine.classify_rows(
        valid_df.union(invalid_df), spec, {"parents": valid_df}
    )
    assert collect_by_key(
        classified_df.groupBy("verdict").count(), "verdict", "count"
    ) == {
        "invalid": 1,
        "orphaned": 2,
        "copies": 1,
        "conflicting": 2,
        "kept": 10_000,
    }
    assert sum(materialized_counts) < 200


def test_missing_parent_check_scans_each_table_once_with_one_shuffle(small):
    child_tables = ("raw_order_items", "raw_payments", "raw_order_reviews")
    sources = [
        (small.read(name), quarantine.VALIDATION_SPECS[name]) for name in child_tables
    ]
    parents = {
        name: small.read(name) for name in ("raw_orders", "raw_products", "raw_sellers")
    }
    plans = []
    with watching_plans(plans.append):
        quarantine.find_missing_parent_keys(sources, parents)
    assert [(plan.count("FileScan"), plan.count("Exchange")) for plan in plans] == [
        (6, 1)
    ]


def test_missing_parent_check_reports_per_foreign_key_and_ignores_nulls(spark):
    two_fk_df = spark.sql(
        "VALUES ('x', 'x'), ('x', 'x'), ('y', 'y'), (NULL, ''), ('', NULL) t(a, b)"
    )
    one_fk_df = spark.sql("VALUES ('X'), ('y'), (NULL) t(a)")
    sources = [
        (two_fk_df, quarantine.ValidationSpec("a", parents={"a": "some", "b": "none"})),
        (one_fk_df, quarantine.ValidationSpec("a", parents={"a": "some"})),
        (one_fk_df.limit(0), quarantine.ValidationSpec("a")),
    ]
    parents = {
        "some": spark.sql("VALUES ('x'), ('x'), (''), (NULL) t(a)"),
        "none": two_fk_df.limit(0),
    }
    missing_keys = quarantine.find_missing_parent_keys(sources, parents)
    assert {foreign_key: rows_of(df) for foreign_key, df in missing_keys.items()} == {
        ("a", "some"): [("X",), ("y",)],
        ("b", "none"): [("",), ("x",), ("y",)],
    }


def test_unique_rule_reports_exact_counts_for_stored_tables(spark):
    keys_df = spark.range(5000).select(
        F.nullif(F.col("id") % 4000, F.lit(0)).alias("id")
    )
    tables = {"some": keys_df, "none": spark.range(3000)}
    rules = [Unique(name, "id") for name in tables]
    report_df = checks.quality_report(spark, tables.get, rules, stored=True)
    assert collect_by_key(report_df, "table_name", "failures", "distinct_values") == {
        "some": (999, 3999),
        "none": (0, 3000),
    }
