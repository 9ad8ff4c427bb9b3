"""Check scans, shuffles and skew handling in the physical plans Spark would use at scale."""

import re
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from martlet.marts import facts
from martlet.marts.catalog import MARTS, lazy_marts, prunable_marts
from martlet.operators.ranking import top_k_per_group
from martlet.operators.skew import as_lookup, semi_join
from martlet.plans.build import build_marts
from martlet.quality.reconciliation import reconcile_marts
from martlet.registry import QUERIES
from martlet.sources.raw import RawData
from martlet.sources.warehouse import Warehouse
from tests.support.compare import get_physical_plan
from tests.support.plans import assert_scalable, watching_plans

MAX_SHUFFLES = {
    "order_time_anomalies": 0,
    "late_shipment_kpis": 1,
    "delivery_histogram": 1,
    "delivery_kpis": 1,
    "order_item_totals": 1,
    "delivered_cohort": 2,
    "monthly_revenue": 4,
    "worst_sellers": 4,
}


def get_executed_plan(df):
    df.toArrow()
    return get_physical_plan(df).partition("== Initial Plan ==")[0]


@pytest.fixture
def hot_lines(cluster):
    """Return order lines with one hot order ID, lowering the AQE skew threshold to 8 KB."""
    cluster.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    cluster.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    cluster.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    order_id = F.least("id", F.lit(500)).cast("string")
    return cluster.range(30_000, numPartitions=6).withColumn("order_id", order_id)


@pytest.mark.parametrize("name", MAX_SHUFFLES)
def test_shuffle_count_stays_within_limit(cluster, sample, name):
    plan = get_executed_plan(QUERIES[name](cluster, sample.folder))
    assert plan.count("- Exchange ") <= MAX_SHUFFLES[name]


def capture_job_plans(spark, name, folder):
    plans = []
    with watching_plans(plans.append):
        QUERIES[name](spark, folder).toArrow()
    return plans


@pytest.mark.parametrize("name", MAX_SHUFFLES)
def test_query_executes_at_most_one_intermediate_plan(cluster, sample, name):
    assert len(capture_job_plans(cluster, name, sample.folder)) <= 2


@pytest.mark.parametrize("name", ["build_star_schema"])
def test_job_computes_order_fact_once_and_shuffles_keys_once(cluster, sample, name):
    plans = capture_job_plans(cluster, name, sample.folder)
    assert sum("partial_sum(payment_value" in plan for plan in plans) == 1
    assert "key#" not in plans[-1]


def test_fact_files_are_sorted_by_timestamp_without_extra_shuffle(
    cluster, sample, tmp_path
):
    marts = Warehouse(cluster, str(tmp_path))
    plans = []
    with watching_plans(plans.append):
        build_marts(RawData(cluster, sample.folder), marts, ["fct_payments"])
    assert [plan.count("- Exchange ") for plan in plans] == [2]
    timestamps = [
        pq.read_table(file)["order_purchase_ts"] for file in tmp_path.rglob("*.parquet")
    ]
    assert timestamps and all(
        ts.drop_null().equals(ts.drop_null().sort()) for ts in timestamps
    )


def test_detects_cross_join_in_materialized_mart(spark, small, monkeypatch):
    cross_joined = replace(
        MARTS["dim_sellers"], build=lambda sellers: sellers.crossJoin(spark.range(2))
    )
    monkeypatch.setitem(MARTS, "dim_sellers", cross_joined)
    with watching_plans(assert_scalable), pytest.raises(
        AssertionError, match="NestedLoop"
    ):
        QUERIES["dim_sellers"](spark, small.folder)


def test_reconciliation_uses_one_join_per_fact_table(cluster, small, tmp_path):
    marts = Warehouse(cluster, str(tmp_path))
    build_marts(RawData(cluster, small.folder), marts)
    plan = get_physical_plan(reconcile_marts(marts.read))
    assert (plan.count("LeftOuter"), plan.count("FileScan")) == (4, 10)


def test_order_fact_shuffles_each_input_once(cluster, sample):
    plan = get_executed_plan(lazy_marts(RawData(cluster, sample.folder))("fct_orders"))
    assert re.findall(r"- Exchange hashpartitioning\((\w+)", plan) == ["order_id"] * 4


def test_scan_uses_predicate_pushdown_and_column_pruning(cluster, sample):
    cluster.conf.set("spark.sql.maxMetadataStringLength", 1000)
    plan = get_executed_plan(QUERIES["delivery_tail"](cluster, sample.folder))
    pushed_filters, read_schema = re.search(
        r"PushedFilters: \[(.*)\], ReadSchema: struct<(.*)>", plan
    ).groups()
    assert "(order_status,delivered)" in pushed_filters
    assert read_schema.count(":") == 3


@pytest.mark.parametrize(
    "name", ["fct_orders", "fct_order_items", "fct_payments", "fct_reviews"]
)
def test_prunable_marts_eliminate_unused_joins(cluster, sample, name):
    keys = prunable_marts(RawData(cluster, sample.folder))(name).select("order_id")
    assert "Join" not in get_executed_plan(keys)


def test_order_header_join_splits_skewed_partition(cluster, hot_lines):
    orders = cluster.range(501).select(
        F.col("id").cast("string").alias("order_id"), "id"
    )
    joined = facts.join_order_header(
        hot_lines, orders.toDF("order_id", "number"), "number"
    )
    assert "skew=true" in get_executed_plan(joined)


def test_skew_join_against_aggregate_requires_as_lookup(hot_lines):
    totals = hot_lines.groupBy("order_id").count()
    assert "skew=true" not in get_executed_plan(hot_lines.join(totals, "order_id"))
    assert "skew=true" in get_executed_plan(
        hot_lines.join(as_lookup(totals), "order_id")
    )


def test_semi_join_splits_skewed_partition_when_grouped_by_join_key(hot_lines):
    matched = semi_join(hot_lines, hot_lines.filter("id > 400"), "order_id")
    assert "skew=true" in get_executed_plan(matched.groupBy("order_id").sum("id"))


def test_top_k_per_group_applies_partial_limit_before_shuffle(hot_lines):
    plan = get_executed_plan(top_k_per_group(hot_lines, ["order_id"], 3, "id"))
    assert re.search(r"Exchange .*WindowGroupLimit .*Partial", plan, re.DOTALL)
