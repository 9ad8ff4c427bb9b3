from functools import partial

from pyspark.sql import functions as F

from martlet.marts import dimensions, facts
from martlet.marts.catalog import MARTS, lazy_marts, prunable_marts
from martlet.quality.queries import quality_report
from martlet.sources.raw import RawData
from martlet.sources.scratch import materialize
from tests.support.compare import (
    assert_matches_sql,
    collect_by_key,
    get_physical_plan,
    rows_of,
)
from tests.support.tables import make_input_df


def test_category_lookup_treats_null_as_empty_and_is_case_sensitive(small):
    products = lazy_marts(small)("dim_products")
    assert collect_by_key(
        products, "product_id", "product_category_raw", "product_category"
    ) == {
        "p1": ("tools", "Tools"),
        "p2": (None, "Blank"),
        "p3": ("", "Blank"),
        "p4": ("TOOLS", "Unknown"),
    }


def test_duplicate_blank_lookup_key_duplicates_products(spark, small):
    lookup = make_input_df(spark, "category_map", (None, "One", "G"), ("", "Two", None))
    products = dimensions.dim_products(
        small.products.filter("product_id = 'p2'"), lookup
    )
    assert rows_of(products, "product_category", "category_group") == [
        ("One", "G"),
        ("Two", "Unknown"),
    ]


def test_child_table_joins_do_not_fan_out(small):
    orders = lazy_marts(small)("fct_orders")
    totals = collect_by_key(orders, "order_id", *orders.columns[-11:])
    assert totals["o1"] == (3, 2, 2, 25, 2, 2, 27, 3, 3.5, 5, 2)
    assert totals["o5"] == (0, 0, 0, None, None, 0, None, None, None, None, 0)


def test_order_timing(small):
    columns = (
        "hours_to_approval",
        "days_to_delivery",
        "days_late_vs_estimate",
        "delivered_on_time",
    )
    orders = collect_by_key(lazy_marts(small)("fct_orders"), "order_id", *columns)
    assert orders["o1"] == (1.5, 10, 0, True)
    assert orders["o2"] == (None, 12.5, 3, False)
    assert orders["o3"] == (0.5, 61, None, False)
    assert orders["o5"] == (None, None, None, None)


def test_large_order_totals_match_reference_sql(odd):
    totals = facts.order_item_totals(odd.items, large_order=4)
    assert_matches_sql(totals, odd.folder, "order_item_totals")


def test_quality_checks_run_on_marts_with_large_orders(cluster, odd, monkeypatch):
    low_threshold_totals = partial(facts.order_item_totals, large_order=4)
    monkeypatch.setattr(
        facts, "order_item_totals", lambda items, _: low_threshold_totals(items)
    )
    assert_matches_sql(
        quality_report(cluster, odd.folder), odd.folder, "quality_report"
    )


def test_customer_location_comes_from_latest_order_even_if_null(small):
    customers = lazy_marts(small)("dim_customers_unique")
    columns = (
        "total_orders",
        "days_active",
        "lifetime_payment_total",
        "latest_customer_state",
    )
    assert collect_by_key(
        customers, "customer_unique_id", *columns, "distinct_states_ordered_from"
    ) == {
        "u1": (2, 30.5, 71, "BB", 2),
        "u2": (2, 4, 30, None, 1),
        "u3": (1, 0, None, "AA", 1),
        "u4": (1, None, None, "BB", 1),
    }


def test_highest_order_id_breaks_purchase_timestamp_ties(small):
    orders = lazy_marts(small)("fct_orders")
    tied_orders = orders.withColumn(
        "order_purchase_ts", F.lit(None).cast("timestamp_ntz")
    )
    customers = dimensions.dim_customers_unique(small.customers, tied_orders)
    assert (
        collect_by_key(customers, "customer_unique_id", "latest_customer_city")["u1"]
        == "Birch"
    )


def test_item_total_is_null_when_freight_is_null(small):
    totals = collect_by_key(
        lazy_marts(small)("fct_order_items"), "order_item_key", "item_total"
    )
    assert (totals["o1-1"], totals["o1-3"]) == (11, None)


def test_installment_flag_is_never_null(small):
    flags = collect_by_key(
        lazy_marts(small)("fct_payments"), "payment_key", "is_installment_plan"
    )
    assert flags == {
        "o1-1": True,
        "o1-2": False,
        "o2-1": False,
        "o3-1": False,
        "o4-1": False,
    }


def test_review_labels_and_timing(small):
    columns = (
        "review_sentiment",
        "has_comment_title",
        "hours_to_response",
        "days_after_delivery",
    )
    assert collect_by_key(lazy_marts(small)("fct_reviews"), "review_key", *columns) == {
        "r1-o1": ("positive", True, 6, 1),
        "r2-o1": ("negative", False, None, 2),
        "r2-o2": ("neutral", True, None, -1),
    }


def test_orphan_payments_are_retained(small, empty):
    payments = facts.fct_payments(small.payments, empty.orders)
    assert rows_of(payments, *facts.ORDER_HEADER) == [(None, None, None)] * 5


def test_prunable_marts_match_reference_sql(odd):
    read_mart = prunable_marts(odd)
    for name in MARTS:
        assert_matches_sql(read_mart(name), odd.folder, name)


def test_customer_profiles_are_shuffled_once(cluster, small):
    read_mart = lazy_marts(RawData(cluster, small.folder))
    customers = dimensions.dim_customers_unique(
        read_mart("dim_customers"), materialize(read_mart("fct_orders"))
    )
    assert (
        get_physical_plan(customers).count(
            "Exchange hashpartitioning(customer_unique_id"
        )
        == 1
    )
