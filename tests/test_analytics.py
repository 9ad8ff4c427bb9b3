"""Tests against hand-calculated results, to catch errors shared by a query and its reference SQL."""

from datetime import date
from decimal import Decimal
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from martlet.analytics import (
    fulfilment,
    geography,
    loyalty,
    products,
    queries,
    revenue,
    sellers,
)
from martlet.marts.selections import PERSON, purchases
from tests.support.compare import collect_by_key, rows_of
from tests.support.tables import make_input_df


def order(
    order_id, purchase_ts, delivered_ts=None, estimated_ts=None, status="delivered"
):
    return order_id, None, status, purchase_ts, None, None, delivered_ts, estimated_ts


def test_cohort_value_carries_forward_through_months_without_orders(spark, small):
    january_df = queries.cohort_lifetime_value(spark, small.folder).filter(
        "month(cohort_month) = 1"
    )
    assert rows_of(january_df, "month_offset", "revenue", "value_per_customer") == [
        (0, 71, 71),
        (1, 0, 71),
        (2, 0, 71),
    ]


def test_rfm_assigns_equal_scores_to_ties(spark, small):
    assert rows_of(queries.customer_rfm(spark, small.folder)) == [
        ("u1", 30, 2, 71, 1, 4, 4),
        ("u2", 29, 1, 22, 2, 1, 2),
        ("u3", 0, 1, 0, 4, 1, 1),
    ]


def test_revenue_cube_total_counts_distinct_orders(spark, small):
    by_group_df = queries.revenue_cube(spark, small.folder).filter("level >= 6")
    assert collect_by_key(by_group_df, "category_group", "lines", "orders") == {
        "Hardware": (2, 1),
        "Blank": (2, 2),
        "Unknown": (1, 1),
        None: (5, 3),
    }


def test_first_installment_includes_remainder_for_sales_and_refunds(spark):
    orders = make_input_df(
        spark, "raw_orders", order("sale", "2020-11-30"), order("refund", "2021-06-01")
    )
    payments = make_input_df(
        spark, "raw_payments", ("sale", 1, "", 3, 100), ("refund", 1, "", 2, "-0.05")
    )
    assert rows_of(
        revenue.installment_schedule(payments, orders), "due_month", "amount_due"
    ) == [
        (date(2020, 11, 1), Decimal("33.34")),
        (date(2020, 12, 1), Decimal("33.33")),
        (date(2021, 1, 1), Decimal("33.33")),
        (date(2021, 6, 1), Decimal("-0.03")),
        (date(2021, 7, 1), Decimal("-0.02")),
    ]


def test_abc_class_ends_when_prior_cumulative_share_reaches_threshold(spark):
    sales = "('a', 80), ('b', 15), ('c', 5), ('free', 0)"
    items = spark.sql(f"VALUES {sales} AS (product_id, item_total)")
    classes = products.product_abc_classes(items)
    assert collect_by_key(classes, "product_id", "abc_class") == {
        "a": "A",
        "b": "B",
        "c": "C",
    }


def test_seller_lookback_window_includes_start_and_excludes_end(spark):
    order_rows = [
        order("too old", "2019-12-01", "2019-12-31 23:59:59", "2020-05-01"),
        order("90 days before", "2019-12-01", "2020-01-01", "2020-05-01"),
        order("no estimate", "2019-12-01", "2020-02-01"),
        order("at the purchase", "2019-12-01", "2020-03-31", "2020-05-01"),
        order("new", "2020-03-31", status="created"),
    ]
    items = make_input_df(
        spark, "raw_order_items", *[(row[0], 1, "p", "s") for row in order_rows] * 2
    )
    result_df = sellers.seller_track_record(
        items, make_input_df(spark, "raw_orders", *order_rows)
    )
    assert collect_by_key(
        result_df, "order_id", "prior_deliveries", "prior_on_time_rate"
    )["new"] == (2, 0.5)


def test_order_is_open_from_purchase_until_day_before_delivery(spark):
    orders = make_input_df(
        spark,
        "raw_orders",
        order("late", "2020-01-01 23:00", "2020-01-04 01:00", "2020-01-03"),
        order("arrived before purchase", "2020-01-02", "2020-01-01", "2020-01-01"),
        order("time unknown", "2020-01-02"),
        order("no estimate", "2020-01-05", status="shipped"),
    )
    backlog = fulfilment.open_order_backlog(orders).withColumn("day", F.day("day"))
    assert rows_of(backlog) == [(1, 1, 0), (2, 1, 0), (3, 1, 1), (4, 0, 0), (5, 1, 0)]


def test_zip_locations_deduplicate_points_and_quarantine_invalid_rows(spark, warehouse):
    valid = [("007", 0.0, 0.0)] * 5 + [("007", 1.0, 20.0), ("007", 2.0, 10.0)]
    invalid = [
        ("007", float("nan"), 0.0),
        ("007", 91.0, 0.0),
        ("007", 1.0, None),
        (None, 1.0, 1.0),
    ]
    points = make_input_df(spark, "raw_geolocation", *valid, *invalid)
    assert rows_of(geography.store_zip_locations(points, warehouse)) == [
        ("007", 3, 1, 10)
    ]
    assert warehouse.read("invalid_geolocation").count() == len(invalid)


def make_purchases_df(spark, *orders):
    """Build an orders DataFrame with the first letter of each order ID as the unique customer ID."""
    return make_input_df(spark, "raw_orders", *orders).withColumn(
        PERSON, F.substring("order_id", 1, 1)
    )


def test_customer_growth_counts_new_retained_returning_and_lapsed(spark):
    months = {"a1": 1, "a2": 1, "a3": 2, "b1": 1, "b2": 3, "c1": 3, "c2": 5}
    orders = [
        order(order_id, f"2020-0{month}-15") for order_id, month in months.items()
    ]
    growth = loyalty.customer_growth(make_purchases_df(spark, *orders))
    assert rows_of(growth.withColumn("month", F.month("month"))) == [
        (1, 2, 2, 0, 0, 0),
        (2, 1, 0, 1, 0, 1),
        (3, 2, 1, 0, 1, 1),
        (4, 0, 0, 0, 0, 2),
        (5, 1, 0, 0, 1, 0),
    ]


def test_active_customers_reconcile_with_previous_month(sample):
    months = rows_of(
        loyalty.customer_growth(purchases(sample.orders, sample.customers))
    )
    assert 0 in [active for _, active, *_ in months]
    for (_, prev_active, *_), (_, active, new, _, returning, lapsed) in pairwise(
        months
    ):
        assert active == prev_active + new + returning - lapsed


def test_repeat_rate_counts_only_purchases_after_first_delivery(spark):
    orders = [
        order("a on time", "2020-01-01", "2020-01-05", "2020-01-09"),
        order("a on the last day of the follow-up", "2020-01-15"),
        order("b late", "2020-01-01", "2020-01-10", "2020-01-09"),
        order("b while waiting", "2020-01-08"),
        order("b after the follow-up", "2020-01-21"),
        order("c too recent", "2020-01-10", "2020-01-12", "2020-01-19"),
    ]
    rates = loyalty.repeat_rate_by_lateness(
        make_purchases_df(spark, *orders), follow_up_days=10
    )
    actual_rows = rows_of(rates, "band", "customers", "repeat_rate")
    assert actual_rows[:3] == [(1, 1, 1), (2, 1, 0), (3, 0, None)]


def test_address_history_ignores_city_spelling_and_null_zip_prefix(spark):
    locations = [
        ("1", "Alder"),
        ("1", "ALDER"),
        (None, "Alder"),
        ("2", "Birch"),
        ("1", "Alder"),
    ]
    customers = [
        (f"c{day}", "u", *location, "AA") for day, location in enumerate(locations, 1)
    ]
    orders = [(f"o{day}", f"c{day}", None, f"2020-01-0{day}") for day in range(1, 6)]
    addresses = geography.customer_address_history(
        make_input_df(spark, "raw_orders", *orders),
        make_input_df(spark, "raw_customers", *customers),
    )
    intervals = addresses.select(
        F.day("valid_from"), F.day("valid_to"), "customer_zip_code_prefix"
    )
    assert rows_of(intervals) == [(1, 4, "1"), (4, 5, "2"), (5, None, "1")]


def test_delivery_curves_censor_in_transit_orders_at_current_age(spark, small):
    orders = make_input_df(
        spark,
        "raw_orders",
        order("two days", "2020-01-01", "2020-01-03"),
        order("nine days", "2020-01-11", "2020-01-20"),
        order("five days so far", "2020-01-15", status="shipped"),
        order("nineteen days so far", "2020-01-01", status="shipped"),
        order("never sent", "2020-01-01", status="canceled"),
    ).withColumn("customer_id", F.lit("c1"))
    curves = fulfilment.delivery_curves(orders, small.customers)
    assert rows_of(curves) == [
        ("AA", 2, 4, 1, 1 / 4),
        ("AA", 9, 2, 1, 1 - 3 / 4 * 1 / 2),
    ]


def test_revenue_bridge_components_sum_to_total_change(spark, small):
    orders = make_input_df(
        spark, "raw_orders", order("jan", "2020-01-31"), order("feb", "2020-02-01")
    )
    sales = [("jan", "kept", 10)] * 2 + [("feb", "kept", 11)] * 3
    sales += [("jan", "dropped", 7), ("feb", "launched", 5)]
    items = make_input_df(
        spark,
        "raw_order_items",
        *[(o, 1, p, "s", None, price) for o, p, price in sales],
    )
    products_df = small.products.withColumn("category_group", F.lit("Hardware"))
    assert rows_of(revenue.revenue_bridge(items, orders, products_df)) == [
        (date(2020, 1, 1), "Unknown", 0, 0, 0, 27, 0, 27),
        (date(2020, 2, 1), "Unknown", 27, 10, 3, 5, -7, 38),
    ]


def test_unequal_shares_reduce_effective_seller_count(spark):
    sales = "('p', 'b', 2), ('p', 'a', 2), ('p', 'c', 1), ('p', 'refunded', -1)"
    items = spark.sql(f"VALUES {sales} AS (product_id, seller_id, item_total)")
    products_df = spark.sql("VALUES ('p', 'Tools') AS (product_id, product_category)")
    concentration = sellers.seller_concentration(items, products_df)
    assert rows_of(concentration) == [("Tools", 3, 5, "a", 0.4, pytest.approx(25 / 9))]
