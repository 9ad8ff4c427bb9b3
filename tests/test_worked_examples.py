"""Query tests on the small shop dataset, with expected results computed by hand, not by SQL."""

from datetime import date, timedelta

import pytest
from pytest import approx

from martlet.registry import QUERIES
from tests.support.compare import rows_of
from tests.support.small_shop import TABLES
from tests.support.tables import write_inputs

JANUARY, FEBRUARY, MARCH = (date(2020, month, 1) for month in (1, 2, 3))


@pytest.fixture
def run(spark, tmp_path):
    """Provide a small shop query runner that accepts table overrides and returns sorted rows."""

    def run_query(name, **overrides):
        return rows_of(QUERIES[name](spark, write_inputs(tmp_path, TABLES | overrides)))

    return run_query


def change(seq, hour, *order_fields, kind="upsert"):
    return seq, kind, f"2024-01-01 {hour:02}:00", "2024-01-02", *order_fields


def test_outage_flags_each_day_as_drop_without_false_surge_on_recovery(run):
    daily_counts = [20] * 28 + [0] * 30 + [20] * 15 + [61]
    days = [JANUARY + timedelta(offset) for offset in range(len(daily_counts))]
    dates = [str(day) for day, count in zip(days, daily_counts) for _ in range(count)]
    orders = [
        (f"o{index}", "c1", None, purchase_date)
        for index, purchase_date in enumerate(dates)
    ]
    drops = [(day, 0, 20, "drop") for day in days[28:58]]
    assert run("unusual_order_days", raw_orders=orders) == [
        *drops,
        (days[-1], 61, 20, "surge"),
    ]


def test_order_status_transitions(run):
    events = [
        (0, "a", "created"),
        (1, "a", "created"),
        (4, "a", "shipped"),
        (0, "b", "created"),
    ]
    events += [(2, "b", "shipped"), (5, "c", "created"), (6, "c", "canceled")]
    feed = [
        change(n, hour, order, None, status)
        for n, (hour, order, status) in enumerate(events)
    ]
    assert run("order_status_transitions", order_changes=feed + feed[:3]) == [
        ("created", "canceled", 1, 1 / 3, 1),
        ("created", "shipped", 2, 2 / 3, 3),
    ]


def test_snapshot_diff(run):
    first_order, second_order, *_ = TABLES["raw_orders"]
    feed = [
        change(1, 0, *first_order),
        change(2, 0, "o2", "c9", "canceled", *second_order[3:]),
        change(3, 0, "o3", kind="delete"),
        change(4, 0, "o8", "c1", "created"),
        change(6, 1, "o9", kind="delete"),
        change(5, 0, "o9", "c1", "created"),
    ]
    assert run("snapshot_diff", order_changes=feed) == [
        ("o2", "changed", "customer_id,order_status", "delivered", "canceled"),
        ("o3", "removed", None, "delivered", None),
        ("o8", "added", None, None, "created"),
    ]


def test_duplicate_child_rows(run):
    items = TABLES["raw_order_items"]
    payments = TABLES["raw_payments"]
    overrides = {
        "raw_order_items": items + items[:1] * 2,
        "raw_payments": payments + payments[2:3],
    }
    assert run("copied_child_rows", **overrides) == [
        ("raw_order_items", "o1", 2, 22),
        ("raw_payments", "o2", 1, 44),
    ]


def test_payment_reconciliation(run):
    paid_amounts = {"o1": 27, "o2": 45, "o3": 20, "o9": 5}
    payments = [(order, 1, "card", 1, amount) for order, amount in paid_amounts.items()]
    assert run("payment_reconciliation", raw_payments=payments) == [
        ("o2", "delivered", 44, 45, 1, "overpaid"),
        ("o3", "delivered", 22, 20, -2, "underpaid"),
        ("o4", "canceled", 8, 0, -8, "no_payment"),
        ("o5", "delivered", 0, 0, 0, "no_items"),
        ("o6", "shipped", 0, 0, 0, "no_items"),
        ("o9", None, 0, 5, 5, "no_order"),
    ]


def test_order_time_anomalies(run):
    anomalous_order = (
        "o7",
        "c7",
        None,
        *(f"2020-01-0{day}" for day in (5, 4, 2, 1, 9)),
    )
    assert run(
        "order_time_anomalies", raw_orders=[*TABLES["raw_orders"], anomalous_order]
    ) == [
        ("o3", "no_estimate", None),
        ("o5", "no_delivery_time", None),
        ("o6", "no_estimate", None),
        ("o6", "no_purchase_time", None),
        ("o7", "approved_before_purchase", 24),
        ("o7", "carrier_before_approval", 48),
        ("o7", "delivered_before_carrier", 24),
        ("o7", "delivered_before_purchase", 96),
    ]


def test_source_profile(run):
    assert set(run("source_profile")) >= {
        ("raw_geolocation", "geolocation_lat", 0, 0, 0, 0),
        ("raw_order_reviews", "review_comment_title", 3, 0, 1, 3),
        ("raw_payments", "payment_installments", 5, 1, 0, 3),
        ("raw_products", "product_category", 4, 1, 1, 3),
    }


def test_cohort_retention(run):
    extra_orders = [
        ("o7", "c7", None, "2020-01-20"),
        ("o8", "c1", "shipped", "2020-03-31"),
    ]
    assert run("cohort_retention", raw_orders=TABLES["raw_orders"] + extra_orders) == [
        (JANUARY, 0, 2, 2, 1),
        (JANUARY, 2, 2, 1, 0.5),
        (FEBRUARY, 0, 1, 1, 1),
        (MARCH, 0, 1, 1, 1),
    ]


def test_repeat_purchase_gaps(run):
    assert run("repeat_purchase_gaps") == [
        ("o1", "u1", 1, None, None, 27),
        ("o2", "u1", 2, "o1", 30.5, 71),
        ("o3", "u2", 1, None, None, 22),
        ("o5", "u3", 1, None, None, 0),
    ]


def test_daily_revenue_trend(run):
    trend = {
        (state, f"{day:%m-%d}"): rest
        for state, day, *rest in run("daily_revenue_trend")
    }
    assert len(trend) == 2 * (31 + 29 + 1)
    assert [
        trend["AA", day]
        for day in ("01-07", "01-08", "01-28", "01-29", "02-01", "03-01")
    ] == [
        [0, 0, 27, 27],
        [0, 0, 0, 27],
        [0, 0, 0, 27],
        [0, 0, 0, 0],
        [1, 22, 22, 22],
        [1, 0, 0, 0],
    ]


def test_payment_method_mix(run):
    assert run("payment_method_mix") == [
        (JANUARY, "card", 2, 2, 64, 64 / 71, 0.5, 3),
        (JANUARY, "voucher", 1, 1, 7, 7 / 71, 0, 1),
        (FEBRUARY, "card", 1, 1, 22, 1, 0, 0),
    ]


def test_top_products_per_category(run):
    assert run("top_products_per_category") == [
        ("Blank", 1, "p3", 1, 44, 1),
        ("Blank", 2, "p2", 1, 0, 0),
        ("Tools", 1, "p1", 3, 30, 1),
        ("Unknown", 1, "p4", 1, 22, 1),
    ]


def test_seller_scorecard(run):
    first_order, *orders = TABLES["raw_orders"]
    orders.append((*first_order[:5], "2020-01-03", *first_order[6:]))
    deadlines = ["2020-01-02", "2020-01-03", None, "2020-02-01", None, None]
    items = [
        (*item[:4], due, *item[5:])
        for item, due in zip(TABLES["raw_order_items"], deadlines)
    ]
    sellers = [*TABLES["raw_sellers"], ("s3",)]
    overrides = {"raw_orders": orders, "raw_order_items": items, "raw_sellers": sellers}
    assert run("seller_scorecard", **overrides) == [
        ("s1", "AA", 3, 2, 66, 0.5, 0.5, 3.25),
        ("s2", "BB", 3, 3, 30, 0.5, None, 3.5),
        ("s3", None, 0, 0, 0, None, None, None),
    ]


def test_seller_delay_effects(run):
    # Both shipments go to the same state and deviate from its mean by 25.5 days.
    # With one shipment per seller, the shrinkage factor is 1/11.
    items = [("o1", 1, "p1", "s1"), ("o1", 2, "p1", "s1"), ("o3", 1, "p1", "s2")]
    assert run("seller_delay_effects", raw_order_items=items) == [
        ("s1", 1, 10, approx(-25.5 / 11)),
        ("s2", 1, 61, approx(25.5 / 11)),
    ]


def test_fulfilment_funnel(run):
    shipped_order = (
        "o7",
        "c7",
        None,
        "2020-01-01 21:30",
        "2020-01-02",
        "2020-01-04",
        "2020-01-09",
    )
    assert run(
        "fulfilment_funnel", raw_orders=[*TABLES["raw_orders"], shipped_order]
    ) == [
        (JANUARY, 3, 2, 1, 3, 0, 2, 2, 5),
        (FEBRUARY, 2, 1, 0, 1, 1, 0.5, None, None),
        (MARCH, 1, 0, 0, 0, 0, None, None, None),
    ]


def test_order_activity_log(run):
    log = run("order_activity_log")
    assert len(log) == 14
    assert [
        (activity, hours) for order, activity, _, hours in log if order == "o1"
    ] == [
        ("approved", 1.5),
        ("delivered", 240),
        ("purchased", 0),
        ("review_answered", 270),
        ("review_created", 264),
        ("review_created", 288),
    ]


def test_review_score_by_lateness(run):
    empty = [(band, 0, 0, None, None) for band in (3, 4, 5, 6)]
    assert run("review_score_by_lateness") == [
        (1, 1, 2, 3.5, 0.5),
        (2, 1, 1, 3, 0),
        *empty,
    ]


def test_review_sentiment_trend(run):
    assert run("review_sentiment_trend") == [
        (JANUARY, 2, 1, 0, 1, 1, 1, 6),
        (FEBRUARY, 1, 0, 1, 0, 1, 1, None),
    ]


def test_delivery_by_distance(run):
    # Five degrees of longitude at the equator is about 556 km.
    points = [("01000", 0.0, 0.0), ("02000", 0.0, 4.0), ("02000", 0.0, 6.0)]
    assert run("delivery_by_distance", raw_geolocation=points) == [
        (0, 2, 1, 10, 1),
        (500, 3, 3, approx((10 + 12.5 + 61) / 3), approx(1 / 3)),
    ]


def test_shipping_lanes(run):
    assert run("shipping_lanes") == [
        ("AA", "AA", 1, 2, 1, 10, 10),
        ("AA", "BB", 1, 4, 0, 12.5, 12.5),
        ("BB", "AA", 2, 2, 0.5, 35.5, approx(10 + 0.9 * 51)),
    ]


def test_check_lookup_references(run):
    violations = run(
        "check_lookup_references", raw_geolocation=[("01000",), ("01000",), (None,)]
    )
    assert [
        (table, value, row_count) for table, *_, value, row_count in violations
    ] == [
        ("raw_customers", "02000", 2),
        ("raw_products", "", 1),
        ("raw_products", "TOOLS", 1),
        ("raw_sellers", "02000", 1),
    ]
