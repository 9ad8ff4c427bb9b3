from datetime import date

import pytest

from martlet.reports import delivery
from martlet.reports import queries as reports
from tests.support.compare import rows_of


@pytest.fixture
def report(spark, small):
    return lambda query: rows_of(query(spark, small.folder))


def test_executive_kpi_averages_ignore_nulls(report):
    assert report(reports.executive_kpis) == [
        pytest.approx((4, 4, 93, 31, 1 / 3, 83.5 / 3, 3.25))
    ]


def test_month_without_payments_has_zero_revenue(report):
    assert report(reports.monthly_revenue) == [
        (1, date(2020, 1, 1), 2, 71),
        (2, date(2020, 2, 1), 1, 22),
        (3, date(2020, 3, 1), 1, 0),
    ]


def test_categories_count_distinct_orders_of_any_status(report):
    assert report(reports.top_categories) == [
        (1, "Blank", "Blank", 2, 44),
        (2, "Tools", "Hardware", 2, 30),
        (3, "Unknown", "Unknown", 1, 22),
    ]


def test_state_reports_exclude_orders_with_null_state(report):
    assert report(reports.state_orders) == [(1, "AA", 3, 49), (2, "BB", 2, 44)]
    assert report(reports.leading_state_share) == [("AA", 3, 60)]


def test_delivery_without_estimate_is_neither_on_time_nor_late(report):
    assert report(reports.delivery_kpis) == [
        pytest.approx((3, 1 / 3, 83.5 / 3, 12.5, 1))
    ]
    assert report(reports.late_shipment_kpis) == [pytest.approx((1, 100 / 3, 3))]


def test_histogram_and_tail_cover_cohort_without_overlap(report):
    assert report(reports.delivery_histogram) == [(10, 1), (12, 1)]
    assert report(reports.delivery_tail) == [pytest.approx((1, 100 / 3))]


def test_histogram_includes_negative_durations_and_upper_bound(spark):
    cohort = spark.sql(
        "SELECT explode(array(-0.5D, 0D, 59D, 60D, 60.001D)) AS days_to_delivery"
    )
    assert rows_of(delivery.delivery_histogram(cohort)) == [(-1, 1), (0, 1), (59, 2)]
    assert rows_of(delivery.delivery_tail(cohort)) == [(1, 20)]


def test_state_reports_rank_same_states_by_different_metrics(report):
    assert report(reports.state_on_time) == [
        (1, "BB", 1, 0, 0, 12.5),
        (2, "AA", 2, 0.5, 50, 35.5),
    ]
    assert report(reports.state_delivery_days) == [
        (1, "AA", 2, 35.5),
        (2, "BB", 1, 12.5),
    ]


def test_states_are_selected_by_volume_before_ranking(spark, small):
    cohort = reports.delivered_cohort(spark, small.folder)
    assert rows_of(delivery.state_on_time(cohort, limit=1), "customer_state") == [
        ("AA",)
    ]


def test_empty_lateness_buckets_are_included(report):
    counts_and_shares = [row[2:] for row in report(reports.lateness_buckets)]
    assert counts_and_shares == [(1, 50), (1, 50), (0, 0), (0, 0), (0, 0), (0, 0)]


def test_seller_rates_are_weighted_by_line_and_threshold_counts_orders(spark, small):
    cohort = reports.delivered_cohort(spark, small.folder)
    assert rows_of(delivery.worst_sellers(small.items, cohort, min_orders=2)) == [
        (1, "s2", 2, 50.0, 35.5),
        (2, "s1", 2, 66.7, 10.8),
    ]
    assert delivery.worst_sellers(small.items, cohort, min_orders=3).isEmpty()
