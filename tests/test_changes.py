from datetime import date

from pyspark.sql import functions as F

from martlet.changes import feed, history, monthly
from martlet.changes.apply import apply_feed
from martlet.marts.facts import fct_orders
from martlet.sources.raw import RawData
from tests.support import small_shop
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    rows_of,
)
from tests.support.faults import stopped_before_commit_of
from tests.support.tables import make_input_df, write_inputs


def change(change_id, kind, order_id, status=None, bought=None):
    event_ts = f"2021-01-{change_id:02}"
    return change_id, kind, event_ts, event_ts, order_id, None, status, bought


def test_overlapping_out_of_order_batches_match_full_rebuild(odd, warehouse):
    first_batch, second_batch = (
        odd.order_changes.filter(f"change_id % 3 != {n}") for n in (0, 1)
    )
    apply_feed(first_batch, odd, warehouse)
    with stopped_before_commit_of(monthly.FACT_TABLE):
        apply_feed(second_batch, odd, warehouse)
    apply_feed(second_batch, odd, warehouse)

    orders = warehouse.read(monthly.ORDER_TABLE).drop(monthly.MONTH)
    facts = warehouse.read(monthly.FACT_TABLE).drop(monthly.MONTH)
    assert_matches_sql(orders, odd.folder, "upsert_orders")
    assert_matches_sql(
        warehouse.read(history.STATUS_HISTORY), odd.folder, "order_status_history"
    )
    updated_orders = feed.apply_changes(odd.orders, odd.order_changes)
    assert_same_rows(
        facts, fct_orders(updated_orders, odd.items, odd.payments, odd.reviews)
    )


def test_stale_upsert_does_not_restore_deleted_order(spark, small, warehouse):
    def apply_and_get_status(change_row):
        monthly.upsert_orders(
            make_input_df(spark, "order_changes", change_row), small, warehouse
        )
        return collect_by_key(
            warehouse.read(monthly.ORDER_TABLE), "order_id", "order_status"
        ).get("o1")

    assert apply_and_get_status(change(2, "delete", "o1")) is None
    assert apply_and_get_status(change(1, "upsert", "o1", "stale")) is None
    assert apply_and_get_status(change(3, "upsert", "o1", "restored")) == "restored"


def test_rewrites_only_affected_month_partitions(spark, tmp_path, warehouse):
    orphan_payment = {"raw_payments": [("late", 1, "card", 1, 5)]}
    raw = RawData(
        spark, write_inputs(tmp_path / "raw", small_shop.TABLES | orphan_payment)
    )
    assert monthly.refresh_order_facts(raw.order_changes, raw, warehouse) == []
    dirs_before = set(warehouse.table(monthly.FACT_TABLE).data_folders())

    update = change(1, "upsert", "o5", bought="2020-04-09")
    insert = change(2, "upsert", "late", bought="2020-04-10")
    changes = make_input_df(
        spark, "order_changes", update, insert, change(3, "delete", "unknown")
    )
    rewritten_months = monthly.refresh_order_facts(changes, raw, warehouse)

    summary = monthly.month_summary(
        warehouse.read(monthly.FACT_TABLE), rewritten_months
    )
    assert collect_by_key(
        summary.filter("rewritten"), "month", "orders", "payment_total"
    ) == {
        date(2020, 3, 1): (0, 0),
        date(2020, 4, 1): (2, 5),
    }
    assert (
        len(dirs_before & set(warehouse.table(monthly.FACT_TABLE).data_folders())) == 3
    )


def test_late_arriving_change_splits_existing_validity_interval(spark, warehouse):
    initial_changes = [
        change(1, "upsert", "o1", "shipped"),
        change(5, "upsert", "o1", "shipped"),
    ]
    for changes in (initial_changes, [change(3, "upsert", "o1", None)]):
        history.update_status_history(
            make_input_df(spark, "order_changes", *changes), warehouse
        )
    history_df = warehouse.read(history.STATUS_HISTORY)
    assert rows_of(
        history_df.select("version", "state", F.day("valid_from"), F.day("valid_to"))
    ) == [
        (1, "shipped", 1, 3),
        (2, None, 3, 5),
        (3, "shipped", 5, None),
    ]
