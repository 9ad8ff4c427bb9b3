"""Each stream must match its batch result regardless of input order, batching or restarts."""

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import GroupedData

from martlet.ingest.load import LEDGER
from martlet.sources.raw import RawData
from martlet.streaming import alerts, deliveries, orders, revenue
from martlet.streaming.catalog import STREAMS, run_stream
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    rows_of,
    run_sql,
)
from tests.support.faults import stopped_after_commit_of, stopped_before_commit_of
from tests.support.plans import watching_plans
from tests.support.tables import make_arrow_table

# The last table each stream writes in every micro-batch.
LAST_WRITTEN_TABLES = {
    "csv_ingest": LEDGER,
    "order_state": orders.ORDER_STATE,
    "status_counts": orders.STATUS_COUNTS,
    "delivery_kpis": deliveries.DAILY_DELIVERIES,
    "state_revenue": revenue.UNKNOWN_ORDER_PAYMENTS,
    "order_reviews": alerts.REVIEW_ALERTS,
    "stalled_orders": alerts.PENDING_CHANGES,
}
QUARANTINE_QUERIES = {
    orders.LATE_CHANGES: "FROM order_changes WHERE arrival_ts > change_ts + INTERVAL 48 HOUR",
    revenue.UNKNOWN_ORDER_PAYMENTS: "FROM raw_payments ANTI JOIN raw_orders USING (order_id)",
}


@pytest.fixture
def inbox(spark, tmp_path):
    return RawData(spark, str(tmp_path / "inbox"))


def write_input_batch(inbox, table_name, batch):
    folder = Path(inbox.folder, f"{table_name}.parquet")
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(batch, folder / f"{len(list(folder.iterdir()))}.parquet")


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_result_despite_reordering_and_restarts(
    odd, inbox, warehouse, name
):
    def write_split(split_index):
        for table in STREAMS[name].arriving:
            rows = pq.read_table(f"{odd.folder}/{table}.parquet")
            shuffled_indices = Random(table).sample(range(len(rows)), len(rows))
            write_input_batch(inbox, table, rows.take(shuffled_indices[split_index::3]))

    for table in STREAMS[name].fixed:
        write_input_batch(inbox, table, pq.read_table(f"{odd.folder}/{table}.parquet"))
    for split_index, inject_fault in enumerate(
        (stopped_before_commit_of, stopped_after_commit_of)
    ):
        write_split(split_index)
        with inject_fault(LAST_WRITTEN_TABLES[name]):
            run_stream(name, inbox, warehouse)
    run_stream(name, inbox, warehouse)
    write_split(2)
    with stopped_before_commit_of(LAST_WRITTEN_TABLES[name]):
        run_stream(name, inbox, warehouse)

    assert_matches_sql(run_stream(name, inbox, warehouse), odd.folder, f"stream_{name}")
    for table, sql in QUARANTINE_QUERIES.items():
        if warehouse.table(table).exists():
            assert_same_rows(warehouse.read(table), run_sql(odd.folder, sql))
    if name == "csv_ingest":
        assert_matches_sql(
            warehouse.read("raw_order_reviews"), odd.folder, "stage_reviews"
        )


def test_stall_alert_fires_on_timeout_and_is_retracted_by_late_change(inbox, warehouse):
    def process_change(day, order_id, status):
        change_ts = f"2024-01-{day:02}"
        change = (day, "upsert", change_ts, change_ts, order_id, None, status)
        write_input_batch(
            inbox, "order_changes", make_arrow_table("order_changes", [change])
        )
        return rows_of(
            run_stream("stalled_orders", inbox, warehouse), "order_id", "resumed_ts"
        )

    assert process_change(1, "slow", "created") == []
    assert process_change(8, "other", "delivered") == []
    assert process_change(9, "other", "delivered") == [("slow", None)]
    assert process_change(3, "slow", "canceled") == []


@pytest.mark.parametrize("name", ["order_state", "status_counts"])
def test_changes_are_counted_exactly_once_regardless_of_event_time(
    inbox, warehouse, name
):
    def run_and_count(*years):
        changes = [(year, "upsert", *[f"{year}-01-01"] * 2, "o1") for year in years]
        write_input_batch(
            inbox, "order_changes", make_arrow_table("order_changes", changes)
        )
        return sum(
            count for (count,) in rows_of(run_stream(name, inbox, warehouse), "changes")
        )

    assert [run_and_count(2001, 2024), run_and_count(2001), run_and_count(2000)] == [
        2,
        2,
        3,
    ]


def test_stateful_pandas_udf_receives_only_key_and_one_column(
    small, warehouse, monkeypatch
):
    column_counts = []
    original_apply = GroupedData.applyInPandasWithState

    def apply_spy(grouped_data, *args):
        column_counts.append(len(grouped_data._df.columns))
        return original_apply(grouped_data, *args)

    monkeypatch.setattr(GroupedData, "applyInPandasWithState", apply_spy)
    run_stream("delivery_kpis", small, warehouse)
    assert column_counts == [2]


def test_deliveries_are_retracted_despite_nulls_duplicates_and_late_changes(
    inbox, warehouse
):
    def change(
        seq, order_id, status="delivered", day=5, estimate="2024-01-06", kind="upsert"
    ):
        delivery_date = f"2024-01-{day:02}" if day else None
        order = (
            order_id,
            None,
            status,
            "2024-01-03",
            None,
            None,
            delivery_date,
            estimate,
        )
        return (seq, kind, "2024-02-01", "2024-02-01", *order)

    def run_and_get_kpis(*changes):
        write_input_batch(
            inbox, "order_changes", make_arrow_table("order_changes", changes)
        )
        result_df = run_stream("delivery_kpis", inbox, warehouse)
        return [(date.day, *kpis) for date, *kpis in rows_of(result_df)]

    duplicates = [change(2, "a"), change(2, "a"), change(2, "a", "shipped")]
    nulls = [
        change(3, None, estimate=None),
        change(4, "", None),
        change(5, "b", day=None),
    ]
    assert run_and_get_kpis(*duplicates, *nulls) == [(5, 2, 1, 2.0)]
    corrections = [change(1, ""), change(6, "a", kind="delete"), change(7, None, day=2)]
    assert run_and_get_kpis(*corrections, *duplicates) == [(2, 1, 1, -1.0)]


@pytest.mark.parametrize("name", ["delivery_kpis", "order_reviews"])
def test_micro_batch_does_not_scan_stored_state(sample, inbox, warehouse, name):
    plans = []
    for row_slice in (slice(1, None), slice(1)):
        for table in STREAMS[name].arriving:
            write_input_batch(
                inbox,
                table,
                pq.read_table(f"{sample.folder}/{table}.parquet")[row_slice],
            )
        with watching_plans(plans.append):
            run_stream(name, inbox, warehouse)
    scans = [line for plan in plans for line in plan.splitlines() if "FileScan" in line]
    assert len(plans) == 2 and not any("order_id" in scan for scan in scans)


def test_resolved_stall_scans_are_filtered_by_batch_event_time(
    sample, inbox, warehouse
):
    write_input_batch(
        inbox, "order_changes", pq.read_table(f"{sample.folder}/order_changes.parquet")
    )
    run_stream("stalled_orders", inbox, warehouse)
    future_change = (-1, "upsert", "2030-01-01", "2030-01-01", "new order")
    write_input_batch(
        inbox, "order_changes", make_arrow_table("order_changes", [future_change])
    )
    plans = []
    with watching_plans(plans.append):
        run_stream("stalled_orders", inbox, warehouse)
    scans = [line for plan in plans for line in plan.splitlines() if "FileScan" in line]
    append_scans = [
        scan for scan in scans if "table_version" in scan and "row_removed" not in scan
    ]
    resolved_scans = [scan for scan in append_scans if "resumed_ts" in scan]
    assert resolved_scans and all(">= 2030-01-01" in scan for scan in resolved_scans)


def test_order_lookup_prunes_partitions_for_small_payment_batch(sample, warehouse):
    table = warehouse.table(revenue.ORDER_LOOKUP)
    for _ in range(2):
        lookup = revenue.OrderLookup(
            table, sample.orders, sample.customers, "v1", per_bucket=100
        )
    assert table.latest_commit().number == 1
    batch_df = sample.orders.select("order_id").orderBy("order_id").limit(2)
    scanned = rows_of(lookup.around(batch_df), "order_id")
    assert (
        set(rows_of(batch_df)) <= set(scanned)
        and len(scanned) < 0.1 * sample.orders.count()
    )
    assert "PartitionFilters: [bucket" in get_physical_plan(lookup.around(batch_df))
