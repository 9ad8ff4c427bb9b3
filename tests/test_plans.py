from contextlib import suppress
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from martlet.marts.catalog import MARTS, lazy_marts
from martlet.plans import build, refresh
from martlet.plans.clean_build import CleanBuild
from martlet.plans.runs import resumable_run
from martlet.quality.checks import CHECK_RESULTS
from martlet.registry import QUERIES
from martlet.sources.raw import RawData, SourceSchemaError
from martlet.sources.warehouse import MissingTableError
from martlet.streaming.catalog import run_stream
from tests.support import small_shop
from tests.support.compare import (
    assert_same_rows,
    collect_by_key,
    get_physical_plan,
    rows_of,
)
from tests.support.faults import stopped_before_commit_of, get_table_versions
from tests.support.tables import write_inputs


def test_build_resumes_only_unfinished_run_with_same_inputs(spark, tmp_path, warehouse):
    raw = RawData(spark, write_inputs(tmp_path / "raw", {}))

    def build_and_count_seller_versions():
        build.build_star_schema(raw, warehouse, ["dim_sellers"])
        return get_table_versions(warehouse)["dim_sellers"]

    with stopped_before_commit_of(CHECK_RESULTS):
        build_and_count_seller_versions()
    assert build_and_count_seller_versions() == 1
    assert build_and_count_seller_versions() == 2

    with stopped_before_commit_of(CHECK_RESULTS):
        build_and_count_seller_versions()
    write_inputs(raw.folder, small_shop.TABLES)
    assert build_and_count_seller_versions() == 4
    assert warehouse.read("dim_sellers").count() == 2


def test_selected_marts_are_built_from_stored_dependencies(small, empty, warehouse):
    outcome = build.build_star_schema(small, warehouse, ["dim_customers", "fct_orders"])
    assert {result.table_name for result in outcome.results} == {
        "dim_customers",
        "fct_orders",
    }
    build.build_star_schema(empty, warehouse, ["dim_customers_unique"])
    assert warehouse.read("dim_customers_unique").count() == 4


def test_build_validates_all_sources_before_writing(spark, tmp_path, warehouse):
    with pytest.raises(MissingTableError):
        build.build_star_schema(RawData(spark, str(tmp_path)), warehouse)
    with pytest.raises(ValueError, match="fct_returns"):
        build.build_marts(RawData(spark, str(tmp_path)), warehouse, ["fct_returns"])
    assert not warehouse.tables()


def test_failed_quality_check_skips_downstream_marts(spark, small, tmp_path, warehouse):
    clean_outcome = build.strict_build(small, warehouse)
    assert (clean_outcome.failed, len(clean_outcome.results)) == (False, 42)

    duplicate_keys = [("tools", "Tools", "Hardware"), ("tools", "Saws", "Hardware")]
    folder = write_inputs(
        tmp_path / "next", small_shop.TABLES | {"category_map": duplicate_keys}
    )
    outcome = build.strict_build(RawData(spark, folder), warehouse)

    statuses = collect_by_key(
        build.table_statuses(spark, outcome), "table_name", "status", "checks_run"
    )
    assert outcome.failed
    assert statuses["category_map"] == ("failed", 3)
    assert statuses["dim_products"] == ("skipped", 0)
    assert statuses["fct_order_items"] == ("passed", 6)
    assert {
        name for name, count in get_table_versions(warehouse).items() if count == 1
    } == {"dim_products"}
    assert rows_of(warehouse.read(CHECK_RESULTS)) == sorted(outcome.results)


def test_apply_export_resumes_after_interruption(spark, small, tmp_path):
    records = [(1, "payments", "a.csv", 1, "o1,2,voucher,1,9.00")]
    export = RawData(spark, write_inputs(tmp_path / "export", {"csv_records": records}))
    with stopped_before_commit_of("fct_orders"):
        refresh.apply_export(export, small, f"{tmp_path}/project")
    refresh.apply_export(export, small, f"{tmp_path}/project")

    project = refresh.Project(spark, f"{tmp_path}/project")
    customers = project.marts.read("dim_customers_unique")
    assert (
        collect_by_key(customers, "customer_unique_id", "lifetime_payment_total")["u1"]
        == 73
    )
    assert set(get_table_versions(project.raw).values()) == {1}


def test_incremental_refresh_matches_full_rebuild(spark, odd, empty, tmp_path):
    project = refresh.Project(spark, f"{tmp_path}/project")
    refresh.apply_export(empty, odd, f"{tmp_path}/project")
    updates = [
        ("orders", "o1,c5,shipped,,,,,"),
        ("customers", "c0,new,,,"),
        ("customers", "c1,,,,"),
    ]
    records = [
        (n, source, "a.csv", n, text) for n, (source, text) in enumerate(updates, 1)
    ]
    reassignments = RawData(
        spark, write_inputs(tmp_path / "export", {"csv_records": records})
    )

    for export in (odd, reassignments):
        assert project.has_current_marts()
        refresh.apply_export(export, project.sources, f"{tmp_path}/project")
    rebuilt = lazy_marts(project.sources)
    for name in MARTS:
        assert_same_rows(project.marts.read(name), rebuilt(name))
    project.raw.store("raw_payments", odd.payments)
    assert not project.has_current_marts()


def test_merge_relabels_all_products_when_lookup_changes(spark, small, empty, tmp_path):
    project = refresh.Project(spark, str(tmp_path))
    refresh.apply_export(empty, small, str(tmp_path))
    project.raw.store(
        "category_map", small.category_map.replace("Hardware", "Workshop")
    )
    assert project.has_current_marts()
    refresh.apply_export(empty, project.sources, str(tmp_path))
    groups = collect_by_key(
        project.marts.read("dim_products"), "product_id", "category_group"
    )
    assert groups["p1"] == "Workshop"


def test_monthly_totals_shuffle_once_and_exclude_months_without_orders(cluster):
    may, june, july = (f"TIMESTAMP_NTZ '2024-0{month}-09'" for month in (5, 6, 7))
    paid = f"({may}, true, 2, 1.50, 1)"
    marts = {
        "fct_orders": f"""
            VALUES {paid}, {paid}, ({june}, NULL, 0, NULL, 0), (NULL, true, 1, 9.00, 1)
            AS t(order_purchase_ts, delivered_on_time, item_count, payment_total, review_count)""",
        "fct_order_items": f"""
            VALUES ({may}, 2.00), ({may}, 2.00), ({may}, NULL), ({july}, 5.00), (NULL, 7.00)
            AS t(order_purchase_ts, item_total)""",
        "dim_customers_unique": f"""
            VALUES ({may}, 'p1'), ({june}, NULL), ({july}, 'p2'), (NULL, 'p3')
            AS t(first_order_ts, customer_unique_id)""",
    }
    totals = refresh.monthly_totals(lambda name: cluster.sql(marts[name]))
    plan = get_physical_plan(totals)
    assert [(day.month, *metrics) for day, *metrics in rows_of(totals)] == [
        (5, 2, 2, 4, 4, 3, 2, 1),
        (6, 1, 0, 0, 0, 0, 0, 0),
    ]
    assert plan.count("Exchange") == 1


def test_missing_column_fails_jobs_before_writing(spark, small, tmp_path, warehouse):
    folder = write_inputs(tmp_path / "raw", small_shop.TABLES)
    renamed = small.payments.withColumnRenamed("payment_value", "amount")
    pq.write_table(renamed.toArrow(), f"{folder}/raw_payments.parquet")
    jobs = [
        lambda: QUERIES["monthly_revenue"](spark, folder),
        lambda: QUERIES["fct_payments"](spark, folder),
        lambda: run_stream("state_revenue", RawData(spark, folder), warehouse),
        lambda: refresh.apply_export(small, RawData(spark, folder), warehouse.root),
    ]
    for job in jobs:
        with pytest.raises(
            SourceSchemaError, match="raw_payments.payment_value .* missing"
        ):
            job()
    assert not Path(warehouse.root).exists()


def test_clean_build_quarantines_invalid_rows_and_their_children(spark, tmp_path):
    tables = {name: list(rows) for name, rows in small_shop.TABLES.items()}
    tables["raw_customers"][1] = ("c2", None)
    conflicting_line = ("o3", 1, None, None, None, 9)
    tables["raw_order_items"] += [*tables["raw_order_items"][:1] * 2, conflicting_line]
    tables["raw_order_reviews"] += [("r9", "o9", 6)] * 2
    tables["category_map"].append(("", "Blank too", "Blank"))
    job = CleanBuild(
        RawData(spark, write_inputs(tmp_path / "raw", tables)), f"{tmp_path}/clean"
    )
    with stopped_before_commit_of("raw_payments"):
        job.run()
    outcome = job.run()

    counts = collect_by_key(job.summary(), *job.summary().columns)
    assert (outcome.failed, len(outcome.results)) == (False, 42)
    assert counts["category_map"] == (3, 0, 0, 0, 2, 1)
    assert counts["raw_orders"] == (6, 0, 1, 0, 0, 5)
    assert counts["raw_order_items"] == (9, 0, 1, 2, 2, 4)
    quarantined = rows_of(
        job.quarantine.read("raw_order_reviews"), "order_id", "verdict"
    )
    assert quarantined == [("o2", "orphaned"), ("o9", "invalid"), ("o9", "invalid")]


def test_clean_build_passes_all_checks_and_is_idempotent_on_edge_cases(
    spark, odd, tmp_path
):
    first = CleanBuild(odd, f"{tmp_path}/first")
    second = CleanBuild(RawData(spark, first.kept.root), f"{tmp_path}/second")
    assert not first.run().failed and not second.run().failed
    assert all(
        total == valid
        for total, valid in rows_of(second.summary(), "row_count", "kept")
    )


def test_interrupted_run_is_not_resumed_after_another_starts(spark, tmp_path):
    def start_and_interrupt(inputs):
        with suppress(InterruptedError), resumable_run(
            spark, str(tmp_path), "job", inputs
        ) as run:
            raise InterruptedError
        return run

    first, resumed, other, restarted = map(start_and_interrupt, "aaba")
    assert first == resumed
    assert len({first, other, restarted}) == 3
