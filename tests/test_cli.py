import pytest

from martlet.cli import CHECKS_FAILED, UNUSABLE_INPUT, main
from martlet.registry import QUERIES
from martlet.sources.warehouse import Warehouse
from tests.support.compare import assert_matches_sql, collect_by_key, rows_of

pytestmark = pytest.mark.usefixtures("spark")


def test_lists_all_queries_with_descriptions(capsys):
    assert main(["list"]) == 0
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(QUERIES)
    assert main(["describe", "monthly_revenue"]) == 0
    assert "An order is billable unless" in capsys.readouterr().out


def test_sql_runs_over_exported_snapshots(spark, small, tmp_path):
    marts, snapshots, output = (
        str(tmp_path / name) for name in ("marts", "snapshots", "answer")
    )
    query = "SELECT sum(payment_value) AS paid FROM fct_payments"

    assert main(["strict-build", small.folder, marts]) == 0
    assert main(["reconcile", marts]) == 0
    assert main(["export", marts, snapshots]) == 0
    assert main(["sql", query, "--snapshots", snapshots, "--output", output]) == 0
    assert rows_of(spark.read.parquet(output)) == [(101,)]


def test_checks_from_rules_file_persist_violations(small, warehouse, tmp_path):
    warehouse.store_all({"orders": small.orders, "payments": small.payments})
    rules_path = tmp_path / "rules.toml"
    rules_path.write_text("""
        [orders.order_status]
        not_null = true
        accepted_values = ["delivered", "canceled"]

        [payments.order_id]
        unique = true
        relationships = "orders"
    """)
    command = ["check", warehouse.root, "--rules", str(rules_path), "--keep-violations"]
    assert main(command) == CHECKS_FAILED
    failures = collect_by_key(warehouse.read("check_results"), "check_name", "failures")
    assert failures == {
        "not_null": 0,
        "accepted_values": 1,
        "unique": 1,
        "relationships": 0,
    }
    assert rows_of(warehouse.read("violations_unique"), "value", "row_count") == [
        ("o1", 2)
    ]

    for invalid_rules in (
        "[orders.order_id]\nuniqe = true",
        "[orders]\nunique = true",
        "[orders",
    ):
        rules_path.write_text(invalid_rules)
        assert main(command) == UNUSABLE_INPUT


def test_expose_refreshes_catalog_views_after_rebuild(spark, small, odd, warehouse):
    for raw in (small, odd):
        assert (
            main(["build", raw.folder, warehouse.root, "--marts", "dim_sellers"]) == 0
        )
        assert main(["expose", warehouse.root, "shop", "--marts", "dim_sellers"]) == 0
        assert_matches_sql(
            spark.newSession().table("shop.dim_sellers"), raw.folder, "dim_sellers"
        )


def test_trained_model_is_evaluated_and_scores_new_data(
    spark, sample, odd, tmp_path, capsys
):
    model_args = [f"{tmp_path}/model", "2023-08-01"]
    scores_path = f"{tmp_path}/scores"
    assert main(["score", "late_delivery", odd.folder, *model_args]) == UNUSABLE_INPUT
    assert main(["train", "late_delivery", sample.folder, *model_args]) == 0
    assert "area_under_roc: 0." in capsys.readouterr().out
    assert (
        main(["train", "late_delivery", sample.folder, *model_args]) == UNUSABLE_INPUT
    )

    assert (
        main(
            ["score", "late_delivery", odd.folder, *model_args, "--output", scores_path]
        )
        == 0
    )
    scored_df = spark.read.parquet(scores_path).filter(
        "late_probability BETWEEN 0 AND 1"
    )
    assert_matches_sql(
        scored_df.drop("late_probability"), odd.folder, "late_delivery_model_cases"
    )


def test_show_prints_saved_forecast(small, warehouse, capsys):
    assert main(["forecast", small.folder, warehouse.root, "2020-03-02"]) == 0
    assert main(["show", warehouse.root, "demand_forecast", "--rows", "99"]) == 0
    assert capsys.readouterr().out.count("|Hardware") == 28


def test_loads_valid_records_and_quarantines_malformed_records(spark, tmp_path):
    # The second record is intentionally malformed.
    lines = [
        "id,zip,city,state",
        's1,007,"Upper',
        'Alder",AA',
        '"s2,008,Birch,BB',
        "s3,009,,BB",
    ]
    (tmp_path / "raw_sellers.csv").write_text("\n".join(lines))
    raw = Warehouse(spark, f"{tmp_path}/raw")

    assert (
        main(["split", str(tmp_path), raw.root])
        == main(["load", raw.root, raw.root])
        == 0
    )
    cities = rows_of(raw.read("raw_sellers"), "seller_id", "seller_city")
    assert cities == [("s1", "Upper\nAlder"), ("s3", None)]
    assert rows_of(raw.read("quarantine"), "record_no", "reason") == [
        (3, "broken quoting")
    ]


def test_query_prints_results(small, capsys):
    assert main(["query", "leading_state_share", small.folder]) == 0
    assert "|AA " in capsys.readouterr().out


def test_missing_input_is_reported_without_traceback(tmp_path, caplog):
    assert main(["query", "monthly_revenue", str(tmp_path)]) == UNUSABLE_INPUT
    assert main(["refresh", f"{tmp_path}/csv", f"{tmp_path}/project"]) == UNUSABLE_INPUT
    assert "raw_orders.parquet" in caplog.text and "raw_orders.csv" in caplog.text


def test_load_csv_maps_header_to_schema_by_name(warehouse, tmp_path):
    (tmp_path / "a.csv").write_text(
        "seller_state,seller_city,zip,seller_id\nAA,Alder,007,s1\n"
    )
    command = ["load-csv", "sellers", f"{tmp_path}/a.csv", warehouse.root]
    assert main(command) == UNUSABLE_INPUT
    assert main([*command, "--rename", "zip", "seller_zip_code_prefix"]) == 0
    assert rows_of(warehouse.read("raw_sellers"))[0][:4] == ("s1", "007", "Alder", "AA")
