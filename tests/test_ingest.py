"""Tests for CSV ingestion. The records are synthetic, and many are intentionally malformed."""

import csv
import io
from itertools import product
from unittest.mock import patch

from martlet.ingest import load, merge
from martlet.ingest.records import get_accepted_rows, parse_records
from martlet.schemas import CATEGORY_MAP, SOURCES, raw_name
from martlet.sources.raw import RawData
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    rows_of,
)
from tests.support.faults import stopped_before_commit_of
from tests.support.odd_shop import TEXTS
from tests.support.tables import make_input_df, write_inputs

PAYMENT_REJECT_REASONS = {
    "o1,1,card,3,12.50": None,
    '"o1","-007",,"",-0.5': None,
    ",,,,": None,
    "": "wrong field count",
    "o1,1,card,3": "wrong field count",
    "o1,1,card,3,12,50": "wrong field count",
    'o1,1,ca"rd,3,12.50': "broken quoting",
    'o1,1,"card" ,3,12.50': "broken quoting",
    'o1,1,"card,3,12.50': "broken quoting",
    "o1,1,card,3,12.50\n": "broken quoting",
    'o1,1,card,3,"12,50"': "unreadable payment_value",
    "o1,1,card,3,12.505": "unreadable payment_value",
    "o1,1,card,3,1e2": "unreadable payment_value",
    "o1,1,card,3,10000000000000000": "unreadable payment_value",
    "o1, 1,card,3,12.50": "unreadable payment_sequential",
    "o1,1.0,card,3,12.50": "unreadable payment_sequential",
    "o1,1,card,2147483648,12.50": "unreadable payment_installments",
}


def export(spark, source, texts):
    records = [(n, source, "a.csv", n, text) for n, text in enumerate(texts, 1)]
    return make_input_df(spark, "csv_records", *records)


def test_parse_records_assigns_reject_reasons(spark):
    parsed_df = parse_records(
        export(spark, "payments", PAYMENT_REJECT_REASONS), ["payments"]
    )
    assert collect_by_key(parsed_df, "record_text", "reason") == PAYMENT_REJECT_REASONS


def test_accepts_only_valid_timestamps_in_expected_format(spark):
    valid = ["2023-03-12 02:30:00", "2024-02-29 23:59:59"]
    invalid = [
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01",
        "2024-01-01T00:00:00",
    ]
    records = export(spark, "orders", [f"o,c,s,{ts},,,," for ts in valid + invalid])
    orders = get_accepted_rows(parse_records(records, ["orders"]), "orders")
    assert [str(ts) for (ts,) in rows_of(orders, "order_purchase_ts")] == valid


def test_fields_round_trip_through_csv_writer(spark):
    pairs = [*product(TEXTS, repeat=2), ('",' * 50_000, "x" * 100_000)]
    rows = [(first, second, second, first) for first, second in pairs]
    texts = []
    for row, quoting in product(rows, (csv.QUOTE_MINIMAL, csv.QUOTE_ALL)):
        csv.writer(buffer := io.StringIO(), quoting=quoting).writerow(row)
        texts.append(buffer.getvalue().removesuffix("\r\n"))

    sellers = get_accepted_rows(
        parse_records(export(spark, "sellers", texts), ["sellers"]), "sellers"
    )
    expected = [tuple(field or None for field in row) for row in rows * 2]
    assert_same_rows(sellers, make_input_df(spark, "raw_sellers", *expected))


def test_repeated_loads_store_or_quarantine_each_record_exactly_once(odd, warehouse):
    for _ in range(2):
        load.load_records(odd.csv_records, warehouse)
    summary = load.summarize_load(warehouse.read(load.LEDGER))
    quarantine = warehouse.read(load.QUARANTINE)
    reject_counts = collect_by_key(
        quarantine.groupBy("source_name").count(), "source_name", "count"
    )

    assert_matches_sql(summary, odd.folder, "load_raw_csv")
    assert {"file_name", "record_no", "record_text", "reason"} <= set(
        quarantine.columns
    )
    assert collect_by_key(summary, "source_name", "records") == {
        source: warehouse.read(raw_name(source)).count() + reject_counts[source]
        for source in SOURCES
    }


def test_stage_records_registers_staging_view(spark, warehouse):
    load.stage_records(
        export(spark, "sellers", ["s1,007,,AA", "s2"]), "sellers", warehouse
    )
    assert rows_of(spark.sql("FROM stg_sellers")) == [("s1", "007", None, "AA")]
    assert rows_of(warehouse.read("quarantine_sellers"), "record_text") == [("s2",)]


def test_blank_lookup_keys_are_treated_as_duplicates(tmp_path, warehouse):
    lines = [
        ",".join(CATEGORY_MAP.names),
        ",A,G",
        '"",B,G',
        '"pots, pans",C,G',
        'rugs,D,""',
    ]
    (tmp_path / "lookup.csv").write_bytes("\r\n".join(lines).encode())
    lookup = load.validate_seed(load.load_seed(f"{tmp_path}/lookup.csv", warehouse))
    assert rows_of(lookup) == [
        (None, "A", "G", 2, False),
        (None, "B", "G", 2, False),
        ("pots, pans", "C", "G", 1, True),
        ("rugs", "D", None, 1, False),
    ]


def test_product_merge_keeps_last_record_and_is_idempotent(spark, small, warehouse):
    texts = ["p1,saws", "p1,tools", "p3,", "p5,new", ",keyless"]
    records = export(spark, "products", [text + "," * 7 for text in texts])

    merged_df = merge.merge_products(records, small.products, warehouse)
    assert collect_by_key(merged_df, "product_id", "product_category", "action") == {
        "p1": ("tools", "unchanged"),
        "p2": (None, "kept"),
        "p3": (None, "updated"),
        "p4": ("TOOLS", "kept"),
        "p5": ("new", "inserted"),
    }
    assert rows_of(warehouse.read("quarantine_products"), "reason") == [
        ("missing product_id",)
    ]
    rerun_df = merge.merge_products(records, warehouse.read("raw_products"), warehouse)
    assert_same_rows(rerun_df.drop("action"), merged_df.drop("action"))


def test_in_place_merge_resumes_after_failure(spark, odd, warehouse):
    warehouse.store_all(
        {name: odd.read(name) for name in map(raw_name, merge.MERGE_KEYS)}
    )
    raw = RawData(spark, warehouse.root)
    with stopped_before_commit_of("raw_payments"):
        merge.merge_export(odd.csv_records, raw, warehouse, run_id="january")
    merge.merge_export(odd.csv_records, raw, warehouse, run_id="january")
    assert_matches_sql(merge.summarize_merge(warehouse), odd.folder, "apply_csv_export")


def test_merge_prefilters_target_rows_before_join(spark, tmp_path, warehouse):
    payments = [(f"o{n}", 1, "card", 1, 5) for n in range(5000)]
    texts = ["o7,1,voucher,1,9.00", "o7,2,voucher,1,1.00"]
    records = [(n, "payments", "a.csv", n, text) for n, text in enumerate(texts, 1)]
    tables = {"raw_payments": payments, "csv_records": records}
    raw = RawData(spark, write_inputs(tmp_path / "raw", tables))
    with patch.object(merge, "upsert", wraps=merge.upsert) as upsert_spy:
        merge.merge_export(raw.csv_records, raw, warehouse)

    assert sum(call.args[0].count() for call in upsert_spy.call_args_list) < 100
    type_counts = warehouse.read("raw_payments").groupBy("payment_type").count()
    assert collect_by_key(type_counts, "payment_type", "count") == {
        "card": 4999,
        "voucher": 2,
    }
