"""Upsert an export of new and updated rows into stored raw tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.ingest.load import QUARANTINE
from martlet.ingest.records import (
    get_accepted_rows,
    parse_records,
    get_rejected_records,
)
from martlet.operators.frames import union_all
from martlet.operators.merge import latest_per_key, upsert
from martlet.operators.sieve import sift
from martlet.schemas import PRODUCTS, raw_name
from martlet.session import run_concurrently
from martlet.sources.raw import InputTables, RawData
from martlet.sources.scratch import cached, materialize
from martlet.sources.warehouse import Warehouse

MERGE_LEDGER = "merge_ledger"
PRODUCT_ACTIONS = "product_actions"

# Geolocation has no key, so it can be loaded but not merged.
MERGE_KEYS = {
    "orders": ["order_id"],
    "customers": ["customer_id"],
    "order_items": ["order_id", "order_item_id"],
    "payments": ["order_id", "payment_sequential"],
    "order_reviews": ["review_id", "order_id"],
    "products": ["product_id"],
    "sellers": ["seller_id"],
}


def merge_export(
    records: DataFrame,
    stored: InputTables,
    warehouse: Warehouse,
    run_id: str | None = None,
) -> dict[str, DataFrame]:
    """Upsert an export into the tables of `stored` and write the result to `warehouse`.

    If both use the same folder, the merge runs in place and rewrites only files containing replaced
    rows. The latest record per key replaces all existing rows with that key, so the upsert is
    idempotent. Returns those latest records, keyed by raw table name.
    """
    stored.verify(map(raw_name, MERGE_KEYS))
    with cached(parse_records(records, MERGE_KEYS, required=MERGE_KEYS)) as parsed:
        dedup_tasks = [
            partial(_get_latest_records, parsed, source) for source in MERGE_KEYS
        ]
        updates = dict(
            zip(MERGE_KEYS, run_concurrently(warehouse.spark, dedup_tasks), strict=True)
        )

        # Shuffle only the existing rows that the export may replace.
        candidates, unaffected = {}, {}
        for source, key in MERGE_KEYS.items():
            target_df = stored.read(raw_name(source))
            candidates[source], unaffected[source] = sift(
                target_df, updates[source].select(*key)
            )

        def merge_table(source: str) -> None:
            table = warehouse.table(raw_name(source))
            key = MERGE_KEYS[source]
            if stored == RawData(warehouse.spark, warehouse.root) and table.exists():
                table.replace_keys(
                    updates[source].select(*key), updates[source], run_id
                )
            else:
                merged_df = upsert(candidates[source], updates[source], key)
                table.replace(unaffected[source].unionByName(merged_df), run_id)

        # Write the ledger first: an in-place merge makes inserts indistinguishable from updates.
        warehouse.table(MERGE_LEDGER).replace(
            _build_merge_ledger(parsed, candidates, updates), run_id
        )
        write_quarantine = partial(
            warehouse.table(QUARANTINE).replace, get_rejected_records(parsed), run_id
        )
        run_concurrently(
            warehouse.spark,
            [write_quarantine, *(partial(merge_table, name) for name in MERGE_KEYS)],
        )
    return {raw_name(source): df for source, df in updates.items()}


def summarize_merge(warehouse: Warehouse) -> DataFrame:
    """Return the latest merge's metrics and the resulting row count for each source."""
    counts_df = union_all(
        warehouse.read(raw_name(source)).agg(
            F.lit(source).alias("source_name"), F.count("*").alias("rows_after")
        )
        for source in MERGE_KEYS
    )
    ledger_df = warehouse.read(MERGE_LEDGER)
    return (
        counts_df.join(ledger_df, "source_name", "left")
        .fillna(0)
        .select(*ledger_df.columns, "rows_after")
    )


def merge_products(
    records: DataFrame, products: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Upsert an export's product records into `products` and write the result to `raw_products`.

    Returns the stored table with an `action` column: 'inserted', 'updated' or 'unchanged' for
    products in the export, and 'kept' for all others.
    """
    with cached(parse_records(records, ["products"], required=MERGE_KEYS)) as parsed:
        updates_df = _get_latest_records(parsed, "products")
        warehouse.store_all(
            {
                "raw_products": upsert(products, updates_df, MERGE_KEYS["products"]),
                PRODUCT_ACTIONS: _classify_product_actions(products, updates_df),
                f"{QUARANTINE}_products": get_rejected_records(parsed),
            }
        )
    merged_df = warehouse.read("raw_products")
    actions_df = warehouse.read(PRODUCT_ACTIONS)
    return merged_df.join(actions_df, "product_id", "left").fillna({"action": "kept"})


def _get_latest_records(parsed: DataFrame, source: str) -> DataFrame:
    """Return the latest accepted record for each merge key.

    The result is materialized so Spark can use its size to decide whether to broadcast the keys.
    """
    df = get_accepted_rows(parsed, source, "record_id")
    return materialize(
        latest_per_key(df, MERGE_KEYS[source], ["record_id"]).drop("record_id")
    )


def _build_merge_ledger(
    parsed: DataFrame, before: dict[str, DataFrame], updates: dict[str, DataFrame]
) -> DataFrame:
    flagged_keys_df = union_all(
        _flag_existing_keys(updates[source].select(*key), before[source]).select(
            F.lit(source).alias("source_name"), "is_stored"
        )
        for source, key in MERGE_KEYS.items()
    )
    key_counts_df = flagged_keys_df.groupBy("source_name").agg(
        F.count("*").alias("winners"), F.count("is_stored").alias("replaced")
    )
    record_counts_df = parsed.groupBy("source_name").agg(
        F.count("reason").alias("rejected"), F.count_if("accepted").alias("accepted")
    )
    return (
        record_counts_df.join(key_counts_df, "source_name", "left")
        .fillna(0)
        .select(
            "source_name",
            "rejected",
            (F.col("accepted") - F.col("winners")).alias("superseded"),
            (F.col("winners") - F.col("replaced")).alias("inserted"),
            "replaced",
        )
    )


def _flag_existing_keys(keys: DataFrame, stored: DataFrame) -> DataFrame:
    """Add `is_stored` (true or null). A semi join filters the large table before deduplication."""
    matched_df = (
        stored.join(keys, keys.columns, "left_semi").select(*keys.columns).distinct()
    )
    return keys.join(
        matched_df.withColumn("is_stored", F.lit(True)), keys.columns, "left"
    )


def _classify_product_actions(products: DataFrame, updates_df: DataFrame) -> DataFrame:
    row_struct = F.struct(*PRODUCTS.names)
    matched_df = products.join(updates_df, "product_id", "left_semi")
    action = (
        F.when(F.col("before").isNull(), "inserted")
        .when(F.col("before") == row_struct, "unchanged")
        .otherwise("updated")
    )
    before_df = matched_df.select("product_id", row_struct.alias("before"))
    return updates_df.join(before_df, "product_id", "left").select(
        "product_id", action.alias("action")
    )
