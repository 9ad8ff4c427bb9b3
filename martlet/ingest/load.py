"""Load exports into raw tables and staging views."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions.commerce import category_key
from martlet.ingest.records import (
    get_accepted_rows,
    build_file_ledger,
    parse_records,
    get_rejected_records,
)
from martlet.schemas import CATEGORY_MAP, CSV_RECORDS, RAW_TABLES, SOURCES, raw_name
from martlet.session import run_concurrently
from martlet.sources import files
from martlet.sources.csv_files import ingest_csv
from martlet.sources.csv_records import split_records
from martlet.sources.scratch import cached
from martlet.sources.warehouse import Warehouse

QUARANTINE = "quarantine"
LEDGER = "load_ledger"
CSV_TABLES = {**RAW_TABLES, "category_map": CATEGORY_MAP}


def load_csv_files(
    folder: str,
    warehouse: Warehouse,
    run_id: str | None = None,
    renames: Mapping[str, str] | None = None,
) -> None:
    """Overwrite the eight raw tables and the category lookup from `<table>.csv` files or folders.

    Use this for trusted exports: a malformed record fails the load. Columns are matched by header
    name after applying `renames`.
    """

    def load_table(name: str) -> None:
        table = warehouse.table(name)
        path = f"{folder}/{name}.csv"
        if not table.has_tag(run_id):
            table.replace(
                ingest_csv(table.spark, path, CSV_TABLES[name], renames=renames), run_id
            )

    run_concurrently(
        warehouse.spark, [partial(load_table, name) for name in CSV_TABLES]
    )


def load_source(
    source: str,
    path: str,
    warehouse: Warehouse,
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Overwrite one raw table from CSV files that may have reordered, renamed or extra columns.

    Each file's columns are matched by header name after applying `renames`, and blanks become null.
    A `source_file` column is added for lineage. A failed load leaves the existing table unchanged.
    """
    options = {"renames": renames, "blank_is_null": True, "file_column": "source_file"}
    df = ingest_csv(warehouse.spark, path, SOURCES[source], **options)
    return warehouse.store(raw_name(source), df)


def store_export(folder: str, warehouse: Warehouse) -> None:
    """Write the records of each `raw_<source>.csv` found in `folder` to `csv_records`.

    This is the first step for untrusted exports, whose malformed records are later quarantined.
    """
    paths = {source: f"{folder}/{raw_name(source)}.csv" for source in SOURCES}
    existing = {
        name: path
        for name, path in paths.items()
        if files.exists(warehouse.spark, path)
    }
    if not existing:
        raise FileNotFoundError(f"{folder} holds no export such as {paths['orders']}")
    warehouse.table("csv_records").replace(
        split_records(warehouse.spark, existing).to(CSV_RECORDS)
    )


def build_load_outputs(parsed: DataFrame) -> dict[str, DataFrame]:
    """Build the raw, quarantine and ledger DataFrames from parsed records, keyed by table name."""
    return {
        **{raw_name(source): get_accepted_rows(parsed, source) for source in SOURCES},
        QUARANTINE: get_rejected_records(parsed),
        LEDGER: build_file_ledger(parsed),
    }


def load_records(records: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the eight raw tables, the quarantine and the ledger from an export's records."""
    with cached(parse_records(records)) as parsed:
        warehouse.store_all(build_load_outputs(parsed))


def summarize_load(ledger_df: DataFrame) -> DataFrame:
    """Count the files, records, loaded rows, rejections by type and null fields per source."""
    return ledger_df.groupBy("source_name").agg(
        F.count_distinct("file_name").alias("files"),
        F.sum(F.col("loaded") + F.col("bad_shape") + F.col("bad_value")).alias(
            "records"
        ),
        *(
            F.sum(name).alias(name)
            for name in ("loaded", "bad_shape", "bad_value", "null_fields")
        ),
    )


def stage_records(records: DataFrame, source: str, warehouse: Warehouse) -> DataFrame:
    """Load one source's valid records, quarantine the rest, and return its staging view."""
    with cached(parse_records(records, [source])) as parsed:
        warehouse.store_all(
            {
                raw_name(source): get_accepted_rows(parsed, source),
                f"{QUARANTINE}_{source}": get_rejected_records(parsed),
            }
        )
    return create_staging_view(source, warehouse.read(raw_name(source)))


def create_staging_view(source: str, df: DataFrame) -> DataFrame:
    """Register a source's typed rows as the temporary view `stg_<source>`."""
    df.createOrReplaceTempView(f"stg_{source}")
    return df


def load_seed(path: str, warehouse: Warehouse) -> DataFrame:
    """Overwrite the category lookup from a manually maintained CSV file, reading blanks as null."""
    lookup_df = ingest_csv(warehouse.spark, path, CATEGORY_MAP, blank_is_null=True)
    return warehouse.store("category_map", lookup_df)


def validate_seed(category_map: DataFrame) -> DataFrame:
    """Flag lookup rows as valid if they have both labels and a unique key.

    Null and empty keys count as the same key, as in the product join. The standard uniqueness check
    ignores nulls, so it would miss a second blank row that duplicates every uncategorized product.
    """
    key_count = F.count("*").over(
        Window.partitionBy(category_key("product_category_raw"))
    )
    has_labels = (
        F.col("category_clean").isNotNull() & F.col("category_group").isNotNull()
    )
    return category_map.withColumns(
        {"key_rows": key_count, "valid": (key_count == 1) & has_labels}
    )
