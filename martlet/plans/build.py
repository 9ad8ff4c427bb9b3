"""Star schema builds with either report-only or blocking data quality checks."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions.measures import as_money, money_total
from martlet.ingest.load import create_staging_view
from martlet.marts.catalog import MARTS
from martlet.operators.frames import literal_rows, union_all
from martlet.plans.runs import resumable_run
from martlet.quality import checks
from martlet.quality.checks import Outcome
from martlet.quality.rules import RULES
from martlet.schemas import SOURCES, raw_name
from martlet.session import run_concurrently
from martlet.sources.raw import InputTables
from martlet.sources.warehouse import Warehouse

LOOKUP = "category_map"
TABLES = (LOOKUP, *MARTS)

# A merge rewrites whole files, so this limits the write amplification of a single changed row.
ROWS_PER_FILE = 250_000

# Upstream warehouse tables for each mart that has any.
PARENTS = {
    name: parents
    for name, mart in MARTS.items()
    if (parents := set(mart.inputs) & set(TABLES))
}
CONTROL_COLUMNS = {
    "dim_customers_unique": "lifetime_payment_total",
    "dim_products": "product_weight_g",
    "fct_orders": "items_subtotal",
    "fct_order_items": "item_total",
    "fct_payments": "payment_value",
    "fct_reviews": "review_score",
}


def build_marts(
    raw: InputTables,
    warehouse: Warehouse,
    mart_names: Collection[str] = MARTS,
    run_id: str | None = None,
) -> None:
    """Rebuild the given marts. Upstream marts not in `mart_names` are read from the warehouse."""
    _stage_sources(raw, mart_names)
    tables = {*mart_names, *_sources(mart_names)} & set(TABLES)
    _write_tables(raw, warehouse, tables - set(PARENTS), run_id)
    _write_tables(raw, warehouse, tables & set(PARENTS), run_id)


def build_star_schema(
    raw: InputTables, warehouse: Warehouse, mart_names: Collection[str] = MARTS
) -> Outcome:
    """Rebuild and validate the given marts. Check failures are recorded but do not block the build.

    When restarted after an interruption, it builds only the unfinished marts.
    """
    job_name = "+".join(sorted(mart_names))
    fingerprint = raw.fingerprint(_sources(mart_names))
    with resumable_run(
        warehouse.spark, warehouse.root, job_name, fingerprint
    ) as run_id:
        build_marts(raw, warehouse, mart_names, run_id)
        return check_stored_marts(warehouse, run_id)


def check_stored_marts(warehouse: Warehouse, run_id: str | None = None) -> Outcome:
    """Run every check whose tables exist in the warehouse and record the results."""
    existing_tables = {name for name in TABLES if warehouse.table(name).exists()}
    rules = [rule for rule in RULES if rule.tables <= existing_tables]
    return checks.run_checks(warehouse.read, warehouse, rules, run_id, stored=True)


def strict_build(raw: InputTables, warehouse: Warehouse) -> Outcome:
    """Rebuild the marts, skipping those that depend on a table that failed a check.

    A skipped mart keeps its existing data, and checks that depend on it are not run.
    """
    spark = warehouse.spark
    built_tables = set()
    results = []

    def write_and_check(table_names: set[str], run_id: str) -> None:
        _write_tables(raw, warehouse, table_names, run_id)
        built_tables.update(table_names)
        ready_rules = [
            rule
            for rule in RULES
            if rule.tables & table_names and rule.tables <= built_tables
        ]
        results_df = checks.quality_report(
            spark, warehouse.read, ready_rules, stored=True
        )
        results.extend(checks.collect_results(results_df))

    _stage_sources(raw, MARTS)
    with resumable_run(
        spark, warehouse.root, "strict", raw.fingerprint(_sources(MARTS))
    ) as run_id:
        write_and_check(set(TABLES) - set(PARENTS), run_id)
        failed_tables = {result.table_name for result in Outcome(results).failures}
        skipped_marts = {
            name for name, parents in PARENTS.items() if parents & failed_tables
        }
        write_and_check(set(PARENTS) - skipped_marts, run_id)

        report = literal_rows(spark, results, checks.RESULT_SCHEMA)
        warehouse.table(checks.CHECK_RESULTS).replace(report.hint("rebalance"), run_id)
    return Outcome(results, skipped_marts)


def table_statuses(spark: SparkSession, outcome: Outcome) -> DataFrame:
    """Return each table's status ('passed', 'failed' or 'skipped') and check counts."""
    rows = []
    for name in TABLES:
        pass_flags = [
            result.passed for result in outcome.results if result.table_name == name
        ]
        status = (
            "skipped"
            if name in outcome.skipped
            else "passed" if all(pass_flags) else "failed"
        )
        rows.append((name, status, len(pass_flags), pass_flags.count(False)))
    schema = "table_name string, status string, checks_run int, checks_failed int"
    return literal_rows(spark, rows, schema)


def control_totals(
    warehouse: Warehouse, mart_names: Collection[str] = MARTS
) -> DataFrame:
    """Return each mart's row count, distinct key count and control total, to reconcile builds.

    The marts must already be built and checked: distinct key counts are read from the check results
    to avoid shuffling the keys again.
    """

    def select_control_values(name: str) -> DataFrame:
        amount = F.col(CONTROL_COLUMNS[name]) if name in CONTROL_COLUMNS else F.lit(0)
        df = warehouse.read(name).select(
            F.lit(name), F.lit(1), F.lit(0), as_money(amount)
        )
        return df.toDF("mart", "rows", "keys", "amount")

    has_key_count = (
        F.col("table_name").isin(*mart_names) & F.col("distinct_values").isNotNull()
    )
    key_counts = warehouse.read(checks.CHECK_RESULTS).filter(has_key_count)
    return (
        union_all(map(select_control_values, mart_names))
        .union(
            key_counts.select("table_name", F.lit(0), "distinct_values", F.lit(None))
        )
        .groupBy("mart")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("keys").alias("distinct_keys"),
            money_total("amount").alias("control_total"),
        )
    )


def _sources(mart_names: Collection[str]) -> list[str]:
    """Return the source tables that the given marts read."""
    if unknown := set(mart_names) - set(MARTS):
        raise ValueError(f"Unknown marts {sorted(unknown)}; choose from {list(MARTS)}")
    return sorted(
        {table for name in mart_names for table in MARTS[name].inputs} - set(MARTS)
    )


def _stage_sources(raw: InputTables, mart_names: Collection[str]) -> None:
    """Validate the inputs of the given marts before any write, and create their staging views."""
    inputs = _sources(mart_names)
    raw.verify(inputs)
    for source in SOURCES:
        if raw_name(source) in inputs:
            create_staging_view(source, raw.read(raw_name(source)))


def _write_tables(
    raw: InputTables,
    warehouse: Warehouse,
    table_names: Collection[str],
    run_id: str | None,
) -> None:
    def read_table(name: str) -> DataFrame:
        return warehouse.read(name) if name in TABLES else raw.read(name)

    def write_table(name: str) -> None:
        mart = MARTS.get(name)
        df = mart.in_time_order(mart.plan(read_table)) if mart else raw.category_map
        warehouse.table(name).replace(df, run_id, maxRecordsPerFile=str(ROWS_PER_FILE))

    run_concurrently(
        warehouse.spark, [partial(write_table, name) for name in sorted(table_names)]
    )
