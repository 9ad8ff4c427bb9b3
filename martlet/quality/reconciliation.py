"""Reconcile row counts and monetary totals across the marts, requiring an exact match.

The declared checks only cover keys and labels, so they would pass marts built from different loads
or with totals inflated by a duplicate key. Reconciliation catches those cases.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.functions.commerce import CANCELED, DELIVERED
from martlet.functions.measures import money_total
from martlet.marts.catalog import MARTS, TableReader
from martlet.operators.frames import union_all
from martlet.operators.skew import as_lookup

ROW_COUNT_EXPR = "1"


@dataclass(frozen=True)
class Rollup:
    """An aggregation into the `summary` mart of the `details` rows whose key exists in `parent`.

    `measures` maps each summary column to the SQL expression that it sums.
    """

    details: str
    measures: Mapping[str, str]
    summary: str = "fct_orders"
    parent: str = "fct_orders"


ROLLUPS = (
    Rollup(
        "fct_order_items",
        {
            "item_count": ROW_COUNT_EXPR,
            "items_subtotal": "price",
            "freight_total": "freight_value",
        },
    ),
    Rollup(
        "fct_payments",
        {"payment_count": ROW_COUNT_EXPR, "payment_total": "payment_value"},
    ),
    Rollup("fct_reviews", {"review_count": ROW_COUNT_EXPR}),
    Rollup(
        "fct_orders",
        {
            "total_orders": ROW_COUNT_EXPR,
            "delivered_orders": f"int(order_status = '{DELIVERED}')",
            "canceled_orders": f"int(order_status = '{CANCELED}')",
            "lifetime_item_count": "item_count",
            "lifetime_items_subtotal": "items_subtotal",
            "lifetime_freight_total": "freight_total",
            "lifetime_payment_total": "payment_total",
        },
        summary="dim_customers_unique",
        parent="dim_customers",
    ),
)
RECONCILED_MARTS = {
    name
    for rollup in ROLLUPS
    for name in (rollup.details, rollup.summary, rollup.parent)
}


def reconcile_marts(read: TableReader) -> DataFrame:
    """Compare each aggregated mart column with its detail rows, returning one row per column.

    A column is `balanced` if the detail total equals the summary total plus the orphan total. Each
    detail mart needs one join and one aggregation, and each summary mart one aggregation.
    """
    details = union_all(_detail_totals(read, rollup) for rollup in ROLLUPS)
    summary_tables = sorted({rollup.summary for rollup in ROLLUPS})
    summaries = union_all(_summary_totals(read, table) for table in summary_tables)
    balanced = F.col("detail_total") == F.col("summary_total") + F.col("orphan_total")
    return details.join(summaries, ["table_name", "column_name"]).withColumn(
        "balanced", balanced
    )


def _detail_totals(read: TableReader, rollup: Rollup) -> DataFrame:
    join_key = MARTS[rollup.parent].key
    parent_keys = as_lookup(
        read(rollup.parent).select(F.col(join_key).alias("parent")).distinct()
    )
    structs = [
        _totals_struct(
            rollup.summary,
            column,
            detail_total=money_total(F.expr(measure_expr)),
            orphan_total=money_total(
                F.when(F.col("parent").isNull(), F.expr(measure_expr))
            ),
        )
        for column, measure_expr in rollup.measures.items()
    ]
    joined = read(rollup.details).join(
        parent_keys, F.col(join_key) == F.col("parent"), "left"
    )
    return joined.select(F.inline(F.array(*structs)))


def _summary_totals(read: TableReader, table: str) -> DataFrame:
    columns = [
        column
        for rollup in ROLLUPS
        if rollup.summary == table
        for column in rollup.measures
    ]
    structs = [
        _totals_struct(table, column, summary_total=money_total(column))
        for column in columns
    ]
    return read(table).select(F.inline(F.array(*structs)))


def _totals_struct(table: str, column: str, **totals: Column) -> Column:
    fields = {"table_name": F.lit(table), "column_name": F.lit(column)} | totals
    return F.struct(*(value.alias(name) for name, value in fields.items()))
