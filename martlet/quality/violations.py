"""List the rows and values that fail data quality checks so they can be traced and fixed."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.marts.catalog import TableReader
from martlet.operators.frames import literal_rows, union_all
from martlet.quality.rules import (
    RULES,
    AcceptedValues,
    NotNull,
    Relationship,
    Rule,
    Unique,
)
from martlet.sources.warehouse import Warehouse

LABEL_SCHEMA = "table_name string, column_name string"
VALUE_COUNT_SCHEMA = "value string, row_count bigint"


def store_violations(
    read: TableReader, warehouse: Warehouse, rules: Sequence[Rule] = RULES
) -> None:
    """Overwrite the `violations_<check name>` table for each rule type in `rules`."""
    checks_by_type = {
        NotNull: check_not_null,
        Unique: check_unique,
        Relationship: check_relationships,
        AcceptedValues: check_accepted_values,
    }
    rule_types = {type(rule) for rule in rules}
    warehouse.store_all(
        {
            f"violations_{rule_type.check_name}": checks_by_type[rule_type](read, rules)
            for rule_type in rule_types
        }
    )


def check_not_null(read: TableReader, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return one row per null value in a required column.

    `row_ref` identifies the source row. Fact tables use the order ID, since their own key may be
    the null column; other tables use their first column.
    """
    rules_by_table = defaultdict(list)
    for rule in _filter_rules_by_type(NotNull, rules):
        rules_by_table[rule.table].append(rule)
    violations = [
        _find_null_violations(table, read(table), table_rules)
        for table, table_rules in rules_by_table.items()
    ]
    return _union_violations(violations, "row_ref string")


def check_unique(read: TableReader, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return one row per duplicate key value, with its row count."""
    counts = [
        _count_values(read, rule) for rule in _filter_rules_by_type(Unique, rules)
    ]
    return _union_violations(counts, VALUE_COUNT_SCHEMA).filter(F.col("row_count") > 1)


def check_relationships(read: TableReader, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return one row per child row and unmatched foreign key. `row_key` is its first column."""
    orphans = [
        _find_orphan_rows(read, rule)
        for rule in _filter_rules_by_type(Relationship, rules)
    ]
    return _union_violations(
        orphans, "parent_table string, missing_value string, row_key string"
    )


def missing_references(read: TableReader, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return one row per foreign key and value missing from the parent table, with its row count.

    Values are aggregated before the anti join, so a hot key is a single row in the join.
    """

    def count_missing_keys(rule: Relationship) -> DataFrame:
        counts = read(rule.table).filter(rule.suspects()).groupBy(rule.column).count()
        return counts.join(
            _read_parent_keys(read, rule).distinct(), rule.column, "left_anti"
        ).select(
            *_label_columns(rule),
            F.lit(rule.parent).alias("parent_table"),
            F.lit(rule.parent_column).alias("parent_column"),
            F.col(rule.column).cast("string").alias("missing_value"),
            F.col("count").alias("row_count"),
        )

    schema = "parent_table string, parent_column string, missing_value string, row_count bigint"
    return _union_violations(
        [
            count_missing_keys(rule)
            for rule in _filter_rules_by_type(Relationship, rules)
        ],
        schema,
    )


def check_accepted_values(
    read: TableReader, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return one row per value outside its column's accepted values, with its row count."""
    counts = [
        _count_values(read, rule)
        for rule in _filter_rules_by_type(AcceptedValues, rules)
    ]
    return _union_violations(counts, VALUE_COUNT_SCHEMA)


def _union_violations(violations: Sequence[DataFrame], schema: str) -> DataFrame:
    """Union `violations`, falling back to an empty DataFrame with the label columns and `schema`."""
    if violations:
        return union_all(violations)
    return literal_rows(SparkSession.active(), [], f"{LABEL_SCHEMA}, {schema}")


def _filter_rules_by_type[R: Rule](
    rule_type: type[R], rules: Sequence[Rule]
) -> list[R]:
    return [rule for rule in rules if isinstance(rule, rule_type)]


def _label_columns(rule: Rule) -> list[Column]:
    return [
        F.lit(rule.table).alias("table_name"),
        F.lit(rule.column).alias("column_name"),
    ]


def _find_null_violations(
    table: str, df: DataFrame, rules: Sequence[NotNull]
) -> DataFrame:
    ref_column = "order_id" if "order_id" in df.columns else df.columns[0]
    null_columns = [F.when(rule.suspects(), rule.column) for rule in rules]
    exploded = df.select(
        F.lit(table).alias("table_name"),
        F.explode(F.array(*null_columns)).alias("column_name"),
        F.col(ref_column).cast("string").alias("row_ref"),
    )
    return exploded.filter(F.col("column_name").isNotNull())


def _count_values(read: TableReader, rule: Rule) -> DataFrame:
    counts = read(rule.table).filter(rule.suspects()).groupBy(rule.column).count()
    value = F.col(rule.column).cast("string")
    return counts.select(
        *_label_columns(rule), value.alias("value"), F.col("count").alias("row_count")
    )


def _read_parent_keys(read: TableReader, rule: Relationship) -> DataFrame:
    return read(rule.parent).select(F.col(rule.parent_column).alias(rule.column))


def _find_orphan_rows(read: TableReader, rule: Relationship) -> DataFrame:
    child_rows = read(rule.table)
    parent_keys = _read_parent_keys(read, rule)
    return (
        child_rows.filter(rule.suspects())
        .join(parent_keys, rule.column, "left_anti")
        .select(
            *_label_columns(rule),
            F.lit(rule.parent).alias("parent_table"),
            F.col(rule.column).cast("string").alias("missing_value"),
            F.col(child_rows.columns[0]).cast("string").alias("row_key"),
        )
    )
