"""Run data quality checks in a single batch and store their failure counts."""

import logging
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions.measures import zero_fill
from martlet.marts.catalog import TableReader
from martlet.operators.frames import literal_rows, union_all
from martlet.operators.sieve import mark_repeats
from martlet.quality.rules import RULES, Rule, Unique
from martlet.sources.warehouse import Warehouse

CHECK_RESULTS = "check_results"
CHECK_COLUMNS = "table_name string, column_name string, check_name string"
RESULT_SCHEMA = (
    f"{CHECK_COLUMNS}, failures bigint, passed boolean, distinct_values bigint"
)

log = logging.getLogger(__name__)


class CheckResult(NamedTuple):
    table_name: str
    column_name: str
    check_name: str
    failures: int
    passed: bool
    distinct_values: int | None  # Set only for uniqueness checks


@dataclass(frozen=True)
class Outcome:
    """A job's check results and the tables it skipped because of failed checks."""

    results: Sequence[CheckResult]
    skipped: Collection[str] = ()

    @property
    def failures(self) -> list[CheckResult]:
        return [result for result in self.results if not result.passed]

    @property
    def failed(self) -> bool:
        return bool(self.failures)


def run_checks(
    read_table: TableReader,
    warehouse: Warehouse,
    rules: Sequence[Rule] = RULES,
    run_id: str | None = None,
    stored: bool = False,
) -> Outcome:
    """Run the checks, write their results to `check_results`, and return the outcome."""
    report = quality_report(warehouse.spark, read_table, rules, stored)
    outcome = Outcome(collect_results(warehouse.store(CHECK_RESULTS, report, run_id)))
    log.info("%d of %d checks failed", len(outcome.failures), len(outcome.results))
    return outcome


def collect_results(report: DataFrame) -> list[CheckResult]:
    return [CheckResult(*row) for row in report.collect()]


def quality_report(
    spark: SparkSession,
    read_table: TableReader,
    rules: Sequence[Rule] = RULES,
    stored: bool = False,
) -> DataFrame:
    """Return one row per rule with its failure count. A failing rule does not block the others.

    Every check reduces to counting values, so each table is scanned once and all rules share one
    shuffle, where partial aggregation reduces a hot key to one row per task. A key and the foreign
    keys that reference it form a family and are counted together, which avoids joins.

    Set `stored` for materialized tables, which are cheap to scan twice. A first pass then finds
    the possible duplicates among unreferenced keys, and only those are shuffled in full.
    """
    if not rules:
        return literal_rows(spark, [], RESULT_SCHEMA)
    rule_slots = _assign_rule_slots(rules)
    slots = sorted({slot for _, slot in rule_slots.values()})
    measures = {
        f"{rule.check_name} {slot}": rule.failures(
            F.col(f"rows_{slot}"), F.col("rows_0")
        )
        for rule, (_, slot) in rule_slots.items()
    }
    values = (
        _nullify_unreferenced_unique_keys(read_table, rule_slots)
        if stored
        else _candidate_violations(read_table, rule_slots)
    )
    distinct_values = (F.count_if(F.col("rows_0") > 0) + F.sum("singles")).alias(
        "distinct_values"
    )
    failure_counts = (
        values.groupBy("family", "value")
        .agg(
            *(F.count_if(F.col("slot") == slot).alias(f"rows_{slot}") for slot in slots)
        )
        .withColumn(
            "singles", F.when(F.col("value").isNull(), F.col("rows_0")).otherwise(0)
        )
        .withColumn("rows_0", F.col("rows_0") - F.col("singles"))
        .groupBy("family")
        .agg(
            distinct_values,
            *(failures.alias(name) for name, failures in measures.items()),
        )
        .unpivot(["family", "distinct_values"], list(measures), "measure", "failures")
    )
    rule_metadata = [
        (rule.table, rule.column, rule.check_name, family, f"{rule.check_name} {slot}")
        for rule, (family, slot) in rule_slots.items()
        if rule in rules
    ]
    is_unique_check = F.col("check_name") == Unique.check_name
    return (
        literal_rows(
            spark, rule_metadata, f"{CHECK_COLUMNS}, family int, measure string"
        )
        .join(failure_counts, ["family", "measure"], "left")
        .withColumns(
            {"failures": zero_fill("failures"), "passed": zero_fill("failures") == 0}
        )
        .withColumn(
            "distinct_values", F.when(is_unique_check, zero_fill("distinct_values"))
        )
        .select(*CheckResult._fields)
    )


def _assign_rule_slots(rules: Sequence[Rule]) -> dict[Rule, tuple[int, int]]:
    """Map each rule to its (family, slot) indices. Slot 0 holds the family's base rule."""
    families = {rule.basis: [rule.basis] for rule in rules}
    for rule in rules:
        if rule not in families[rule.basis]:
            families[rule.basis].append(rule)
    return {
        rule: (family, slot)
        for family, members in enumerate(families.values())
        for slot, rule in enumerate(members)
    }


def _nullify_unreferenced_unique_keys(
    read_table: TableReader, rule_slots: dict[Rule, tuple[int, int]]
) -> DataFrame:
    """Return candidate violations, nulling out unreferenced keys that are known to be unique."""
    values = _candidate_violations(read_table, rule_slots)
    families = {
        family for rule, (family, _) in rule_slots.items() if isinstance(rule, Unique)
    }
    families -= {family for family, slot in rule_slots.values() if slot > 0}
    if not families:
        return values
    keys = _candidate_violations(
        read_table,
        {rule: pos for rule, pos in rule_slots.items() if pos[0] in families},
    )
    flagged_df = mark_repeats(
        values, F.struct("family", "value"), "may_repeat", among=keys
    )
    keep_value = F.col("may_repeat") | ~F.col("family").isin(*families)
    return flagged_df.select(
        "family", "slot", F.when(keep_value, F.col("value")).alias("value")
    )


def _candidate_violations(
    read_table: TableReader, rule_slots: dict[Rule, tuple[int, int]]
) -> DataFrame:
    """Return one row per rule and candidate violation, with its family, slot and string `value`."""

    def scan_table(table: str, rules: list[Rule]) -> DataFrame:
        rules = sorted(rules, key=lambda rule: rule.is_row_wise)
        families, slots = zip(*(rule_slots[rule] for rule in rules), strict=True)
        keys = [rule.suspect_value() for rule in rules if not rule.is_row_wise]
        violations = [rule.suspect_value() for rule in rules if rule.is_row_wise]
        # Rows with no row-level violations emit only their keys.
        is_valid = F.coalesce(*violations, F.lit(None)).isNull()
        values = F.when(is_valid, F.array(*keys)).otherwise(F.array(*keys, *violations))
        return (
            read_table(table)
            .select(F.posexplode(values).alias("rule", "value"))
            .filter(F.col("value").isNotNull())
            .select(
                F.get(F.lit(list(families)), "rule").alias("family"),
                F.get(F.lit(list(slots)), "rule").alias("slot"),
                "value",
            )
        )

    rules_by_table = defaultdict(list)
    for rule in rule_slots:
        rules_by_table[rule.table].append(rule)
    return union_all(
        scan_table(table, rules) for table, rules in rules_by_table.items()
    )
