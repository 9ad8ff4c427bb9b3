"""Build marts that pass every check by quarantining the source rows that would fail one."""

from collections.abc import Iterable, Iterator
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.operators.frames import union_all
from martlet.plans.build import build_marts, check_stored_marts
from martlet.plans.runs import resumable_run
from martlet.quality.checks import Outcome
from martlet.quality.quarantine import (
    KEPT,
    VALIDATION_SPECS,
    VERDICT,
    VERDICTS,
    classify_rows,
    find_missing_parent_keys,
)
from martlet.session import run_concurrently
from martlet.sources.raw import InputTables, RawData
from martlet.sources.scratch import scratch_scope
from martlet.sources.warehouse import Warehouse


class CleanBuild:
    """A build with three layers under one folder: `kept` (valid rows), `quarantine` and `marts`."""

    def __init__(self, raw: InputTables, folder: str) -> None:
        self._raw, self._folder = raw, folder
        self.kept = Warehouse(raw.spark, f"{folder}/kept")
        self.quarantine = Warehouse(raw.spark, f"{folder}/quarantine")
        self.marts = Warehouse(raw.spark, f"{folder}/marts")

    def run(self) -> Outcome:
        """Overwrite all three layers and validate the marts. The sources are not modified.

        A resumed run skips the tables that were already written.
        """
        spark = self._raw.spark
        self._raw.verify(VALIDATION_SPECS)
        fingerprint = self._raw.fingerprint(VALIDATION_SPECS)
        with resumable_run(spark, self._folder, "clean", fingerprint) as run_id:
            for table_names in _sources_in_dependency_order():
                self._sort_out(table_names, run_id)
            build_marts(RawData(spark, self.kept.root), self.marts, run_id=run_id)
            return check_stored_marts(self.marts, run_id)

    def summary(self) -> DataFrame:
        """Return the total and per-verdict row counts for each stored source table."""

        def count_verdicts(name: str) -> DataFrame:
            valid_df = self.kept.read(name).select(F.lit(KEPT).alias(VERDICT))
            return valid_df.union(self.quarantine.read(name).select(VERDICT)).agg(
                F.lit(name).alias("table_name"),
                F.count("*").alias("row_count"),
                *(
                    F.count_if(F.col(VERDICT) == verdict).alias(verdict)
                    for verdict in VERDICTS
                ),
            )

        return union_all(map(count_verdicts, VALIDATION_SPECS))

    def _sort_out(self, table_names: Iterable[str], run_id: str) -> None:
        """Split source tables into valid and quarantined rows concurrently.

        The tables share a single lookup of missing parent keys.
        """
        spark = self._raw.spark
        pending = [
            name for name in table_names if not self.kept.table(name).has_tag(run_id)
        ]
        sources = {
            name: (self._raw.read(name), VALIDATION_SPECS[name]) for name in pending
        }
        parents = {
            parent
            for name in pending
            for parent in VALIDATION_SPECS[name].parents.values()
        }
        valid_parents = {parent: self.kept.read(parent) for parent in parents}

        def split_and_write(name: str) -> None:
            with scratch_scope(spark):
                classified_df = classify_rows(
                    *sources[name], valid_parents, missing_keys
                )
                is_valid = F.col(VERDICT) == KEPT
                self.quarantine.table(name).replace(
                    classified_df.filter(~is_valid), run_id
                )
                self.kept.table(name).replace(
                    classified_df.filter(is_valid).drop(VERDICT), run_id
                )

        with scratch_scope(spark):
            missing_keys = find_missing_parent_keys(
                list(sources.values()), valid_parents
            )
            run_concurrently(
                spark, [partial(split_and_write, name) for name in pending]
            )


def _sources_in_dependency_order() -> Iterator[tuple[str, ...]]:
    """Yield batches of source tables that can be validated concurrently, parents first."""
    sorter = TopologicalSorter(
        {name: spec.parents.values() for name, spec in VALIDATION_SPECS.items()}
    )
    sorter.prepare()
    while table_names := sorter.get_ready():
        yield table_names
        sorter.done(*table_names)
