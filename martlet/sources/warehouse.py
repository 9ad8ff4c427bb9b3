"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode empties a folder before it writes, so a failed job would lose the table.
Instead, each write goes to a new folder, and a small commit file then lists the folders that make
up the table:

    fct_orders/table_version=0000000002-9f3c1a7e/part-....parquet
    fct_orders/_commits/0000000002.json

A write may carry an idempotency tag, such as a run ID or micro-batch ID. The write is skipped if
the latest commit has that tag, so interrupted jobs can resume and replayed batches apply only once.
A table supports one writer at a time. No files are deleted, so readers of an earlier version can
finish.
"""

import json
import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import partial
from itertools import pairwise
from typing import Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martlet.operators import merge
from martlet.operators.frames import literal_rows
from martlet.operators.skew import as_lookup
from martlet.session import run_concurrently
from martlet.sources import files
from martlet.sources.scratch import new_output_path

VERSION_COLUMN = "table_version"
TOMBSTONE_COLUMN = "row_removed"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
MAX_FOLDERS = 32

# IDs dominate table size, and Spark's default codec (Snappy) does not compress random strings.
PARQUET_OPTIONS = {"compression": "zstd"}

log = logging.getLogger(__name__)


class MissingTableError(FileNotFoundError):
    """Raised when reading a table that has not been written yet."""


@dataclass(frozen=True)
class Commit:
    """Metadata for one table version: its data folders, oldest first, and its schema.

    A partially rewritten folder is listed as its remaining files. If `key` is set, a row in a
    later folder supersedes earlier rows with the same key.
    """

    number: int
    tag: str | None
    folders: list[str]
    schema: dict
    key: Sequence[str] = ()

    def split_at(self, index: int) -> tuple[Self, Self]:
        """Split the folders at `index`, so Spark can plan joins using each part's actual size."""
        before = self.folders[:index]
        after = self.folders[index:]
        return replace(self, folders=before), replace(self, folders=after)


NO_COMMIT = Commit(number=0, tag=None, folders=[], schema={})


@dataclass
class Table:
    """A handle to a versioned table, which may not exist yet."""

    spark: SparkSession
    path: str
    _seen: int = field(default=0, init=False, compare=False, repr=False)

    def latest_commit(self) -> Commit:
        """Return the latest commit, listing commit files only if the cached version is stale."""
        latest_path = self._commit_path(self._seen)
        next_path = self._commit_path(self._seen + 1)
        cached_commit_exists = self._seen and files.exists(self.spark, latest_path)
        if not cached_commit_exists or files.exists(self.spark, next_path):
            latest_path = files.last_match(self.spark, f"{self.path}/_commits/*.json")
        commit = (
            Commit(**json.loads(files.read_text(self.spark, latest_path)))
            if latest_path
            else NO_COMMIT
        )
        self._seen = commit.number
        return commit

    def exists(self) -> bool:
        return self.latest_commit() is not NO_COMMIT

    def has_tag(self, tag: str | None) -> bool:
        """Return whether the latest commit has this tag, meaning the write is already done."""
        return tag is not None and self.latest_commit().tag == tag

    def data_folders(self) -> list[str]:
        """List the Parquet folders or files in the current version, oldest first."""
        return [f"{self.path}/{folder}" for folder in self.latest_commit().folders]

    def obsolete_folders(self) -> list[str]:
        """List folders from superseded versions and failed writes, excluding in-progress writes."""
        commit = self.latest_commit()
        active_folders = {folder.partition("/")[0] for folder in commit.folders}
        return [
            f"{self.path}/{name}"
            for name in files.glob_names(self.spark, f"{self.path}/{VERSION_COLUMN}=*")
            if name not in active_folders and name < _folder_prefix(commit.number + 1)
        ]

    def obsolete_commits(self) -> list[str]:
        """List all commit files but the latest. They are never read and can slow down listings."""
        return files.glob_paths(self.spark, f"{self.path}/_commits/*.json")[:-1]

    def read(self) -> DataFrame:
        """Read a snapshot of the current version. Later writes do not affect the result."""
        commit = self.latest_commit()
        if not commit.key:
            return self._scan(commit).drop(VERSION_COLUMN)
        # Deduplicate only the upserts; the base data just needs the upserted keys filtered out.
        base, upserts = commit.split_at(1)
        rows = self._scan(base)
        if upserts.folders:
            latest_rows = merge.latest_per_key(
                self._scan(upserts), commit.key, [VERSION_COLUMN]
            )
            rows = merge.upsert(rows, as_lookup(latest_rows), commit.key)
        return rows.filter(~F.col(TOMBSTONE_COLUMN).eqNullSafe(True)).drop(
            VERSION_COLUMN, TOMBSTONE_COLUMN
        )

    def read_last_write(self) -> tuple[DataFrame, DataFrame]:
        """Return the rows that existed before the latest append, and the rows it added."""
        previous, appended = self.latest_commit().split_at(-1)
        return self._scan(previous).drop(VERSION_COLUMN), self._scan(appended).drop(
            VERSION_COLUMN
        )

    def replace(self, rows: DataFrame, tag: str | None = None, **options: str) -> None:
        """Overwrite the table with `rows`. `options` are passed to Spark's Parquet writer."""
        if not self.has_tag(tag):
            self._write(
                rows, replace(self.latest_commit(), folders=[], key=()), tag, **options
            )

    def append(
        self, rows: DataFrame, tag: str | None = None, max_folders: int = MAX_FOLDERS
    ) -> None:
        """Append `rows`, which must match the table's schema.

        A table that has reached `max_folders` is compacted first, which keeps the folder count
        bounded for long-running streams.
        """
        if self.has_tag(tag):
            return
        if len(self.data_folders()) >= max_folders:
            self._compact()
        self._write(rows, self.latest_commit(), tag)

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        tag: str | None = None,
        remove: Column | None = None,
        max_folders: int = MAX_FOLDERS,
    ) -> None:
        """Upsert `rows`, which must be unique by `key`. Rows matching `remove` are deleted.

        Uses merge-on-read: only `rows` are written, and readers take the latest row per key. A
        table that has reached `max_folders` is compacted first, which bounds the read cost.
        """
        if self.has_tag(tag):
            return
        if len(self.data_folders()) >= max_folders:
            self._compact()
        flagged_rows = rows.withColumn(
            TOMBSTONE_COLUMN, F.lit(False) if remove is None else remove
        )
        self._write(flagged_rows, replace(self.latest_commit(), key=key), tag)

    def replace_keys(
        self, keys: DataFrame, rows: DataFrame, tag: str | None = None
    ) -> None:
        """Replace all stored rows matching `keys` with `rows`, using null-safe key comparison.

        Only files that contain a matching row are rewritten, so empty `keys` rewrites nothing.
        """
        if self.has_tag(tag):
            return
        base = self.latest_commit()
        if keys.isEmpty():
            return self._commit(base, tag, [], StructType.fromJson(base.schema))
        file_path = F.regexp_extract(
            "_metadata.file_path", f"{VERSION_COLUMN}=[^/]+/[^/]+$", 0
        ).alias("file")
        matched_rows = merge.filter_by_keys(
            self._scan(base).select(*keys.columns, file_path), keys, "left_semi"
        )
        affected_files = {
            name for (name,) in matched_rows.select("file").distinct().collect()
        }
        active_paths = set(base.folders)
        for folder in active_paths & {
            name.partition("/")[0] for name in affected_files
        }:
            names = files.glob_names(self.spark, f"{self.path}/{folder}/*.parquet")
            active_paths = active_paths - {folder} | {
                f"{folder}/{name}" for name in names
            }
        existing_rows = self._scan(replace(base, folders=sorted(affected_files))).drop(
            VERSION_COLUMN
        )
        unmatched_rows = merge.filter_by_keys(existing_rows, keys, "left_anti")
        merged_rows = unmatched_rows.unionByName(rows, allowMissingColumns=True)
        self._write(
            merged_rows,
            replace(base, folders=sorted(active_paths - affected_files)),
            tag,
        )

    def replace_partitions(
        self,
        rows: DataFrame,
        column: str,
        only: Collection[date | None] | None = None,
        tag: str | None = None,
    ) -> None:
        """Overwrite the table, or `only` the given dates, with `rows` partitioned by `column`.

        If given, `only` must include every date in `rows`. Other partitions keep their files, and
        a listed date without rows is cleared. The partition column is read back as the last column.
        """
        if self.has_tag(tag):
            return
        base, retained_folders = self.latest_commit(), []
        if only is not None:
            target_partitions = {f"{column}={day or NULL_PARTITION}" for day in only}
            retained_folders = [
                path
                for path in base.folders
                if path.rpartition("/")[2] not in target_partitions
            ]
        base = replace(base, folders=retained_folders)
        folder = self._next_folder(base, rows)
        # Rebalance to avoid small files while still splitting oversized partitions.
        writer = rows.hint("rebalance", column).write.options(**PARQUET_OPTIONS)
        writer.partitionBy(column).parquet(f"{self.path}/{folder}")
        new_partitions = files.glob_names(
            self.spark, f"{self.path}/{folder}/{column}=*"
        )
        self._commit(
            base, tag, [f"{folder}/{name}" for name in new_partitions], rows.schema
        )

    def _scan(self, commit: Commit) -> DataFrame:
        """Read all rows in a commit's folders, with a `table_version` that sorts in write order."""
        if commit == NO_COMMIT:
            raise MissingTableError(f"No table has been written at {self.path}")
        schema = StructType.fromJson(commit.schema).add(VERSION_COLUMN, "string")
        if not commit.folders:
            return literal_rows(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{folder}" for folder in commit.folders))

    def _compact(self) -> None:
        """Compact the most recent folders into one.

        An older folder is retained while it holds more writes or bytes than all later folders
        combined, which keeps write amplification logarithmic.
        """
        commit = self.latest_commit()
        version_ranges = pairwise([0, *map(_parse_version_number, commit.folders)])
        sizes = [
            files.size(self.spark, f"{self.path}/{folder}") for folder in commit.folders
        ]
        should_compact = [
            end - start <= commit.number - end
            and sizes[index] <= sum(sizes[index + 1 :])
            for index, (start, end) in enumerate(version_ranges)
        ]
        retained, to_compact = commit.split_at([*should_compact[:-2], True].index(True))
        rows = self._scan(to_compact)
        if commit.key:
            rows = merge.latest_per_key(rows, commit.key, [VERSION_COLUMN])
            # A tombstone is needed only while an older folder may still contain the deleted row.
            rows = (
                rows
                if retained.folders
                else rows.filter(~F.col(TOMBSTONE_COLUMN).eqNullSafe(True))
            )
        self._write(rows.drop(VERSION_COLUMN), retained, commit.tag)

    def _write(
        self, rows: DataFrame, base: Commit, tag: str | None, **options: str
    ) -> None:
        """Write `rows` to a new folder and commit it together with the folders of `base`."""
        folder = self._next_folder(base, rows)
        rows.write.options(**PARQUET_OPTIONS | options).parquet(f"{self.path}/{folder}")
        self._commit(base, tag, [folder], rows.schema)

    def _next_folder(self, base: Commit, rows: DataFrame) -> str:
        """Validate the schema against `base` and return a folder name unique to this attempt."""
        if base.folders:
            table_schema = StructType.fromJson(base.schema).simpleString()
            if (incoming_schema := rows.schema.simpleString()) != table_schema:
                raise ValueError(
                    f"Cannot add rows of {incoming_schema} to {self.path}, which has {table_schema}"
                )
        return f"{_folder_prefix(base.number + 1)}-{uuid4().hex[:8]}"

    def _commit(
        self, base: Commit, tag: str | None, new_folders: list[str], schema: StructType
    ) -> None:
        commit = Commit(
            base.number + 1,
            tag,
            base.folders + new_folders,
            schema.jsonValue(),
            base.key,
        )
        commit_json = json.dumps(asdict(commit))
        files.write_new_text(self.spark, self._commit_path(commit.number), commit_json)
        self._seen = commit.number
        log.info("Stored version %d of %s", commit.number, self.path)

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/_commits/{version:010d}.json"


@dataclass(frozen=True)
class Warehouse:
    """A folder of versioned tables, accessed by name."""

    spark: SparkSession
    root: str

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> Self:
        """Create an empty warehouse in the cluster's shared folder."""
        return cls(spark, new_output_path(spark, label))

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.root}/{name}")

    def tables(self) -> list[Table]:
        candidates = map(self.table, files.glob_names(self.spark, f"{self.root}/*"))
        return [table for table in candidates if table.exists()]

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def store(self, name: str, rows: DataFrame, tag: str | None = None) -> DataFrame:
        """Overwrite a table and read it back."""
        self.table(name).replace(rows, tag)
        return self.read(name)

    def store_all(
        self, tables: Mapping[str, DataFrame], tag: str | None = None
    ) -> None:
        """Overwrite several tables concurrently."""
        writes = [
            partial(self.table(name).replace, rows, tag)
            for name, rows in tables.items()
        ]
        run_concurrently(self.spark, writes)


def _folder_prefix(version: int) -> str:
    return f"{VERSION_COLUMN}={version:010d}"


def _parse_version_number(folder: str) -> int:
    return int(folder.removeprefix(f"{VERSION_COLUMN}=").partition("-")[0])
