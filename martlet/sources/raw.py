"""Readers for input tables in a folder or catalog. Declared schemas are always enforced."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import partial
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martlet.schemas import INPUT_TABLES
from martlet.session import run_concurrently, enable_skew_join_optimization
from martlet.sources import files
from martlet.sources.warehouse import MissingTableError, Warehouse

NO_FILES_ERROR_CLASS = "UNABLE_TO_INFER_SCHEMA"

# Each path's (mtime, size) when it last passed schema validation.
_schema_validation_cache: dict[str, tuple[int, int]] = {}


class SourceSchemaError(ValueError):
    """Raised when a declared column is missing from a source or has the wrong type."""


def stage_table(
    df: DataFrame, schema: StructType, renames: Mapping[str, str]
) -> DataFrame:
    """Rename, cast and reorder columns to match the declared schema.

    Under Spark's default ANSI mode, an invalid cast fails the job.
    """
    renamed = df.withColumnsRenamed(dict(renames))
    if missing := [name for name in schema.names if name not in renamed.columns]:
        raise SourceSchemaError(f"Columns {missing} are missing from {renamed.columns}")
    return renamed.select(
        *(renamed[c.name].cast(c.dataType.simpleString()) for c in schema)
    )


def _input_property(name: str) -> property:
    return property(lambda inputs: inputs.read(name), doc=f"The table `{name}`.")


@dataclass(frozen=True)
class InputTables(ABC):
    """Base class for reading input tables by name, independent of the storage backend."""

    spark: SparkSession

    orders = _input_property("raw_orders")
    customers = _input_property("raw_customers")
    items = _input_property("raw_order_items")
    payments = _input_property("raw_payments")
    reviews = _input_property("raw_order_reviews")
    products = _input_property("raw_products")
    sellers = _input_property("raw_sellers")
    geolocation = _input_property("raw_geolocation")
    category_map = _input_property("category_map")
    order_changes = _input_property("order_changes")
    csv_records = _input_property("csv_records")

    def __post_init__(self) -> None:
        # These tables can be heavily skewed towards a single seller, product or customer.
        enable_skew_join_optimization(self.spark)

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Read a table's declared columns, or raise `MissingTableError` or `SourceSchemaError`."""

    def verify(self, names: Iterable[str]) -> None:
        """Raise unless the tables exist and have their declared columns. No rows are read."""
        run_concurrently(self.spark, [partial(self.read, name) for name in names])

    def fingerprint(self, names: Iterable[str]) -> str:
        """Return a fingerprint that is stable only while the tables are known to be unchanged."""
        return uuid4().hex


@dataclass(frozen=True)
class RawData(InputTables):
    """Input tables in a folder, each as `<name>.parquet` or as a table written by a load job."""

    folder: str

    def read(self, name: str) -> DataFrame:
        """Read a table, validating the Parquet footer schema if the table is new or changed.

        Without this check, a missing column would silently be read as nulls.
        """
        path = self._parquet_path(name)
        if not files.exists(self.spark, path):
            return _conform_to_schema(name, self._loaded_table(name))
        mtime_and_size = files.get_mtime_and_size(self.spark, path)
        if any(mtime_and_size) and _schema_validation_cache.get(path) == mtime_and_size:
            return self.spark.read.schema(INPUT_TABLES[name]).parquet(path)
        try:
            source_df = self.spark.read.parquet(path)
        except AnalysisException as error:
            if error.getCondition() != NO_FILES_ERROR_CLASS:
                raise
            return self.spark.read.schema(INPUT_TABLES[name]).parquet(path)
        validated_df = _conform_to_schema(name, source_df)
        _schema_validation_cache[path] = mtime_and_size
        return validated_df

    def stream(self, name: str, **options: str) -> DataFrame:
        """Read `<name>.parquet` as a stream. `options` are passed to Spark's file source."""
        if not files.exists(self.spark, self._parquet_path(name)):
            raise MissingTableError(
                f"Source {name} is not at {self._parquet_path(name)}"
            )
        self.verify([name])
        reader = self.spark.readStream.schema(INPUT_TABLES[name]).options(**options)
        # A glob pattern can match a single file or a folder; a literal path must be a folder.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def fingerprint(self, names: Iterable[str]) -> str:
        patterns = [f"{self.folder}/{{{name},{name}.parquet}}" for name in names]
        return files.fingerprint(self.spark, patterns)

    def _parquet_path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _loaded_table(self, name: str) -> DataFrame:
        table = Warehouse(self.spark, self.folder).table(name)
        if not table.exists():
            raise MissingTableError(
                f"Source {name} is neither at {self._parquet_path(name)} nor at {table.path}"
            )
        return table.read()


@dataclass(frozen=True)
class CatalogData(InputTables):
    """Input tables in a Spark catalog namespace, such as `raw.orders` for `raw_orders`.

    With a JDBC catalog, the namespace is a database schema. `renames` maps source column names
    to the declared ones, and values are cast to the declared types.
    """

    namespace: str
    renames: Mapping[str, str] = field(default_factory=dict)

    def read(self, name: str) -> DataFrame:
        table = f"{self.namespace}.{name.removeprefix('raw_')}"
        if not self.spark.catalog.tableExists(table):
            raise MissingTableError(f"Source {name} is not in the catalog as {table}")
        return stage_table(self.spark.table(table), INPUT_TABLES[name], self.renames)


def _conform_to_schema(name: str, df: DataFrame) -> DataFrame:
    actual_types = dict(df.dtypes)
    expected_types = {
        column.name: column.dataType.simpleString() for column in INPUT_TABLES[name]
    }
    mismatches = [
        f"{name}.{column} should be {dtype} but is {actual_types.get(column, 'missing')}"
        for column, dtype in expected_types.items()
        if actual_types.get(column) != dtype
    ]
    if mismatches:
        raise SourceSchemaError("; ".join(mismatches))
    return (
        df if list(actual_types) == list(expected_types) else df.select(*expected_types)
    )
