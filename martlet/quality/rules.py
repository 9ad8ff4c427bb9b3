"""The four data quality rule types, and the rules declared for the marts and category lookup."""

import tomllib
from abc import ABC, abstractmethod
from dataclasses import dataclass
from pathlib import Path
from typing import ClassVar

from pyspark.sql import Column
from pyspark.sql import functions as F

from martlet.functions.commerce import SENTIMENTS
from martlet.marts.catalog import MARTS


@dataclass(frozen=True)
class Rule(ABC):
    """A constraint on one column. Except for `NotNull`, a null value always passes."""

    check_name: ClassVar[str]
    # Whether a candidate row fails on its own, without being compared to other rows.
    is_row_wise: ClassVar[bool] = False
    table: str
    column: str

    @property
    def tables(self) -> set[str]:
        """The tables that must exist for the check to run."""
        return {self.table}

    @property
    def basis(self) -> "Rule":
        """The rule that supplies the reference values for this rule."""
        return self

    def suspects(self) -> Column:
        """Return a row-level predicate that selects candidate violations."""
        return F.col(self.column).isNotNull()

    def suspect_value(self) -> Column:
        """Return the value as a string for candidate rows, and null for all other rows."""
        return F.when(self.suspects(), F.col(self.column).cast("string"))

    @abstractmethod
    def failures(self, row_count: Column, basis_row_count: Column) -> Column:
        """Count failures over candidate values, given their row counts here and in `basis`."""


@dataclass(frozen=True)
class NotNull(Rule):
    """Every row with a null value is a failure."""

    check_name = "not_null"
    is_row_wise = True

    def suspects(self) -> Column:
        return F.col(self.column).isNull()

    def suspect_value(self) -> Column:
        return F.when(self.suspects(), "null")

    def failures(self, row_count: Column, basis_row_count: Column) -> Column:
        return F.sum(row_count)


@dataclass(frozen=True)
class Unique(Rule):
    """Every value found in more than one row is a failure."""

    check_name = "unique"

    def failures(self, row_count: Column, basis_row_count: Column) -> Column:
        return F.count_if(row_count > 1)


@dataclass(frozen=True)
class Relationship(Rule):
    """Every row whose foreign key has no match in column `field` of `parent` is a failure.

    If `field` is omitted, the parent column has the same name as the child column.
    """

    check_name = "relationships"
    parent: str
    field: str | None = None

    @property
    def parent_column(self) -> str:
        return self.field or self.column

    @property
    def tables(self) -> set[str]:
        return {self.table, self.parent}

    @property
    def basis(self) -> Rule:
        return Unique(self.parent, self.parent_column)

    def failures(self, row_count: Column, basis_row_count: Column) -> Column:
        return F.sum(F.when(basis_row_count == 0, row_count))


@dataclass(frozen=True)
class AcceptedValues(Rule):
    """Every distinct value outside `values` is a failure."""

    check_name = "accepted_values"
    is_row_wise = True
    values: tuple[int | str, ...]

    def suspects(self) -> Column:
        return ~F.col(self.column).isin(*self.values)

    def failures(self, row_count: Column, basis_row_count: Column) -> Column:
        return F.count("*")


class RuleFileError(ValueError):
    """Raised when a rule file cannot be parsed."""


def load_rules(path: str) -> list[Rule]:
    """Load rules from a TOML file with one section per table and column:

    [fct_orders.order_status]
    not_null = true
    accepted_values = ["shipped", "delivered"]

    `unique = true` and `relationships = "<parent table>"` declare the other two rule types. For a
    differently named parent column, use
    `relationships = { to = "<parent table>", field = "<column>" }`.
    """
    try:
        tables = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        return [
            _parse_rule(table, column, check, setting)
            for table, columns in tables.items()
            for column, checks in columns.items()
            for check, setting in checks.items()
        ]
    except (tomllib.TOMLDecodeError, AttributeError) as error:
        raise RuleFileError(
            f"{path} must hold TOML sections [table.column]: {error}"
        ) from error


def _parse_rule(table: str, column: str, check: str, setting: object) -> Rule:
    match check, setting:
        case NotNull.check_name, True:
            return NotNull(table, column)
        case Unique.check_name, True:
            return Unique(table, column)
        case Relationship.check_name, str(parent):
            return Relationship(table, column, parent)
        case Relationship.check_name, {"to": str(parent), "field": str(field)}:
            return Relationship(table, column, parent, field)
        case AcceptedValues.check_name, list(values):
            return AcceptedValues(table, column, tuple(values))
    raise RuleFileError(f"{table}.{column} has the unknown check {check} = {setting!r}")


def _not_null_rules(table: str, *columns: str) -> list[Rule]:
    return [NotNull(table, column) for column in columns]


RULES: tuple[Rule, ...] = (
    *(NotNull(name, mart.key) for name, mart in MARTS.items()),
    *(Unique(name, mart.key) for name, mart in MARTS.items()),
    Unique("category_map", "product_category_raw"),
    *_not_null_rules("category_map", "category_clean", "category_group"),
    *_not_null_rules("dim_customers", "customer_unique_id"),
    *_not_null_rules("dim_customers_unique", "total_orders"),
    *_not_null_rules("dim_products", "product_category", "category_group"),
    *_not_null_rules("fct_orders", "customer_id", "order_status"),
    *_not_null_rules("fct_order_items", "order_id", "price"),
    *_not_null_rules(
        "fct_payments",
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_value",
    ),
    *_not_null_rules("fct_reviews", "review_id", "order_id", "review_score"),
    Relationship("fct_orders", "customer_id", parent="dim_customers"),
    Relationship("fct_order_items", "order_id", parent="fct_orders"),
    Relationship("fct_order_items", "product_id", parent="dim_products"),
    Relationship("fct_order_items", "seller_id", parent="dim_sellers"),
    Relationship("fct_payments", "order_id", parent="fct_orders"),
    Relationship("fct_reviews", "order_id", parent="fct_orders"),
    AcceptedValues("fct_reviews", "review_score", (1, 2, 3, 4, 5)),
    AcceptedValues("fct_reviews", "review_sentiment", SENTIMENTS),
)

_ZIP_PREFIX_REFERENCE = ("raw_geolocation", "geolocation_zip_code_prefix")
LOOKUP_REFERENCES = (
    Relationship("raw_customers", "customer_zip_code_prefix", *_ZIP_PREFIX_REFERENCE),
    Relationship("raw_sellers", "seller_zip_code_prefix", *_ZIP_PREFIX_REFERENCE),
    Relationship(
        "raw_products", "product_category", "category_map", "product_category_raw"
    ),
)
