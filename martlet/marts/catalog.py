"""Registry of the eight marts, with each one's build function, input tables and primary key."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame

from martlet.marts import dimensions, facts
from martlet.schemas import PURCHASE_TS
from martlet.sources.raw import InputTables

type TableReader = Callable[[str], DataFrame]


@dataclass(frozen=True)
class Mart:
    """A mart definition. `build` takes the `inputs` tables; `key` should be unique in its result."""

    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    key: str
    moment: str | None = None

    def plan(self, read_table: TableReader) -> DataFrame:
        return self.build(*map(read_table, self.inputs))

    def in_time_order(self, df: DataFrame) -> DataFrame:
        """Sort a fact table by its event time column (`moment`) within partitions, with no shuffle.

        Updates mostly affect recent orders, so they touch only the last file each task writes. Time
        filters can skip the other files and pages using their statistics.
        """
        if self.moment is None:
            return df
        return df.sortWithinPartitions(self.moment, self.key)


MARTS = {
    "dim_customers": Mart(dimensions.dim_customers, ("raw_customers",), "customer_id"),
    "dim_customers_unique": Mart(
        dimensions.dim_customers_unique,
        ("dim_customers", "fct_orders"),
        "customer_unique_id",
    ),
    "dim_products": Mart(
        dimensions.dim_products, ("raw_products", "category_map"), "product_id"
    ),
    "dim_sellers": Mart(dimensions.dim_sellers, ("raw_sellers",), "seller_id"),
    "fct_orders": Mart(
        facts.fct_orders,
        ("raw_orders", "raw_order_items", "raw_payments", "raw_order_reviews"),
        "order_id",
        PURCHASE_TS,
    ),
    "fct_order_items": Mart(
        facts.fct_order_items,
        ("raw_order_items", "raw_orders"),
        "order_item_key",
        PURCHASE_TS,
    ),
    "fct_payments": Mart(
        facts.fct_payments, ("raw_payments", "raw_orders"), "payment_key", PURCHASE_TS
    ),
    "fct_reviews": Mart(
        facts.fct_reviews,
        ("raw_order_reviews", "raw_orders"),
        "review_key",
        "review_creation_ts",
    ),
}
CHILD_FACTS = ("fct_order_items", "fct_payments", "fct_reviews")

# Build the marts that depend only on input tables first, then those that depend on other marts.
BUILD_ORDER = (
    [name for name, mart in MARTS.items() if MARTS.keys().isdisjoint(mart.inputs)],
    [name for name, mart in MARTS.items() if not MARTS.keys().isdisjoint(mart.inputs)],
)


def lazy_marts(raw: InputTables) -> TableReader:
    """Return a reader for marts and inputs by name. Marts are unmaterialized plans over `raw`."""

    @cache
    def read_table(name: str) -> DataFrame:
        return MARTS[name].plan(read_table) if name in MARTS else raw.read(name)

    return read_table


def prunable_marts(raw: InputTables) -> TableReader:
    """Like `lazy_marts`, but enables join elimination for queries that select few columns.

    Spark eliminates an unused left join only if it can prove that the right side is unique on the
    join key. Here each right side is a plain aggregate on that key, so a query on a fact table's
    own columns scans only its raw table.
    """

    @cache
    def read_table(name: str) -> DataFrame:
        if name not in MARTS:
            return raw.read(name)
        inputs = [read_table(table) for table in MARTS[name].inputs]
        if name == "fct_orders":
            return facts.fct_orders(*inputs, large_order=0)
        if name in CHILD_FACTS:
            child_rows, orders = inputs
            return MARTS[name].build(child_rows, orders.dropDuplicates(["order_id"]))
        return MARTS[name].build(*inputs)

    return read_table
