"""Update stored marts incrementally by rebuilding only the rows that source changes can affect.

A full build shuffles every order and line item. An incremental update joins and aggregates only the
changed orders and their customers, and rewrites only the data files that contain them.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from martlet.marts.catalog import CHILD_FACTS, MARTS
from martlet.marts.dimensions import dim_customers_unique
from martlet.marts.selections import PERSON
from martlet.operators.frames import union_all
from martlet.operators.merge import filter_by_keys
from martlet.operators.skew import semi_join
from martlet.plans.build import LOOKUP, build_marts
from martlet.session import run_concurrently
from martlet.sources.raw import InputTables
from martlet.sources.scratch import materialize
from martlet.sources.warehouse import Warehouse

FACTS = ("fct_orders", *CHILD_FACTS)
FACT_SOURCES = MARTS["fct_orders"].inputs

# Each row in these dimensions is derived from a single raw row.
PLAIN_DIMENSIONS = ("dim_customers", "dim_products", "dim_sellers")


def update_marts(
    raw: InputTables,
    marts: Warehouse,
    changes: Mapping[str, DataFrame],
    run_id: str | None = None,
) -> None:
    """Incrementally update the stored marts to match a full build from `raw`.

    `changes` maps each raw table name to the rows upserted since the marts were built.
    """
    order_ids = union_all(changes[table].select("order_id") for table in FACT_SOURCES)
    order_ids = materialize(order_ids.distinct())
    # Materialize now, because this depends on the pre-update state of the marts.
    person_ids = materialize(
        _affected_persons(raw, marts, order_ids, changes["raw_customers"])
    )

    tasks = [
        partial(_update_dimension, raw, marts, n, changes, run_id)
        for n in PLAIN_DIMENSIONS
    ]
    run_concurrently(
        marts.spark, [*tasks, partial(_update_facts, raw, marts, order_ids, run_id)]
    )
    _update_profiles(marts, person_ids, run_id)


def _update_dimension(
    raw: InputTables,
    marts: Warehouse,
    name: str,
    changes: Mapping[str, DataFrame],
    run_id: str | None,
) -> None:
    mart = MARTS[name]
    if LOOKUP in mart.inputs and _frames_differ(raw.category_map, marts.read(LOOKUP)):
        return build_marts(raw, marts, [name], run_id)
    updates = mart.plan({**changes, LOOKUP: raw.category_map}.get)
    marts.table(name).replace_keys(updates.select(mart.key), updates, run_id)


def _frames_differ(left: DataFrame, right: DataFrame) -> bool:
    return not left.exceptAll(right).union(right.exceptAll(left)).isEmpty()


def _affected_persons(
    raw: InputTables,
    marts: Warehouse,
    order_ids: DataFrame,
    changed_customers: DataFrame,
) -> DataFrame:
    """Return the person IDs linked to a changed order or customer, before or after the change."""
    orders = union_all(
        df.select("order_id", "customer_id")
        for df in (raw.orders, marts.read("fct_orders"))
    )
    customer_ids = union_all(
        df.select("customer_id")
        for df in (semi_join(orders, order_ids, "order_id"), changed_customers)
    )
    customers = raw.customers.unionByName(marts.read("dim_customers"))
    return semi_join(customers, customer_ids, "customer_id").select(PERSON).distinct()


def _update_facts(
    raw: InputTables, marts: Warehouse, order_ids: DataFrame, run_id: str | None
) -> None:
    def read_affected_rows(table: str) -> DataFrame:
        return materialize(raw.read(table).join(order_ids, "order_id", "left_semi"))

    affected_dfs = run_concurrently(
        marts.spark, [partial(read_affected_rows, name) for name in FACT_SOURCES]
    )
    sources = dict(zip(FACT_SOURCES, affected_dfs, strict=True))

    def update_fact(name: str) -> None:
        marts.table(name).replace_keys(order_ids, MARTS[name].plan(sources.get), run_id)

    run_concurrently(marts.spark, [partial(update_fact, name) for name in FACTS])


def _update_profiles(
    marts: Warehouse, person_ids: DataFrame, run_id: str | None
) -> None:
    # Customers with a null person ID share one profile, so key matching must be null-safe.
    customers = materialize(
        filter_by_keys(marts.read("dim_customers"), person_ids, "left_semi")
    )
    profiles = dim_customers_unique(customers, marts.read("fct_orders"))
    marts.table("dim_customers_unique").replace_keys(person_ids, profiles, run_id)
