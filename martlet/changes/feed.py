"""Change feed semantics. Changes may arrive late, out of order or more than once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.operators.merge import latest_per_key
from martlet.operators.running import Measures, running
from martlet.operators.skew import semi_join
from martlet.sources.scratch import materialize

CHANGE_SORT_COLUMNS = ("change_ts", "change_id")
DELETED = "deleted"


def is_delete() -> Column:
    """Return whether the change is a delete. All other change types contain the full new row."""
    return F.col("change_type") == "delete"


def change_state() -> Column:
    """Return the order's state after a change: 'deleted' for deletes, otherwise its status."""
    return F.when(is_delete(), DELETED).otherwise(F.col("order_status"))


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each order by event time, regardless of arrival order."""
    return latest_per_key(changes, ["order_id"], CHANGE_SORT_COLUMNS)


def filter_by_order_ids(df: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the rows of `df` whose `order_id` appears in `orders`."""
    return semi_join(df, orders, "order_id")


def with_running_measures(changes: DataFrame, measures: Measures) -> DataFrame:
    """Add `running` measures over each order's changes. The input must be deduplicated."""
    return running(materialize(changes), ["order_id"], CHANGE_SORT_COLUMNS, measures)


def apply_changes(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply upserts and deletes to an order snapshot. All changes must postdate the snapshot."""
    latest_changes = get_latest_changes(changes)
    unchanged = orders.join(latest_changes.select("order_id"), "order_id", "left_anti")
    return unchanged.unionByName(
        latest_changes.filter(~is_delete()).select(*orders.columns)
    )
