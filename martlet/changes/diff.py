"""Snapshot comparison for the order table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def snapshot_diff(old_orders: DataFrame, new_orders: DataFrame) -> DataFrame:
    """Return one row per added, removed or changed order, listing any changed columns."""
    value_columns = [name for name in old_orders.columns if name != "order_id"]
    before, after = F.col("before"), F.col("after")
    joined = old_orders.select(
        "order_id", F.struct(*value_columns).alias("before")
    ).join(
        new_orders.select("order_id", F.struct(*value_columns).alias("after")),
        "order_id",
        "full",
    )
    diff_type = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    diff_columns = (
        F.when(~before[name].eqNullSafe(after[name]), name) for name in value_columns
    )
    return joined.filter(~before.eqNullSafe(after)).select(
        "order_id",
        diff_type.alias("difference"),
        F.when(diff_type == "changed", F.concat_ws(",", *diff_columns)).alias(
            "changed_columns"
        ),
        before["order_status"].alias("old_status"),
        after["order_status"].alias("new_status"),
    )
