"""Streaming views of the change feed: each order's current state, and hourly change counts.

Both keep every `change_id` in state, so duplicates are dropped no matter how late they arrive.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martlet.changes.feed import CHANGE_SORT_COLUMNS, change_state, is_delete
from martlet.functions.commerce import default_label
from martlet.functions.time import elapsed_hours, hour_start
from martlet.operators.merge import deduplicate_stream
from martlet.sources.warehouse import Warehouse
from martlet.streaming.runner import stream_to_table

ORDER_STATE = "order_state"
STATUS_COUNTS = "status_counts"
LATE_CHANGES = "late_changes"
MAX_DELAY_HOURS = 48


def start_order_state(
    changes: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert one row per order with its latest change. Deleted orders are kept as tombstones."""
    state_struct = F.struct(
        F.when(~is_delete(), F.col("order_status")).alias("order_status"),
        is_delete().alias("is_deleted"),
        F.col("change_id").alias("last_change_id"),
        F.col("change_ts").alias("last_change_ts"),
    )
    latest_state = F.max_by(state_struct, F.struct(*CHANGE_SORT_COLUMNS))
    states = (
        _deduplicate_changes(changes)
        .groupBy("order_id")
        .agg(latest_state.alias("last"), F.count("*").alias("changes"))
        .select("order_id", "last.*", "changes")
    )
    return stream_to_table(states, warehouse, ORDER_STATE, every, key=["order_id"])


def order_state(warehouse: Warehouse) -> DataFrame:
    """Return each order's current status and change count."""
    return warehouse.read(ORDER_STATE)


def start_status_counts(
    changes: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Count distinct changes per hour and state, excluding those past the lateness threshold."""
    state = default_label(change_state())
    counts = (
        _deduplicate_changes(changes.filter(~_is_too_late()))
        .groupBy(hour_start("change_ts").alias("hour_start"), state.alias("state"))
        .agg(F.count("*").alias("changes"))
    )
    return stream_to_table(
        counts, warehouse, STATUS_COUNTS, every, key=["hour_start", "state"]
    )


def start_late_changes(
    changes: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append changes that arrived too late for the hourly counts to a separate table."""
    return stream_to_table(
        changes.filter(_is_too_late()), warehouse, LATE_CHANGES, every
    )


def status_counts(warehouse: Warehouse) -> DataFrame:
    """Return the current change counts per hour and state."""
    return warehouse.read(STATUS_COUNTS)


def _deduplicate_changes(changes: DataFrame) -> DataFrame:
    projected_df = changes.select(
        "order_id", *CHANGE_SORT_COLUMNS, "change_type", "order_status"
    )
    return deduplicate_stream(projected_df, "change_id")


def _is_too_late() -> Column:
    """Check lateness using the feed's arrival timestamp, so a replay matches the live run."""
    return elapsed_hours("change_ts", "arrival_ts") > MAX_DELAY_HOURS
