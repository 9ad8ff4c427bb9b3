"""Order status history with validity periods (SCD Type 2)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.changes.feed import (
    CHANGE_SORT_COLUMNS,
    with_running_measures,
    change_state,
    filter_by_order_ids,
)
from martlet.functions.measures import share_of_total
from martlet.functions.time import elapsed_hours
from martlet.operators.periods import period_starts, periods
from martlet.operators.running import Lead
from martlet.sources.warehouse import Warehouse

STATUS_HISTORY = "order_status_history"


def change_states(changes: DataFrame) -> DataFrame:
    """Select the order ID, sort columns and resulting `state` of each change."""
    return changes.select(
        "order_id", *CHANGE_SORT_COLUMNS, change_state().alias("state")
    )


def status_periods(states: DataFrame) -> DataFrame:
    """Collapse an order's consecutive changes with the same `state` into periods numbered from 1.

    Each period ends when the next begins, and only the last is open-ended.
    """
    return periods(states.distinct(), ["order_id"], CHANGE_SORT_COLUMNS, ["state"])


def status_transitions(states: DataFrame) -> DataFrame:
    """Return each state transition's count and average hours spent in the source state.

    `share` is the fraction of all transitions with the same `from_state`.
    """
    start_events = period_starts(
        states.distinct(), ["order_id"], CHANGE_SORT_COLUMNS, ["state"]
    )
    measures = {"to_state": Lead("state"), "moved_ts": Lead("change_ts")}
    return (
        with_running_measures(start_events, measures)
        .filter(F.col("moved_ts").isNotNull())
        .withColumnRenamed("state", "from_state")
        .groupBy("from_state", "to_state")
        .agg(
            F.count("*").alias("transitions"),
            share_of_total(F.count("*"), "from_state").alias("share"),
            F.avg(elapsed_hours("change_ts", "moved_ts")).alias("avg_hours_before"),
        )
    )


def update_status_history(changes: DataFrame, warehouse: Warehouse) -> None:
    """Merge a batch of changes into the status history table.

    Periods for affected orders are recomputed from their full change log, so late-arriving changes
    correct the stored history. A new change can shift or split periods but never reduces their
    count, so upserting by version number is sufficient.
    """
    state_log = warehouse.table("order_state_log")
    state_log.append(change_states(changes))
    existing_states, new_states = state_log.read_last_write()
    all_states = new_states.unionByName(
        filter_by_order_ids(existing_states, new_states)
    )
    warehouse.table(STATUS_HISTORY).upsert(
        status_periods(all_states), ["order_id", "version"]
    )
