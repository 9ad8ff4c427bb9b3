"""Daily on-time delivery KPIs that reflect corrections, cancellations and deletes."""

from collections.abc import Iterator
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from martlet.changes.feed import is_delete
from martlet.functions.commerce import is_timed_delivery, on_time_flag
from martlet.functions.measures import ratio, zero_fill
from martlet.functions.time import SECONDS_PER_DAY, as_date, elapsed_seconds, midnight
from martlet.operators.merge import latest_per_key_in_batch
from martlet.schemas import DELIVERY_TS, ESTIMATED_DELIVERY_TS, PURCHASE_TS
from martlet.sources.warehouse import Warehouse
from martlet.streaming.runner import add_to_totals, advance_state, start_stream

DAILY_DELIVERIES = "daily_deliveries"
MICROSECONDS_PER_SECOND = 10**6


def start_delivery_kpis(
    changes: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain totals per delivery date for orders whose latest change is a delivery.

    Spark's state store holds each order's contribution to the totals. A micro-batch looks up only
    its own orders, retracts their previous contributions and adds the new ones. The totals use
    exact numeric types, so repeated corrections do not accumulate rounding errors.
    """
    daily_table = warehouse.table(DAILY_DELIVERIES)

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        if daily_table.has_tag(tag):
            return advance_state(batch_df)
        totals = add_to_totals(daily_table, batch_df, ["delivery_date"])
        daily_table.replace(totals.where(F.col("delivered_orders") > 0), tag)

    return start_stream(
        _compute_daily_deltas(_encode_delivery_outcomes(changes)),
        warehouse,
        DAILY_DELIVERIES,
        write_batch,
        every,
    )


def delivery_kpis(warehouse: Warehouse) -> DataFrame:
    """Return the delivery count, on-time count and mean delivery time per delivery date."""
    mean_days = ratio("microseconds", "delivered_orders") / (
        SECONDS_PER_DAY * MICROSECONDS_PER_SECOND
    )
    totals = warehouse.read(DAILY_DELIVERIES)
    return totals.withColumn("avg_days_to_delivery", mean_days).drop("microseconds")


def _encode_delivery_outcomes(changes: DataFrame) -> DataFrame:
    """Encode each change's event time, ID and delivery metrics as long columns."""

    def elapsed_microseconds(start: Column | str, end: str) -> Column:
        return elapsed_seconds(start, end) * MICROSECONDS_PER_SECOND

    exprs = {
        "moment": elapsed_microseconds(midnight(date(1970, 1, 1)), "change_ts"),
        "change_id": F.col("change_id"),
        "counts": ~is_delete() & is_timed_delivery(),
        "day": F.unix_date(as_date(DELIVERY_TS)),
        "on_time": on_time_flag(DELIVERY_TS, ESTIMATED_DELIVERY_TS),
        "microseconds": elapsed_microseconds(PURCHASE_TS, DELIVERY_TS),
    }
    columns = (zero_fill(expr.cast("long")).alias(name) for name, expr in exprs.items())
    return changes.select("order_id", *columns)


def _compute_daily_deltas(outcomes: DataFrame) -> DataFrame:
    """Compute signed deltas to the daily totals as newer changes supersede each order's state.

    Spark converts each column to pandas separately for every order, which costs far more than the
    state update. Each change is therefore packed into a single array, which includes metrics only
    if the change contributes to the totals.
    """
    state_df = outcomes.drop("order_id")
    output_columns = pd.Index([*state_df.columns, "sign"])
    sort_columns = ["moment", "change_id"]
    with_metrics = F.array(*sort_columns, "day", "on_time", "microseconds")
    packed_change = (
        F.when(F.col("counts") == 1, with_metrics)
        .otherwise(F.array(*sort_columns))
        .alias("change")
    )

    # Nested so that it is pickled by value and executors do not need this package installed.
    def update_order_state(
        key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        changes = (
            change.tolist() for pdf in pdf_iter for change in pdf["change"].to_numpy()
        )
        event_time, change_id, *metrics = max(changes)
        latest = (
            [event_time, change_id, 1, *metrics]
            if metrics
            else [event_time, change_id, 0, 0, 0, 0]
        )
        previous = list(state.get) if state.exists else []
        if latest > previous:
            state.update(tuple(latest))
            delta_rows = [[*latest, 1], [*previous, -1]] if previous else [[*latest, 1]]
            yield pd.DataFrame(np.array(delta_rows), columns=output_columns)

    by_order = (
        latest_per_key_in_batch(outcomes, "order_id", sort_columns)
        .select("order_id", packed_change)
        .groupBy("order_id")
    )
    schemas = (
        state_df.withColumn("sign", F.lit(1).cast("long")).schema,
        state_df.schema,
    )
    no_timeout = GroupStateTimeout.NoTimeout
    deltas = by_order.applyInPandasWithState(
        update_order_state, *schemas, "append", no_timeout
    )
    return deltas.where("counts = 1").select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("delivery_date"),
        F.col("sign").alias("delivered_orders"),
        (F.col("on_time") * F.col("sign")).alias("on_time_orders"),
        (F.col("microseconds") * F.col("sign"))
        .cast("decimal(38,0)")
        .alias("microseconds"),
    )
