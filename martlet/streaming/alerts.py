"""Alerts for the support team: negative reviews of late deliveries, and stalled orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martlet.changes.feed import (
    CHANGE_SORT_COLUMNS,
    with_running_measures,
    filter_by_order_ids,
)
from martlet.changes.history import change_states
from martlet.functions.commerce import (
    DELIVERED,
    NEGATIVE,
    OPEN_STATUSES,
    has_status,
    review_sentiment,
)
from martlet.functions.time import days, elapsed_days
from martlet.operators.frames import union_all
from martlet.operators.running import Lead
from martlet.schemas import DELIVERY_TS, ESTIMATED_DELIVERY_TS
from martlet.sources.scratch import materialize
from martlet.sources.warehouse import Warehouse
from martlet.streaming.runner import start_stream, stream_to_table

REVIEW_ALERTS = "review_alerts"
PENDING_CHANGES = "pending_changes"
ENDED_STALLS = "ended_stalls"
NUM_SALT_BUCKETS = 16


def start_review_alerts(
    orders: DataFrame,
    reviews: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    within_days: int = 30,
) -> StreamingQuery:
    """Append an alert for each negative review created within `within_days` of a late delivery.

    Either side of the stream-stream join may arrive arbitrarily late, so late orders and negative
    reviews stay in the state store indefinitely. Each batch looks up only its own orders. Late
    orders are replicated across salt buckets to spread a hot key's reviews over several tasks.
    """
    days_late = elapsed_days(ESTIMATED_DELIVERY_TS, DELIVERY_TS)
    late_orders = orders.filter(has_status(DELIVERED) & (days_late > 0)).select(
        "order_id", DELIVERY_TS, days_late.alias("days_late")
    )
    negative_reviews = reviews.filter(
        review_sentiment("review_score") == NEGATIVE
    ).select("order_id", "review_id", "review_score", "review_creation_ts")
    all_salts = F.explode(F.sequence(F.lit(0), F.lit(NUM_SALT_BUCKETS - 1)))
    alerts = (
        negative_reviews.withColumn(
            "salt", F.pmod(F.hash(*negative_reviews.columns), NUM_SALT_BUCKETS)
        )
        .join(late_orders.withColumn("salt", all_salts), ["order_id", "salt"])
        .withColumn(
            "days_after_delivery", elapsed_days(DELIVERY_TS, "review_creation_ts")
        )
        .filter(F.abs("days_after_delivery") <= within_days)
        .select(
            "order_id", "review_id", "review_score", "days_late", "days_after_delivery"
        )
    )
    return stream_to_table(alerts, warehouse, REVIEW_ALERTS, every)


def review_alerts(warehouse: Warehouse) -> DataFrame:
    """Return the review alerts raised so far."""
    return warehouse.read(REVIEW_ALERTS)


def start_stalled_orders(
    changes: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    patience_days: int = 7,
) -> StreamingQuery:
    """Alert on each change that leaves an order open with no further change for `patience_days`.

    Deadlines are checked against the feed's maximum event time. The pending table holds the latest
    change for each open order, and ended stalls are stored separately. A late-arriving change can
    only shorten a stall, so each batch reads ended stalls and the change log only from its own
    minimum event time onwards.
    """
    change_log, pending, ended_stalls = map(
        warehouse.table, ("stall_change_log", PENDING_CHANGES, ENDED_STALLS)
    )
    deadline_ts = F.col("change_ts") + days(patience_days)
    resumed_ts = F.col("resumed_ts")

    def process_batch(batch: DataFrame, tag: str) -> None:
        change_log.append(change_states(batch), tag)
        previous_changes, new_changes = change_log.read_last_write()
        # Collect the timestamp as a string to avoid time zone conversion in Python.
        min_batch_ts = new_changes.agg(F.min("change_ts").cast("string")).first()[0]
        min_batch_ts = F.lit(min_batch_ts).cast("timestamp_ntz")
        is_recent = F.col("change_ts") >= min_batch_ts
        max_event_ts = (
            change_log.read().filter(is_recent).agg(F.max("change_ts")).scalar()
        )

        recent_changes = new_changes.unionByName(
            filter_by_order_ids(previous_changes.filter(is_recent), new_changes)
        )
        recent_changes = recent_changes.withColumn(
            "resumed_ts", F.lit(None).cast("timestamp_ntz")
        )
        affected_pending = affected_stalls = recent_changes.limit(0)
        if pending.exists():
            overdue = pending.read().filter(
                ~F.col("stalled") & (deadline_ts < max_event_ts)
            )
            affected_pending = filter_by_order_ids(
                pending.read(), new_changes
            ).unionByName(overdue)
            affected_stalls = materialize(
                filter_by_order_ids(
                    ended_stalls.read().filter(resumed_ts >= min_batch_ts), new_changes
                )
            )
        candidates = union_all(
            df.select(*recent_changes.columns)
            for df in (recent_changes, affected_pending, affected_stalls)
        )
        open_changes = materialize(
            _open_changes(candidates).withColumn("deadline_ts", deadline_ts)
        )

        # Retract a stall invalidated by a late change by appending it with the earlier resumed_ts.
        retractions = open_changes.filter(resumed_ts <= deadline_ts).join(
            affected_stalls, "change_id", "left_semi"
        )
        ended_stalls.append(
            open_changes.filter(resumed_ts > deadline_ts).unionByName(retractions), tag
        )
        pending_updates = open_changes.withColumn("stalled", max_event_ts > deadline_ts)
        pending.upsert(
            pending_updates, ["change_id"], tag, remove=resumed_ts.isNotNull()
        )

    return start_stream(changes, warehouse, "stalled_orders", process_batch, every)


def stalled_orders(warehouse: Warehouse) -> DataFrame:
    """Return the stalled-order alerts. `resumed_ts` is when the order next changed, or null."""
    ongoing_stalls = warehouse.read(PENDING_CHANGES).filter("stalled").drop("stalled")
    return (
        ongoing_stalls.unionByName(warehouse.read(ENDED_STALLS))
        .groupBy(
            "change_id", "order_id", F.col("state").alias("order_status"), "deadline_ts"
        )
        .agg(F.min("resumed_ts").alias("resumed_ts"))
        .filter("resumed_ts IS NULL OR resumed_ts > deadline_ts")
    )


def _open_changes(changes: DataFrame) -> DataFrame:
    """Return distinct open-status changes, with `resumed_ts` capped at the next change's time."""
    columns = ["order_id", *CHANGE_SORT_COLUMNS, "state"]
    deduplicated = changes.groupBy(*columns).agg(
        F.min("resumed_ts").alias("resumed_ts")
    )
    return (
        with_running_measures(deduplicated, {"next_ts": Lead("change_ts")})
        .filter(F.col("state").isin(*OPEN_STATUSES))
        .select(*columns, F.least("resumed_ts", "next_ts").alias("resumed_ts"))
    )
