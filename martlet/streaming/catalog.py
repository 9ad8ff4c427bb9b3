"""Registry of streams by name, with the inputs and the result reader of each."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from martlet.sources.raw import RawData
from martlet.sources.warehouse import Warehouse
from martlet.streaming import alerts, deliveries, ingest, orders, revenue
from martlet.streaming.runner import await_all

BATCH_BYTES_PER_CORE = 2**29


@dataclass(frozen=True)
class StreamSpec:
    """A stream's start functions, result reader and input tables.

    Each function in `starts` receives the streaming inputs (`arriving`), then the static inputs
    (`fixed`). If there are static inputs, their fingerprint is passed as `version`.
    """

    starts: tuple[Callable[..., StreamingQuery], ...]
    result: Callable[[Warehouse], DataFrame]
    arriving: tuple[str, ...] = ("order_changes",)
    fixed: tuple[str, ...] = ()


STREAMS = {
    "csv_ingest": StreamSpec(
        (ingest.start_csv_ingest,), ingest.file_totals, ("csv_records",)
    ),
    "order_state": StreamSpec((orders.start_order_state,), orders.order_state),
    "status_counts": StreamSpec(
        (orders.start_status_counts, orders.start_late_changes), orders.status_counts
    ),
    "delivery_kpis": StreamSpec(
        (deliveries.start_delivery_kpis,), deliveries.delivery_kpis
    ),
    "state_revenue": StreamSpec(
        (revenue.start_state_revenue,),
        revenue.state_revenue,
        arriving=("raw_payments",),
        fixed=("raw_orders", "raw_customers"),
    ),
    "order_reviews": StreamSpec(
        (alerts.start_review_alerts,),
        alerts.review_alerts,
        ("raw_orders", "raw_order_reviews"),
    ),
    "stalled_orders": StreamSpec((alerts.start_stalled_orders,), alerts.stalled_orders),
}


def run_stream(
    name: str,
    raw: RawData,
    warehouse: Warehouse,
    every: str | None = None,
    **options: str
) -> DataFrame:
    """Run a stream from its last checkpoint in `warehouse` and return its result.

    The stream stops after processing all available data, unless `every` sets a trigger interval.
    `options` are passed to Spark's file source. Unless they limit the batch size, micro-batches
    are sized for the cluster, so a restart reprocesses little and no batch is too large to cache.
    """
    spec = STREAMS[name]
    if "maxFilesPerTrigger" not in options:
        cores = raw.spark.sparkContext.defaultParallelism
        options.setdefault("maxBytesPerTrigger", str(cores * BATCH_BYTES_PER_CORE))
    inputs = [raw.stream(table, **options) for table in spec.arriving]
    inputs += [raw.read(table) for table in spec.fixed]
    version_kwargs = {"version": raw.fingerprint(spec.fixed)} if spec.fixed else {}
    await_all(
        *(start(*inputs, warehouse, every, **version_kwargs) for start in spec.starts)
    )
    return spec.result(warehouse)
