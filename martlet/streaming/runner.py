"""Helpers for running streams that write each micro-batch to a warehouse exactly once."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martlet.session import local_defaults
from martlet.sources.scratch import scratch_scope
from martlet.sources.warehouse import Table, Warehouse

type BatchWriter = Callable[[DataFrame, str], None]

# Without a watermark, state is never evicted, so store it on disk rather than on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    batch_writer: BatchWriter,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `batch_writer(batch_df, tag)` for each micro-batch of `stream_df`.

    A batch replayed after a restart has the same tag, so tables that already committed it skip it.
    The checkpoint is stored in the warehouse, alongside its tables. If `every` sets a trigger
    interval, such as '1 minute', the query keeps running; otherwise it stops after processing all
    available data.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            batch_writer(batch_df, f"{name}-{batch_id}")

    trigger = {"processingTime": every} if every else {"availableNow": True}
    stream_writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.root}/checkpoints/{name}")
        .trigger(**trigger)
        .foreachBatch(write_batch)
    )
    with _state_store_defaults(stream_df.sparkSession):
        return stream_writer.start()


def stream_to_table(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    every: str | None = None,
    key: Sequence[str] = (),
) -> StreamingQuery:
    """Append a stream's rows to a table, or upsert its updates if given an aggregation `key`."""
    table = warehouse.table(name)

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        if table.has_tag(tag):
            advance_state(batch_df)
        elif key:
            table.upsert(batch_df, key, tag)
        else:
            table.append(batch_df, tag)

    return start_stream(
        stream_df, warehouse, name, write_batch, every, "update" if key else "append"
    )


def advance_state(batch_df: DataFrame) -> None:
    """Write a replayed, already committed batch to the noop sink.

    Spark updates its state store only when the batch is evaluated.
    """
    batch_df.write.format("noop").mode("append").save()


def add_to_totals(
    table: Table, increments: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the stored totals plus `increments`, summing all non-key columns by `keys`."""
    combined_df = increments.unionByName(table.read()) if table.exists() else increments
    sums = [
        F.sum(name).cast(dtype).alias(name)
        for name, dtype in combined_df.dtypes
        if name not in keys
    ]
    return combined_df.groupBy(*keys).agg(*sums)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs, which a query copies on start."""
    defaults = {
        key: value
        for key, value in STATE_STORE_SETTINGS.items()
        if not spark.conf.get(key, None)
    }
    defaults |= local_defaults(spark)
    for key, value in defaults.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in defaults:
            spark.conf.unset(key)
