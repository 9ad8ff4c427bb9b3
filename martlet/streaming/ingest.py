"""Streaming ingestion of exported CSV records."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martlet.ingest.load import LEDGER, build_load_outputs
from martlet.ingest.records import parse_records
from martlet.session import run_concurrently
from martlet.sources.scratch import cached
from martlet.sources.warehouse import Warehouse
from martlet.streaming.runner import start_stream


def start_csv_ingest(
    records: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append each micro-batch to the eight raw tables, the quarantine table and the ledger."""

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        with cached(parse_records(batch_df)) as parsed_df:
            outputs = build_load_outputs(parsed_df).items()
            append_tasks = [
                partial(warehouse.table(name).append, df, tag) for name, df in outputs
            ]
            run_concurrently(batch_df.sparkSession, append_tasks)

    return start_stream(records, warehouse, "csv_ingest", write_batch, every)


def file_totals(warehouse: Warehouse) -> DataFrame:
    """Return loaded and rejected record counts per file, summed across micro-batches."""
    return (
        warehouse.read(LEDGER)
        .groupBy("source_name", "file_name")
        .agg(
            F.sum("loaded").alias("loaded"),
            F.sum(F.col("bad_shape") + F.col("bad_value")).alias("rejected"),
        )
    )
