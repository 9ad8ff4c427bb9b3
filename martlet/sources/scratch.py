"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from martlet.session import is_local
from martlet.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_LOCAL_ROWS = 2000

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint folder. Only local mode falls back to a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(
        files.ScratchFolder(spark, f"file:{tempfile.gettempdir()}").path
    )
    return sc.getCheckpointDir()


def new_output_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder, for jobs with no configured output path."""
    return f"{get_shared_folder(spark)}/martlet/{label}-{uuid4().hex}"


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path, deleted when the enclosing `scratch_scope` or the application exits."""
    parent = (
        _scope_folder.get() or files.ScratchFolder(spark, get_shared_folder(spark)).path
    )
    return f"{parent}/{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to temporary Parquet files and return a DataFrame that reads them.

    Like `checkpoint()`, this truncates the lineage and survives executor loss. Parquet also enables
    column pruning and gives the planner accurate sizes for choosing join strategies. The files are
    deleted when the enclosing `scratch_scope` or the application exits.
    """
    return _materialize_to_parquet(rows, scratch_path(rows.sparkSession))


class IterationCheckpointer:
    """Checkpoints each iteration's state, then deletes the previous checkpoint."""

    def __init__(self) -> None:
        self._scope = _scope_folder.get()
        self._held: files.ScratchFolder | None = None

    def __call__(self, state: DataFrame) -> DataFrame:
        spark = state.sparkSession
        previous_folder = self._held
        self._held = files.ScratchFolder(spark, self._scope or get_shared_folder(spark))
        checkpointed = _materialize_to_parquet(state, f"{self._held.path}/state")
        if previous_folder:
            previous_folder.remove()
        return checkpointed


def _materialize_to_parquet(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize_and_clean_shuffle(rows: DataFrame) -> DataFrame:
    """Materialize `rows` and immediately delete the computation's shuffle files.

    Shuffle files otherwise remain until JVM garbage collection, so a job with several large
    steps would need disk space for all of them at once.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_SETTING)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize_small(rows: DataFrame, max_rows: int = MAX_LOCAL_ROWS) -> DataFrame:
    """Materialize `rows`, with a fast path for small results.

    Up to `max_rows` rows are collected to the driver as a local relation (`isLocal()` is true).
    A larger result is written in full from the cache, so it is still computed only once.
    """
    with cached(rows, fill=False):
        arrow_table = rows.limit(max_rows + 1).toArrow()
        if arrow_table.num_rows > max_rows:
            return materialize(rows)
    return rows.sparkSession.createDataFrame(arrow_table, rows.schema)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized inside the block on exit. Intended for long-running jobs."""
    folder = files.ScratchFolder(spark, get_shared_folder(spark))
    token = _scope_folder.set(folder.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


@contextmanager
def cached(rows: DataFrame, fill: bool = True) -> Iterator[DataFrame]:
    """Cache `rows` for reuse by several jobs and unpersist on exit. Lost blocks are recomputed.

    With `fill`, the cache is populated eagerly, so those jobs are planned with its actual size.
    """
    rows.persist()
    try:
        if fill:
            rows.count()
        yield rows
    finally:
        rows.unpersist()
