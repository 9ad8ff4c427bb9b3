"""Spark session configuration for the CLI, and a helper to run independent jobs concurrently."""

import re
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SKEW_SETTING = "spark.sql.adaptive.forceOptimizeSkewedJoin"

# These settings only affect performance, never results.
SETTINGS = {
    # Split skewed join partitions even if that requires an extra shuffle.
    SKEW_SETTING: "true",
    # Prefer shuffled hash join to sort-merge join when all build partitions are small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A build generates more classes than the default codegen cache holds, forcing recompilation.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
MAX_CONCURRENT_JOBS = 10


def session_builder(app_name: str = "martlet") -> SparkSession.Builder:
    """Return a builder with the recommended settings. The caller sets the master and resources."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Force AQE skew join optimization, unless the session sets the option explicitly."""
    if spark.conf.get(SKEW_SETTING, None) is None:
        spark.conf.set(SKEW_SETTING, SETTINGS[SKEW_SETTING])


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def local_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the recommended local-mode settings that the session has not set explicitly."""
    partitions_key = "spark.sql.shuffle.partitions"
    if is_local(spark) and spark.conf.get(partitions_key, None) is None:
        return {partitions_key: str(spark.sparkContext.defaultParallelism)}
    return {}


def run_concurrently[T](
    spark: SparkSession, jobs: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark jobs concurrently, so small jobs use cores that large ones leave idle.

    Every job runs to completion even if another fails, which reduces the work on restart. The
    first failure is then raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Each thread inherits the caller's job group and scratch scope.
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
