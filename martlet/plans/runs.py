"""Track run state to decide whether to resume an interrupted run or start a new one."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from martlet.sources import files

log = logging.getLogger(__name__)


@contextmanager
def resumable_run(
    spark: SparkSession, folder: str, job: str, inputs: str
) -> Iterator[str]:
    """Yield a run ID for a job that writes to `folder`, given a fingerprint of its `inputs`.

    The previous run's ID is reused only if that run is unfinished and has the same job and inputs.
    A resumed run therefore never mixes tables from different inputs, and a run that follows a
    completed one recomputes everything.
    """

    def marker_path(run: str, state: str) -> str:
        return f"{folder}/_runs/{run}.{state}"

    run_count = len(files.glob_names(spark, marker_path("*", "started")))
    run_id = f"{run_count:06d}-{job}-{inputs}"
    was_started = files.exists(spark, marker_path(run_id, "started"))
    if was_started and not files.exists(spark, marker_path(run_id, "finished")):
        log.info("Resuming run %s in %s", run_id, folder)
    else:
        run_id = f"{run_count + 1:06d}-{job}-{inputs}"
        log.info("Starting run %s in %s", run_id, folder)
        files.write_new_text(spark, marker_path(run_id, "started"), "")
    yield run_id
    files.write_new_text(spark, marker_path(run_id, "finished"), "")
