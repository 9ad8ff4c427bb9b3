"""Fixed-count iteration with periodic checkpointing."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from martlet.sources.scratch import IterationCheckpointer

STEPS_PER_PLAN = 4


def iterate(
    state: DataFrame, step: Callable[[DataFrame], DataFrame], iterations: int
) -> DataFrame:
    """Apply `step` to `state` `iterations` times, passing each result to the next call.

    The state is checkpointed every few steps to keep query plans small and limit recomputation
    after executor loss. Only the latest checkpoint is kept, so `step` must not use earlier states.
    """
    checkpoint = IterationCheckpointer()
    for iteration in range(iterations):
        if iteration and iteration % STEPS_PER_PLAN == 0:
            state = checkpoint(state)
        state = step(state)
    return state
