"""Helpers for inspecting the physical plans a job executes, including intermediate ones."""

from contextlib import ExitStack, contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from tests.support.compare import get_physical_plan

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)
ACTIONS = ((DataFrameWriter, "parquet"), (DataFrame, "toArrow"), (DataFrame, "collect"))


@contextmanager
def watching_plans(inspect):
    """Call `inspect` with the physical plan of each DataFrame that is written or collected."""

    def wrap_action(action):
        def wrapper(self, *args, **kwargs):
            inspect(
                get_physical_plan(self if isinstance(self, DataFrame) else self._df)
            )
            return action(self, *args, **kwargs)

        return wrapper

    with ExitStack() as patches:
        for cls, name in ACTIONS:
            patches.enter_context(
                patch.object(cls, name, wrap_action(getattr(cls, name)))
            )
        yield


def assert_scalable(plan):
    unscalable_ops = [op for op in UNSCALABLE_OPERATORS if op in plan]
    assert not unscalable_ops, f"{unscalable_ops} in {plan}"
