"""Running sums, lag and lead for groups of any size.

A window sorts each group in a single task, which does not scale to hot groups. Those are
range-partitioned into consecutive blocks. Each block is windowed separately, and a second window
over one summary row per block computes the values carried across block boundaries.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from martlet.functions.columns import ColumnOrName, as_column
from martlet.functions.measures import zero_fill
from martlet.operators.skew import HOT_KEY_ROWS, split_hot_keys
from martlet.sources.scratch import materialize

BLOCK = "running_block"


@dataclass(frozen=True)
class RunningSum:
    """Cumulative sum through the current row, or 0 if all values so far are null."""

    value: ColumnOrName

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def inherited(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.sum(summary).over(
            summary_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def over(self, window: WindowSpec, carryover: Column) -> Column:
        local_sum = F.sum(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return zero_fill(local_sum) + zero_fill(carryover)


@dataclass(frozen=True)
class Lag:
    """Value from the previous row, or null for a group's first row."""

    value: ColumnOrName

    def summary(self, sort_key: Column) -> Column:
        return F.max_by(self.value, sort_key)

    def inherited(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.lag(summary).over(summary_window)

    def over(self, window: WindowSpec, carryover: Column) -> Column:
        has_previous = F.lag(F.lit(True)).over(window)
        return F.when(has_previous, F.lag(self.value).over(window)).otherwise(carryover)


@dataclass(frozen=True)
class Lead:
    """Value from the next row, or null for a group's last row."""

    value: ColumnOrName

    def summary(self, sort_key: Column) -> Column:
        return F.min_by(self.value, sort_key)

    def inherited(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.lead(summary).over(summary_window)

    def over(self, window: WindowSpec, carryover: Column) -> Column:
        has_next = F.lead(F.lit(True)).over(window)
        return F.when(has_next, F.lead(self.value).over(window)).otherwise(carryover)


type Measures = Mapping[str, RunningSum | Lag | Lead]


def row_number() -> RunningSum:
    return RunningSum(F.lit(1))


def running(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    measures: Measures,
    max_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Add a column for each measure, partitioned by `keys` and sorted ascending by `order_by`.

    Keys must not be null. Groups larger than `max_rows` are treated as hot; with no keys, the whole
    input is one hot group. `df` is read more than once, so materialize it first if it is expensive.
    """
    if not keys:
        return _apply_block_windows(df, keys, order_by, measures)
    return split_hot_keys(
        df,
        keys,
        ordinary=lambda regular_df: _apply_single_window(
            regular_df, keys, order_by, measures
        ),
        hot=lambda hot_df: _apply_block_windows(hot_df, keys, order_by, measures),
        max_rows=max_rows,
    )


def _apply_single_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    measures: Measures,
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumns(
        {name: m.over(window, F.lit(None)) for name, m in measures.items()}
    )


def _apply_block_windows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    measures: Measures,
) -> DataFrame:
    # Range boundaries are sampled, so block IDs are stable only once materialized.
    partitioned_df = df.repartitionByRange(*keys, *order_by).withColumn(
        BLOCK, F.spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df)

    sort_key = F.struct(*map(as_column, order_by))
    summary_window = Window.partitionBy(*keys).orderBy(BLOCK)
    carryover_df = partitioned_df.groupBy(*keys, BLOCK).agg(
        *(
            m.inherited(m.summary(sort_key), summary_window).alias(name)
            for name, m in measures.items()
        )
    )
    block_window = Window.partitionBy(*keys, BLOCK).orderBy(*order_by)
    return (
        partitioned_df.join(carryover_df, [*keys, BLOCK])
        .withColumns(
            {name: m.over(block_window, F.col(name)) for name, m in measures.items()}
        )
        .drop(BLOCK)
    )
