"""Top-k selection and row numbering for reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions.columns import ColumnOrName

POSITION = "position"


def with_positions(report: DataFrame, *order_by: ColumnOrName) -> DataFrame:
    """Prepend a `position` column with 1-based row numbers.

    The window runs in a single task, so use this only when the row count is bounded, such as by
    dates, states or a limit. Use `operators.running` when the row count grows with the data.
    """
    position = F.row_number().over(Window.orderBy(*order_by))
    return report.select(position.alias(POSITION), "*")


def top_k(df: DataFrame, k: int, *order_by: ColumnOrName) -> DataFrame:
    """Return the first `k` rows by `order_by`, numbered. Each task emits only its local top `k`."""
    return with_positions(df.orderBy(*order_by).limit(k), *order_by)


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], k: int, *order_by: ColumnOrName
) -> DataFrame:
    """Return the first `k` rows of each group by `order_by`, numbered.

    For `k` up to 1000, Spark also applies the limit before the shuffle, so each task shuffles at
    most `k` rows of a hot group.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(POSITION, position).filter(F.col(POSITION) <= k)
