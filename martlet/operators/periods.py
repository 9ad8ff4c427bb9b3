"""Validity periods derived from observations, as in a type 2 slowly changing dimension (SCD)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.operators.running import Lead, Lag, row_number, running
from martlet.sources.scratch import materialize


def period_starts(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Return the first row of each group and every row where `tracked_cols` change."""
    # A struct makes null values compare equal and distinguishes them from a missing previous row.
    state = F.struct(*tracked_cols)
    lagged_df = running(materialize(df), keys, order_by, {"before": Lag(state)})
    return lagged_df.filter(~state.eqNullSafe(F.col("before"))).drop("before")


def periods(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Collapse each group's consecutive rows with equal `tracked_cols` into SCD type 2 records.

    The first `order_by` column is the timestamp, and `version` starts at 1. A period runs from
    `valid_from` until the next one starts at `valid_to`. Only a group's last period is open-ended
    and flagged `is_current`.
    """
    starts = period_starts(
        df.select(*keys, *order_by, *tracked_cols), keys, order_by, tracked_cols
    )
    measures = {"version": row_number(), "valid_to": Lead(order_by[0])}
    return running(materialize(starts), keys, order_by, measures).select(
        *keys,
        F.col("version").cast("int"),
        *tracked_cols,
        F.col(order_by[0]).alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )
