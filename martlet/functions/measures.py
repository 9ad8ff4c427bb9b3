"""Totals, rates and buckets for reports. On empty input, sums are 0 and rates are null."""

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from martlet.functions.columns import ColumnOrName, as_column
from martlet.schemas import MONEY_TOTAL


def zero_fill(value: ColumnOrName) -> Column:
    return F.coalesce(value, F.lit(0))


def as_money(amount: Column) -> Column:
    """Cast a total to a fixed decimal type, since Spark widens the precision with every sum."""
    return amount.cast(MONEY_TOTAL.simpleString())


def money_total(amount: ColumnOrName) -> Column:
    """Aggregate amounts into an exact sum, or 0 if there are none."""
    return as_money(zero_fill(F.sum(amount)))


def boolean_rate(flag: ColumnOrName) -> Column:
    """Aggregate a flag into the fraction of non-null values that are true."""
    return F.avg(as_column(flag).cast("double"))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator / denominator` as a double; null if `denominator` is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    return ratio(as_column(numerator) * 100, denominator)


def share_of_total(measure: ColumnOrName, *partition_keys: str) -> Column:
    """Return each row's share (0 to 1) of its partition total. Intended for pre-aggregated rows."""
    return ratio(measure, F.sum(measure).over(Window.partitionBy(*partition_keys)))


def round_half_even(
    numerator: ColumnOrName, denominator: ColumnOrName, digits: int = 1
) -> Column:
    """Return `numerator / denominator` with half-even (banker's) rounding.

    Scaling before dividing keeps a quotient such as 87.65 an exact tie when it is rounded, even
    though it cannot be represented exactly as a double.
    """
    scale = 10**digits
    return F.rint(ratio(as_column(numerator) * scale, denominator)) / scale


def log_scale(value: ColumnOrName) -> Column:
    """Return `ln(1 + value)`, clamping negative values to 0; null stays null."""
    value = as_column(value)
    return F.when(value < 0, 0.0).otherwise(F.log1p(value))


def bucketize(value: ColumnOrName, upper_bounds: Sequence[float]) -> Column:
    """Return the 1-based bucket index of `value`, using inclusive upper bounds; null stays null.

    Values above the last bound go into an overflow bucket.
    """
    value = as_column(value)
    return sum(((value > bound).cast("int") for bound in upper_bounds), F.lit(1))
