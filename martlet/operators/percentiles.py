"""Exact percentiles for groups of any size.

Spark's `percentile` collects all distinct values of a group in one task. Only the values adjacent
to the percentile determine the result, so the others can be clamped without changing it. For large
groups, successive histograms narrow down a range around the percentile, and values are then clamped
to that range. Each histogram costs one scan and shuffles only its bins.
"""

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions.measures import zero_fill
from martlet.sources.scratch import materialize_small

MEDIAN = 0.5
MAX_VALUES = 50_000
BINS = 4096

type Wanted = Mapping[str, tuple[str, float]]


def agg_with_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    specs: Wanted,
    *aggregates: Column,
    max_values: int = MAX_VALUES,
) -> DataFrame:
    """Group by `keys` and compute `aggregates`, followed by the percentiles in `specs`.

    `specs` maps each output name to `(column, fraction)`. A percentile is linearly interpolated at
    the zero-based position `fraction * (n - 1)` among the `n` sorted non-null values, and is
    computed from at most `max_values` distinct values. Values must be finite doubles, and keys must
    not be null.
    """
    values = {name: F.col(column) for name, (column, _) in specs.items()}
    ranges = _find_percentile_bounds(df, keys, specs, max_values)
    if not ranges.isEmpty():
        df = _with_ranges(df, keys, ranges)
        values = {
            name: _clamp(value, F.col("ranges")[name]) for name, value in values.items()
        }
    percentiles = [
        F.percentile(values[name], fraction).alias(name)
        for name, (_, fraction) in specs.items()
    ]
    return df.groupBy(*keys).agg(*aggregates, *percentiles)


def _with_ranges(df: DataFrame, keys: Sequence[str], ranges: DataFrame) -> DataFrame:
    """Add a `ranges` column mapping each percentile name to its bounds (null for small groups)."""
    bounds_map = F.map_from_entries(
        F.collect_list(F.struct("name", F.struct("low", "high")))
    )
    group_ranges = ranges.groupBy(*keys).agg(bounds_map.alias("ranges"))
    if keys:
        return df.join(group_ranges, list(keys), "left")
    return df.withColumn("ranges", group_ranges.scalar())


def _clamp(value: Column, bounds: Column) -> Column:
    low, high = bounds["low"], bounds["high"]
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def _find_percentile_bounds(
    df: DataFrame, keys: Sequence[str], specs: Wanted, max_values: int
) -> DataFrame:
    """Find narrow `low` and `high` bounds around each percentile of each large group."""
    group_cols = [*keys, "name", "fraction"]
    stack_rows = [
        (F.lit(name), F.lit(float(fraction)), column)
        for name, (column, fraction) in specs.items()
    ]
    stacked = F.stack(F.lit(len(stack_rows)), *chain(*stack_rows)).alias(
        "name", "fraction", "value"
    )
    values = df.select(*keys, stacked).filter(F.col("value").isNotNull())
    exceeds_limit = F.col("between") > max_values
    ranges = materialize_small(_value_bounds(values, group_cols).filter(exceeds_limit))
    while not ranges.filter(exceeds_limit & (F.col("low") < F.col("high"))).isEmpty():
        ranges = materialize_small(
            _refine_bounds(values.join(ranges, group_cols), group_cols)
        )
    return ranges


def _value_bounds(values: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    return values.groupBy(*keys).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.count("*").alias("between"),
    )


def _refine_bounds(values: DataFrame, group_cols: list[str]) -> DataFrame:
    """Split each range into bins and narrow it to the nearest bin edges around the percentile."""
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    bin_size = F.col("between")
    inner_bin = zero_fill(F.width_bucket(value, low, high, BINS))
    bin_number = (
        F.when(value < low, -1).when(value > high, BINS + 2).otherwise(inner_bin)
    )

    window = Window.partitionBy(*group_cols)
    position = F.col("fraction") * (F.sum(bin_size).over(window) - 1)
    last_pos = F.sum(bin_size).over(window.orderBy("bin")) - 1
    first_pos = last_pos - bin_size + 1
    return (
        _value_bounds(values, [*group_cols, bin_number.alias("bin")])
        .select(
            *group_cols,
            F.when(last_pos <= position, high)
            .when(first_pos <= position, low)
            .alias("below"),
            F.when(first_pos >= position, low)
            .when(last_pos >= position, high)
            .alias("above"),
            F.when((first_pos < position) & (position < last_pos), bin_size)
            .otherwise(0)
            .alias("around"),
        )
        .groupBy(*group_cols)
        .agg(F.max("below"), F.min("above"), F.max("around"))
        .toDF(*group_cols, "low", "high", "between")
    )
