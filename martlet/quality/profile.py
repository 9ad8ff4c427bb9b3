"""Column-level profiling for inspecting input tables before a build."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.operators.frames import literal_rows, union_all


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null, empty string and exact distinct counts per column, even for empty tables.

    Each column is read once. Columns of the same data type are unpivoted and aggregated together.
    """
    columns, dfs_by_type = [], defaultdict(list)
    for table_name, df in tables.items():
        for dtype, names in _columns_by_type(df).items():
            unpivoted = df.select(
                F.posexplode(F.array(*names)).alias("number", "value")
            )
            dfs_by_type[dtype].append(
                unpivoted.withColumn("number", F.col("number") + len(columns))
            )
            columns += [(table_name, name) for name in names]

    column_metadata = literal_rows(
        next(iter(tables.values())).sparkSession,
        [(index, *column) for index, column in enumerate(columns)],
        "number int, table_name string, column_name string",
    )
    stats = union_all(
        _compute_column_stats(union_all(unpivoted), dtype)
        for dtype, unpivoted in dfs_by_type.items()
    )
    return column_metadata.join(stats, "number", "left").drop("number").fillna(0)


def _columns_by_type(df: DataFrame) -> dict[str, list[str]]:
    names = defaultdict(list)
    for name, dtype in df.dtypes:
        names[dtype].append(name)
    return names


def _compute_column_stats(unpivoted: DataFrame, dtype: str) -> DataFrame:
    value, count = F.col("value"), F.col("count")
    is_empty = value == "" if dtype == "string" else F.lit(False)
    return (
        unpivoted.groupBy("number", "value")
        .count()
        .groupBy("number")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(F.when(value.isNull(), count)).alias("null_count"),
            F.sum(F.when(is_empty, count)).alias("empty_count"),
            F.count(value).alias("distinct_count"),
        )
    )
