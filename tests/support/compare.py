"""Helpers for comparing results regardless of row order, with a tolerance only for doubles."""

import math

import duckdb

from martlet.reference_sql import build_reference_sql
from martlet.schemas import INPUT_TABLES


def run_sql(input_dir, sql, **results):
    """Run `sql` in DuckDB over the tables in `input_dir` and Spark `results` registered by name."""
    with duckdb.connect() as conn:
        for name in INPUT_TABLES:
            conn.execute(f"CREATE VIEW {name} AS FROM '{input_dir}/{name}.parquet'")
        for name, result in results.items():
            conn.register(name, _as_arrow(result))
        return conn.sql(sql).to_arrow_table()


def rows_of(result, *columns):
    """Return the rows of `result` as sorted tuples, with nulls first."""
    table = _as_arrow(result)
    column_values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted(
        zip(*column_values),
        key=lambda row: [(value is not None, value) for value in row],
    )


def collect_by_key(result, key, *columns):
    """Map each row's unique `key` to its `columns`; a single column is not wrapped in a tuple."""
    rows = rows_of(result, key, *columns)
    assert len({row[0] for row in rows}) == len(rows), f"{key} is not a key"
    return {row[0]: row[1:] if len(columns) > 1 else row[1] for row in rows}


def assert_same_rows(actual, expected):
    actual, expected = _as_arrow(actual), _as_arrow(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    sort_columns = sorted(
        actual.column_names, key=lambda name: actual[name].type == "double"
    )
    for actual_row, expected_row in zip(
        rows_of(actual, *sort_columns), rows_of(expected, *sort_columns)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{sort_columns}: {actual_row} != {expected_row}"


def assert_matches_sql(result, input_dir, statement):
    assert_same_rows(result, run_sql(input_dir, build_reference_sql(statement)))


def get_physical_plan(result):
    """Return the physical plan as text; this is the final plan once `result` has been collected."""
    return result._jdf.queryExecution().executedPlan().toString()


def _as_arrow(result):
    return result.toArrow() if hasattr(result, "toArrow") else result


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
