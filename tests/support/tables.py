"""Build input tables from Python rows: tuples in column order, or dicts with a subset of columns."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from martlet.schemas import INPUT_TABLES, TIMESTAMP, MONEY

CONVERTERS = {TIMESTAMP: datetime.fromisoformat, MONEY: Decimal}


def make_arrow_table(name, rows):
    schema = INPUT_TABLES[name]
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    typed_records = [
        {
            column: _convert_value(value, schema[column].dataType)
            for column, value in record.items()
        }
        for record in records
    ]
    return pa.Table.from_pylist(typed_records, to_arrow_schema(schema))


def make_input_df(spark, name, *rows):
    return spark.createDataFrame(make_arrow_table(name, rows), INPUT_TABLES[name])


def write_inputs(data_dir, tables):
    """Write every input table to `data_dir` as Parquet. Tables missing from `tables` are empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def _convert_value(value, dtype):
    return (
        CONVERTERS[dtype](str(value))
        if value is not None and dtype in CONVERTERS
        else value
    )
