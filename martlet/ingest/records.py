"""Strict parsing of exported CSV records, each stored as one row of text.

Spark's CSV parser tolerates malformed quoting and accepts numbers such as `12,50`, which would load
incorrect amounts. Records are therefore first validated against RFC 4180 and one format per type.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from martlet.schemas import DEGREES, INTEGER, TIMESTAMP, MONEY, SOURCES, TEXT
from martlet.sources.csv_records import split_fields

HEADER_RECORD = 0
BROKEN_QUOTING = "broken quoting"
WRONG_FIELD_COUNT = "wrong field count"

TYPE_PATTERNS = {
    INTEGER: r"-?\d+",
    MONEY: r"-?\d+(\.\d\d?)?",
    DEGREES: r"-?\d+(\.\d+)?",
    TIMESTAMP: r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
}


def parse_records(
    records: DataFrame,
    sources: Collection[str] = SOURCES,
    required: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Parse the records of `sources`, adding `fields`, `accepted` and any rejection `reason`.

    `required` maps each source to the columns that must not be empty. Header records are neither
    accepted nor rejected, but are kept so that header-only files still appear in the ledger.
    """
    required = required or {}
    reasons = [
        F.when(
            F.col("source_name") == source,
            _rejection_reason(SOURCES[source], required.get(source, ())),
        )
        for source in sources
    ]
    is_data = F.col("record_no") != HEADER_RECORD
    return (
        records.filter(F.col("source_name").isin(*sources))
        .withColumn("fields", split_fields(F.col("record_text")))
        .withColumn("reason", F.when(is_data, F.coalesce(*reasons)))
        .withColumn("accepted", is_data & F.col("reason").isNull())
    )


def get_accepted_rows(parsed: DataFrame, source: str, *extra_columns: str) -> DataFrame:
    """Return a source's accepted records cast to its schema. Empty fields become null."""
    columns = [
        _cast_field(_get_field(index), field.dataType).alias(field.name)
        for index, field in enumerate(SOURCES[source])
    ]
    return parsed.filter((F.col("source_name") == source) & F.col("accepted")).select(
        *columns, *extra_columns
    )


def get_rejected_records(parsed: DataFrame) -> DataFrame:
    """Return the rejected records with their raw text, file, position and rejection reason."""
    return parsed.filter(F.col("reason").isNotNull()).drop("fields", "accepted")


def build_file_ledger(parsed: DataFrame) -> DataFrame:
    """Count the loaded records, rejections by type and null fields for each file."""
    is_malformed = F.col("reason").isin(BROKEN_QUOTING, WRONG_FIELD_COUNT)
    empty_field_count = F.size("fields") - F.size(F.array_remove("fields", ""))
    return parsed.groupBy("source_name", "file_name").agg(
        F.count_if("accepted").alias("loaded"),
        F.count_if(is_malformed).alias("bad_shape"),
        F.count_if(~is_malformed).alias("bad_value"),
        F.sum(F.when(F.col("accepted"), empty_field_count).otherwise(0)).alias(
            "null_fields"
        ),
    )


def _get_field(index: int) -> Column:
    return F.nullif(F.get("fields", index), F.lit(""))


def _cast_field(text: Column, data_type: DataType) -> Column:
    if data_type == TEXT:
        return F.replace(text, F.lit('""'), F.lit('"'))
    return text.cast(data_type.simpleString())


def _rejection_reason(schema: StructType, required: Sequence[str]) -> Column:
    """Return a record's first validation error against `schema`, or null if it is valid."""
    reason = F.when(F.col("fields").isNull(), BROKEN_QUOTING)
    reason = reason.when(F.size("fields") != len(schema), WRONG_FIELD_COUNT)
    for index, field in enumerate(schema):
        if field.dataType != TEXT:
            is_unparseable = _is_unparseable(_get_field(index), field.dataType)
            reason = reason.when(is_unparseable, f"unreadable {field.name}")
        if field.name in required:
            reason = reason.when(_get_field(index).isNull(), f"missing {field.name}")
    return reason


def _is_unparseable(text: Column, data_type: DataType) -> Column:
    value = text.try_cast(data_type.simpleString())
    is_castable = (
        F.abs(value) < float("inf") if data_type == DEGREES else value.isNotNull()
    )
    return text.isNotNull() & ~(
        text.rlike(rf"\A{TYPE_PATTERNS[data_type]}\z") & is_castable
    )
