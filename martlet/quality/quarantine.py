"""Classify source rows as valid or as quarantined because they would fail a data quality check."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.operators.frames import union_all
from martlet.operators.sieve import mark_candidates, mark_repeats
from martlet.operators.skew import as_lookup
from martlet.sources.scratch import materialize

VERDICT = "verdict"
VERDICTS = INVALID, ORPHANED, COPIES, CONFLICTING, KEPT = (
    "invalid",
    "orphaned",
    "copies",
    "conflicting",
    "kept",
)

# A foreign key, as (column, parent table).
type Link = tuple[str, str]


@dataclass(frozen=True)
class ValidationSpec:
    """Validation rules for a source table. `key` and `out_of_range` are row-level SQL expressions.

    `parents` maps each foreign key column to the table whose kept rows must contain its value.
    """

    key: str
    required: Sequence[str] = ()
    parents: Mapping[str, str] = field(default_factory=dict)
    out_of_range: str = "false"


# In dependency order: each table comes after its parents.
VALIDATION_SPECS = {
    "category_map": ValidationSpec(
        "coalesce(product_category_raw, '')", ("category_clean", "category_group")
    ),
    "raw_products": ValidationSpec("product_id", ("product_id",)),
    "raw_sellers": ValidationSpec("seller_id", ("seller_id",)),
    "raw_customers": ValidationSpec(
        "customer_id", ("customer_id", "customer_unique_id")
    ),
    "raw_orders": ValidationSpec(
        "order_id",
        ("order_id", "customer_id", "order_status"),
        {"customer_id": "raw_customers"},
    ),
    "raw_order_items": ValidationSpec(
        "order_id || '-' || order_item_id",
        ("order_id", "order_item_id", "price"),
        {
            "product_id": "raw_products",
            "seller_id": "raw_sellers",
            "order_id": "raw_orders",
        },
    ),
    "raw_payments": ValidationSpec(
        "order_id || '-' || payment_sequential",
        ("order_id", "payment_sequential", "payment_type", "payment_value"),
        {"order_id": "raw_orders"},
    ),
    "raw_order_reviews": ValidationSpec(
        "review_id || '-' || order_id",
        ("review_id", "order_id", "review_score"),
        {"order_id": "raw_orders"},
        out_of_range="review_score NOT BETWEEN 1 AND 5",
    ),
}


def classify_rows(
    rows: DataFrame,
    spec: ValidationSpec,
    kept: Mapping[str, DataFrame],
    missing_parent_keys: Mapping[Link, DataFrame] | None = None,
) -> DataFrame:
    """Label each row with the first matching `verdict`, given the `kept` rows of its parents.

    - 'invalid': a required value is null, or a value is out of range;
    - 'orphaned': it references a parent row that is missing or quarantined;
    - 'copies': it is an exact duplicate (one occurrence continues to the next check);
    - 'conflicting': a different row has the same key, with no way to tell which is correct;
    - 'kept': none of the above.

    Duplicate keys and missing parents are detected from the key columns alone. Only candidate rows
    are shuffled with all their columns; the rest are kept directly from a scan of `rows`. Sources
    with the same parents can share one `find_missing_parent_keys` result via `missing_parent_keys`.
    """
    if missing_parent_keys is None:
        missing_parent_keys = find_missing_parent_keys([(rows, spec)], kept)
    missing_by_column = {
        column: missing_parent_keys[column, parent].select(
            F.col(column).cast(rows.schema[column].dataType)
        )
        for column, parent in spec.parents.items()
    }
    flagged = mark_repeats(rows, F.expr(spec.key), "may_repeat")
    is_candidate = _is_invalid(spec).eqNullSafe(True) | F.col("may_repeat")
    for column, keys in missing_by_column.items():
        flagged = mark_candidates(flagged, keys, f"may_lack_{column}")
        is_candidate |= F.col(f"may_lack_{column}")
    classified = _classify_candidate_rows(
        flagged.filter(is_candidate).select(*rows.columns), spec, missing_by_column
    )
    valid_rows = flagged.filter(~is_candidate).select(
        *rows.columns, F.lit(KEPT).alias(VERDICT)
    )
    return valid_rows.unionByName(classified)


def find_missing_parent_keys(
    sources: Sequence[tuple[DataFrame, ValidationSpec]], kept: Mapping[str, DataFrame]
) -> dict[Link, DataFrame]:
    """Return each foreign key's values, as strings, that are missing from the parent's kept rows.

    Each source is scanned once for all its parents, and each parent key once for all its children.
    Both feed one aggregation, where partial aggregation reduces a hot key to one row per task.
    """
    foreign_keys = sorted({fk for _, spec in sources for fk in spec.parents.items()})
    if not foreign_keys:
        return {}

    def unpivot_keys(
        rows: DataFrame, table_keys: Collection[Link], is_kept: bool
    ) -> DataFrame:
        pairs = [
            (F.lit(foreign_keys.index(fk)), F.col(fk[0]).cast("string"))
            for fk in table_keys
        ]
        stacked = F.stack(F.lit(len(pairs)), *chain(*pairs)).alias("link", "value")
        return rows.select(stacked, F.lit(is_kept).alias("is_kept")).filter(
            "value IS NOT NULL"
        )

    child_keys = [
        unpivot_keys(rows, spec.parents.items(), False)
        for rows, spec in sources
        if spec.parents
    ]
    parent_keys = [
        unpivot_keys(kept[parent], [(column, parent)], True)
        for column, parent in foreign_keys
    ]
    missing_keys = materialize(
        union_all([*child_keys, *parent_keys])
        .groupBy("link", "value")
        .agg(F.bool_or("is_kept").alias("is_kept"))
        .filter("NOT is_kept")
    )
    return {
        (column, parent): missing_keys.filter(F.col("link") == index)
        .select("value")
        .toDF(column)
        for index, (column, parent) in enumerate(foreign_keys)
    }


def _classify_candidate_rows(
    rows: DataFrame, spec: ValidationSpec, missing_by_column: Mapping[str, DataFrame]
) -> DataFrame:
    """Assign exact verdicts, given all rows for the candidate keys and the missing parent keys.

    Exact duplicates are shuffled as one row with a count, and no step needs all rows of a key in
    one task.
    """
    deduped = rows.groupBy(*rows.columns).agg(F.count("*").alias("occurrences"))
    is_orphan = F.lit(False)
    for column, keys in missing_by_column.items():
        deduped = deduped.join(
            keys.withColumn(f"lacks_{column}", F.lit(True)), column, "left"
        )
        is_orphan |= F.col(f"lacks_{column}").isNotNull()
    violation = F.when(_is_invalid(spec), INVALID).when(is_orphan, ORPHANED)
    deduped = materialize(
        deduped.select(*rows.columns, "occurrences", violation.alias("fault"))
    )

    valid_rows = deduped.filter("fault IS NULL").withColumn("row_key", F.expr(spec.key))
    conflicting_keys = as_lookup(
        valid_rows.groupBy("row_key").count().filter("count > 1")
    )
    verdict = (
        F.when(F.col("count").isNull(), KEPT).otherwise(CONFLICTING).alias(VERDICT)
    )
    unique_rows = valid_rows.join(conflicting_keys, "row_key", "left").select(
        *rows.columns, verdict
    )
    rejected = deduped.withColumn(VERDICT, F.coalesce("fault", F.lit(COPIES)))
    rejected = _replicate_rows(
        rejected, F.col("occurrences") - F.col("fault").isNull().cast("long")
    )
    return unique_rows.unionByName(rejected.select(*unique_rows.columns))


def _is_invalid(spec: ValidationSpec) -> Column:
    null_checks = (f"{column} IS NULL" for column in spec.required)
    return F.expr(" OR ".join([*null_checks, spec.out_of_range]))


def _replicate_rows(
    rows: DataFrame, num_copies: Column, chunk_size: int = 100_000
) -> DataFrame:
    """Repeat each row `num_copies` times, splitting counts above `chunk_size` across tasks."""
    remaining = F.explode(F.sequence(num_copies, F.lit(1), F.lit(-chunk_size)))
    single_chunk = rows.filter(num_copies.between(1, chunk_size)).withColumn(
        "remaining", num_copies
    )
    multi_chunk = rows.filter(num_copies > chunk_size).withColumn(
        "remaining", remaining
    )
    chunks = single_chunk.unionByName(
        multi_chunk.repartition(rows.sparkSession.sparkContext.defaultParallelism)
    )
    copy_indices = F.sequence(F.lit(1), F.least("remaining", F.lit(chunk_size)))
    return chunks.withColumn("copy", F.explode(copy_indices))
