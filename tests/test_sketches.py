from math import ceil, floor

import pytest
from pyspark.sql import functions as F

from martlet.analytics import queries, sketches
from martlet.reference_sql import build_reference_sql
from tests.support.compare import collect_by_key, rows_of, run_sql


@pytest.fixture(params=["sample", "odd"])
def folder(request):
    return request.getfixturevalue(request.param).folder


def test_approx_quantiles_are_within_rank_error_bound(spark, folder):
    cohort = run_sql(folder, build_reference_sql("delivered_cohort"))
    groups = {}
    for days, state in rows_of(cohort, "days_to_delivery", "customer_state"):
        for group in (("all", "all"), ("state", "Unknown" if state is None else state)):
            groups.setdefault(group, []).append(days)

    rows = rows_of(queries.approx_delivery_quantiles(spark, folder))
    assert [row[:3] for row in rows] == sorted(
        (*key, len(values)) for key, values in groups.items()
    )
    for scope, state, count, *estimates in rows:
        for quantile, estimate in zip(
            sketches.QUANTILES.values(), estimates, strict=True
        ):
            low = floor((quantile - 0.001) * count)
            high = ceil((quantile + 0.001) * count)
            assert estimate in groups[scope, state][max(low - 1, 0) : high]


def test_approx_distinct_customers_are_within_five_percent(spark, folder):
    purchases = rows_of(
        run_sql(folder, build_reference_sql("purchases")), "month", "customer_unique_id"
    )

    def count_distinct_customers(end, window_months):
        age = {m: (end.year - m.year) * 12 + end.month - m.month for m, _ in purchases}
        return len(
            {
                customer
                for month, customer in purchases
                if 0 <= age[month] < window_months
            }
        )

    rows = rows_of(queries.approx_distinct_customers(spark, folder))
    assert sum(row[1] for row in rows) == len(purchases)
    for month, _, *estimates in rows:
        exact = [
            count_distinct_customers(month, window_months)
            for window_months in (1, 12, 1000)
        ]
        assert estimates == pytest.approx(exact, rel=0.05, abs=2)


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    total = 400_000
    counts = {"giant": 130_000, "heavy": 800, "light": 399}
    permuted_id = F.col("id") * 7919 % total
    seller_id = (
        F.when(permuted_id < 130_000, "giant")
        .when(permuted_id < 130_800, "heavy")
        .when(permuted_id < 131_199, "light")
        .otherwise(permuted_id.cast("string"))
    )
    items_df = spark.range(total).select(seller_id, F.lit(None).cast("string"))
    result_df = sketches.approx_heavy_hitters(items_df.toDF("seller_id", "product_id"))
    assert collect_by_key(
        result_df, "entity_id", "kind", "estimated_lines", "total_lines"
    ) == {
        name: ("seller", pytest.approx(counts[name], abs=total / 1000), total)
        for name in ("giant", "heavy")
    }


def test_low_min_share_returns_all_heavy_hitters_or_raises(spark):
    items_df = spark.range(12_000).selectExpr(
        "string(id) AS seller_id", "string(NULL) AS product_id"
    )
    assert (
        sketches.approx_heavy_hitters(items_df, min_share=1 / 12_001).count() == 12_000
    )
    with pytest.raises(ValueError, match="count the ids exactly"):
        sketches.approx_heavy_hitters(items_df, min_share=1e-6)
