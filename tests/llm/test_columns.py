from pyspark.sql import functions as F

from martlet.llm import columns
from martlet.llm.columns import bloom_might_contain


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000).selectExpr("nullif(id, 0) AS id")
    keys = df.filter("id IS NULL OR id % 100 = 1")
    matched_df = df.filter(bloom_might_contain(F.col("id"), keys))
    assert (
        keys.exceptAll(matched_df).isEmpty() and matched_df.count() < 2 * keys.count()
    )
    assert df.filter(bloom_might_contain(F.col("id"), keys.limit(0))).isEmpty()


def test_bloom_filter_passes_all_rows_when_size_limit_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(columns, "MAX_FILTER_WORDS", 2)
    assert (
        spark.range(1000)
        .filter(bloom_might_contain(F.col("id"), spark.range(100)))
        .count()
        == 1000
    )
