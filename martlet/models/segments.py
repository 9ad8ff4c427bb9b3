"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.functions.measures import log_scale
from martlet.operators.frames import literal_rows

MEASURES = ("recency_days", "frequency", "monetary")


def train_segments(
    customers: DataFrame, num_segments: int = 5, seed: int = 0
) -> PipelineModel:
    """Fit a scaler and a k-means model on the output of `analytics.customers.rfm_values`.

    Features are log-scaled so that a few top spenders do not occupy all but one segment. Fewer
    distinct customers than `num_segments` yield fewer segments, and empty input yields one.
    """
    if customers.isEmpty():
        schema = ", ".join(f"{name} int" for name in MEASURES)
        customers = literal_rows(customers.sparkSession, [[0] * len(MEASURES)], schema)
    stages = [
        StandardScaler(inputCol="point", outputCol="features", withMean=True),
        # MLlib's default solver fails when there are fewer distinct points than clusters.
        KMeans(
            k=num_segments,
            solver="row",
            seed=seed,
            tol=0.02,
            maxIter=50,
            predictionCol="segment",
        ),
    ]
    return Pipeline(stages=stages).fit(_with_feature_vector(customers))


def assign_segments(model: PipelineModel, customers: DataFrame) -> DataFrame:
    """Add the `segment` of the nearest centroid, including for customers not seen in training."""
    return model.transform(_with_feature_vector(customers)).select(
        *customers.columns, "segment"
    )


def _with_feature_vector(customers: DataFrame) -> DataFrame:
    return customers.withColumn(
        "point", array_to_vector(F.array(*map(log_scale, MEASURES)))
    )
