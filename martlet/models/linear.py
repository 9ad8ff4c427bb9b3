"""Linear and logistic regression on a small set of nullable numeric features.

Both return a fitted MLlib pipeline that supports `save` and `PipelineModel.load` for later scoring.
"""

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.functions.measures import zero_fill
from martlet.operators.frames import literal_rows
from martlet.sources.scratch import materialize

RIDGE = 1e-4
PRIOR_WEIGHT = 1e-3


def fit_regression(
    examples: DataFrame, features: Sequence[str], target: Column
) -> PipelineModel:
    """Fit a linear regression whose `prediction` estimates `target`, using a single-pass solver."""
    estimator = LinearRegression(solver="normal", regParam=RIDGE, weightCol="weight")
    return _fit(estimator, examples, features, target)


def fit_classifier(
    examples: DataFrame, features: Sequence[str], outcome: Column
) -> PipelineModel:
    """Fit a logistic regression on `outcome`; `probability()` extracts the positive-class score."""
    estimator = LogisticRegression(regParam=RIDGE, tol=1e-4, weightCol="weight")
    return _fit(estimator, examples, features, outcome)


def probability() -> Column:
    return vector_to_array(F.col("probability"))[1]


def with_prior(examples: DataFrame, labels: int) -> DataFrame:
    """Add a `weight` column and one low-weight synthetic row with null features per `label`.

    MLlib cannot fit an empty dataset and indexes classes incorrectly if one is missing. These rows
    yield a usable model even for a marketplace with no history or no late deliveries yet.
    """
    rows = [(float(label), PRIOR_WEIGHT) for label in range(labels)]
    prior = literal_rows(examples.sparkSession, rows, "label double, weight double")
    return examples.withColumn("weight", F.lit(1.0)).unionByName(
        prior, allowMissingColumns=True
    )


def _fit(
    estimator: Estimator, examples: DataFrame, features: Sequence[str], label: Column
) -> PipelineModel:
    # Materializing yields well-sized partitions, which speeds up every training iteration.
    train_df = materialize(
        examples.select(*features, label.cast("double").alias("label"))
    )
    # Impute means manually because MLlib's `Imputer` rejects all-null features.
    means = train_df.agg(*(zero_fill(F.avg(name)) for name in features)).first()
    impute_exprs = {
        f"{name}_filled": f"coalesce({name}, {mean!r}D) AS {name}_filled"
        for name, mean in zip(features, means, strict=True)
    }
    stages = [
        SQLTransformer(
            statement=f"SELECT *, {', '.join(impute_exprs.values())} FROM __THIS__"
        ),
        VectorAssembler(inputCols=list(impute_exprs), outputCol="features"),
        estimator,
    ]
    return Pipeline(stages=stages).fit(with_prior(train_df, labels=2))
