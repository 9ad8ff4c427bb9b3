"""Model evaluation metrics. Unlabeled rows are skipped; the result is empty if no rows remain."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.functions.measures import boolean_rate
from martlet.sources.scratch import cached

type Metrics = dict[str, float]


def probability_metrics(scored: DataFrame, probability: str, outcome: str) -> Metrics:
    """Compute mean probability, observed positive rate and, if both classes occur, ROC AUC."""
    score_labels = scored.select(
        F.col(probability).alias("score"), F.col(outcome).cast("double")
    )
    with cached(score_labels.dropna()) as labeled:
        metrics = _compute_metrics(
            labeled, mean_probability=F.avg("score"), true_rate=F.avg(outcome)
        )
        if metrics and 0 < metrics["true_rate"] < 1:
            evaluator = BinaryClassificationEvaluator(
                rawPredictionCol="score", labelCol=outcome
            )
            metrics["area_under_roc"] = evaluator.evaluate(labeled)
    return metrics


def error_metrics(scored: DataFrame, predicted: str, actual: str) -> Metrics:
    """Compute mean absolute error and bias. A positive bias means the model overpredicts."""
    error = F.col(predicted) - F.col(actual)
    labeled = scored.dropna(subset=actual)
    return _compute_metrics(
        labeled, mean_absolute_error=F.avg(F.abs(error)), bias=F.avg(error)
    )


def label_metrics(scored: DataFrame, predicted: str, actual: str) -> Metrics:
    """Compute classification accuracy."""
    is_correct = F.col(predicted) == F.col(actual)
    return _compute_metrics(
        scored.dropna(subset=actual), accuracy=boolean_rate(is_correct)
    )


def _compute_metrics(labeled: DataFrame, **aggregates: Column) -> Metrics:
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    metrics = labeled.agg(F.count("*").alias("cases"), *agg_exprs).first().asDict()
    return metrics if metrics["cases"] else {}
