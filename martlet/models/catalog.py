"""The model registry, and jobs for training and batch scoring."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.analytics.customers import rfm_values
from martlet.analytics.geography import zip_locations
from martlet.functions.time import midnight
from martlet.marts.selections import paid_purchases
from martlet.models import delivery, retention, segments, sentiment
from martlet.models.evaluation import (
    Metrics,
    error_metrics,
    label_metrics,
    probability_metrics,
)
from martlet.schemas import PURCHASE_TS
from martlet.sources import files
from martlet.sources.raw import InputTables
from martlet.sources.scratch import materialize

type Fitted = PipelineModel | delivery.DeliveryModel
type Predictor = Callable[[Fitted, DataFrame, date], DataFrame]


@dataclass(frozen=True)
class Model:
    """The functions used to train, score, evaluate and load one model type.

    `cases` builds the input dataset. `fit` trains on rows before a cutoff date, `predict` scores
    from that date onward, and `evaluate` compares predictions with the available labels.
    """

    cases: Callable[[InputTables], DataFrame]
    fit: Callable[[DataFrame, date], Fitted]
    predict: Predictor
    evaluate: Callable[[DataFrame], Metrics] = lambda scored: {}
    load: Callable[[SparkSession, str], Fitted] = (
        lambda spark, path: PipelineModel.load(path)
    )


def train_model(name: str, raw: InputTables, cutoff: date, path: str) -> DataFrame:
    """Train a model on data before `cutoff` and save it to `path`, which must not exist.

    Returns predictions from `cutoff` onward for out-of-sample evaluation.
    """
    if files.exists(raw.spark, path):
        raise FileExistsError(f"{path} exists already; every model needs a new folder")
    model = MODELS[name]
    dataset = model.cases(raw)
    fitted = model.fit(dataset, cutoff)
    fitted.save(path)
    return model.predict(fitted, dataset, cutoff)


def score_with_model(name: str, raw: InputTables, since: date, path: str) -> DataFrame:
    """Load the model saved at `path` and return its predictions from `since` onward."""
    if not files.exists(raw.spark, path):
        raise FileNotFoundError(f"No model has been saved at {path}")
    model = MODELS[name]
    return model.predict(model.load(raw.spark, path), model.cases(raw), since)


def _load_parcels(raw: InputTables, with_distances: bool = False) -> DataFrame:
    locations = materialize(zip_locations(raw.geolocation)) if with_distances else None
    tables = (raw.orders, raw.customers, raw.items, raw.products, raw.sellers)
    return materialize(delivery.order_parcels(*tables, locations))


def _load_purchase_history(raw: InputTables) -> DataFrame:
    history = paid_purchases(raw.orders, raw.customers, raw.payments)
    return materialize(history.select(*retention.INPUTS))


def _predict_since(
    ts_col: str, predict: Callable[[Fitted, DataFrame], DataFrame]
) -> Predictor:
    """Wrap `predict` to score only rows whose `ts_col` is on or after the given date."""
    return lambda fitted, df, since: predict(
        fitted, df.filter(F.col(ts_col) >= midnight(since))
    )


MODELS = {
    "late_delivery": Model(
        cases=_load_parcels,
        fit=delivery.train_late_delivery,
        predict=_predict_since(PURCHASE_TS, delivery.predict_late_delivery),
        evaluate=partial(
            probability_metrics, probability="late_probability", outcome="was_late"
        ),
        load=delivery.DeliveryModel.load,
    ),
    "delivery_time": Model(
        cases=partial(_load_parcels, with_distances=True),
        fit=delivery.train_delivery_time,
        predict=_predict_since(PURCHASE_TS, delivery.predict_delivery_time),
        evaluate=partial(
            error_metrics, predicted="predicted_days", actual="actual_days"
        ),
        load=delivery.DeliveryModel.load,
    ),
    "review_sentiment": Model(
        cases=lambda raw: raw.reviews,
        fit=sentiment.train_review_sentiment,
        predict=_predict_since(
            "review_creation_ts", sentiment.predict_review_sentiment
        ),
        evaluate=partial(
            label_metrics, predicted="predicted_sentiment", actual="actual_sentiment"
        ),
    ),
    "repeat_purchase": Model(
        cases=_load_purchase_history,
        fit=retention.train_repeat_purchase,
        predict=retention.predict_repeat_purchase,
        evaluate=partial(
            probability_metrics,
            probability="repeat_probability",
            outcome="bought_again",
        ),
    ),
    # Segmentation has no labels to hold out, so it ignores the cutoff and uses all purchases.
    "customer_segments": Model(
        cases=lambda raw: rfm_values(
            paid_purchases(raw.orders, raw.customers, raw.payments)
        ),
        fit=lambda rfm, cutoff: segments.train_segments(rfm),
        predict=lambda fitted, rfm, since: segments.assign_segments(fitted, rfm),
    ),
}
