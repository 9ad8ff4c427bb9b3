"""Repeat-purchase prediction for existing customers."""

from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.functions.measures import log_scale
from martlet.functions.time import elapsed_days, midnight
from martlet.marts.selections import PERSON
from martlet.models.linear import fit_classifier, probability
from martlet.schemas import PURCHASE_TS

INPUTS = (PERSON, PURCHASE_TS, "payment_total")
FEATURES = ("frequency", "recent_frequency", "recency", "tenure", "order_value")
HORIZON = timedelta(days=90)
RECENT = timedelta(days=180)


def train_repeat_purchase(
    purchases: DataFrame, cutoff: date, horizon: timedelta = HORIZON
) -> PipelineModel:
    """Train a repeat-purchase classifier.

    Labels come from the last `horizon` before `cutoff`, and features from earlier purchases.
    """
    training_df = _customer_features_as_of(purchases, cutoff - horizon, horizon)
    return fit_classifier(training_df, FEATURES, F.col("bought_again"))


def predict_repeat_purchase(
    model: PipelineModel, purchases: DataFrame, day: date, horizon: timedelta = HORIZON
) -> DataFrame:
    """Predict each customer's probability of another purchase within `horizon` of `day`.

    Only customers with a purchase before `day` are scored. `bought_again` is the actual outcome in
    `purchases` and is never used as a feature.
    """
    return model.transform(_customer_features_as_of(purchases, day, horizon)).select(
        PERSON,
        "prior_orders",
        probability().alias("repeat_probability"),
        "bought_again",
    )


def _customer_features_as_of(
    purchases: DataFrame, day: date, horizon: timedelta
) -> DataFrame:
    as_of_ts = midnight(day)
    purchase_ts = F.col(PURCHASE_TS)
    prior_ts = F.when(purchase_ts < as_of_ts, purchase_ts)
    return (
        purchases.filter(purchase_ts < midnight(day + horizon))
        .groupBy(PERSON)
        .agg(
            F.count(prior_ts).alias("prior_orders"),
            log_scale(F.count(prior_ts)).alias("frequency"),
            log_scale(F.count_if(prior_ts >= midnight(day - RECENT))).alias(
                "recent_frequency"
            ),
            log_scale(elapsed_days(F.max(prior_ts), as_of_ts)).alias("recency"),
            log_scale(elapsed_days(F.min(prior_ts), as_of_ts)).alias("tenure"),
            log_scale(
                F.avg(F.when(purchase_ts < as_of_ts, F.col("payment_total")))
            ).alias("order_value"),
            F.bool_or(purchase_ts >= as_of_ts).alias("bought_again"),
        )
        .filter(F.col("prior_orders") > 0)
    )
