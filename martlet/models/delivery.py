"""Predict delivery time and late delivery risk at purchase time.

Besides order attributes, both models use target encodings of the seller and destination state.
These `*_pace` features measure how much slower than average their past deliveries were.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.analytics.geography import shipping_distance_km, with_coordinates
from martlet.functions.commerce import is_timed_delivery
from martlet.functions.measures import boolean_rate, log_scale, zero_fill
from martlet.functions.time import elapsed_days, midnight
from martlet.models.linear import fit_classifier, fit_regression, probability
from martlet.schemas import DELIVERY_TS, ESTIMATED_DELIVERY_TS, PURCHASE_TS
from martlet.sources.scratch import materialize

FEATURES = ("promise", "seller_pace", "state_pace", "interstate", "distance", "load")

# Pseudo-count of average deliveries used to shrink each target encoding toward the global mean.
PACE_SHRINKAGE = 5
MAX_PREDICTED_DAYS = 3650.0


@dataclass(frozen=True)
class DeliveryModel:
    """A fitted regression pipeline and its target encoding statistics per seller and state."""

    pipeline: PipelineModel
    paces: DataFrame

    def save(self, path: str) -> None:
        """Save the model to `path`, which must not exist yet."""
        self.pipeline.save(f"{path}/pipeline")
        self.paces.write.parquet(f"{path}/paces")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(
            PipelineModel.load(f"{path}/pipeline"), spark.read.parquet(f"{path}/paces")
        )


def order_parcels(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    products: DataFrame,
    sellers: DataFrame,
    locations: DataFrame | None = None,
) -> DataFrame:
    """Build the input for both models, with one row per order and seller.

    An order without items gets a single row. `actual_days` and `was_late` are labels and are never
    used as features. Distances are computed only if zip prefix `locations` are provided.
    """
    distance = F.lit(None).cast("double")
    if locations is not None:
        customers = with_coordinates(customers, locations, "customer")
        sellers = with_coordinates(sellers, locations, "seller")
        distance = F.sqrt(shipping_distance_km())
    parcel_weights = (
        items.join(products, "product_id", "left")
        .groupBy("order_id", "seller_id")
        .agg(F.sum("product_weight_g").alias("grams"))
        .join(sellers, "seller_id", "left")
    )
    return (
        orders.join(customers, "customer_id", "left")
        .join(parcel_weights, "order_id", "left")
        .select(
            "order_id",
            "seller_id",
            "customer_state",
            PURCHASE_TS,
            DELIVERY_TS,
            log_scale(elapsed_days(PURCHASE_TS, ESTIMATED_DELIVERY_TS)).alias(
                "promise"
            ),
            (F.col("seller_state") != F.col("customer_state")).alias("interstate"),
            distance.alias("distance"),
            "grams",
            F.when(is_timed_delivery(), elapsed_days(PURCHASE_TS, DELIVERY_TS)).alias(
                "actual_days"
            ),
            F.when(
                is_timed_delivery(), F.col(DELIVERY_TS) > F.col(ESTIMATED_DELIVERY_TS)
            ).alias("was_late"),
        )
    )


def train_delivery_time(parcels: DataFrame, cutoff: date) -> DeliveryModel:
    """Train the delivery time model on orders delivered before `cutoff`.

    The target is log-transformed, so the model predicts a typical delivery time rather than a mean
    inflated by outliers such as lost parcels.
    """
    return _train(fit_regression, parcels, cutoff, log_scale("actual_days"))


def predict_delivery_time(model: DeliveryModel, parcels: DataFrame) -> DataFrame:
    """Return `predicted_days` for each order, along with `actual_days` if it was delivered."""
    days = F.least(
        F.greatest(F.expm1("prediction"), F.lit(0.0)), F.lit(MAX_PREDICTED_DAYS)
    )
    scored = model.pipeline.transform(_order_features(parcels, model.paces))
    return scored.select("order_id", days.alias("predicted_days"), "actual_days")


def train_late_delivery(parcels: DataFrame, cutoff: date) -> DeliveryModel:
    """Train the classifier on orders that have an estimate and were delivered before `cutoff`."""
    return _train(
        fit_classifier, _filter_with_promised_date(parcels), cutoff, F.col("was_late")
    )


def predict_late_delivery(model: DeliveryModel, parcels: DataFrame) -> DataFrame:
    """Return `late_probability` and, if known, `was_late` for orders with a delivery estimate."""
    scored = model.pipeline.transform(
        _order_features(_filter_with_promised_date(parcels), model.paces)
    )
    return scored.select(
        "order_id", probability().alias("late_probability"), "was_late"
    )


def _filter_with_promised_date(parcels: DataFrame) -> DataFrame:
    return parcels.filter(F.col("promise").isNotNull())


def _train(
    fit: Callable[[DataFrame, Sequence[str], Column], PipelineModel],
    parcels: DataFrame,
    cutoff: date,
    label: Column,
) -> DeliveryModel:
    log_days = log_scale("actual_days")
    is_before_cutoff = F.greatest(PURCHASE_TS, DELIVERY_TS) < midnight(cutoff)
    history = parcels.filter(log_days.isNotNull() & is_before_cutoff)
    mean_log_days = history.agg(zero_fill(F.avg(log_days))).first()[0]
    encoding_stats = materialize(
        history.unpivot("actual_days", ["seller_id", "customer_state"], "kind", "id")
        .groupBy("kind", "id")
        .agg(
            F.sum(log_days - mean_log_days).alias("excess"),
            F.count("*").alias("parcels"),
        )
    )
    examples = _order_features(
        history, encoding_stats, own_excess=log_days - mean_log_days
    )
    return DeliveryModel(fit(examples, FEATURES, label), encoding_stats)


def _order_features(
    parcels: DataFrame, encoding_stats: DataFrame, own_excess: Column | None = None
) -> DataFrame:
    """Build one feature row per order.

    During training, each parcel's `own_excess` is subtracted for leave-one-out target encoding.
    Otherwise the encoding would leak the label for low-volume sellers.
    """
    excess, count = F.col("excess"), F.col("parcels")
    if own_excess is not None:
        excess, count = excess - own_excess, count - 1
    for join_key, feature in (
        ("seller_id", "seller_pace"),
        ("customer_state", "state_pace"),
    ):
        lookup = encoding_stats.filter(F.col("kind") == join_key).withColumnRenamed(
            "id", join_key
        )
        parcels = parcels.join(lookup, join_key, "left").select(
            *parcels.columns,
            zero_fill(excess / (count + PACE_SHRINKAGE)).alias(feature),
        )
    return parcels.groupBy("order_id").agg(
        *(F.avg(name).alias(name) for name in ("promise", "seller_pace", "state_pace")),
        *(F.max(name).alias(name) for name in ("distance", "actual_days", "was_late")),
        boolean_rate("interstate").alias("interstate"),
        log_scale(F.sum("grams")).alias("load"),
    )
