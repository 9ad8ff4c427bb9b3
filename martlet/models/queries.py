"""Queries that train each model on the earlier data in an input directory and score the rest.

`output` is the directory where the model or its result is saved. It defaults to a new path under
the cluster's shared directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions.time import midnight
from martlet.marts.dimensions import dim_products
from martlet.marts.selections import purchases
from martlet.models import demand, recommendations
from martlet.models.catalog import train_model
from martlet.schemas import PURCHASE_TS
from martlet.sources.raw import RawData
from martlet.sources.scratch import materialize, new_output_path
from martlet.sources.warehouse import Warehouse

TRAINING_CUTOFF = date(2023, 8, 1)
CAMPAIGN_START = date(2023, 10, 1)
FORECAST_START = date(2023, 12, 4)


def late_delivery_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Predict the probability of late delivery for orders placed on or after the cutoff.

    Uses only features available at purchase time, so at-risk orders can be expedited.
    """
    return _train(spark, data_dir, "late_delivery", cutoff, output)


def delivery_time_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Predict delivery time in days for orders placed on or after the cutoff.

    Uses only features available at purchase time, so it can improve the estimated delivery date.
    """
    return _train(spark, data_dir, "delivery_time", cutoff, output)


def review_sentiment_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Classify the title sentiment of reviews created on or after the cutoff.

    Useful for labeling reviews without a score and finding scores that contradict the text.
    """
    return _train(spark, data_dir, "review_sentiment", cutoff, output)


def repeat_purchase_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CAMPAIGN_START,
    output: str | None = None,
) -> DataFrame:
    """Predict each customer's probability of buying again in the 90 days from the cutoff.

    Useful for targeting retention campaigns.
    """
    return _train(spark, data_dir, "repeat_purchase", cutoff, output)


def customer_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign each customer to one of five segments by recency, frequency and spend (RFM).

    Segments are k-means clusters, and the saved model can assign new customers to them.
    """
    return _train(spark, data_dir, "customer_segments", date.max, output)


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Recommend ten products per customer based on purchases before the cutoff.

    Products the customer has already purchased are excluded.
    """
    raw = RawData(spark, data_dir)
    history = purchases(raw.orders, raw.customers).filter(
        F.col(PURCHASE_TS) < midnight(cutoff)
    )
    recs = recommendations.recommend_products(history, raw.items)
    warehouse = Warehouse(spark, output or new_output_path(spark, "recommendations"))
    return warehouse.store("product_recommendations", recs)


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = FORECAST_START,
    output: str | None = None,
) -> DataFrame:
    """Forecast daily unit sales per category group for the four weeks from the cutoff.

    Intended for inventory and staff planning. Actual sales are included where available.
    """
    raw = RawData(spark, data_dir)
    products = dim_products(raw.products, raw.category_map)
    daily_sales = materialize(demand.daily_units(raw.orders, raw.items, products))
    warehouse = Warehouse(spark, output or new_output_path(spark, "forecast"))
    return warehouse.store(
        "demand_forecast", demand.forecast_demand(daily_sales, cutoff)
    )


def _train(
    spark: SparkSession, data_dir: str, name: str, cutoff: date, output: str | None
) -> DataFrame:
    return train_model(
        name, RawData(spark, data_dir), cutoff, output or new_output_path(spark, name)
    )
