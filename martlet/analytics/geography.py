"""Geographic analyses: zip locations, address history, shipping distances and lanes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.functions.geo import great_circle_km
from martlet.functions.measures import boolean_rate, money_total, ratio
from martlet.marts.selections import PERSON, deliveries, with_customer, with_known_state
from martlet.operators.percentiles import MEDIAN, agg_with_percentiles
from martlet.operators.periods import periods
from martlet.schemas import PURCHASE_TS
from martlet.sources.scratch import materialize
from martlet.sources.warehouse import Warehouse

UNKNOWN_DISTANCE = -1


def is_valid_point() -> Column:
    """Check that a row has a zip prefix and in-range coordinates. Null and NaN are invalid."""
    in_bounds = (F.abs("geolocation_lat") <= 90) & (F.abs("geolocation_lng") <= 180)
    return F.col("geolocation_zip_code_prefix").isNotNull() & in_bounds.eqNullSafe(True)


def zip_locations(geolocation: DataFrame) -> DataFrame:
    """Return the median of each zip prefix's distinct points, which is robust to outliers."""
    points = (
        geolocation.filter(is_valid_point())
        .select("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng")
        .toDF("zip_code_prefix", "lat", "lng")
        .distinct()
    )
    medians = {"lat": ("lat", MEDIAN), "lng": ("lng", MEDIAN)}
    point_count = F.count("*").alias("points")
    return agg_with_percentiles(
        materialize(points), ["zip_code_prefix"], medians, point_count
    )


def store_zip_locations(geolocation: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write and return `dim_zip_locations`, quarantining bad points in `invalid_geolocation`."""
    warehouse.store_all(
        {
            "dim_zip_locations": zip_locations(geolocation),
            "invalid_geolocation": geolocation.filter(~is_valid_point()),
        }
    )
    return warehouse.read("dim_zip_locations")


def customer_address_history(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Build SCD Type 2 customer addresses, each valid from its first order until the next change.

    An address is a zip prefix and a state. City is ignored so that spelling variants do not count
    as changes. Orders with an incomplete address are excluded; all order statuses are included.
    """
    address_cols = ("customer_zip_code_prefix", "customer_state")
    orders_with_address = with_customer(orders, customers, PERSON, *address_cols)
    valid_orders = orders_with_address.dropna(
        subset=[PERSON, PURCHASE_TS, *address_cols]
    )
    return periods(valid_orders, [PERSON], [PURCHASE_TS, "order_id"], address_cols)


def with_coordinates(df: DataFrame, locations: DataFrame, role: str) -> DataFrame:
    """Add `<role>_lat` and `<role>_lng` by left-joining on `<role>_zip_code_prefix`."""
    role_cols = [
        F.col(name).alias(f"{role}_{name}")
        for name in ("zip_code_prefix", "lat", "lng")
    ]
    return df.join(locations.select(*role_cols), f"{role}_zip_code_prefix", "left")


def shipping_distance_km() -> Column:
    return great_circle_km("seller_lat", "seller_lng", "customer_lat", "customer_lng")


def delivery_by_distance(
    lines: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    locations: DataFrame,
    band_km: int = 250,
) -> DataFrame:
    """Aggregate freight, delivery time and on-time rate of delivered lines by distance band.

    Bands are labeled by their lower bound; -1 means the seller or customer location is unknown.
    """
    delivered_orders = with_customer(
        deliveries(orders), customers, "customer_zip_code_prefix"
    )
    band = F.coalesce(
        F.floor(shipping_distance_km() / band_km) * band_km, F.lit(UNKNOWN_DISTANCE)
    )
    return (
        lines.join(
            with_coordinates(delivered_orders, locations, "customer"), "order_id"
        )
        .join(with_coordinates(sellers, locations, "seller"), "seller_id", "left")
        .groupBy(band.cast("int").alias("band_km"))
        .agg(
            F.count("*").alias("lines"),
            ratio(F.sum("freight_value"), F.count("freight_value")).alias(
                "avg_freight"
            ),
            F.avg("days_to_delivery").alias("avg_days"),
            boolean_rate("delivered_on_time").alias("on_time_rate"),
        )
    )


def shipping_lanes(
    lines: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Aggregate volume, freight and delivery times by state pair. An order counts once per lane."""
    lane_cols = ["seller_state", "customer_state"]
    shipments = materialize(
        lines.join(sellers.filter(F.col("seller_state").isNotNull()), "seller_id")
        .groupBy("order_id", "seller_state")
        .agg(F.sum("freight_value").alias("freight"))
        .join(with_known_state(deliveries(orders), customers), "order_id")
        .select(
            *lane_cols,
            "freight",
            "delivered_on_time",
            F.col("days_to_delivery").alias("days"),
        )
    )
    return agg_with_percentiles(
        shipments,
        lane_cols,
        {"median_days": ("days", MEDIAN), "p90_days": ("days", 0.9)},
        F.count("*").alias("orders"),
        money_total("freight").alias("freight_total"),
        boolean_rate("delivered_on_time").alias("on_time_rate"),
    )
