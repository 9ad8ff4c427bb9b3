"""Great-circle distance calculations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from martlet.functions.columns import ColumnOrName

EARTH_RADIUS_KM = 6371.0


def great_circle_km(
    lat_a: ColumnOrName, lng_a: ColumnOrName, lat_b: ColumnOrName, lng_b: ColumnOrName
) -> Column:
    """Return the haversine distance in km for coordinates in degrees; null if any is null."""
    lat_a, lng_a, lat_b, lng_b = map(F.radians, (lat_a, lng_a, lat_b, lng_b))
    hav_angle = _haversine(lat_b - lat_a) + F.cos(lat_a) * F.cos(lat_b) * _haversine(
        lng_b - lng_a
    )
    # For antipodal points, floating-point error can push `hav_angle` slightly above 1.
    return (
        2 * EARTH_RADIUS_KM * F.atan2(F.sqrt(hav_angle), F.sqrt(F.abs(1 - hav_angle)))
    )


def _haversine(angle: Column) -> Column:
    return F.sin(angle / 2) ** 2
