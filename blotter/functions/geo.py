"""Geospatial expressions over the ``longitude`` and ``latitude`` columns, in degrees."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, expr, least, lit, radians, sin, sqrt

EARTH_RADIUS_KM = 6371.0


def has_coordinates() -> Column:
    """Check that neither coordinate is null or NaN."""
    return expr(
        "longitude IS NOT NULL AND latitude IS NOT NULL"
        " AND NOT isnan(longitude) AND NOT isnan(latitude)"
    )


def is_null_island() -> Column:
    """Check whether the point is (0, 0), the placeholder districts send for a missing location."""
    return expr("longitude = 0 AND latitude = 0")


def has_coordinates_in_range() -> Column:
    """Check that both coordinates are within their valid ranges."""
    return expr(
        "latitude >= -90 AND latitude <= 90 AND longitude >= -180 AND longitude <= 180"
    )


def is_valid_point() -> Column:
    """Check that the point is in range and is not the (0, 0) placeholder."""
    return has_coordinates_in_range() & ~is_null_island()


def distance_km(longitude: Column | str, latitude: Column | str) -> Column:
    """Compute the great-circle (haversine) distance from the row's point to the given point."""
    lat_rad = radians("latitude")
    other_lat_rad = radians(latitude)
    lon_term = sin((radians("longitude") - radians(longitude)) / 2) ** 2
    haversine = (
        sin((lat_rad - other_lat_rad) / 2) ** 2
        + cos(lat_rad) * cos(other_lat_rad) * lon_term
    )
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(haversine, lit(1.0))))


def to_cartesian_km() -> dict[str, Column]:
    """Convert to Earth-centred x, y and z, which are continuous at the antimeridian and poles."""
    lon_rad = radians("longitude")
    lat_rad = radians("latitude")
    axis_distance = EARTH_RADIUS_KM * cos(lat_rad)
    return {
        "x": axis_distance * cos(lon_rad),
        "y": axis_distance * sin(lon_rad),
        "z": EARTH_RADIUS_KM * sin(lat_rad),
    }
