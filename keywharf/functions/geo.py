"""Geospatial distance functions using a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    cos,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

EARTH_RADIUS_KM = 6371.0


def point(latitude: Column, longitude: Column) -> Column:
    """Build a ``(lat, lon)`` struct in degrees, or null if either coordinate is null or out of range."""
    lat = latitude.cast("double")
    lon = longitude.cast("double")
    return when(
        (F.abs(lat) <= 90) & (F.abs(lon) <= 180),
        struct(lat.alias("lat"), lon.alias("lon")),
    )


def great_circle_km(a: Column, b: Column) -> Column:
    """Return the haversine distance in km: exactly 0 for identical points, and null if either point is null."""

    def haversine_delta(axis: str) -> Column:
        return F.pow(sin(radians(b[axis] - a[axis]) / 2), 2)

    cos_lat_product = cos(radians(a["lat"])) * cos(radians(b["lat"]))
    haversine = least(
        haversine_delta("lat") + cos_lat_product * haversine_delta("lon"), lit(1.0)
    )
    return when(
        a.isNotNull() & b.isNotNull(), 2 * EARTH_RADIUS_KM * asin(sqrt(haversine))
    )


def cartesian_km(position: Column) -> list[Column]:
    """Convert a point to Earth-centred x, y and z in km, which are continuous at the poles and the antimeridian."""
    lat = radians(position["lat"])
    lon = radians(position["lon"])
    unit_vector = (cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat))
    return [component * EARTH_RADIUS_KM for component in unit_vector]
