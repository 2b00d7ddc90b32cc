"""Geospatial distance expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, cos, greatest, lit, radians, sin, sqrt

# Mean radius of the Earth.
EARTH_RADIUS_KM = 6371.0088

LatLon = tuple[Column, Column]


def great_circle_km(origin: LatLon, destination: LatLon) -> Column:
    """Return the haversine distance in km between two (latitude, longitude) points given in degrees.

    The result is null if any coordinate is null.
    """

    def haversine(degrees: Column) -> Column:
        return F.pow(sin(radians(degrees) / 2), 2)

    cos_lat_product = cos(radians(origin[0])) * cos(radians(destination[0]))
    hav_angle = haversine(destination[0] - origin[0]) + cos_lat_product * haversine(
        destination[1] - origin[1]
    )
    return (
        2
        * EARTH_RADIUS_KM
        * atan2(sqrt(F.abs(hav_angle)), sqrt(greatest(1 - hav_angle, lit(0.0))))
    )
