"""Coordinates and distances on a spherical Earth."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, nanvl, pi, radians, sin, sqrt

from skyetl.functions import ColumnLike, as_column

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(lat: ColumnLike, lon: ColumnLike) -> Column:
    """Check whether latitude and longitude, in degrees, are within their valid ranges."""
    return as_column(lat).between(-90, 90) & as_column(lon).between(-180, 180)


def distance_km(
    lat1: ColumnLike, lon1: ColumnLike, lat2: ColumnLike, lon2: ColumnLike
) -> Column:
    """Return the great-circle distance using the haversine formula, or null if any coordinate is null."""
    phi1, lambda1, phi2, lambda2 = (
        radians(angle) for angle in (lat1, lon1, lat2, lon2)
    )
    lat_term = F.pow(sin((phi2 - phi1) / 2), 2)
    lon_term = cos(phi1) * cos(phi2) * F.pow(sin((lambda2 - lambda1) / 2), 2)
    half_chord = sqrt(lat_term + lon_term)
    return 2 * EARTH_RADIUS_KM * nanvl(asin(half_chord), pi() / 2)


def cartesian_km(lat: ColumnLike, lon: ColumnLike) -> list[Column]:
    """Convert latitude and longitude to Earth-centred Cartesian coordinates (x, y, z) in km."""
    phi, lam = radians(lat), radians(lon)
    unit_vector = (cos(phi) * cos(lam), cos(phi) * sin(lam), sin(phi))
    return [EARTH_RADIUS_KM * component for component in unit_vector]
