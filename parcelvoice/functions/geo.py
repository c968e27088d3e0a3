"""Distances on a spherical Earth. Coordinates are in degrees."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def great_circle_km(
    lat1: Column | str, lng1: Column | str, lat2: Column | str, lng2: Column | str
) -> Column:
    """Return the haversine distance: exactly 0 for identical points, null if any coordinate is null."""
    lat1, lng1, lat2, lng2 = map(F.radians, (lat1, lng1, lat2, lng2))
    haversine = (
        F.sin((lat2 - lat1) / 2) ** 2
        + F.cos(lat1) * F.cos(lat2) * F.sin((lng2 - lng1) / 2) ** 2
    )
    return F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine))) * (
        2 * EARTH_RADIUS_KM
    )


def to_cartesian_km(
    lat: Column | str, lng: Column | str
) -> tuple[Column, Column, Column]:
    """Convert latitude and longitude to Earth-centred Cartesian coordinates (x, y, z)."""
    lat, lng = F.radians(lat), F.radians(lng)
    xy_radius = F.cos(lat) * EARTH_RADIUS_KM
    return xy_radius * F.cos(lng), xy_radius * F.sin(lng), F.sin(lat) * EARTH_RADIUS_KM


def arc_to_chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the corresponding straight-line chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)
