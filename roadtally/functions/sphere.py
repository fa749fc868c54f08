"""Spherical distances and Web Mercator projection."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
METRES_PER_DEGREE = math.radians(EARTH_RADIUS_M)

# The square Web Mercator extent ends just beyond this latitude.
MAX_MERCATOR_LATITUDE = 85


def great_circle_metres(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Return the haversine distance between two points, given four coordinate columns in degrees."""
    haversine = (
        f"pow(sin(radians({lat2} - {lat1}) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)"
    )
    return F.expr(
        f"{2 * EARTH_RADIUS_M}D * asin(sqrt(greatest(0D, least({haversine}, 1D))))"
    )


def chord_metres(arc_metres: float) -> float:
    """Convert a great-circle distance to the corresponding chord length."""
    return 2 * EARTH_RADIUS_M * math.sin(arc_metres / (2 * EARTH_RADIUS_M))


def to_cartesian(lat: str, lon: str) -> dict[str, Column]:
    """Convert latitude and longitude to Earth-centred ``x``, ``y`` and ``z`` in metres.

    A grid on these coordinates needs no special handling at the poles or the antimeridian.
    """
    xy_radius = f"{EARTH_RADIUS_M}D * cos(radians({lat}))"
    return {
        "x": F.expr(f"{xy_radius} * cos(radians({lon}))"),
        "y": F.expr(f"{xy_radius} * sin(radians({lon}))"),
        "z": F.expr(f"{EARTH_RADIUS_M}D * sin(radians({lat}))"),
    }


def mercator_x(lon: Column) -> Column:
    """Project a longitude to normalised Web Mercator x, from 0 (west) to 1 (east)."""
    return (lon + 180) / 360


def mercator_y(lat: Column) -> Column:
    """Project a latitude to normalised Web Mercator y, from 0 (north) to 1 (south)."""
    lat_rad = F.radians(lat)
    return (1 - F.ln(F.tan(lat_rad) + F.sec(lat_rad)) / math.pi) / 2
