"""Positions on the sphere as Cartesian coordinates and chord distances.

Distances everywhere are straight-line (chord) distances between points
placed on a sphere of radius 6371 km. Chord distance is Euclidean, which is
what lets spatial searches bucket points on a regular 3-D grid.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
# Any two points on the sphere are at most this far apart (chord).
MAX_CHORD_KM = 2.0 * EARTH_RADIUS_KM
RAD_TO_DEG = 180.0 / math.pi


def xyz_from_radians(lon: Column, lat: Column, prefix: str = "", radius: float = EARTH_RADIUS_KM) -> list[Column]:
    """``R (cos lat cos lon, cos lat sin lon, sin lat)`` as columns x, y, z (with a prefix)."""
    return [
        (F.lit(radius) * F.cos(lat) * F.cos(lon)).alias(prefix + "x"),
        (F.lit(radius) * F.cos(lat) * F.sin(lon)).alias(prefix + "y"),
        (F.lit(radius) * F.sin(lat)).alias(prefix + "z"),
    ]


def xyz_from_degrees(lon: Column, lat: Column, prefix: str = "", radius: float = EARTH_RADIUS_KM) -> list[Column]:
    return xyz_from_radians(F.radians(lon), F.radians(lat), prefix, radius)


def chord_km(x1: Column, y1: Column, z1: Column, x2: Column, y2: Column, z2: Column) -> Column:
    return F.sqrt((x1 - x2) * (x1 - x2) + (y1 - y2) * (y1 - y2) + (z1 - z2) * (z1 - z2))


def unit_lon_deg(x: Column, y: Column) -> Column:
    return F.degrees(F.atan2(y, x))


def unit_lat_deg(x: Column, y: Column, z: Column) -> Column:
    return F.degrees(F.atan2(z, F.sqrt(x * x + y * y)))


def wrap_lon_deg(lon: Column) -> Column:
    """Longitude on the (-180, 180] convention (0..360 inputs are common)."""
    return lon - F.lit(360.0) * F.ceil((lon - F.lit(180.0)) / F.lit(360.0))
