"""Vector geometry on the unit sphere as column expressions.

A point is a triple of columns ``(x, y, z)``. Triangle corners, side
midpoints, centres, spherical areas and side normals are all plain
arithmetic on these triples, so mesh derivation stays inside whole-stage
code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stormnest.functions.geo import EARTH_RADIUS_KM

Vec = tuple[Column, Column, Column]


def unit_from_radians(lon: Column, lat: Column) -> Vec:
    return (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))


def add(a: Vec, b: Vec) -> Vec:
    return (a[0] + b[0], a[1] + b[1], a[2] + b[2])


def dot(a: Vec, b: Vec) -> Column:
    return a[0] * b[0] + a[1] * b[1] + a[2] * b[2]


def cross(a: Vec, b: Vec) -> Vec:
    return (a[1] * b[2] - a[2] * b[1], a[2] * b[0] - a[0] * b[2], a[0] * b[1] - a[1] * b[0])


def norm(a: Vec) -> Column:
    return F.sqrt(dot(a, a))


def normalize(a: Vec) -> Vec:
    n = norm(a)
    return (a[0] / n, a[1] / n, a[2] / n)


def lon_rad(a: Vec) -> Column:
    return F.atan2(a[1], a[0])


def lat_rad(a: Vec) -> Column:
    return F.atan2(a[2], F.sqrt(a[0] * a[0] + a[1] * a[1]))


def lon_deg(a: Vec) -> Column:
    return F.degrees(lon_rad(a))


def lat_deg(a: Vec) -> Column:
    return F.degrees(lat_rad(a))


def spherical_excess(a: Vec, b: Vec, c: Vec) -> Column:
    """Area of the unit-sphere triangle ``abc`` (Van Oosterom and Strackee, 1983)."""
    triple = F.abs(dot(a, cross(b, c)))
    return F.lit(2.0) * F.atan2(triple, F.lit(1.0) + dot(a, b) + dot(b, c) + dot(c, a))


def triangle_area_km2(a: Vec, b: Vec, c: Vec) -> Column:
    return spherical_excess(a, b, c) * F.lit(EARTH_RADIUS_KM * EARTH_RADIUS_KM)


def field(struct_col: Column, prefix: str = "") -> Vec:
    """A vector stored as struct fields ``x, y, z`` (with an optional prefix)."""
    return (struct_col[prefix + "x"], struct_col[prefix + "y"], struct_col[prefix + "z"])


def as_struct(a: Vec, prefix: str = "") -> list[Column]:
    return [a[0].alias(prefix + "x"), a[1].alias(prefix + "y"), a[2].alias(prefix + "z")]


def east_north(n: Vec, at: Vec) -> tuple[Column, Column]:
    """Components of tangent vector ``n`` along local east and north at point ``at``."""
    lon, lat = lon_rad(at), lat_rad(at)
    east = (-F.sin(lon), F.cos(lon), F.lit(0.0))
    north = (-F.sin(lat) * F.cos(lon), -F.sin(lat) * F.sin(lon), F.cos(lat))
    return dot(n, east), dot(n, north)
