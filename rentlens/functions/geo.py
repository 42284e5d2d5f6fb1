"""Geodesy expressions: great-circle distance, distance decay, Web Mercator, hexagons."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6371000.0          # sphere used for haversine distances
MERCATOR_RADIUS_M = 6378137.0       # spherical Web Mercator radius
METRES_PER_DEGREE = math.pi * EARTH_RADIUS_M / 180.0


def _c(x):
    return F.col(x) if isinstance(x, str) else x


def haversine_m(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in metres between two (latitude, longitude) points in degrees."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_c(lon2)) - F.radians(_c(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def distance_decay(metres) -> Column:
    """Walkability decay exp(-(m / 800)^5): 1 at 0 m, 0.37 at 800 m, ~0 beyond 1.6 km."""
    return F.exp(-F.pow(_c(metres) / 800.0, 5))


def mercator_x(lon) -> Column:
    return F.radians(_c(lon)) * MERCATOR_RADIUS_M


def mercator_y(lat) -> Column:
    return F.ln(F.tan(F.lit(math.pi / 4) + F.radians(_c(lat)) / 2)) * MERCATOR_RADIUS_M


def inverse_mercator_lon(x) -> Column:
    return F.degrees(_c(x) / MERCATOR_RADIUS_M)


def inverse_mercator_lat(y) -> Column:
    return F.degrees(2 * F.atan(F.exp(_c(y) / MERCATOR_RADIUS_M)) - math.pi / 2)


def hex_cell(lat, lon, radius_m: float) -> tuple[Column, Column]:
    """Axial (q, r) of the pointy-top hexagon of circumradius ``radius_m`` holding a point.

    The point is projected to spherical Web Mercator, converted to fractional
    axial coordinates and snapped by cube rounding: round all three cube
    coordinates, then recompute the one whose rounding moved it most.
    """
    x, y = mercator_x(lon), mercator_y(lat)
    fq = (math.sqrt(3) / 3 * x - y / 3) / radius_m
    fr = (2.0 / 3 * y) / radius_m
    fs = -fq - fr
    rq, rr, rs = F.round(fq), F.round(fr), F.round(fs)
    dq, dr, ds = F.abs(rq - fq), F.abs(rr - fr), F.abs(rs - fs)
    q = F.when((dq > dr) & (dq > ds), -rr - rs).otherwise(rq)
    r = F.when((dq > dr) & (dq > ds), rr).when(dr > ds, -rq - rs).otherwise(rr)
    return q.cast("bigint"), r.cast("bigint")
