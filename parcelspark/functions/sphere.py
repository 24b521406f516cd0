"""Great-circle distance on a sphere, as a JVM-side column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres (IUGG mean radius R1).
EARTH_RADIUS_M = 6371008.8


def haversine_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column, radius: float = EARTH_RADIUS_M) -> Column:
    """Spherical distance in metres between two lon/lat points (haversine)."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * radius) * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def round_half_away(c: Column, dp: int) -> Column:
    """Round half away from zero (Spark's ``round`` already uses HALF_UP on decimals)."""
    return F.round(c, dp)
