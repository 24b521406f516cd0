"""Closed-form map projections between the three coordinate systems in use.

* EPSG:4326 - lon/lat degrees, x = longitude.
* EPSG:3111 - Lambert conformal conic (two standard parallels) on the GRS80
  ellipsoid, formulas from Snyder, "Map Projections: A Working Manual"
  (USGS Professional Paper 1395), with the datum taken as WGS84.
* EPSG:3857 - spherical Web Mercator.

Each function maps coordinate Columns to a struct(x, y) Column, so a whole
layer is reprojected inside one JVM projection.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from . import geometry as G

# EPSG:3111 parameters: GRS80 ellipsoid; standard parallels -36 and -38 degrees;
# latitude of origin -37; central meridian 145; false easting and northing 2500000 m.
GRS80_A = 6378137.0
GRS80_INV_F = 298.257222101
LCC_LAT1, LCC_LAT2, LCC_LAT0, LCC_LON0 = -36.0, -38.0, -37.0, 145.0
LCC_FE, LCC_FN = 2500000.0, 2500000.0

# Spherical Web Mercator radius (EPSG:3857).
MERCATOR_R = 6378137.0

_f = 1.0 / GRS80_INV_F
_e2 = 2 * _f - _f * _f
_e = math.sqrt(_e2)


def _m(phi):
    return math.cos(phi) / math.sqrt(1 - _e2 * math.sin(phi) ** 2)


def _t(phi):
    s = math.sin(phi)
    return math.tan(math.pi / 4 - phi / 2) / ((1 - _e * s) / (1 + _e * s)) ** (_e / 2)


_p1, _p2, _p0 = (math.radians(v) for v in (LCC_LAT1, LCC_LAT2, LCC_LAT0))
_N = (math.log(_m(_p1)) - math.log(_m(_p2))) / (math.log(_t(_p1)) - math.log(_t(_p2)))
_F = _m(_p1) / (_N * _t(_p1) ** _N)
_RHO0 = GRS80_A * _F * _t(_p0) ** _N
_LAM0 = math.radians(LCC_LON0)

# Series for latitude from conformal latitude (Snyder eq. 3-5).
_e4, _e6, _e8 = _e2**2, _e2**3, _e2**4
_C2 = _e2 / 2 + 5 * _e4 / 24 + _e6 / 12 + 13 * _e8 / 360
_C4 = 7 * _e4 / 48 + 29 * _e6 / 240 + 811 * _e8 / 11520
_C6 = 7 * _e6 / 120 + 81 * _e8 / 1120
_C8 = 4279 * _e8 / 161280


def _xy(x: Column, y: Column) -> Column:
    return F.struct(x.alias("x"), y.alias("y"))


def lcc_to_lonlat(x: Column, y: Column) -> Column:
    """EPSG:3111 metres to EPSG:4326 degrees."""
    dx = x - F.lit(LCC_FE)
    dy = F.lit(_RHO0) - (y - F.lit(LCC_FN))
    sgn = 1.0 if _N > 0 else -1.0
    rho = F.lit(sgn) * F.sqrt(dx * dx + dy * dy)
    theta = F.atan2(F.lit(sgn) * dx, F.lit(sgn) * dy)
    t = F.pow(rho / F.lit(GRS80_A * _F), F.lit(1.0 / _N))
    chi = F.lit(math.pi / 2) - 2 * F.atan(t)
    phi = (
        chi
        + F.lit(_C2) * F.sin(2 * chi)
        + F.lit(_C4) * F.sin(4 * chi)
        + F.lit(_C6) * F.sin(6 * chi)
        + F.lit(_C8) * F.sin(8 * chi)
    )
    lam = theta / F.lit(_N) + F.lit(_LAM0)
    return _xy(F.degrees(lam), F.degrees(phi))


def lonlat_to_lcc(lon: Column, lat: Column) -> Column:
    """EPSG:4326 degrees to EPSG:3111 metres."""
    phi = F.radians(lat)
    s = F.sin(phi)
    t = F.tan(F.lit(math.pi / 4) - phi / 2) / F.pow((1 - F.lit(_e) * s) / (1 + F.lit(_e) * s), F.lit(_e / 2))
    rho = F.lit(GRS80_A * _F) * F.pow(t, F.lit(_N))
    theta = F.lit(_N) * (F.radians(lon) - F.lit(_LAM0))
    return _xy(F.lit(LCC_FE) + rho * F.sin(theta), F.lit(LCC_FN) + F.lit(_RHO0) - rho * F.cos(theta))


def lonlat_to_mercator(lon: Column, lat: Column) -> Column:
    """EPSG:4326 degrees to spherical Web Mercator metres (EPSG:3857)."""
    return _xy(
        F.lit(MERCATOR_R) * F.radians(lon),
        F.lit(MERCATOR_R) * F.log(F.tan(F.lit(math.pi / 4) + F.radians(lat) / 2)),
    )


def mercator_to_lonlat(x: Column, y: Column) -> Column:
    return _xy(
        F.degrees(x / F.lit(MERCATOR_R)),
        F.degrees(2 * F.atan(F.exp(y / F.lit(MERCATOR_R))) - F.lit(math.pi / 2)),
    )


SUPPORTED = (3111, 4326, 3857)


def _step(src: int, dst: int):
    table = {
        (3111, 4326): lcc_to_lonlat,
        (4326, 3111): lonlat_to_lcc,
        (4326, 3857): lonlat_to_mercator,
        (3857, 4326): mercator_to_lonlat,
    }
    return table[(src, dst)]


def point_transform(x: Column, y: Column, src: int, dst: int) -> Column:
    """Reproject coordinates between any two supported SRIDs (via 4326)."""
    if src not in SUPPORTED or dst not in SUPPORTED:
        raise ValueError(f"unsupported SRID pair {src} -> {dst}; supported: {SUPPORTED}")
    if src == dst:
        return _xy(x, y)
    if src == 4326 or dst == 4326:
        return _step(src, dst)(x, y)
    mid = _step(src, 4326)(x, y)
    return _step(4326, dst)(mid["x"], mid["y"])


def transform(g: Column, src: int, dst: int) -> Column:
    """ST_Transform of a geometry column from ``src`` to ``dst``."""
    out = G.map_points(g, lambda x, y: point_transform(x, y, src, dst))
    return G.with_srid(out, dst)
