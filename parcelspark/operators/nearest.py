"""Exact nearest-site search on the sphere, by expanding grid rounds.

For every point and every site label, the nearest site's great-circle distance
is found without any cross join and without a fixed search radius:

round k uses radius R_k = start * growth**k and a lon/lat grid of cell size
R_k (in degrees of latitude). Each site is copied into the cells that can hold
a point within R_k of it (a conservative lon/lat window); each pending point
looks only in its own cell. A (point, label) minimum found within R_k is exact,
because every site closer than R_k was a candidate. Each (point, label) that a round
leaves open goes on by itself to the next, wider round and meets only sites of that
label. So neither a remote point nor a rare label widens the search for others. The last
round's window spans the globe, so every label resolves.

Points are dealt out by their id once for several rounds, and a site is one number: its
distance in centimetres, then the place of its name in order. The smallest number of a
(point, label) is therefore found where the point is, without sorting or moving pairs of
points and sites. Results are written to the shared folder after every few rounds, which
cuts lineage.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.sphere import EARTH_RADIUS_M, haversine_m
from ..session import cut_lineage

log = logging.getLogger(__name__)

# Rounds between two writes, and the most sites whose copies go to every task instead of meeting points in a shuffle.
_ROUNDS_PER_WRITE = 3
_MAX_BROADCAST_SITES = 200_000

_DEG_M = EARTH_RADIUS_M * math.pi / 180.0  # metres per degree of latitude on the sphere


def _window(lat: Column, radius_m: float):
    """Half-widths (dlon, dlat) in degrees of a box holding every point within radius_m."""
    dlat = radius_m / _DEG_M * 1.000001 + 1e-9
    band = F.least(F.abs(lat) + F.lit(dlat), F.lit(90.0))
    cmin = F.cos(F.radians(band))
    s = math.sin(min(radius_m / (2 * EARTH_RADIUS_M), math.pi / 2))
    ratio = F.lit(s) / cmin
    dlon = F.when((cmin <= 0) | (ratio >= 1), F.lit(360.0)).otherwise(
        F.degrees(2 * F.asin(ratio)) * 1.000001 + 1e-9
    )
    return dlon, F.lit(min(dlat, 180.0))


def _numbered_names(sites: DataFrame) -> DataFrame:
    """(name, place): every distinct name with its place in text order, from 1; a missing name has none."""
    names = sites.select("name").where(F.col("name").isNotNull()).distinct().orderBy("name")
    numbered = names.rdd.zipWithIndex().map(lambda row: (row[0][0], row[1] + 1))
    return sites.sparkSession.createDataFrame(numbered, "name string, place long")


def nearest_by_label(
    points: DataFrame,
    sites: DataFrame,
    *,
    point_id: str = "pid",
    start_m: float | None = None,
    growth: float = 4.0,
    radius: float = EARTH_RADIUS_M,
) -> DataFrame:
    """Per (point, site label): the nearest distance and the site name achieving it.

    ``points``: (``point_id``, lon, lat). ``sites``: (label, name, lon, lat); the
    label may be NULL and is its own label then. Distances are rounded to 2 dp
    before comparison; ties go to the smallest name. Returns
    (``point_id``, label, dist_m, name). ``start_m`` defaults to the mean site
    spacing over the sites' extent, so most points finish in the first round.
    Points without an id or a coordinate have no rows.
    """
    spark = points.sparkSession
    null_key = "\u0000null"
    sites = sites.select("label", "name", "lon", "lat").filter(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    sites = sites.withColumn("lkey", F.coalesce(F.col("label"), F.lit(null_key)))
    st = sites.agg(
        F.count(F.lit(1)).alias("n"),
        F.min("lon").alias("x0"), F.max("lon").alias("x1"), F.min("lat").alias("y0"), F.max("lat").alias("y1"),
    ).first()
    # the distinct labels of a categorical column: a short list
    all_labels = [r[0] for r in sites.select("lkey").distinct().collect()]
    empty = spark.createDataFrame([], f"{point_id} string, label string, dist_m double, name string").select(
        F.col(point_id).cast(points.schema[point_id].dataType).alias(point_id), "label", "dist_m", "name"
    )
    if not all_labels:
        return empty
    if start_m is None:
        # about one site per start-radius square over the sites' extent
        span_m = max(st["x1"] - st["x0"], st["y1"] - st["y0"]) * _DEG_M
        start_m = min(max(span_m / math.sqrt(st["n"]), 250.0), 50_000.0)
    points = points.select(point_id, "lon", "lat").dropna()
    named = not sites.where(F.col("name").isNotNull()).isEmpty()
    if named:
        names = cut_lineage(_numbered_names(sites), "site-names")
        sites = sites.join(names, "name", "left")
    else:
        sites = sites.withColumn("place", F.lit(None).cast("long"))
    labels = F.array(*map(F.lit, all_labels))
    sites = sites.select(
        (F.array_position(labels, F.col("lkey")) - 1).cast("int").alias("s_lab"),
        F.coalesce("place", F.lit(0)).alias("place"), F.col("lon").alias("s_lon"), F.col("lat").alias("s_lat"),
    ).distinct()
    sites = cut_lineage(sites, "sites")
    pair = [point_id, "lon", "lat", "lab"]
    pending = points.repartition(point_id).select("*", F.explode(F.sequence(F.lit(0), F.lit(len(all_labels) - 1))).alias("lab"))
    resolved = None
    k = 0
    while True:
        found = pending.withColumn("best", F.lit(None).cast("long"))
        for _ in range(_ROUNDS_PER_WRITE):
            R = start_m * growth**k
            last = R / _DEG_M >= 180.0
            found = _search_round(found, sites, pair, R, last, radius, broadcast=st["n"] <= _MAX_BROADCAST_SITES)
            k += 1
            if last:
                break
        found = cut_lineage(found, "nearest")
        new = found.where(F.col("best").isNotNull()).select(point_id, "lab", "best")
        resolved = new if resolved is None else resolved.unionByName(new)
        log.info("nearest search up to %.0f m done", R)
        pending = found.where(F.col("best").isNull()).select(*pair)
        if last or pending.isEmpty():
            break
        pending = pending.repartition(point_id)
    if not points.groupBy(point_id).count().where("count > 1").isEmpty():  # one id for several places
        resolved = resolved.groupBy(point_id, "lab").agg(F.min("best").alias("best"))
    label = F.element_at(labels, F.col("lab") + 1)
    out = resolved.select(
        point_id,
        F.when(label != null_key, label).alias("label"),
        (F.shiftright("best", 32) / 100.0).alias("dist_m"),
        F.col("best").bitwiseAND(F.lit(0xFFFFFFFF)).alias("place"),
    )
    if not named:
        return out.select(point_id, "label", "dist_m", F.lit(None).cast("string").alias("name"))
    return out.join(names, "place", "left").select(point_id, "label", "dist_m", "name")


def _search_round(
    found: DataFrame, sites: DataFrame, pair: list[str], within_m: float, last: bool, radius: float, broadcast: bool
) -> DataFrame:
    """Look for the nearest site within ``within_m`` (anywhere in the ``last`` round) of every pair without a ``best``."""
    cell = within_m / _DEG_M
    dlon, dlat = _window(F.col("s_lat"), within_m)
    sx = F.sequence(F.floor((F.col("s_lon") - dlon) / cell), F.floor((F.col("s_lon") + dlon) / cell))
    sy = F.sequence(F.floor((F.col("s_lat") - dlat) / cell), F.floor((F.col("s_lat") + dlat) / cell))
    cells = F.flatten(F.transform(sx, lambda i: F.transform(sy, lambda j: F.struct(i.alias("s_cx"), j.alias("s_cy")))))
    near = sites.select("*", F.inline(cells))
    open_pair = F.col("best").isNull()
    at = found.select(
        "*",
        F.when(open_pair, F.floor(F.col("lon") / cell)).alias("cx"),
        F.when(open_pair, F.floor(F.col("lat") / cell)).alias("cy"),
    )
    meets = (F.col("cx") == F.col("s_cx")) & (F.col("cy") == F.col("s_cy")) & (F.col("lab") == F.col("s_lab"))
    met = at.join(F.broadcast(near) if broadcast else near, meets, "left")
    cm = F.floor(haversine_m(F.col("lon"), F.col("lat"), F.col("s_lon"), F.col("s_lat"), radius) * 100 + 0.5)
    number = F.shiftleft(cm, 32) + F.col("place")
    best = met.groupBy(*pair).agg(F.min(F.coalesce("best", number)).alias("best"))
    # a minimum within the radius is exact: every site closer than that was a candidate
    return best if last else best.withColumn("best", F.when(F.shiftright("best", 32) <= within_m * 100, F.col("best")))


def distance_join(points: DataFrame, sites: DataFrame, max_m: float, radius: float = EARTH_RADIUS_M) -> DataFrame:
    """Every (point, site) pair within ``max_m`` great-circle metres (rounded to 2 dp, inclusive).

    ``points`` has (pid, lon, lat) and ``sites`` (sid, lon, lat) plus any
    payload columns. Sites are copied into the lon/lat cells of size ``max_m``
    that their search window touches, points go to their own cell, and the
    equi-join on the cell finds every pair within the window.
    """
    cell = max_m / _DEG_M
    dlon, dlat = _window(F.col("s_lat"), max_m)
    sx = F.sequence(F.floor((F.col("s_lon") - dlon) / cell), F.floor((F.col("s_lon") + dlon) / cell))
    sy = F.sequence(F.floor((F.col("s_lat") - dlat) / cell), F.floor((F.col("s_lat") + dlat) / cell))
    cells = F.flatten(F.transform(sx, lambda i: F.transform(sy, lambda j: F.struct(i.alias("cx"), j.alias("cy")))))
    s = sites.withColumnRenamed("lon", "s_lon").withColumnRenamed("lat", "s_lat").filter(
        F.col("s_lon").isNotNull() & F.col("s_lat").isNotNull()
    )
    s = s.select("*", F.inline(cells))
    p = points.filter(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    p = p.withColumn("cx", F.floor(F.col("lon") / cell)).withColumn("cy", F.floor(F.col("lat") / cell))
    d = F.round(haversine_m(F.col("lon"), F.col("lat"), F.col("s_lon"), F.col("s_lat"), radius), 2)
    return p.join(s, ["cx", "cy"]).withColumn("distance_m", d).filter(F.col("distance_m") <= max_m).drop("cx", "cy")
