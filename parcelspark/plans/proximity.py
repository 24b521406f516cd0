"""Distance from each parcel to transit stops and activity centres.

Both use the exact nearest-site search in ``operators.nearest``: the nearest
site per parcel and per label (stop mode, centre category), with no search
radius. Labels are then grouped by case-sensitive substrings, and a group's
distance is the largest of its labels' minima, as the source scoring defines
"nearest" (so a farther label can win a group).
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import crs
from ..functions import geometry as G
from ..functions.sphere import EARTH_RADIUS_M, haversine_m
from ..operators.nearest import nearest_by_label

log = logging.getLogger(__name__)

# Stop-mode groups: (output prefix, substring of the mode text).
MODE_GROUPS = (("train", "Train"), ("tram", "Tram"), ("bus", "Bus"))

# Centre-category groups: (output prefix, substrings of the category text).
CENTRE_GROUPS = (("mac", ("Metropolitan",)), ("major", ("Major",)), ("neighbourhood", ("Neighbourhood", "Local")))


def normalize_centres(centres: DataFrame) -> DataFrame:
    """Each centre's planar centroid as lon/lat, detecting the layer's units.

    When the smallest centroid x lies in (100, 180) and the smallest y in
    (-50, 0), the layer holds degrees despite its state-grid tag and the
    centroids are used as they are; otherwise they are projected from
    EPSG:3111. The decision is logged with the ranges it was made from.
    """
    c = centres.filter(G.is_nonempty(F.col("geom"))).withColumn("c", G.centroid(F.col("geom")))
    rng = c.agg(F.min("c.x").alias("mx"), F.min("c.y").alias("my"), F.max("c.x").alias("Mx"), F.max("c.y").alias("My")).first()
    degrees = rng["mx"] is not None and 100 < rng["mx"] < 180 and -50 < rng["my"] < 0
    log.info(
        "activity centres: x in [%s, %s], y in [%s, %s]; treated as %s",
        rng["mx"], rng["Mx"], rng["my"], rng["My"], "EPSG:4326" if degrees else "EPSG:3111",
    )
    if degrees:
        ll = F.col("c")
        src = "EPSG:4326"
    else:
        ll = crs.lcc_to_lonlat(F.col("c.x"), F.col("c.y"))
        src = "EPSG:3111"
    return c.select(
        "centre_ufi", "centre_nam", "pm2017_cat", F.lit(src).alias("source_crs"),
        ll["x"].alias("lon"), ll["y"].alias("lat"),
    )


def _parcel_points(features: DataFrame) -> DataFrame:
    return features.select(
        F.col("parcel_id").alias("pid"), F.col("centroid_lon").alias("lon"), F.col("centroid_lat").alias("lat")
    ).filter(F.col("lon").isNotNull() & F.col("lat").isNotNull())


def transit_proximity(features: DataFrame, stops: DataFrame) -> DataFrame:
    """Per parcel: nearest train, tram, bus and any stop, with walking-distance flags."""
    st = (
        stops.filter(G.is_nonempty(F.col("geom")))
        .withColumn("c", G.centroid(F.col("geom")))
        .select(F.col("mode").alias("label"), F.lit(None).cast("string").alias("name"),
                F.col("c.x").alias("lon"), F.col("c.y").alias("lat"))
    )
    best = nearest_by_label(_parcel_points(features), st)
    aggs = [F.min("dist_m").alias("nearest_any_pt_m")]
    for name, sub in MODE_GROUPS:
        aggs.append(F.max(F.when(F.col("label").contains(sub), F.col("dist_m"))).alias(f"nearest_{name}_m"))
    per = best.groupBy("pid").agg(*aggs)
    return per.select(
        F.col("pid").alias("parcel_id"),
        "nearest_train_m",
        "nearest_tram_m",
        "nearest_bus_m",
        "nearest_any_pt_m",
        (F.col("nearest_train_m") <= 800).alias("within_800m_train"),
        (F.col("nearest_tram_m") <= 800).alias("within_800m_tram"),
        (F.col("nearest_bus_m") <= 400).alias("within_400m_bus"),
    )


def centre_proximity(features: DataFrame, centres: DataFrame) -> DataFrame:
    """Per parcel: nearest centre overall and per category group, with names and flags."""
    norm = normalize_centres(centres).select(
        F.col("pm2017_cat").alias("label"), F.col("centre_nam").alias("name"), "lon", "lat"
    )
    best = nearest_by_label(_parcel_points(features), norm)
    aggs = [F.min("dist_m").alias("nearest_any_ac_m")]
    for name, subs in CENTRE_GROUPS:
        cond: Column = F.lit(False)
        for s in subs:
            cond = cond | F.col("label").contains(s)
        aggs.append(F.max(F.when(cond, F.col("dist_m"))).alias(f"nearest_{name}_m"))
        aggs.append(F.max(F.when(cond, F.col("name"))).alias(f"nearest_{name}_name"))
    per = best.groupBy("pid").agg(*aggs)
    any_m, mac = F.col("nearest_any_ac_m"), F.col("nearest_mac_m")
    return per.select(
        F.col("pid").alias("parcel_id"),
        "nearest_mac_m",
        "nearest_mac_name",
        "nearest_major_m",
        "nearest_major_name",
        "nearest_neighbourhood_m",
        "nearest_neighbourhood_name",
        "nearest_any_ac_m",
        (any_m <= 400).alias("within_400m_ac"),
        (any_m <= 800).alias("within_800m_ac"),
        (any_m <= 1200).alias("within_1200m_ac"),
        (mac <= 800).alias("within_800m_mac"),
        (mac <= 1600).alias("within_1600m_mac"),
    )


def distance_from_origin(centres: DataFrame, lon: float = 145.0, lat: float = -37.0) -> DataFrame:
    """Great-circle km from a reference point for each centre, with a band label."""
    n = normalize_centres(centres)
    km = F.round(haversine_m(F.lit(lon), F.lit(lat), F.col("lon"), F.col("lat"), EARTH_RADIUS_M) / 1000.0, 2)
    return n.select(
        "centre_ufi",
        "centre_nam",
        km.alias("distance_km"),
    ).withColumn(
        "distance_band",
        F.when(F.col("distance_km") == 0, "Reference City")
        .when(F.col("distance_km") < 1000, "Nearby")
        .when(F.col("distance_km") < 3000, "Regional")
        .otherwise("Far"),
    )
