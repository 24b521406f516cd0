"""Parcel zoning and shape features.

``assign_zones`` gives each parcel id the smallest planning zone containing its
centroid; ``geometric_features`` derives area, perimeter, hull-based width and
depth, compactness, aspect, lon/lat centroid, lot-size flags and plan size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import COMPACTNESS_PI, DEFAULT, Params
from ..functions import geometry as G
from ..operators import shapes
from ..operators.grid import grid_pairs
from ..session import cut_lineage

# Parcel attributes carried from the kept row into the feature table.
PARCEL_ATTRS = ("parcel_pfi", "parcel_spi", "pc_planno", "pc_lotno", "pc_lgac", "pc_crstate", "ufi")


def polygon_parcels(parcels: DataFrame) -> DataFrame:
    """Parcel rows whose geometry parsed to a non-empty shape."""
    return parcels.filter(G.is_nonempty(F.col("geom")))


def assign_zones(parcels: DataFrame, zones: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """One row per parcel_pfi: the kept parcel row and the zone containing its centroid.

    Candidates are every (parcel row, zone containing the row's planar
    centroid) plus a zone-less candidate per row; per parcel_pfi the kept one
    has the smallest zone area (no zone last), then the smallest ufi, zone_code
    and zone_ufi. Containment is strict: a centroid on a zone edge or in a hole
    is outside. The choice is a two-phase ``min`` aggregate, so a parcel id
    repeated on many rows never gathers in one task before reduction.
    """
    shaped = polygon_parcels(parcels).select(*PARCEL_ATTRS, "geom")
    p = shaped.select("parcel_pfi", "ufi", shapes.centroid(F.col("geom")).alias("centroid"))
    p = p.withColumn(
        "pt_bbox",
        F.struct(
            F.col("centroid.x").alias("xmin"),
            F.col("centroid.y").alias("ymin"),
            F.col("centroid.x").alias("xmax"),
            F.col("centroid.y").alias("ymax"),
        ),
    )
    # the centroids feed the grid join, which scans them three times: compute them once, and leave the outlines where they are
    p = cut_lineage(p, "parcel-centroids")
    z = (
        zones.filter(G.is_nonempty(F.col("geom")))
        .select(
            "zone_ufi",
            "zone_code",
            "zone_description",
            F.col("lga").alias("lga_name"),
            F.col("geom").alias("zone_geom"),
        )
        .withColumn("zone_area", G.area(F.col("zone_geom")))
        .withColumn("zone_bbox", F.col("zone_geom.bbox"))
    )
    cand = grid_pairs(p, z, "pt_bbox", "zone_bbox", base=params.grid_base_m)
    hits = cand.filter(shapes.point_strictly_inside(F.col("zone_geom"), F.col("centroid.x"), F.col("centroid.y"))).select(
        "parcel_pfi", "ufi", "zone_ufi", "zone_code", "zone_description", "lga_name", "zone_area"
    )
    none = p.select(
        "parcel_pfi",
        "ufi",
        F.lit(None).cast("bigint").alias("zone_ufi"),
        F.lit(None).cast("string").alias("zone_code"),
        F.lit(None).cast("string").alias("zone_description"),
        F.lit(None).cast("string").alias("lga_name"),
        F.lit(None).cast("double").alias("zone_area"),
    )
    best = (
        hits.unionByName(none)
        .groupBy("parcel_pfi")
        .agg(
            F.min(
                F.struct(
                    F.col("zone_area").isNull().alias("no_zone"),
                    "zone_area",
                    "ufi",
                    "zone_code",
                    "zone_ufi",
                    "zone_description",
                    "lga_name",
                )
            ).alias("k")
        )
        .select(
            "parcel_pfi",
            F.col("k.ufi").alias("ufi"),
            F.col("k.zone_ufi").alias("zone_ufi"),
            F.col("k.zone_code").alias("zone_code"),
            F.col("k.zone_description").alias("zone_description"),
            F.col("k.lga_name").alias("lga_name"),
        )
    )
    # The kept row's attributes and geometry; a ufi names one feature version,
    # and rows sharing a ufi are copies, so any one of them will do.
    rows = shaped.dropDuplicates(["parcel_pfi", "ufi"])
    return best.join(rows, ["parcel_pfi", "ufi"], "inner")


def _round(c: Column, dp: int) -> Column:
    return F.round(c, dp)


def width_and_depth(area: Column, hull_area: Column, hull_perimeter: Column) -> tuple[Column, Column]:
    """Sides of the rectangle with the hull's area and perimeter; NULL for shapes that fill little of their hull."""
    q = hull_perimeter / 4.0
    D0 = q * q - hull_area
    D = F.when(F.abs(D0) <= F.lit(1e-9) * hull_area, F.lit(0.0)).otherwise(D0)
    ok = (hull_area > 0) & (area / hull_area >= 0.6) & (D >= 0)
    half = F.sqrt(F.greatest(D, F.lit(0.0)))
    return F.when(ok, q - half), F.when(ok, q + half)


def compactness(area: Column, perimeter: Column) -> Column:
    return F.when(perimeter > 0, F.lit(4 * COMPACTNESS_PI) * area / (perimeter * perimeter))


def geometric_features(assigned: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Shape measures and lot flags per assigned parcel (EPSG:3111 metres).

    A = area, P = perimeter, H = convex hull area, q = hull perimeter / 4 and
    D = q^2 - H (0 when |D| <= 1e-9 H). Width and depth are q -/+ sqrt(D) when
    H > 0, A/H >= 0.6 and D >= 0. Flags use unrounded values; the published
    measures are rounded. ``lots_in_plan`` counts rows sharing a plan number,
    all NULL plans forming one group.
    """
    df = assigned.withColumn("m", shapes.grid_measures(F.col("geom"))).select("*", "m.*")
    H = F.col("hull_area")
    width, depth = width_and_depth(F.col("area"), H, F.col("hull_perimeter"))
    df = df.withColumn("width", width).withColumn("depth", depth)
    w, d, Acol, Pcol = F.col("width"), F.col("depth"), F.col("area"), F.col("perimeter")
    out = df.select(
        F.col("parcel_pfi").alias("parcel_id"),
        F.col("pc_planno").alias("plan_number"),
        F.col("pc_lotno").alias("lot_number"),
        "zone_code",
        "zone_description",
        "lga_name",
        _round(Acol, 2).alias("area_sqm"),
        _round(Pcol, 2).alias("perimeter_m"),
        _round(F.when(H > 0, Acol / H), 4).alias("hull_efficiency"),
        _round(w, 2).alias("est_width_m"),
        _round(d, 2).alias("est_depth_m"),
        _round(compactness(Acol, Pcol), 4).alias("compactness_index"),
        _round(F.when(d > 0, w / d), 4).alias("aspect_ratio"),
        _round(F.when(w > 0, d / w), 4).alias("elongation_index"),
        _round(F.col("lon"), 6).alias("centroid_lon"),
        _round(F.col("lat"), 6).alias("centroid_lat"),
        (Acol < 5).alias("is_sliver"),
        ((Acol >= 5) & (Acol < 300)).alias("below_min_area_300"),
        ((Acol >= 5) & (Acol < 500)).alias("below_min_area_500"),
        F.coalesce(w < 10, F.lit(False)).alias("narrow_lot"),
        F.coalesce(w < 15, F.lit(False)).alias("below_frontage_15m"),
        F.col("pc_lgac").alias("lga_code"),
        "ufi",
        "hull_area",
        "geom",
    )
    return with_plan_sizes(out, assigned.select(F.col("pc_planno").alias("plan_number")))


def with_plan_sizes(features: DataFrame, parcels: DataFrame) -> DataFrame:
    """Add ``lots_in_plan``, the number of rows of ``parcels`` that share a row's ``plan_number``; NULL is a plan too."""
    sizes = parcels.groupBy(F.col("plan_number").alias("plan")).agg(F.count(F.lit(1)).alias("lots_in_plan"))
    return features.join(sizes, F.col("plan_number").eqNullSafe(F.col("plan")), "left").drop("plan")


FEATURE_COLUMNS = (
    "parcel_id",
    "plan_number",
    "lot_number",
    "zone_code",
    "zone_description",
    "lga_name",
    "area_sqm",
    "perimeter_m",
    "hull_efficiency",
    "est_width_m",
    "est_depth_m",
    "compactness_index",
    "aspect_ratio",
    "elongation_index",
    "centroid_lon",
    "centroid_lat",
    "is_sliver",
    "below_min_area_300",
    "below_min_area_500",
    "narrow_lot",
    "below_frontage_15m",
    "lots_in_plan",
)
