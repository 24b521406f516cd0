"""Parcel adjacency and edge topology.

``parcel_adjacency`` is a spatial self-join of eligible parcels: the grid join
finds pairs whose boxes meet, and the contact kernel keeps those whose shapes
share a point, measuring the length of boundary they share. The rest of this
module aggregates that edge list per parcel and labels pairs and parcels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, Params
from ..operators import kernels
from ..operators.grid import grid_pairs


def eligible(features: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Parcels in adjacency-relevant zones (case-sensitive pattern) and below the area cap."""
    return features.filter(
        F.col("zone_code").rlike(params.eligible_zone_pattern) & (F.col("area_sqm") < params.max_eligible_area)
    )


def parcel_adjacency(features: DataFrame, params: Params = DEFAULT, among: DataFrame | None = None) -> DataFrame:
    """One row per unordered pair of eligible parcels whose geometries intersect.

    ``parcel_1 < parcel_2`` as text. ``shared_boundary_m`` is the length of the
    intersection of the two boundaries (collinear overlaps within
    ``boundary_eps``), to 2 dp; pairs meeting only at points have 0. ``among``
    holds parcel ids: only pairs with at least one of them are looked for.
    """
    e = eligible(features, params).select(
        "parcel_id", "zone_code", F.col("geom.bbox").alias("bbox"), kernels.flat_rings(F.col("geom")).alias("flat")
    )
    sought = F.lit(True)
    if among is not None:
        e = e.join(among.select("parcel_id", F.lit(True).alias("sought")), "parcel_id", "left")
        sought = F.coalesce("sought", F.lit(False))
    e = e.withColumn("sought", sought)
    left = e.where("sought").select(*[F.col(c).alias(f"{c}_1") for c in ("parcel_id", "zone_code", "bbox", "flat")])
    right = e.select(*[F.col(c).alias(f"{c}_2") for c in ("parcel_id", "zone_code", "bbox", "flat", "sought")])
    first, second = F.col("parcel_id_1"), F.col("parcel_id_2")
    # Two parcels that are both looked for meet twice.
    # Outlines travel with their boxes: in wider cells fewer of them are copied.
    cand = grid_pairs(left, right, "bbox_1", "bbox_2", pad=params.boundary_eps, base=3 * params.grid_base_m)
    cand = cand.filter((first < second) | ~F.col("sought_2"))
    ids = ["parcel_id_1", "parcel_id_2", "zone_code_1", "zone_code_2"]
    res = kernels.contact(cand, ids, "flat_1", "flat_2", eps=params.boundary_eps, interior=False).filter("intersects")
    return res.select(
        F.least(first, second).alias("parcel_1"),
        F.greatest(first, second).alias("parcel_2"),
        F.when(first < second, F.col("zone_code_1")).otherwise(F.col("zone_code_2")).alias("zone_1"),
        F.when(first < second, F.col("zone_code_2")).otherwise(F.col("zone_code_1")).alias("zone_2"),
        F.round("shared_len", 2).alias("shared_boundary_m"),
    )


def neighbour_edges(adjacency: DataFrame) -> DataFrame:
    """Both directions of every pair with a positive shared length, in one scan."""
    pos = adjacency.filter(F.col("shared_boundary_m") > 0)
    both = F.array(
        F.struct(
            F.col("parcel_1").alias("parcel_id"),
            F.col("parcel_2").alias("neighbour_id"),
            F.col("zone_1").alias("zone_code"),
            F.col("zone_2").alias("neighbour_zone"),
        ),
        F.struct(
            F.col("parcel_2").alias("parcel_id"),
            F.col("parcel_1").alias("neighbour_id"),
            F.col("zone_2").alias("zone_code"),
            F.col("zone_1").alias("neighbour_zone"),
        ),
    )
    return pos.select("shared_boundary_m", F.inline(both)).select(
        "parcel_id",
        "neighbour_id",
        "shared_boundary_m",
        "zone_code",
        "neighbour_zone",
        F.coalesce(F.col("zone_code") == F.col("neighbour_zone"), F.lit(False)).alias("same_zone"),
    )


def edge_topology(features: DataFrame, adjacency: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Per parcel: neighbour counts, shared lengths and isolated/internal/long-boundary flags."""
    per = (
        neighbour_edges(adjacency)
        .groupBy("parcel_id")
        .agg(
            F.count(F.lit(1)).alias("num_adjacent_parcels"),
            F.sum("shared_boundary_m").alias("total_shared"),
            F.max("shared_boundary_m").alias("longest_shared_boundary_m"),
            F.count_if("same_zone").alias("adjacent_same_zone_count"),
        )
    )
    t = features.select("parcel_id", "zone_code", "area_sqm", "perimeter_m").join(per, "parcel_id", "left")
    P = F.col("perimeter_m")
    total = F.round(F.coalesce(F.col("total_shared"), F.lit(0.0)), 2)
    n = F.coalesce(F.col("num_adjacent_parcels"), F.lit(0).cast("bigint"))
    longest = F.coalesce(F.col("longest_shared_boundary_m"), F.lit(0.0))
    return t.select(
        "parcel_id",
        "zone_code",
        "area_sqm",
        "perimeter_m",
        n.alias("num_adjacent_parcels"),
        total.alias("total_shared_boundary_m"),
        longest.alias("longest_shared_boundary_m"),
        F.coalesce(F.col("adjacent_same_zone_count"), F.lit(0).cast("bigint")).alias("adjacent_same_zone_count"),
        F.when(P > 0, F.round(F.greatest((P - total) / P, F.lit(0.0)), 4)).otherwise(0.0).alias(
            "estimated_frontage_ratio"
        ),
        (n == 0).alias("is_isolated_lot"),
        (longest > params.long_boundary_m).alias("has_long_shared_boundary"),
        F.coalesce((P > 0) & (total / P > params.internal_share), F.lit(False)).alias("is_internal_lot"),
    )


def boundary_pairs(adjacency: DataFrame, features: DataFrame) -> DataFrame:
    """Pairs sharing boundary, with both areas, the merged site area and a quality label."""
    a1 = features.select(F.col("parcel_id").alias("parcel_1"), F.col("area_sqm").alias("a1"))
    a2 = features.select(F.col("parcel_id").alias("parcel_2"), F.col("area_sqm").alias("a2"))
    pos = adjacency.filter(F.col("shared_boundary_m") > 0).join(a1, "parcel_1").join(a2, "parcel_2")
    same = F.coalesce(F.col("zone_1") == F.col("zone_2"), F.lit(False))
    L = F.col("shared_boundary_m")
    return pos.select(
        "parcel_1",
        "parcel_2",
        "zone_1",
        "zone_2",
        "shared_boundary_m",
        F.when(same, "Same Zone").otherwise("Different Zone").alias("zone_match"),
        F.round("a1", 2).alias("area_1_sqm"),
        F.round("a2", 2).alias("area_2_sqm"),
        F.round(F.col("a1") + F.col("a2"), 2).alias("combined_area_sqm"),
        F.when((L >= 20) & same, "Excellent")
        .when((L >= 15) & same, "Very Good")
        .when(L >= 10, "Good")
        .when(L >= 5, "Fair")
        .otherwise("Poor")
        .alias("consolidation_quality"),
    )


def topology_recommendations(topology: DataFrame, features: DataFrame) -> DataFrame:
    """Adjacency-based consolidation label and a neighbour description per parcel."""
    f = features.select("parcel_id", "below_min_area_500", "narrow_lot")
    t = topology.join(f, "parcel_id", "left")
    n, k = F.col("num_adjacent_parcels"), F.col("adjacent_same_zone_count")
    rec = (
        F.when(F.col("below_min_area_500") & (n > 0), "High Priority - Below min area with neighbors")
        .when(F.col("is_internal_lot") & (n > 0), "High Priority - Internal lot")
        .when((n >= 2) & (F.col("longest_shared_boundary_m") > 10), "Medium Priority - Good consolidation potential")
        .when(F.col("narrow_lot") & (n > 0), "Medium Priority - Narrow lot with neighbors")
        .otherwise("Low Priority")
    )
    pot = (
        F.when((n > 0) & (k > 0), F.concat(F.lit("Has "), k.cast("string"), F.lit(" same-zone neighbors")))
        .when(n > 0, F.concat(F.lit("Has "), n.cast("string"), F.lit(" neighbors (different zones)")))
        .otherwise("No adjacent parcels")
    )
    return t.select(
        "parcel_id",
        "zone_code",
        "area_sqm",
        "num_adjacent_parcels",
        "longest_shared_boundary_m",
        "adjacent_same_zone_count",
        "is_internal_lot",
        rec.alias("consolidation_recommendation"),
        pot.alias("consolidation_potential"),
    )
