"""Planning overlays that parcels meet, and the flags scoring reads from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, Params
from ..functions import geometry as G
from ..operators import kernels
from ..operators.grid import grid_pairs

# Overlay flag columns and the code prefixes (case-sensitive) that set them.
OVERLAY_FLAGS = (
    ("has_heritage_overlay", ("HO",)),
    ("has_flood_overlay", ("LSIO", "SBO")),
    ("has_eso_overlay", ("ESO",)),
    ("has_vpo_overlay", ("VPO",)),
)


def overlay_spatial_join(features: DataFrame, overlays: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """(parcel, overlay) pairs whose geometries intersect; touching counts.

    ``touches_only`` marks pairs that share boundary points but no interior point.
    """
    left = features.filter(G.is_nonempty(F.col("geom"))).select(
        "parcel_id", F.col("geom.bbox").alias("p_bbox"), kernels.flat_rings(F.col("geom")).alias("p_flat")
    )
    right = overlays.filter(G.is_nonempty(F.col("geom"))).select(
        "overlay_ufi",
        F.col("zone_code").alias("overlay_code"),
        F.col("geom.bbox").alias("o_bbox"),
        kernels.flat_rings(F.col("geom")).alias("o_flat"),
    )
    # Outlines travel with their boxes: in wider cells fewer of them are copied.
    cand = grid_pairs(left, right, "p_bbox", "o_bbox", pad=params.boundary_eps, base=3 * params.grid_base_m)
    res = kernels.contact(
        cand, ["parcel_id", "overlay_ufi", "overlay_code"], "p_flat", "o_flat", eps=params.boundary_eps, shared=False
    )
    return res.filter("intersects").select(
        "parcel_id", "overlay_ufi", "overlay_code", (~F.col("interiors_meet")).alias("touches_only")
    )


def overlay_flags(topology: DataFrame, joined: DataFrame) -> DataFrame:
    """0/1 flags per parcel for heritage, flood, environmental and vegetation overlays."""
    code = F.col("overlay_code")
    aggs = []
    for name, prefixes in OVERLAY_FLAGS:
        cond = F.lit(False)
        for p in prefixes:
            cond = cond | code.startswith(p)
        aggs.append(F.max(F.when(cond, 1).otherwise(0)).alias(name))
    per = joined.filter(code.isNotNull()).groupBy("parcel_id").agg(*aggs)
    t = topology.select("parcel_id").join(per, "parcel_id", "left")
    return t.select("parcel_id", *[F.coalesce(F.col(n), F.lit(0)).cast("int").alias(n) for n, _ in OVERLAY_FLAGS])
