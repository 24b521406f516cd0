"""Jobs built on polygon operations: corridors, repair, overlay areas, dissolve and simplification.

The per-row shape work is a JTS call (``operators.jts``); the jobs around it
are ordinary Spark plans. Results come back as WKT and are parsed into the
geometry struct so the measures are the same column expressions used
everywhere else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import crs
from ..functions import geometry as G
from ..operators import jts, kernels, shapes
from ..session import cut_lineage
from .features import compactness, width_and_depth

#: Overlay families: the codes that begin like this (case-sensitive).
FAMILIES = {"heritage": ("HO",), "flood": ("LSIO", "SBO"), "environmental": ("ESO",), "vegetation": ("VPO",)}


def _measured(df: DataFrame, wkt_col: str, prefix: str) -> DataFrame:
    """Parse a WKT column and add its area, bounds and polygon part count."""
    g = f"__{prefix}_g"
    out = shapes.with_geometry(df, wkt_col, g, 3111)
    b = F.col(g)["bbox"]
    return out.select(
        "*",
        G.area(F.col(g)).alias(f"{prefix}_area"),
        b["xmin"].alias(f"{prefix}_xmin"),
        b["ymin"].alias(f"{prefix}_ymin"),
        b["xmax"].alias(f"{prefix}_xmax"),
        b["ymax"].alias(f"{prefix}_ymax"),
        F.size(F.filter(F.col(g)["parts"], lambda p: p["dim"] == 2)).alias(f"{prefix}_parts"),
    ).drop(g)


def buffer_layer(roads: DataFrame, distance: float = 2.0, quadrant_segments: int = 8) -> DataFrame:
    """Round-ended corridor of every road feature: area and bounds (overlapping parts count once)."""
    jts.register(roads.sparkSession)
    r = roads.filter(G.is_nonempty(F.col("geom"))).select(
        "road_ufi", jts.buffer(G.to_wkt(F.col("geom")), distance, quadrant_segments).alias("corridor")
    )
    m = _measured(r, "corridor", "corridor")
    return m.select("road_ufi", "corridor_area", "corridor_xmin", "corridor_ymin", "corridor_xmax", "corridor_ymax")


def repair_layer(parcels: DataFrame) -> DataFrame:
    """Validity of every parcel row and its even-odd repair: area and polygon parts."""
    jts.register(parcels.sparkSession)
    p = parcels.filter(G.is_nonempty(F.col("geom"))).select("ufi", G.to_wkt(F.col("geom")).alias("wkt"))
    p = p.select("ufi", jts.is_valid(F.col("wkt")).alias("was_valid"), jts.repair(F.col("wkt")).alias("repaired"))
    m = _measured(p, "repaired", "repaired")
    return m.select("ufi", "was_valid", "repaired_area", F.col("repaired_parts").cast("int"))


def overlay_intersection_areas(joined: DataFrame, features: DataFrame, overlays: DataFrame) -> DataFrame:
    """Intersection, union and difference areas of each intersecting (parcel, planning overlay) pair."""
    jts.register(joined.sparkSession)
    code = F.col("overlay_code")
    keep = code.startswith("HO") | code.startswith("LSIO") | code.startswith("SBO") | code.startswith("ESO") | code.startswith("VPO")
    pairs = joined.filter(keep).select("parcel_id", "overlay_ufi", "overlay_code")
    p = features.select("parcel_id", G.to_wkt(F.col("geom")).alias("p_wkt"))
    o = overlays.filter(G.is_nonempty(F.col("geom"))).select("overlay_ufi", G.to_wkt(F.col("geom")).alias("o_wkt"))
    x = pairs.join(p, "parcel_id").join(o, "overlay_ufi")
    inter = jts.overlay_area(F.col("p_wkt"), F.col("o_wkt"), "intersection")
    x = x.select(
        "parcel_id", "overlay_ufi", "overlay_code",
        inter.alias("intersection_area"),
        jts.overlay_area(F.col("p_wkt"), F.col("o_wkt"), "union").alias("union_area"),
        jts.overlay_area(F.col("p_wkt"), F.col("o_wkt"), "difference").alias("difference_area"),
    )
    parcel_area = F.col("difference_area") + F.col("intersection_area")
    return x.withColumn("overlap_share", F.when(parcel_area > 0, F.col("intersection_area") / parcel_area))


def overlay_coverage(joined: DataFrame, features: DataFrame, overlays: DataFrame, least_sqm: float = 0.01) -> DataFrame:
    """Per parcel and overlay family: the area that at least one overlay of the family covers, and its share.

    ``joined`` holds the pairs that meet (parcel_id, overlay_ufi, overlay_code). Land under several overlays counts
    once. Less than ``least_sqm`` is no cover.
    """
    jts.register(joined.sparkSession)
    code, family = F.col("overlay_code"), F.lit(None).cast("string")
    for name, starts in FAMILIES.items():
        for start in starts:
            family = F.when(code.startswith(start), name).otherwise(family)
    pairs = joined.select("parcel_id", "overlay_ufi", family.alias("family")).where("family is not null")
    outlines = overlays.where(G.is_nonempty(F.col("geom"))).select("overlay_ufi", G.to_wkt(F.col("geom")).alias("wkt"))
    # An overlay that was entered twice is one shape of the set.
    sets = pairs.join(outlines, "overlay_ufi").groupBy("parcel_id", "family").agg(F.collect_set("wkt").alias("wkts"))
    cover = F.concat(F.lit("GEOMETRYCOLLECTION ("), F.array_join("wkts", ", "), F.lit(")"))
    areas = sets.join(features.select("parcel_id", G.to_wkt(F.col("geom")).alias("wkt")), "parcel_id").select(
        "parcel_id", "family", jts.covered_area(F.col("wkt"), cover).alias("covered_sqm"), F.call_function("ps_measure", jts.repair(F.col("wkt")), F.lit("area")).alias("area")
    )
    # Written first, as a filter on the area would otherwise work it out twice.
    areas = cut_lineage(areas, "overlay-cover").where(F.col("covered_sqm") >= least_sqm)
    return areas.select("parcel_id", "family", "covered_sqm", F.least(F.col("covered_sqm") / F.col("area"), F.lit(1.0)).alias("covered_share"))


def merged_sites(pairs: DataFrame, features: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """The shape of the site that each pair of parcels makes up, and whether it cures a small or a narrow lot."""
    jts.register(pairs.sparkSession)
    lots = features.select("parcel_id", G.to_wkt(F.col("geom")).alias("wkt"), "below_min_area_500", "below_frontage_15m")
    both = pairs.select("parcel_1", "parcel_2")
    for k in (1, 2):
        both = both.join(lots.select(*[F.col(c).alias(f"{c}_{k}") for c in lots.columns]).withColumnRenamed(f"parcel_id_{k}", f"parcel_{k}"), f"parcel_{k}")
    small, narrow = (F.col(f"{c}_1") | F.col(f"{c}_2") for c in ("below_min_area_500", "below_frontage_15m"))
    sites = both.select("parcel_1", "parcel_2", small.alias("small"), narrow.alias("narrow"), jts.merge(F.col("wkt_1"), F.col("wkt_2"), tolerance).alias("wkt"))
    sites = shapes.with_geometry(sites, "wkt", "geom", 3111).drop("wkt")
    sites = sites.select("*", G.area(F.col("geom")).alias("a"), G.perimeter(F.col("geom")).alias("p"), kernels.flat_rings(F.col("geom")).alias("flat")).drop("geom")
    sites = kernels.hull_measures(sites, "flat")
    width, _ = width_and_depth(F.col("a"), F.col("hull_area"), F.col("hull_perimeter"))
    return sites.select(
        "parcel_1", "parcel_2",
        F.col("a").alias("site_area_sqm"), F.col("p").alias("site_perimeter_m"), width.alias("site_width_m"), compactness(F.col("a"), F.col("p")).alias("compactness_index"),
        F.coalesce(F.col("small") & (F.col("a") >= 500), F.lit(False)).alias("cures_area"),
        F.coalesce(F.col("narrow") & (width >= 15), F.lit(False)).alias("cures_width"),
    )


def dissolve(df: DataFrame, key: str, cell_m: float = 2000.0) -> DataFrame:
    """Union of the (repaired) polygons of each ``key`` group, in two phases.

    Phase one unions the members that share a coarse grid cell (by the lower
    left corner of their box), so a group holding a large share of the layer
    is split over many tasks; phase two unions those partial shapes per key.
    Returns key, features, sum_area, merged_area and merged_parts.
    """
    jts.register(df.sparkSession)
    d = df.filter(G.is_nonempty(F.col("geom"))).select(
        key,
        jts.repair(G.to_wkt(F.col("geom"))).alias("wkt"),
        F.floor(F.col("geom.bbox.xmin") / cell_m).alias("cx"),
        F.floor(F.col("geom.bbox.ymin") / cell_m).alias("cy"),
    )
    d = _measured(d, "wkt", "own")

    def union_of(col):
        return jts.union_all(F.concat(F.lit("GEOMETRYCOLLECTION ("), F.concat_ws(", ", F.collect_list(col)), F.lit(")")))

    part = d.groupBy(key, "cx", "cy").agg(
        F.count(F.lit(1)).alias("n"), F.sum("own_area").alias("s"), union_of(F.col("wkt")).alias("partial")
    )
    whole = part.groupBy(key).agg(
        F.sum("n").alias("features"), F.sum("s").alias("sum_area"), union_of(F.col("partial")).alias("merged")
    )
    m = _measured(whole, "merged", "merged")
    return m.select(key, "features", "sum_area", "merged_area", F.col("merged_parts").cast("bigint"))


def simplify_layer(df: DataFrame, id_col: str, tolerance: float = 1.0, preserve_topology: bool = True) -> DataFrame:
    """Vertex counts and areas before and after Douglas-Peucker simplification at a tolerance."""
    jts.register(df.sparkSession)
    s = df.filter(G.is_nonempty(F.col("geom"))).select(
        id_col,
        G.num_points(F.col("geom")).alias("vertices_before"),
        G.area(F.col("geom")).alias("area_before"),
        jts.simplify(G.to_wkt(F.col("geom")), tolerance, preserve_topology).alias("simplified"),
    )
    s = shapes.with_geometry(s, "simplified", "__s", 3111)
    return s.select(
        id_col,
        F.lit(float(tolerance)).alias("tolerance"),
        F.lit(bool(preserve_topology)).alias("preserve_topology"),
        "vertices_before",
        G.num_points(F.col("__s")).alias("vertices_after"),
        "area_before",
        G.area(F.col("__s")).alias("area_after"),
    )


def tile_layer(flat: DataFrame) -> DataFrame:
    """Candidates in Web Mercator, repaired, with area and bounds, plus both geometries for tiling."""
    jts.register(flat.sparkSession)
    merc = crs.transform(F.col("geom_ll"), 4326, 3857)
    t = flat.select("parcel_id", "suitability_tier", "geometry_wkt", G.to_wkt(merc).alias("merc_input"))
    t = t.select(
        "*", jts.is_valid(F.col("merc_input")).alias("is_valid_input"), jts.repair(F.col("merc_input")).alias("merc_wkt")
    )
    m = _measured(t, "merc_wkt", "merc")
    return m.select(
        "parcel_id", "suitability_tier", "merc_area", "merc_xmin", "merc_ymin", "merc_xmax", "merc_ymax",
        "is_valid_input", "geometry_wkt", "merc_wkt",
    )
