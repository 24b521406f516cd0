"""Named jobs: each takes (spark, layer_dir) and returns one result DataFrame.

``layer_dir`` holds the six raw layers as Parquet (parcels, zones, overlays,
roads, pt_stops, activity_centres). Pipeline stages are written once per
session as stage tables (see ``stages``) and shared by the jobs that read
them; every job still runs over the whole layers.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT
from ..functions import crs
from ..functions import geometry as G
from ..operators.nearest_line import nearest_line
from ..operators.relations import spatial_join
from ..sources.layers import LAYERS, layer_report, read_layer, staged_layer
from . import features as feat
from . import frontage as fr
from . import overlays as ov
from . import proximity as prox
from . import reports as rep
from . import scoring as sc
from . import topology as topo
from .matching import disjoint_pairs
from .sites import sites_by_lga
from .stages import cached_stage, reset

# ----------------------------------------------------------------- stages


def _layer(spark, d, name):
    return staged_layer(spark, d, name)


def _assigned(spark, d):
    return cached_stage(
        spark, d, "parcels_with_zones", lambda: feat.assign_zones(_layer(spark, d, "parcels"), _layer(spark, d, "zones"))
    )


def _features(spark, d):
    return cached_stage(spark, d, "parcel_geometric_features", lambda: feat.geometric_features(_assigned(spark, d)))


def _adjacency(spark, d):
    return cached_stage(spark, d, "parcel_adjacency", lambda: topo.parcel_adjacency(_features(spark, d)))


def _topology(spark, d):
    return cached_stage(
        spark, d, "parcel_edge_topology", lambda: topo.edge_topology(_features(spark, d), _adjacency(spark, d))
    )


def _intersections(spark, d):
    return cached_stage(
        spark,
        d,
        "parcel_road_intersections",
        lambda: fr.road_intersections(_features(spark, d), _layer(spark, d, "roads")),
    )


def _frontage(spark, d):
    return cached_stage(
        spark, d, "parcel_road_frontage", lambda: fr.road_frontage(_topology(spark, d), _intersections(spark, d))
    )


def _centre_prox(spark, d):
    return cached_stage(
        spark,
        d,
        "parcel_activity_centre_proximity",
        lambda: prox.centre_proximity(_features(spark, d), _layer(spark, d, "activity_centres")),
    )


def _transit(spark, d):
    return cached_stage(
        spark,
        d,
        "parcel_pt_proximity",
        lambda: prox.transit_proximity(_features(spark, d), _layer(spark, d, "pt_stops")),
    )


def _overlay_join(spark, d):
    return cached_stage(
        spark,
        d,
        "parcel_overlay_join",
        lambda: ov.overlay_spatial_join(_features(spark, d), _layer(spark, d, "overlays")),
    )


def _overlay_flags(spark, d):
    return cached_stage(
        spark, d, "parcel_overlay_flags", lambda: ov.overlay_flags(_topology(spark, d), _overlay_join(spark, d))
    )


def _scores(spark, d):
    def build():
        a = sc.assemble_features(
            _topology(spark, d),
            _features(spark, d),
            _transit(spark, d),
            _centre_prox(spark, d),
            _frontage(spark, d),
            _overlay_flags(spark, d),
        )
        return sc.score(a, DEFAULT)

    return cached_stage(spark, d, "parcel_suitability_scores", build)


def _candidates(spark, d):
    return cached_stage(
        spark, d, "consolidation_candidates", lambda: sc.candidates(_scores(spark, d), _features(spark, d))
    )


def _flat(spark, d):
    return cached_stage(spark, d, "consolidation_candidates_sync", lambda: sc.flat_candidates(_candidates(spark, d)))


def _flat_rows(spark, d):
    """The flat candidates worked out as they are read, so that outlines become text only where a query asks for them."""
    return sc.flat_candidates(_candidates(spark, d))


def _pairs(spark, d):
    return cached_stage(
        spark, d, "consolidation_pairs_sync", lambda: sc.qualified_pairs(_adjacency(spark, d), _candidates(spark, d))
    )


def _scored_pairs(spark, d):
    return cached_stage(spark, d, "scored_pairs", lambda: sc.scored_pairs(_adjacency(spark, d), _scores(spark, d)))


# ----------------------------------------------------------------- pipeline jobs


def materialize_layers(spark: SparkSession, layer_dir: str) -> DataFrame:
    """Write one stage table per layer (parsed, SRID-tagged geometry) and report rows and geometry failures.

    Every call reads the layers again and replaces their tables; later stages are rebuilt from them when asked for.
    """
    reset(spark, layer_dir)
    reports = [layer_report(read_layer(spark, layer_dir, n), _layer(spark, layer_dir, n), n) for n in LAYERS]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def parcel_zone_assignment(spark: SparkSession, layer_dir: str) -> DataFrame:
    """Each parcel id with the smallest planning zone containing its centroid."""
    return _assigned(spark, layer_dir).select(
        "parcel_pfi", "ufi", "zone_ufi", "zone_code", "zone_description", "lga_name"
    )


def parcel_geometric_features(spark: SparkSession, layer_dir: str) -> DataFrame:
    """Shape measures, lon/lat centroid, lot flags and plan size per parcel."""
    return _features(spark, layer_dir).select(*feat.FEATURE_COLUMNS)


def parcel_adjacency(spark: SparkSession, layer_dir: str) -> DataFrame:
    """Pairs of eligible parcels that touch or overlap, with their shared boundary length."""
    return _adjacency(spark, layer_dir)


def parcel_edge_topology(spark: SparkSession, layer_dir: str) -> DataFrame:
    """Neighbour counts, shared lengths and isolated/internal/long-boundary flags per parcel."""
    return _topology(spark, layer_dir)


def parcel_road_intersections(spark: SparkSession, layer_dir: str) -> DataFrame:
    """Boundary length within the road buffer per (parcel, road feature)."""
    return _intersections(spark, layer_dir)


def parcel_road_frontage(spark: SparkSession, layer_dir: str) -> DataFrame:
    """Road names, frontage totals by class and frontage flags per parcel."""
    return _frontage(spark, layer_dir)


def parcel_centre_proximity(spark: SparkSession, layer_dir: str) -> DataFrame:
    """Nearest activity centre overall and per category group, per parcel."""
    return _centre_prox(spark, layer_dir)


def parcel_transit_proximity(spark: SparkSession, layer_dir: str) -> DataFrame:
    """Nearest train, tram, bus and any stop per parcel."""
    return _transit(spark, layer_dir)


def parcel_overlay_flags(spark: SparkSession, layer_dir: str) -> DataFrame:
    """Heritage, flood, environmental and vegetation overlay flags per parcel."""
    return _overlay_flags(spark, layer_dir)


def parcel_suitability_scores(spark: SparkSession, layer_dir: str) -> DataFrame:
    """Consolidation score per parcel: every term, the two subtotals and the total."""
    return _scores(spark, layer_dir).select(
        "parcel_id", "lots_in_plan", "is_growth_area_lga", "score_growth_area_lga", "score_recent_subdivision",
        "score_mass_subdivision", "opportunity_score", "constraint_score", "suitability_score",
    )


def consolidation_candidates(spark: SparkSession, layer_dir: str) -> DataFrame:
    """Every scored parcel with its tier and global rank."""
    return _candidates(spark, layer_dir).select(*sc.CANDIDATE_COLUMNS)


def candidates_flat_export(spark: SparkSession, layer_dir: str) -> DataFrame:
    """Serving rows for candidates with a centroid, measures rounded, geometry as lon/lat WKT."""
    return _flat_rows(spark, layer_dir).select(*sc.CANDIDATE_COLUMNS, "geometry_wkt")


def consolidation_pairs_sync(spark: SparkSession, layer_dir: str) -> DataFrame:
    """Same-zone neighbour pairs sharing more than 5 m, both scoring at least 40."""
    return _pairs(spark, layer_dir)


def suitability_full_run(spark: SparkSession, layer_dir: str) -> DataFrame:
    """The whole job from raw layers to ranked candidates and pairs, replacing every stage table."""
    materialize_layers(spark, layer_dir)
    for stage in (_assigned, _features, _adjacency, _topology, _intersections, _frontage, _centre_prox,
                  _transit, _overlay_flags, _scores, _candidates, _flat, _pairs):
        stage(spark, layer_dir)
    return _candidates(spark, layer_dir).select(
        "parcel_id", "zone_code", "lga_name", "area_sqm", "opportunity_score", "constraint_score",
        "suitability_score", "suitability_tier", "rank",
    )


# ----------------------------------------------------------------- pair and parcel labels


def neighbour_edges(spark: SparkSession, layer_dir: str) -> DataFrame:
    """Both directed edges of every pair sharing boundary, flagging same-zone neighbours."""
    return topo.neighbour_edges(_adjacency(spark, layer_dir))


def boundary_pairs(spark: SparkSession, layer_dir: str) -> DataFrame:
    """Every pair sharing boundary, with areas, merged site area and a quality label."""
    return topo.boundary_pairs(_adjacency(spark, layer_dir), _features(spark, layer_dir))


def scored_pairs(spark: SparkSession, layer_dir: str) -> DataFrame:
    """Every pair sharing boundary, scored by the sum of both parcels' scores."""
    return _scored_pairs(spark, layer_dir)


def topology_recommendations(spark: SparkSession, layer_dir: str) -> DataFrame:
    """Adjacency-based consolidation label and neighbour description per parcel."""
    return topo.topology_recommendations(_topology(spark, layer_dir), _features(spark, layer_dir))


def shape_classification(spark: SparkSession, layer_dir: str) -> DataFrame:
    """Shape quality, lot type and priority labels for zoned parcels."""
    return rep.shape_classification(_features(spark, layer_dir))


def hull_efficiency_report(spark: SparkSession, layer_dir: str) -> DataFrame:
    """Area, convex hull area and their ratio per parcel."""
    return rep.hull_efficiency_report(_features(spark, layer_dir))


def frontage_deficient_lots(spark: SparkSession, layer_dir: str) -> DataFrame:
    """Residential lots with short or no road frontage, with a recommendation."""
    return rep.frontage_deficient(_frontage(spark, layer_dir), _topology(spark, layer_dir))


# Road features per frontage class, as DuckDB SQL over the raw roads table.
ROAD_CLASS_COUNTS_SQL = """
SELECT CASE WHEN class_code IN (1, 2) THEN 'highway' WHEN class_code IN (3, 4) THEN 'arterial'
            WHEN class_code = 5 THEN 'collector' WHEN class_code = 6 THEN 'local'
            WHEN class_code = 8 THEN 'laneway' ELSE 'other' END AS road_class,
       count(*) AS features, count(road_name) AS named_features, count(DISTINCT road_name) AS distinct_names
FROM roads GROUP BY 1
"""


def road_classification(spark: SparkSession, layer_dir: str) -> DataFrame:
    """Road features per frontage class, with named and distinct-name counts."""
    roads = read_layer(spark, layer_dir, "roads")
    return (
        roads.withColumn("road_class", fr.road_class(F.col("class_code")))
        .groupBy("road_class")
        .agg(
            F.count(F.lit(1)).alias("features"),
            F.count("road_name").alias("named_features"),
            F.count_distinct("road_name").alias("distinct_names"),
        )
    )


# ----------------------------------------------------------------- statistics


def zone_shape_stats(spark: SparkSession, layer_dir: str) -> DataFrame:
    """Per zone: parcel count, area statistics, mean compactness and aspect, small and narrow counts."""
    return rep.zone_shape_stats(_features(spark, layer_dir))


def lga_size_stats(spark: SparkSession, layer_dir: str) -> DataFrame:
    """Per LGA: parcel count, area statistics and the share of lots under 500 m2."""
    return rep.lga_size_stats(_features(spark, layer_dir))


def zone_topology_stats(spark: SparkSession, layer_dir: str) -> DataFrame:
    """Per zone: mean neighbours and shared lengths, internal and long-boundary counts."""
    return rep.zone_topology_stats(_topology(spark, layer_dir))


def zone_frontage_stats(spark: SparkSession, layer_dir: str) -> DataFrame:
    """Per zone: mean road counts and frontage lengths, corner, laneway and 15 m counts."""
    return rep.zone_frontage_stats(_frontage(spark, layer_dir), _topology(spark, layer_dir))


def distance_band_stats(spark: SparkSession, layer_dir: str) -> DataFrame:
    """Parcel counts and mean distance in five bands of distance to the nearest centre."""
    return rep.distance_band_stats(_centre_prox(spark, layer_dir))


def zone_score_stats(spark: SparkSession, layer_dir: str) -> DataFrame:
    """Per zone: score count, mean, extremes and high/medium/low counts."""
    return rep.zone_score_stats(_scores(spark, layer_dir))


def score_distribution(spark: SparkSession, layer_dir: str) -> DataFrame:
    """30-bin histogram of suitability scores with the mean and median."""
    return rep.score_distribution(_scores(spark, layer_dir))


def pair_stats(spark: SparkSession, layer_dir: str) -> DataFrame:
    """One summary row over same-zone scored pairs."""
    return rep.pair_stats(_scored_pairs(spark, layer_dir), _scores(spark, layer_dir))


def tier_stats(spark: SparkSession, layer_dir: str) -> DataFrame:
    """Per tier: count, mean score, mean and total area, and the Tier 1-2 share."""
    return rep.tier_stats(_candidates(spark, layer_dir))


def lga_stats(spark: SparkSession, layer_dir: str) -> DataFrame:
    """Per LGA of the flat candidates: count, mean score, high-priority count and growth flag."""
    return rep.lga_stats(_flat_rows(spark, layer_dir))


# ----------------------------------------------------------------- serving queries


def _ll_geojson(df: DataFrame) -> DataFrame:
    return df.withColumn("geojson", G.to_geojson(crs.transform(F.col("geom"), 3111, 4326)))


def filter_candidates(
    spark: SparkSession,
    layer_dir: str,
    zone: str = "GRZ1",
    tiers: tuple[str, ...] = ("Tier 1 - Excellent", "Tier 2 - Very Good"),
    lga: str = "",
    min_score: int | None = 0,
    exclude_growth_areas: bool = True,
) -> DataFrame:
    """Candidates matching the map filters; empty strings and lists mean no filter."""
    c = rep.MapFilter(zone, tiers, lga, min_score, exclude_growth_areas).apply(_candidates(spark, layer_dir))
    return c.select("parcel_id", "zone_code", "lga_name", "is_growth_area_lga", "suitability_score",
                    "suitability_tier", "rank")


def parcel_detail(spark: SparkSession, layer_dir: str, parcel_id: str = "100000001") -> DataFrame:
    """The detail record and lon/lat WKT of one parcel id, or no row."""
    flat = _flat_rows(spark, layer_dir).filter(F.col("parcel_id") == parcel_id)
    t = _topology(spark, layer_dir).select("parcel_id", "adjacent_same_zone_count").filter(F.col("parcel_id") == parcel_id)
    return flat.drop("adjacent_same_zone_count").join(t, "parcel_id", "left").select(
        "parcel_id", "zone_code", "zone_description", "suitability_score", "suitability_tier", "perimeter_m",
        "aspect_ratio", "elongation_index", "longest_shared_boundary_m", "adjacent_same_zone_count", "geometry_wkt",
    )


def top_candidates(spark: SparkSession, layer_dir: str, limit: int = 500, shown: rep.MapFilter = rep.NO_FILTER) -> DataFrame:
    """The highest-scoring flat candidates that the map's filters show, ties by parcel id."""
    out = rep.top_by(shown.apply(_flat_rows(spark, layer_dir)), [F.col("suitability_score").desc(), F.col("parcel_id")], limit)
    return out.select("position", "parcel_id", "zone_code", "lga_name", "area_sqm", "suitability_score",
                      "suitability_tier", "rank")


def list_parcels_page(
    spark: SparkSession, layer_dir: str, limit: int = 1000, offset: int = 0, shown: rep.MapFilter = rep.NO_FILTER
) -> DataFrame:
    """One page of the flat candidates that the map's filters show, in descending score order."""
    out = rep.top_by(
        shown.apply(_flat_rows(spark, layer_dir)), [F.col("suitability_score").desc(), F.col("parcel_id")], limit, offset=offset
    )
    return out.select("position", "parcel_id", "zone_code", "suitability_score", "suitability_tier")


def top_pairs(spark: SparkSession, layer_dir: str, min_combined_score: int = 100, limit: int = 100, lga: str = "") -> DataFrame:
    """The best qualified pairs at or above a combined score, of one local government area if it is named."""
    p = rep.MapFilter(lga=lga).apply(_pairs(spark, layer_dir).filter(F.col("combined_score") >= min_combined_score))
    out = rep.top_by(p, [F.col("combined_score").desc(), F.col("parcel_1"), F.col("parcel_2")], limit)
    return out.select("position", "parcel_1", "parcel_2", "shared_boundary_m", "score_1", "score_2",
                      "combined_score", "zone_1", "lga_name", "combined_area_sqm")


def score_breakdown(spark: SparkSession, layer_dir: str, n: int = 50) -> DataFrame:
    """Points per scoring term for the highest-scoring parcels."""
    cols = ["score_hctz_zone", "score_residential_zone", "score_pt_proximity", "score_bus_proximity",
            "score_small_lot", "score_very_small_lot", "score_narrow_frontage", "score_very_narrow",
            "score_poor_shape", "score_elongated", "score_internal_lot", "score_good_adjacency",
            "score_long_shared_boundary", "score_isolated", "score_large_lot"]
    out = rep.top_by(_scores(spark, layer_dir), [F.col("suitability_score").desc(), F.col("parcel_id")], n)
    return out.select("parcel_id", "zone_code", "suitability_score", *cols)


def review_corner_laneway_lots(spark: SparkSession, layer_dir: str, n: int = 50) -> DataFrame:
    """Corner, laneway or road-less lots with the most named frontages, with lon/lat GeoJSON."""
    f = _features(spark, layer_dir).select("parcel_id", "zone_code", "area_sqm", "centroid_lon", "centroid_lat", "geom")
    r = _frontage(spark, layer_dir).join(f, "parcel_id").filter(
        F.col("geom").isNotNull() & F.col("centroid_lon").isNotNull()
        & (F.col("is_corner_lot") | F.col("has_laneway_access") | (F.col("num_road_frontages") == 0))
    )
    out = _ll_geojson(rep.top_by(r, [F.col("num_road_frontages").desc(), F.col("parcel_id")], n))
    return out.select("parcel_id", "zone_code", "area_sqm", "num_road_frontages", "total_frontage_m",
                      "longest_frontage_m", "is_corner_lot", "has_laneway_access", "frontage_to_perimeter_ratio",
                      "centroid_lon", "centroid_lat", "geojson")


def review_narrow_frontage(spark: SparkSession, layer_dir: str, n: int = 100) -> DataFrame:
    """Residential lots with the shortest longest-frontage, with lon/lat GeoJSON."""
    f = _features(spark, layer_dir).select("parcel_id", "zone_code", "area_sqm", "centroid_lon", "centroid_lat", "geom")
    z = F.col("zone_code")
    r = _frontage(spark, layer_dir).join(f, "parcel_id").filter(
        F.col("geom").isNotNull() & F.col("centroid_lon").isNotNull()
        & (z.startswith("GRZ") | z.startswith("NRZ") | z.startswith("RGZ"))
    )
    out = _ll_geojson(rep.top_by(r, [F.col("longest_frontage_m").asc(), F.col("parcel_id")], n))
    return out.select("parcel_id", "zone_code", "area_sqm", "longest_frontage_m", "meets_min_frontage_15m",
                      "meets_min_frontage_20m", "frontage_to_perimeter_ratio", "centroid_lon", "centroid_lat",
                      "geojson")


def review_near_centres(spark: SparkSession, layer_dir: str, n: int = 200) -> DataFrame:
    """Parcels nearest to any activity centre, with centre facts and lon/lat GeoJSON."""
    f = _features(spark, layer_dir).select("parcel_id", "centroid_lon", "centroid_lat", "geom")
    t = _topology(spark, layer_dir).select("parcel_id", "zone_code").join(f, "parcel_id").filter(
        F.col("geom").isNotNull() & F.col("centroid_lon").isNotNull()
    )
    r = t.join(_centre_prox(spark, layer_dir), "parcel_id")
    out = _ll_geojson(rep.top_by(r, [F.col("nearest_any_ac_m").asc_nulls_last(), F.col("parcel_id")], n))
    return out.select("parcel_id", "zone_code", "centroid_lon", "centroid_lat", "nearest_any_ac_m",
                      "nearest_mac_name", "within_800m_ac", "within_800m_mac", "geojson")


# ----------------------------------------------------------------- layer-level jobs


def normalize_centre_crs(spark: SparkSession, layer_dir: str) -> DataFrame:
    """Lon/lat centroid of every activity centre, detecting whether the layer holds degrees."""
    return prox.normalize_centres(_layer(spark, layer_dir, "activity_centres"))


def distance_from_origin(spark: SparkSession, layer_dir: str) -> DataFrame:
    """Great-circle km of every centre from (145, -37), with a band label."""
    return prox.distance_from_origin(_layer(spark, layer_dir, "activity_centres"))


def overlay_spatial_join(spark: SparkSession, layer_dir: str) -> DataFrame:
    """Every (parcel, overlay) pair that intersects, touching included."""
    return _overlay_join(spark, layer_dir)


# Overlay code frequencies with family and rank, as DuckDB SQL over the raw overlays table.
OVERLAY_CODE_COUNTS_SQL = """
WITH c AS (SELECT zone_code, count(*) AS feature_count FROM overlays GROUP BY zone_code)
SELECT zone_code, regexp_extract(zone_code, '^([^0-9]*)', 1) AS family, feature_count,
       CAST(rank() OVER (ORDER BY feature_count DESC) AS INTEGER) AS rank_by_count
FROM c
"""

# Per LGA code: parcel rows and the exact distinct plan count the estimate approximates.
PLANS_PER_LGA_SQL = """
SELECT pc_lgac, count(*) AS parcel_rows, CAST(count(DISTINCT pc_planno) AS DOUBLE) AS approx_distinct_plans
FROM parcels GROUP BY pc_lgac
"""


def overlay_code_counts(spark: SparkSession, layer_dir: str) -> DataFrame:
    """Frequency of each overlay code, its family and its rank by count."""
    o = read_layer(spark, layer_dir, "overlays")
    counts = o.groupBy("zone_code").agg(F.count(F.lit(1)).alias("feature_count"))
    family = F.when(F.col("zone_code").isNotNull(), F.regexp_extract("zone_code", r"^([^0-9]*)", 1))
    ranked = sc.rank_by_score(counts, "feature_count", "rank_by_count")
    return ranked.select("zone_code", family.alias("family"), "feature_count", "rank_by_count")


def describe_geometry(spark: SparkSession, layer_dir: str) -> DataFrame:
    """Type, SRID, vertex count, bounds and end points of every road feature."""
    r = _layer(spark, layer_dir, "roads").filter(G.is_nonempty(F.col("geom")))
    g = F.col("geom")
    single = g["type"] == "LINESTRING"
    first_ring = F.get(g["parts"], 0)["rings"][0]
    return r.select(
        "road_ufi",
        g["type"].alias("geom_type"),
        g["srid"].alias("srid"),
        G.num_points(g).alias("num_points"),
        g["bbox"]["xmin"].alias("xmin"),
        g["bbox"]["ymin"].alias("ymin"),
        g["bbox"]["xmax"].alias("xmax"),
        g["bbox"]["ymax"].alias("ymax"),
        F.when(single, F.get(first_ring, 0)["x"]).alias("start_x"),
        F.when(single, F.get(first_ring, 0)["y"]).alias("start_y"),
        F.when(single, F.get(first_ring, F.size(first_ring) - 1)["x"]).alias("end_x"),
        F.when(single, F.get(first_ring, F.size(first_ring) - 1)["y"]).alias("end_y"),
    )


def measure_layer(spark: SparkSession, layer_dir: str) -> DataFrame:
    """Planar area, perimeter and length of every zone and road feature."""
    def measured(name: str, key: str) -> DataFrame:
        d = _layer(spark, layer_dir, name).filter(G.is_nonempty(F.col("geom")))
        g = F.col("geom")
        return d.select(
            F.lit(name).alias("layer"), F.col(key).alias("feature_id"),
            G.area(g).alias("area"), G.perimeter(g).alias("perimeter"), G.length(g).alias("length"),
        )

    return measured("zones", "zone_ufi").unionByName(measured("roads", "road_ufi"))


def layer_centroids(spark: SparkSession, layer_dir: str) -> DataFrame:
    """Area-weighted planar centroid of every overlay polygon."""
    o = _layer(spark, layer_dir, "overlays").filter(G.is_nonempty(F.col("geom")))
    c = G.centroid(F.col("geom"))
    return o.select("overlay_ufi", c["x"].alias("centroid_x"), c["y"].alias("centroid_y"))


def reproject_layer(spark: SparkSession, layer_dir: str) -> DataFrame:
    """Transit stops in the state grid and in Web Mercator."""
    s = _layer(spark, layer_dir, "pt_stops").filter(G.is_nonempty(F.col("geom")) & (F.col("geom.type") == "POINT"))
    pt = F.get(F.get(F.col("geom.parts"), 0)["rings"][0], 0)
    lcc = crs.lonlat_to_lcc(pt["x"], pt["y"])
    merc = crs.lonlat_to_mercator(pt["x"], pt["y"])
    return s.select("stop_id", lcc["x"].alias("x_3111"), lcc["y"].alias("y_3111"),
                    merc["x"].alias("x_3857"), merc["y"].alias("y_3857"))


def points_from_coordinates(spark: SparkSession, layer_dir: str) -> DataFrame:
    """A lon/lat point layer from the parcel centroid columns."""
    f = _features(spark, layer_dir).filter(F.col("centroid_lon").isNotNull() & F.col("centroid_lat").isNotNull())
    p = G.point(F.col("centroid_lon"), F.col("centroid_lat"), 4326)
    return f.select("parcel_id", p["srid"].alias("srid"), F.col("centroid_lon").alias("x"),
                    F.col("centroid_lat").alias("y"), G.to_wkt(p).alias("point_wkt"))


def zone_extents(spark: SparkSession, layer_dir: str) -> DataFrame:
    """Bounding extent of the zone polygons of each LGA (NULL LGA as its own group)."""
    z = _layer(spark, layer_dir, "zones").filter(G.is_nonempty(F.col("geom")))
    b = F.col("geom.bbox")
    return (
        z.groupBy("lga")
        .agg(
            F.count(F.lit(1)).alias("features"),
            F.min(b["xmin"]).alias("xmin"),
            F.min(b["ymin"]).alias("ymin"),
            F.max(b["xmax"]).alias("xmax"),
            F.max(b["ymax"]).alias("ymax"),
        )
        .withColumn("extent_area", (F.col("xmax") - F.col("xmin")) * (F.col("ymax") - F.col("ymin")))
    )


# Per stop mode, the line through its distinct stops in stop id order, as DuckDB SQL over raw pt_stops.
STOP_LINES_SQL = r"""
WITH pts AS (
  SELECT DISTINCT mode, stop_id,
         CAST(regexp_extract(geometry, '^\s*POINT\s*\(\s*(\S+)\s+(\S+)\s*\)\s*$', 1) AS DOUBLE) AS x,
         CAST(regexp_extract(geometry, '^\s*POINT\s*\(\s*(\S+)\s+(\S+)\s*\)\s*$', 2) AS DOUBLE) AS y
  FROM pt_stops
  WHERE mode IS NOT NULL AND regexp_matches(geometry, '^\s*POINT\s*\(\s*\S+\s+\S+\s*\)\s*$')
), steps AS (
  SELECT mode, stop_id,
         sqrt(power(x - lag(x) OVER w, 2) + power(y - lag(y) OVER w, 2)) AS step
  FROM pts WINDOW w AS (PARTITION BY mode ORDER BY stop_id)
)
SELECT mode, count(*) AS num_points, min(stop_id) AS first_stop_id, max(stop_id) AS last_stop_id,
       coalesce(sum(step), 0.0) AS length_deg
FROM steps GROUP BY mode
"""


def points_to_line(spark: SparkSession, layer_dir: str) -> DataFrame:
    """Per stop mode, the line through its stops in stop id order: size, ends and length in degrees.

    Each step's length comes from a window over (mode, stop_id); the per-mode
    sum is then an ordinary aggregate, so no mode's stops gather in one array.
    """
    from pyspark.sql import Window

    s = (
        _layer(spark, layer_dir, "pt_stops")
        .filter(F.col("mode").isNotNull() & G.is_nonempty(F.col("geom")) & (F.col("geom.type") == "POINT"))
        .dropDuplicates(["mode", "stop_id"])
    )
    pt = F.get(F.get(F.col("geom.parts"), 0)["rings"][0], 0)
    s = s.select("mode", "stop_id", pt["x"].alias("x"), pt["y"].alias("y"))
    w = Window.partitionBy("mode").orderBy("stop_id")
    step = F.hypot(F.col("x") - F.lag("x").over(w), F.col("y") - F.lag("y").over(w))
    return (
        s.withColumn("step", step)
        .groupBy("mode")
        .agg(
            F.count(F.lit(1)).alias("num_points"),
            F.min("stop_id").alias("first_stop_id"),
            F.max("stop_id").alias("last_stop_id"),
            F.coalesce(F.sum("step"), F.lit(0.0)).alias("length_deg"),
        )
    )


def approx_distinct_plans_per_lga(spark: SparkSession, layer_dir: str) -> DataFrame:
    """Per LGA code: exact row count and a HyperLogLog++ estimate of distinct plan numbers."""
    p = read_layer(spark, layer_dir, "parcels")
    return p.groupBy("pc_lgac").agg(
        F.count(F.lit(1)).alias("parcel_rows"),
        F.approx_count_distinct("pc_planno", rsd=0.01).cast("double").alias("approx_distinct_plans"),
    )


def approx_score_quantiles(
    spark: SparkSession, layer_dir: str, quantiles: tuple[float, ...] = (0.1, 0.25, 0.5, 0.75, 0.9)
) -> DataFrame:
    """Quantiles of the candidate scores, from a partial aggregate with Greenwald-Khanna sketches.

    ``percentile_approx`` merges per-partition sketches, so no task holds all
    scores; with accuracy 10000 the rank error is within 0.01% of the rows.
    """
    c = _candidates(spark, layer_dir)
    arr = c.agg(F.percentile_approx("suitability_score", list(quantiles), 10000).alias("q"))
    return arr.select(
        F.inline(
            F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("quantile"), F.col("q").alias("score"))
        )
    ).select(F.col("quantile").cast("double"), F.col("score").cast("int"))


def plan_lot_counts(spark: SparkSession, layer_dir: str) -> DataFrame:
    """Per plan number (NULL plans as one group): lots, plan type, first digit run and penalties."""
    f = _features(spark, layer_dir)
    g = f.groupBy("plan_number").agg(F.count(F.lit(1)).alias("lots_in_plan"))
    digits = F.regexp_extract("plan_number", r"(\d+)", 1)
    run = F.when(digits != "", digits.try_cast("bigint"))
    ptype = F.when(F.col("plan_number").isNotNull(), F.regexp_extract("plan_number", r"^([^0-9]*)", 1))
    is_ps = F.col("plan_number").startswith("PS")
    w = DEFAULT.weights
    return g.select(
        "plan_number",
        "lots_in_plan",
        ptype.alias("plan_type"),
        run.alias("first_digit_run"),
        F.when(is_ps & (run > 700000), w.recent_subdivision_high)
        .when(is_ps & (run > 500000), w.recent_subdivision_low)
        .otherwise(0)
        .cast("int")
        .alias("score_recent_subdivision"),
        F.when(F.col("lots_in_plan") >= 50, w.mass_subdivision_high)
        .when(F.col("lots_in_plan") >= 20, w.mass_subdivision_low)
        .otherwise(0)
        .cast("int")
        .alias("score_mass_subdivision"),
    )


def coverage_report(spark: SparkSession, layer_dir: str) -> DataFrame:
    """Data coverage counts across the stages, one row per metric."""
    p = _layer(spark, layer_dir, "parcels")
    flags = _overlay_flags(spark, layer_dir)
    parts = [
        p.agg(F.count(F.lit(1)).alias("v")).select(F.lit("parcel_rows").alias("metric"), "v"),
        p.agg(F.count_if(G.is_nonempty(F.col("geom"))).alias("v")).select(F.lit("parcels_with_geometry").alias("metric"), "v"),
        _features(spark, layer_dir).agg(F.count(F.lit(1)).alias("v")).select(F.lit("feature_parcels").alias("metric"), "v"),
        topo.eligible(_features(spark, layer_dir)).agg(F.count(F.lit(1)).alias("v")).select(
            F.lit("eligible_parcels").alias("metric"), "v"
        ),
    ]
    for name, col in (("heritage", "has_heritage_overlay"), ("flood", "has_flood_overlay"),
                      ("eso", "has_eso_overlay"), ("vpo", "has_vpo_overlay")):
        parts.append(flags.agg(F.count_if(F.col(col) == 1).alias("v")).select(F.lit(f"{name}_flagged").alias("metric"), "v"))
    parts.append(_flat_rows(spark, layer_dir).agg(F.count(F.lit(1)).alias("v")).select(
        F.lit("candidates_with_centroid").alias("metric"), "v"))
    parts.append(_candidates(spark, layer_dir).agg(F.count_distinct("suitability_tier").alias("v")).select(
        F.lit("distinct_tiers").alias("metric"), "v"))
    for name in LAYERS:
        parts.append(_layer(spark, layer_dir, name).agg(F.count_if(F.col("geom").isNull()).alias("v")).select(
            F.lit(f"{name}_null_geometry").alias("metric"), "v"))
    out = parts[0]
    for x in parts[1:]:
        out = out.unionByName(x)
    return out.select("metric", F.col("v").cast("bigint").alias("value"))


def stats_digest(spark: SparkSession, layer_dir: str, n: int = 10) -> DataFrame:
    """The top zones of the zone shape report packed into one sorted JSON value."""
    stats = rep.zone_shape_stats(_features(spark, layer_dir))
    item = F.struct("zone_code", "parcel_count", "avg_area_sqm", "below_500sqm_count")
    top = rep.top_by(stats, [F.col("parcel_count").desc(), F.col("zone_code")], n, pos="pos")
    packed = top.agg(F.transform(F.array_sort(F.collect_list(F.struct("pos", item.alias("it")))), lambda s: s["it"]).alias("top_zones"))
    totals = stats.agg(F.sum("parcel_count").alias("total_parcels"), F.sum("narrow_lot_count").alias("narrow_total"))
    both = packed.select(F.lit(1).alias("k"), "top_zones").join(totals.select(F.lit(1).alias("k"), "*"), "k")
    return both.select(
        F.lit("zone_shape").alias("report"),
        "top_zones",
        F.to_json("top_zones").alias("digest_json"),
        F.col("total_parcels").cast("bigint"),
        F.col("narrow_total").cast("bigint"),
    )



# ----------------------------------------------------------------- distance queries


def _stop_points(spark, d):
    s = _layer(spark, d, "pt_stops").filter(G.is_nonempty(F.col("geom")) & (F.col("geom.type") == "POINT"))
    pt = F.get(F.get(F.col("geom.parts"), 0)["rings"][0], 0)
    return s.dropDuplicates(["stop_id"]).select("stop_id", "mode", pt["x"].alias("lon"), pt["y"].alias("lat"))


def stops_distance_join(spark: SparkSession, layer_dir: str, max_distance_m: float = 400.0) -> DataFrame:
    """Every (parcel centroid, transit stop) pair within a great-circle distance."""
    from ..operators.nearest import distance_join

    pts = _features(spark, layer_dir).select(
        "parcel_id", F.col("centroid_lon").alias("lon"), F.col("centroid_lat").alias("lat")
    )
    return distance_join(pts, _stop_points(spark, layer_dir), max_distance_m).select(
        "parcel_id", "stop_id", "mode", "distance_m"
    )


def nearby_parcels(spark: SparkSession, layer_dir: str, radius_km: float = 1.0, limit: int = 200) -> DataFrame:
    """Batch radius search: for each train stop, candidates within the radius, nearest first, capped per stop."""
    from pyspark.sql import Window

    from ..operators.nearest import distance_join

    stops = _stop_points(spark, layer_dir).filter(F.col("mode").contains("Train")).select(
        F.col("stop_id"), F.col("lon"), F.col("lat")
    )
    flat = _flat_rows(spark, layer_dir).select(
        "parcel_id", "suitability_score", "suitability_tier", F.col("centroid_lon").alias("lon"),
        F.col("centroid_lat").alias("lat"),
    )
    pairs = distance_join(stops, flat, radius_km * 1000.0)
    w = Window.partitionBy("stop_id").orderBy("distance_m", "parcel_id")
    return (
        pairs.withColumn("position", F.row_number().over(w).cast("int"))
        .filter(F.col("position") <= limit)
        .select("stop_id", "parcel_id", "distance_m", "position", "suitability_score", "suitability_tier")
    )


def outline_layer(spark: SparkSession, layer_dir: str) -> DataFrame:
    """Envelope, convex hull measures and boundary length of every parcel row."""
    from ..operators import kernels

    p = _layer(spark, layer_dir, "parcels").filter(G.is_nonempty(F.col("geom")))
    p = p.select("ufi", "geom", kernels.flat_rings(F.col("geom"), (0, 1, 2)).alias("flat"))
    h = kernels.hull_measures(p, "flat", ["ufi", "geom"])
    b = F.col("geom.bbox")
    return h.select(
        "ufi",
        b["xmin"].alias("env_xmin"),
        b["ymin"].alias("env_ymin"),
        b["xmax"].alias("env_xmax"),
        b["ymax"].alias("env_ymax"),
        "hull_area",
        "hull_perimeter",
        (G.perimeter(F.col("geom")) + G.length(F.col("geom"))).alias("boundary_length"),
        "hull_vertices",
    )


# ----------------------------------------------------------------- sites, exports and ingest


def consolidation_site_components(spark: SparkSession, layer_dir: str) -> DataFrame:
    """Connected consolidation sites grown from chains of qualified pairs."""
    from .sites import site_components

    return cached_stage(
        spark, layer_dir, "consolidation_sites", lambda: site_components(_pairs(spark, layer_dir), _candidates(spark, layer_dir))
    )


def _export_dir(spark, layer_dir, name):
    from .stages import stage_location

    return stage_location(spark, layer_dir, f"exports/{name}")


def _label(*settings: object) -> str:
    """A short name for some settings, so that results of different ones are kept apart."""
    return hashlib.sha1(repr(settings).encode()).hexdigest()[:12]


def export_candidates_geojson(
    spark: SparkSession, layer_dir: str, limit: int = 200000, shown: rep.MapFilter = rep.NO_FILTER
) -> DataFrame:
    """The highest-scoring candidates as one GeoJSON FeatureCollection file; returns the exported rows."""
    from ..sources.export import feature_json, write_feature_collection

    flat = shown.apply(_flat(spark, layer_dir)).filter(F.col("geometry_wkt").isNotNull())
    top = rep.top_by(flat, [F.col("suitability_score").desc(), F.col("parcel_id")], limit, pos="feature_order")
    top = top.withColumn("feature", feature_json(G.to_geojson(F.col("geom_ll")), list(sc.CANDIDATE_COLUMNS)))
    top = cached_stage(spark, layer_dir, f"export_geojson_rows_{_label(limit, shown)}", lambda: top)
    write_feature_collection(top, "feature_order", "feature", _export_dir(spark, layer_dir, "candidates_geojson"))
    return top.select("feature_order", "parcel_id", "suitability_score", "suitability_tier")


def export_candidates_ndjson(
    spark: SparkSession, layer_dir: str, limit: int = 200000, shown: rep.MapFilter = rep.NO_FILTER
) -> DataFrame:
    """Candidates as newline-delimited GeoJSON features, Tier 1 first, up to the limit; returns the lines."""
    from ..config import TIER_ORDER
    from ..sources.export import feature_json, write_ndjson

    flat = shown.apply(_flat(spark, layer_dir)).filter(F.col("geometry_wkt").isNotNull())
    tier_idx = F.array_position(F.array(*[F.lit(t) for t in TIER_ORDER]), F.col("suitability_tier"))
    top = rep.top_by(flat.withColumn("__tier", tier_idx), [F.col("__tier"), F.col("parcel_id")], limit, pos="line_number")
    top = top.withColumn("feature", feature_json(G.to_geojson(F.col("geom_ll")), list(sc.CANDIDATE_COLUMNS)))
    top = cached_stage(spark, layer_dir, f"export_ndjson_rows_{_label(limit, shown)}", lambda: top)
    write_ndjson(top.orderBy("line_number"), "feature", _export_dir(spark, layer_dir, "candidates_ndjson"))
    return top.select("line_number", "parcel_id", "suitability_tier")


def parcel_layer_stream_ingest(spark: SparkSession, layer_dir: str) -> DataFrame:
    """Stream the parcel layer's files into the parcel stage table, resumable after a stop."""
    import os

    from ..streaming.ingest import ingest_parcels
    from .stages import stage_location

    base = stage_location(spark, layer_dir, "stream/parcels")
    # As a pattern the path may name one file or a folder of files; a stream takes a plain path only for a folder.
    layer = os.path.join(layer_dir, "parcels.parque[t]")
    return ingest_parcels(spark, layer, os.path.join(base, "table"), os.path.join(base, "_checkpoint"), file_glob="*")


def geometry_format_convert(spark: SparkSession, layer_dir: str) -> DataFrame:
    """Parcel geometry as ISO WKB hex and GeoJSON, with a check that both convert back exactly."""
    from ..operators.formats import wkb_round_trip

    p = _layer(spark, layer_dir, "parcels").filter(G.is_nonempty(F.col("geom")))
    return wkb_round_trip(p.select("ufi", "geom"), "geom", ["ufi"])


def _index(spark, d):
    from .cells import index_cells as build

    return cached_stage(spark, d, "parcel_cell_index", lambda: build(_features(spark, d)))


def index_cells(spark: SparkSession, layer_dir: str) -> DataFrame:
    """Every 100 m grid cell each parcel covers, with cells wholly inside marked core."""
    return _index(spark, layer_dir)


def index_stats(spark: SparkSession, layer_dir: str) -> DataFrame:
    """Summary of the parcel cell index: rows, parcels, cells, cells per parcel, core and edge cells."""
    from .cells import index_stats as stats

    return stats(_index(spark, layer_dir))


# ----------------------------------------------------------------- polygon operations


def buffer_layer(spark: SparkSession, layer_dir: str) -> DataFrame:
    """The 2 m round-ended corridor of every road feature: area and bounds."""
    from .polygons import buffer_layer as build

    return build(_layer(spark, layer_dir, "roads"))


def repair_layer(spark: SparkSession, layer_dir: str) -> DataFrame:
    """Validity of every parcel row and the area and parts of its even-odd repair."""
    from .polygons import repair_layer as build

    return build(_layer(spark, layer_dir, "parcels"))


def overlay_intersection_areas(spark: SparkSession, layer_dir: str) -> DataFrame:
    """Intersection, union and difference areas of parcels with the scored planning overlays."""
    from .polygons import overlay_intersection_areas as build

    return build(_overlay_join(spark, layer_dir), _features(spark, layer_dir), _layer(spark, layer_dir, "overlays"))


def dissolve_zones(spark: SparkSession, layer_dir: str) -> DataFrame:
    """Planning zones merged by zone code: member count, summed and merged area, merged parts."""
    from .polygons import dissolve

    return dissolve(_layer(spark, layer_dir, "zones"), "zone_code")


def simplify_layer(spark: SparkSession, layer_dir: str, tolerance: float = 1.0, preserve_topology: bool = True) -> DataFrame:
    """Parcel outlines simplified at a tolerance, with vertex counts and areas before and after."""
    from .polygons import simplify_layer as build

    return build(_layer(spark, layer_dir, "parcels"), "ufi", tolerance, preserve_topology)


def _tile_layer(spark, d):
    from .polygons import tile_layer

    return cached_stage(spark, d, "candidates_mvt", lambda: tile_layer(_flat(spark, d)))


def tile_layer_prepare(spark: SparkSession, layer_dir: str) -> DataFrame:
    """Candidates with a repaired Web Mercator geometry, its area and bounds, ready for tiling."""
    return _tile_layer(spark, layer_dir).select(
        "parcel_id", "suitability_tier", "merc_area", "merc_xmin", "merc_ymin", "merc_xmax", "merc_ymax",
        "is_valid_input",
    )


# ----------------------------------------------------------------- vector tiles


def _tile_props(spark, d):
    f = _flat(spark, d)
    return f.select(
        "parcel_id",
        "zone_code",
        "lga_name",
        F.bround("area_sqm", 0).cast("int").alias("area_sqm"),
        F.col("suitability_score").cast("int").alias("suitability_score"),
        "suitability_tier",
        F.col("num_adjacent_parcels").cast("int").alias("num_adjacent_parcels"),
        F.bround("nearest_any_pt_m", 0).cast("int").alias("nearest_any_pt_m"),
        "is_growth_area_lga",
        F.col("compactness_index").cast("float").alias("compactness_index"),
    )


def _tile_features(spark, d):
    from . import tiles

    return cached_stage(
        spark, d, "tile_features", lambda: tiles.tile_features(_tile_layer(spark, d), _tile_props(spark, d))
    )


def tile_features(spark: SparkSession, layer_dir: str) -> DataFrame:
    """Candidates assigned to map tiles for zooms 8-16, simplified, clipped and quantized per tile."""
    t = _tile_features(spark, layer_dir)
    return t.select("z", "x", "y", "parcel_id", G.num_points(F.col("tile_geom")).alias("vertices"),
                    G.to_wkt(F.col("tile_geom")).alias("tile_wkt"), "suitability_tier")


def tile_pyramid(spark: SparkSession, layer_dir: str) -> DataFrame:
    """One vector-tile blob per tile with byte and feature counts, written partitioned by zoom."""
    from . import tiles
    from .stages import stage_location

    out = tiles.tile_pyramid(_tile_features(spark, layer_dir))
    path = stage_location(spark, layer_dir, "tiles")
    out.write.mode("overwrite").partitionBy("z").parquet(path)
    return spark.read.parquet(path).select("z", "x", "y", "features", "bytes", "mvt")


def route_distances(spark: SparkSession, layer_dir: str) -> DataFrame:
    """Walking metres from each parcel to its nearest stop via the router named in the session conf.

    With no router configured, or when it fails, walking_m is NULL.
    """
    from .routing import ROUTER_CONF, HttpRouter
    from .routing import route_distances as build

    url = spark.conf.get(ROUTER_CONF, None)
    router = HttpRouter(url) if url else None
    return build(_features(spark, layer_dir), _layer(spark, layer_dir, "pt_stops"), router)


# ----------------------------------------------------------------- relations between layers


def parcel_zone_relations(spark: SparkSession, layer_dir: str) -> DataFrame:
    """Every zone that a parcel lies in, contains, crosses or touches; parcels without a zone come once with nulls."""
    zones = _layer(spark, layer_dir, "zones")
    found = spatial_join(_features(spark, layer_dir), zones, "parcel_id", "zone_ufi", how="left")
    return found.join(zones.select("zone_ufi", "zone_code"), "zone_ufi", "left").select("parcel_id", "zone_ufi", "zone_code", "relation")


def nearest_road_access(spark: SparkSession, layer_dir: str, near_m: float = 20.0) -> DataFrame:
    """The road nearest to each parcel, however far, and the number of roads within ``near_m`` metres."""
    parcels, roads = _features(spark, layer_dir), _layer(spark, layer_dir, "roads")
    found = nearest_line(parcels, roads, "parcel_id", "road_ufi", within_m=near_m)
    named = found.join(roads.select("road_ufi", "road_name", fr.road_class(F.col("class_code")).alias("road_class")), "road_ufi")
    return parcels.select("parcel_id").join(named, "parcel_id", "left").select(
        "parcel_id", "road_ufi", "road_name", "road_class", F.col("distance").alias("distance_m"),
        F.coalesce("lines_within", F.lit(0)).cast("bigint").alias(f"roads_within_{near_m:g}m"),
    )


# ----------------------------------------------------------------- plans and scenarios


def disjoint_consolidation_plan(spark: SparkSession, layer_dir: str) -> DataFrame:
    """The qualified pairs to merge, best first, so that no parcel is used twice."""
    best_first = [-F.col("combined_score"), -F.col("shared_boundary_m")]
    return disjoint_pairs(_pairs(spark, layer_dir), best_first).select(
        "parcel_1", "parcel_2", "combined_score", "shared_boundary_m", "combined_area_sqm", "lga_name"
    )


def weight_scenarios(spark: SparkSession, layer_dir: str, scenarios: dict[str, dict[str, int]] = sc.SCENARIOS) -> DataFrame:
    """Scores, tiers and ranks of all parcels under other policy weights."""
    return sc.weight_scenarios(_scores(spark, layer_dir), scenarios)


def map_filter_counts(spark: SparkSession, layer_dir: str) -> DataFrame:
    """How many candidates each combination of the map's filters shows."""
    return rep.map_filter_counts(_candidates(spark, layer_dir))


def site_growth_by_lga(spark: SparkSession, layer_dir: str) -> DataFrame:
    """Connected consolidation sites per local government area."""
    return sites_by_lga(consolidation_site_components(spark, layer_dir), _candidates(spark, layer_dir))


def overlay_coverage_share(spark: SparkSession, layer_dir: str) -> DataFrame:
    """The share of each parcel that heritage, flood, environmental and vegetation overlays cover."""
    from .polygons import overlay_coverage

    return overlay_coverage(_overlay_join(spark, layer_dir), _features(spark, layer_dir), _layer(spark, layer_dir, "overlays"))


def merged_site_shapes(spark: SparkSession, layer_dir: str) -> DataFrame:
    """Area, outline, width and compactness of the site that each qualified pair would form."""
    from .polygons import merged_sites

    return merged_sites(_pairs(spark, layer_dir), _features(spark, layer_dir))
