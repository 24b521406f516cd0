"""Suitability scoring, tiers, global rank, and the flat serving tables.

Every scoring term is one rule in ``score_rules``: a name, a condition over
the assembled feature columns, and its weight. The same list builds the term
columns, the two subtotals and the total, so weights live in one place.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, LOWEST_TIER, TIERS, Params
from ..functions import crs
from ..functions import geometry as G


def assemble_features(
    topology: DataFrame,
    features: DataFrame,
    transit: DataFrame,
    centres: DataFrame,
    frontage: DataFrame,
    flags: DataFrame,
) -> DataFrame:
    """Left-join every feature table onto the topology parcels (one row per parcel)."""
    f = features.drop("zone_code", "area_sqm", "perimeter_m", "geom", "hull_area", "ufi")
    return (
        topology.join(f, "parcel_id", "left")
        .join(transit, "parcel_id", "left")
        .join(centres, "parcel_id", "left")
        .join(frontage, "parcel_id", "left")
        .join(flags, "parcel_id", "left")
    )


def score_rules(params: Params = DEFAULT) -> list[tuple[str, Column, int]]:
    """(term column, condition, points) for every scoring term; a NULL condition scores 0."""
    w = params.weights
    c = F.col
    zone = c("zone_code")
    plan_digits = F.regexp_extract(c("plan_number"), r"(\d+)", 1)
    plan_no = F.when(plan_digits != "", plan_digits.try_cast("decimal(38,0)"))
    is_ps = c("plan_number").startswith("PS")

    def flag(name: str) -> Column:
        return F.coalesce(c(name), F.lit(False))

    return [
        ("score_hctz_zone", zone.contains("HCTZ") | zone.contains("MUZ"), w.hctz_zone),
        ("score_residential_zone", zone.startswith("GRZ") | zone.startswith("NRZ"), w.residential_zone),
        ("score_pt_proximity", flag("within_800m_train") | flag("within_800m_tram"), w.pt_proximity),
        ("score_bus_proximity", c("within_400m_bus"), w.bus_proximity),
        ("score_activity_centre", c("within_800m_ac"), w.activity_centre),
        ("score_metro_ac", c("within_800m_mac"), w.metro_ac),
        ("score_small_lot", c("below_min_area_500"), w.small_lot),
        ("score_very_small_lot", c("below_min_area_300"), w.very_small_lot),
        ("score_narrow_frontage", c("below_frontage_15m"), w.narrow_frontage),
        ("score_very_narrow", c("narrow_lot"), w.very_narrow),
        ("score_poor_shape", c("compactness_index") < 0.3, w.poor_shape),
        ("score_elongated", c("elongation_index") > 3, w.elongated),
        ("score_internal_lot", c("is_internal_lot"), w.internal_lot),
        ("score_good_adjacency", c("adjacent_same_zone_count") > 0, w.good_adjacency),
        ("score_long_shared_boundary", c("has_long_shared_boundary"), w.long_shared_boundary),
        ("score_laneway_access", c("has_laneway_access"), w.laneway_access),
        ("score_isolated", c("is_isolated_lot"), w.isolated),
        ("score_large_lot", c("area_sqm") > 1000, w.large_lot),
        ("score_corner_lot", c("is_corner_lot"), w.corner_lot),
        ("score_heritage_overlay", c("has_heritage_overlay") == 1, w.heritage_overlay),
        ("score_flood_overlay", c("has_flood_overlay") == 1, w.flood_overlay),
        ("score_eso_overlay", c("has_eso_overlay") == 1, w.eso_overlay),
        ("score_vpo_overlay", c("has_vpo_overlay") == 1, w.vpo_overlay),
        ("score_growth_area_lga", c("lga_name").isin(*params.growth_lgas), w.growth_area_lga),
        (
            "score_recent_subdivision",
            (is_ps & (plan_no > 700000), w.recent_subdivision_high, is_ps & (plan_no > 500000), w.recent_subdivision_low),
            0,
        ),
        (
            "score_mass_subdivision",
            (c("lots_in_plan") >= 50, w.mass_subdivision_high, c("lots_in_plan") >= 20, w.mass_subdivision_low),
            0,
        ),
    ]


def _term(cond, points: int) -> Column:
    if isinstance(cond, tuple):
        hi, hi_pts, lo, lo_pts = cond
        return F.when(F.coalesce(hi, F.lit(False)), hi_pts).when(F.coalesce(lo, F.lit(False)), lo_pts).otherwise(0)
    return F.when(F.coalesce(cond, F.lit(False)), points).otherwise(0)


def _is_positive(cond, points: int) -> bool:
    if isinstance(cond, tuple):
        return cond[1] > 0
    return points > 0


def score(assembled: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Add every term column, ``opportunity_score``, ``constraint_score`` and ``suitability_score``."""
    rules = score_rules(params)
    defaults = {
        "num_adjacent_parcels": 0,
        "adjacent_same_zone_count": 0,
        "lots_in_plan": 0,
        "num_road_frontages": 0,
    }
    df = assembled
    for col, v in defaults.items():
        df = df.withColumn(col, F.coalesce(F.col(col), F.lit(v).cast(df.schema[col].dataType)))
    for col in ("is_corner_lot", "has_laneway_access", "has_arterial_frontage"):
        df = df.withColumn(col, F.coalesce(F.col(col), F.lit(False)))
    terms = [(name, _term(cond, pts).cast("int"), _is_positive(cond, pts)) for name, cond, pts in rules]
    df = df.select("*", *[t.alias(n) for n, t, _ in terms])
    pos = [F.col(n) for n, _, p in terms if p]
    neg = [F.col(n) for n, _, p in terms if not p]
    df = df.withColumn("opportunity_score", sum(pos[1:], pos[0]).cast("int"))
    df = df.withColumn("constraint_score", sum(neg[1:], neg[0]).cast("int"))
    df = df.withColumn("suitability_score", (F.col("opportunity_score") + F.col("constraint_score")).cast("int"))
    return df.withColumn(
        "is_growth_area_lga", F.when(F.col("lga_name").isNotNull(), F.col("lga_name").isin(*params.growth_lgas))
    )


def term_columns(params: Params = DEFAULT) -> tuple[str, ...]:
    """Names of the term columns, in rule order."""
    return tuple(name for name, _, _ in score_rules(params))


def tier(score_col: Column) -> Column:
    expr = None
    for cut, label in TIERS:
        expr = F.when(score_col >= cut, label) if expr is None else expr.when(score_col >= cut, label)
    return expr.otherwise(LOWEST_TIER)


def rank_by_score(scores: DataFrame, col: str = "suitability_score", out: str = "rank") -> DataFrame:
    """Global RANK() by descending score without moving all rows to one partition.

    Scores are integer sums of fixed weights, so there are at most
    (sum of |weights| + 1) distinct values, a few hundred whatever the data
    size: count rows per score (a partial aggregate), rank those values with a
    window, and broadcast that bounded table back onto the scores.
    """
    per = scores.groupBy(col).agg(F.count(F.lit(1)).alias("__n"))
    w = Window.orderBy(F.col(col).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per.select(col, (F.coalesce(F.sum("__n").over(w), F.lit(0)) + 1).cast("int").alias(out))
    return scores.join(F.broadcast(ranks), col, "left")


#: Policy scenarios: the points that differ from the usual weights.
SCENARIOS = {
    "default": {},
    "transit": {"pt_proximity": 40, "bus_proximity": 20},
    "heritage": {"heritage_overlay": -100},
}


def weight_scenarios(scores: DataFrame, scenarios: dict[str, dict[str, int]] = SCENARIOS, params: Params = DEFAULT) -> DataFrame:
    """Every parcel's score, tier and rank under other weights, and how they differ from those under ``params``.

    ``scenarios`` names for each scenario the fields of ``Weights`` that it replaces; an unknown one is an error.
    ``scores`` comes from ``score``. All scenarios are scored in one pass, and ranks follow from the number of parcels
    with each score, a few hundred rows a scenario. ``rank_change`` is positive for a parcel that rises.
    """

    def total(weights: dict[str, int]) -> Column:
        terms = [_term(cond, points) for _, cond, points in score_rules(replace(params, weights=replace(params.weights, **weights)))]
        return sum(terms[1:], terms[0]).cast("int")

    each = [F.struct(F.lit(name).alias("scenario"), total(weights).alias("suitability_score")) for name, weights in scenarios.items()]
    rows = scores.select("parcel_id", F.col("suitability_score").alias("usual"), F.inline(F.array(*each)))

    def ranks(counts: DataFrame, score_col: str, rank: str) -> DataFrame:
        above = Window.partitionBy("scenario").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
        return counts.select("scenario", F.col("score").alias(score_col), (F.coalesce(F.sum("n").over(above), F.lit(0)) + 1).cast("int").alias(rank))

    new = rows.groupBy("scenario", F.col("suitability_score").alias("score")).agg(F.count(F.lit(1)).alias("n"))
    old = scores.groupBy(F.col("suitability_score").alias("score")).agg(F.count(F.lit(1)).alias("n")).withColumn("scenario", F.lit(""))
    rows = rows.join(ranks(new, "suitability_score", "rank"), ["scenario", "suitability_score"])
    rows = rows.join(ranks(old, "usual", "usual_rank").drop("scenario"), "usual")
    new_tier = tier(F.col("suitability_score"))
    return rows.select(
        "scenario", "parcel_id", "suitability_score", new_tier.alias("suitability_tier"), "rank",
        (F.col("usual_rank") - F.col("rank")).alias("rank_change"), (new_tier != tier(F.col("usual"))).alias("tier_changed"),
    )


CANDIDATE_COLUMNS = (
    "parcel_id", "plan_number", "lot_number", "zone_code", "zone_description", "lga_code", "lga_name",
    "centroid_lon", "centroid_lat", "area_sqm", "perimeter_m", "compactness_index", "aspect_ratio",
    "elongation_index", "num_adjacent_parcels", "longest_shared_boundary_m", "adjacent_same_zone_count",
    "nearest_any_pt_m", "is_growth_area_lga", "lots_in_plan", "score_growth_area_lga", "score_recent_subdivision",
    "score_mass_subdivision", "opportunity_score", "constraint_score", "suitability_score", "suitability_tier", "rank",
)


def candidates(scores: DataFrame, features: DataFrame) -> DataFrame:
    """Every scored parcel with its tier, global rank and parcel geometry."""
    g = features.select("parcel_id", "geom")
    ranked = rank_by_score(scores.withColumn("suitability_tier", tier(F.col("suitability_score"))))
    return ranked.join(g, "parcel_id", "left").select(*CANDIDATE_COLUMNS, "geom")


def flat_candidates(cands: DataFrame) -> DataFrame:
    """Serving rows: centroid present, measures rounded, geometry as lon/lat WKT."""
    c = cands.filter(F.col("centroid_lon").isNotNull() & F.col("centroid_lat").isNotNull())
    rounded = {
        "area_sqm": 2, "perimeter_m": 2, "longest_shared_boundary_m": 2, "nearest_any_pt_m": 2,
        "compactness_index": 4, "aspect_ratio": 4, "elongation_index": 4,
    }
    cols = [F.round(F.col(n), rounded[n]).alias(n) if n in rounded else F.col(n) for n in CANDIDATE_COLUMNS]
    # The text is made from the finished outline, so that a row's corners are projected once.
    c = c.select(*cols, crs.transform(F.col("geom"), 3111, 4326).alias("geom_ll"))
    return c.select(*CANDIDATE_COLUMNS, G.to_wkt(F.col("geom_ll")).alias("geometry_wkt"), "geom_ll")


def qualified_pairs(adjacency: DataFrame, cands: DataFrame, min_shared: float = 5.0, min_score: int = 40) -> DataFrame:
    """Same-zone neighbour pairs sharing more than ``min_shared`` metres, both scoring at least ``min_score``."""
    side = cands.filter(F.col("suitability_score") >= min_score).select(
        "parcel_id", "suitability_score", "zone_code", "lga_name", "centroid_lon", "centroid_lat", "area_sqm"
    )
    s1 = side.select(*[F.col(c).alias(f"{c}_1") for c in side.columns])
    s2 = side.select(*[F.col(c).alias(f"{c}_2") for c in side.columns])
    p = (
        adjacency.filter(F.col("shared_boundary_m") > min_shared)
        .select("parcel_1", "parcel_2", "shared_boundary_m")
        .join(s1, F.col("parcel_1") == F.col("parcel_id_1"))
        .join(s2, F.col("parcel_2") == F.col("parcel_id_2"))
        .filter(F.col("zone_code_1") == F.col("zone_code_2"))
    )
    return p.select(
        "parcel_1",
        "parcel_2",
        F.round("shared_boundary_m", 2).alias("shared_boundary_m"),
        F.col("suitability_score_1").alias("score_1"),
        F.col("suitability_score_2").alias("score_2"),
        (F.col("suitability_score_1") + F.col("suitability_score_2")).alias("combined_score"),
        F.col("zone_code_1").alias("zone_1"),
        F.col("zone_code_2").alias("zone_2"),
        F.col("lga_name_1").alias("lga_name"),
        F.col("centroid_lon_1").alias("lon_1"),
        F.col("centroid_lat_1").alias("lat_1"),
        F.col("centroid_lon_2").alias("lon_2"),
        F.col("centroid_lat_2").alias("lat_2"),
        F.round(F.col("area_sqm_1") + F.col("area_sqm_2"), 2).alias("combined_area_sqm"),
    )


def scored_pairs(adjacency: DataFrame, scores: DataFrame) -> DataFrame:
    """Pairs sharing boundary, by the sum of both scores, with a recommendation."""
    side = scores.select("parcel_id", "suitability_score", "area_sqm")
    s1 = side.select(F.col("parcel_id").alias("parcel_1"), F.col("suitability_score").alias("score_1"), F.col("area_sqm").alias("a1"))
    s2 = side.select(F.col("parcel_id").alias("parcel_2"), F.col("suitability_score").alias("score_2"), F.col("area_sqm").alias("a2"))
    p = adjacency.filter(F.col("shared_boundary_m") > 0).join(s1, "parcel_1").join(s2, "parcel_2")
    comb = F.col("score_1") + F.col("score_2")
    same = F.coalesce(F.col("zone_1") == F.col("zone_2"), F.lit(False))
    return p.select(
        "parcel_1", "parcel_2", "zone_1", "zone_2", "shared_boundary_m", "score_1", "score_2",
        comb.cast("int").alias("combined_score"),
        F.round("a1", 2).alias("area_1_sqm"),
        F.round("a2", 2).alias("area_2_sqm"),
        F.round(F.col("a1") + F.col("a2"), 2).alias("combined_area_sqm"),
        F.when((comb >= 150) & same, "Excellent - High priority, same zone")
        .when((comb >= 120) & same, "Very Good - Strong candidate, same zone")
        .when(comb >= 100, "Good - Worth considering")
        .otherwise("Moderate")
        .alias("consolidation_recommendation"),
    )
