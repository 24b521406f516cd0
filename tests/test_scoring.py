import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from parcelspark.plans import scoring as sc

from .helpers import box, parcels

ALL_TRUE = dict(
    zone_code="GRZMUZ", within_800m_train=True, within_800m_tram=False, within_400m_bus=True, within_800m_ac=True,
    within_800m_mac=True, below_min_area_500=True, below_min_area_300=True, below_frontage_15m=True, narrow_lot=True,
    compactness_index=0.2, elongation_index=3.5, is_internal_lot=True, adjacent_same_zone_count=2,
    has_long_shared_boundary=True, has_laneway_access=True, is_isolated_lot=True, area_sqm=1200.0, is_corner_lot=True,
    has_heritage_overlay=1, has_flood_overlay=1, has_eso_overlay=1, has_vpo_overlay=1, lga_name="CASEY",
    plan_number="PS700001A", lots_in_plan=50, num_adjacent_parcels=3, num_road_frontages=2, has_arterial_frontage=True,
)
SCHEMA = (
    "zone_code string, within_800m_train boolean, within_800m_tram boolean, within_400m_bus boolean, "
    "within_800m_ac boolean, within_800m_mac boolean, below_min_area_500 boolean, below_min_area_300 boolean, "
    "below_frontage_15m boolean, narrow_lot boolean, compactness_index double, elongation_index double, "
    "is_internal_lot boolean, adjacent_same_zone_count bigint, has_long_shared_boundary boolean, "
    "has_laneway_access boolean, is_isolated_lot boolean, area_sqm double, is_corner_lot boolean, "
    "has_heritage_overlay int, has_flood_overlay int, has_eso_overlay int, has_vpo_overlay int, lga_name string, "
    "plan_number string, lots_in_plan bigint, num_adjacent_parcels bigint, num_road_frontages int, "
    "has_arterial_frontage boolean"
)


def test_every_term_true_and_false(spark):
    cols = [c.split(" ")[0] for c in SCHEMA.split(", ")]
    true_row = tuple(ALL_TRUE[c] for c in cols)
    false_row = ("C2Z", False, False, False, False, False, False, False, False, False, 0.9, 1.0, False, 0, False,
                 False, False, 400.0, False, 0, 0, 0, 0, "BALLARAT", "LP123", 3, 1, 1, False)
    null_row = tuple(None for _ in cols)
    out = sc.score(spark.createDataFrame([true_row, false_row, null_row], SCHEMA)).collect()
    t, f, n = out
    terms = sc.term_columns()
    assert len(terms) == 26
    assert all(t[c] != 0 for c in terms) and all(f[c] == 0 for c in terms) and all(n[c] == 0 for c in terms)
    assert (t.opportunity_score, t.constraint_score, t.suitability_score) == (240, -265, -25)
    assert (f.suitability_score, n.suitability_score) == (0, 0)
    assert t.is_growth_area_lga is True and f.is_growth_area_lga is False and n.is_growth_area_lga is None


def test_plan_penalties(spark):
    plans = [("PS500000", 19), ("PS500001", 20), ("PS700000", 49), ("PS700001A", 50), ("PS", 1), ("LP800000", 60), (None, 20)]
    df = spark.createDataFrame(plans, "plan_number string, lots_in_plan bigint")
    for c in SCHEMA.split(", "):
        name, typ = c.split(" ")
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None).cast(typ))
    got = [(r.score_recent_subdivision, r.score_mass_subdivision) for r in sc.score(df).collect()]
    assert got == [(0, 0), (-15, -10), (-15, -10), (-25, -20), (0, 0), (0, -20), (0, -10)]


def test_rank_equals_window_rank(spark):
    rnd = random.Random(9)
    rows = [(f"p{i}", rnd.randint(-60, 120)) for i in range(500)]
    df = spark.createDataFrame(rows, "parcel_id string, suitability_score int")
    got = {r.parcel_id: r.rank for r in sc.rank_by_score(df).collect()}
    want = {r.parcel_id: r.rk for r in df.select("parcel_id", F.rank().over(Window.orderBy(F.desc("suitability_score"))).alias("rk")).collect()}
    assert got == want


def test_flat_candidates_project_an_outline_once(spark):
    row = parcels(spark, [("1", box(2500000, 2500000, 2500020, 2500030))]).select("geom")
    for name in sc.CANDIDATE_COLUMNS:
        row = row.withColumn(name, F.lit(1.0))
    flat = sc.flat_candidates(row).select("geometry_wkt", "geom_ll")
    assert flat._jdf.queryExecution().optimizedPlan().toString().count("ATAN2") == 1
    got = flat.first()
    assert got.geometry_wkt.startswith("POLYGON ((145") and got.geometry_wkt.count(",") == 4
    assert got.geom_ll.srid == 4326
