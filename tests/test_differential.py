"""The grid joins and kernels against JTS's general answers over whole small layers."""

import os

import pytest
from pyspark.sql import functions as F

from parcelspark.functions import geometry as G
from parcelspark.operators import jts
from parcelspark.plans import jobs
from parcelspark.plans import topology as topo


@pytest.fixture(scope="module")
def layers(spark, data_dir):
    jts.register(spark)
    return os.path.join(data_dir, "sf0.001")


def _wkt(df, id_col, prefix):
    return df.select(F.col(id_col).alias(f"{prefix}_id"), G.to_wkt(F.col("geom")).alias(f"{prefix}_wkt"),
                     F.col("geom.bbox").alias(f"{prefix}_b"))


def _boxes_meet(a, b, pad):
    return ((F.col(f"{a}_b.xmin") - pad <= F.col(f"{b}_b.xmax")) & (F.col(f"{b}_b.xmin") <= F.col(f"{a}_b.xmax") + pad)
            & (F.col(f"{a}_b.ymin") - pad <= F.col(f"{b}_b.ymax")) & (F.col(f"{b}_b.ymin") <= F.col(f"{a}_b.ymax") + pad))


def test_adjacency_matches_jts(spark, layers):
    f = topo.eligible(jobs._features(spark, layers))
    a, b = _wkt(f, "parcel_id", "a"), _wkt(f, "parcel_id", "b")
    # boundary points within 1e-6 m are coincident: a pair meets when JTS says it intersects, or when its
    # boundaries share length once snapped within that tolerance (rotated T-junctions sit ~1e-9 m off)
    brute = (
        a.join(b, F.col("a_id") < F.col("b_id")).filter(_boxes_meet("a", "b", 1e-6))
        .select("a_id", "b_id", F.call_function("ps_intersects", "a_wkt", "b_wkt").alias("i"),
                F.call_function("ps_shared_boundary", "a_wkt", "b_wkt", F.lit(1e-6)).alias("len"))
        .filter(F.col("i") | (F.col("len") > 0))
    )
    want = {(r.a_id, r.b_id): r.len for r in brute.collect()}
    got = {(r.parcel_1, r.parcel_2): r.shared_boundary_m for r in jobs.parcel_adjacency(spark, layers).collect()}
    assert set(got) == set(want)
    worst = max(abs(got[k] - want[k]) for k in got)
    assert worst <= 0.011


def test_zone_containment_matches_jts(spark, layers):
    parcels = jobs._layer(spark, layers, "parcels").filter(G.is_nonempty(F.col("geom")))
    pts = parcels.select("parcel_pfi", "ufi", G.centroid(F.col("geom")).alias("c"))
    zones = _wkt(jobs._layer(spark, layers, "zones").filter(G.is_nonempty(F.col("geom"))), "zone_ufi", "z")
    hits = pts.join(zones, (F.col("c.x") >= F.col("z_b.xmin")) & (F.col("c.x") <= F.col("z_b.xmax"))
                    & (F.col("c.y") >= F.col("z_b.ymin")) & (F.col("c.y") <= F.col("z_b.ymax")))
    jts_in = hits.filter(F.call_function("ps_contains_point", "z_wkt", F.col("c.x"), F.col("c.y")))
    ours = hits.join(jobs._layer(spark, layers, "zones").select(F.col("zone_ufi").alias("z_id"), "geom"), "z_id")
    from parcelspark.functions.predicates import point_strictly_inside

    ours_in = ours.filter(point_strictly_inside(F.col("geom"), F.col("c.x"), F.col("c.y")))
    a = {(r.ufi, r.z_id) for r in jts_in.select("ufi", "z_id").collect()}
    b = {(r.ufi, r.z_id) for r in ours_in.select("ufi", "z_id").collect()}
    assert a == b and len(a) > 0


def test_frontage_matches_jts_buffer(spark, layers):
    feats = _wkt(jobs._features(spark, layers), "parcel_id", "p").filter(F.call_function("ps_is_valid", "p_wkt"))
    roads = _wkt(jobs._layer(spark, layers, "roads").filter(G.is_nonempty(F.col("geom"))), "road_ufi", "r")
    brute = (
        feats.join(roads, _boxes_meet("p", "r", 2.0))
        .select("p_id", "r_id", F.call_function("ps_boundary_in_buffer", "p_wkt", "r_wkt", F.lit(2.0)).alias("len"))
    )
    want = {(r.p_id, r.r_id): r.len for r in brute.collect()}
    valid = {r.p_id for r in feats.select("p_id").collect()}
    got = {(r.parcel_id, r.road_ufi): r.frontage_length_m for r in jobs.parcel_road_intersections(spark, layers).collect()
           if r.parcel_id in valid}
    # a polygonal buffer (64 segments per quarter circle) cuts the round ends slightly short,
    # and pairs whose length lies right at the 0.5 m cut may fall either side
    clear = {k for k, v in want.items() if abs(v - 0.5) > 0.05}
    assert {k for k in got if k in clear} == {k for k in clear if want[k] > 0.5}
    assert max(abs(got[k] - want[k]) for k in got if k in want) <= 0.02


def test_measures_match_jts(spark, layers):
    from parcelspark.functions import crs

    f = jobs._features(spark, layers)
    g = F.col("geom")
    w = G.to_wkt(g)
    m = f.select(
        "parcel_id", "area_sqm", "perimeter_m", "hull_area",
        F.call_function("ps_measure", w, F.lit("area")).alias("a"),
        F.call_function("ps_measure", w, F.lit("length")).alias("p"),
        F.call_function("ps_measure", w, F.lit("hull_area")).alias("h"),
        G.centroid(g).alias("c"),
        F.call_function("ps_measure", w, F.lit("centroid_x")).alias("cx"),
        F.call_function("ps_measure", w, F.lit("centroid_y")).alias("cy"),
    ).collect()
    assert len(m) > 800
    for r in m:
        assert r.area_sqm == pytest.approx(r.a, abs=0.006), r.parcel_id
        assert r.perimeter_m == pytest.approx(r.p, abs=0.006), r.parcel_id
        assert r.hull_area == pytest.approx(r.h, rel=1e-9, abs=1e-6), r.parcel_id
        if r.a > 0:
            assert r.c.x == pytest.approx(r.cx, abs=1e-6) and r.c.y == pytest.approx(r.cy, abs=1e-6), r.parcel_id


def test_overlay_join_matches_jts(spark, layers):
    f = _wkt(jobs._features(spark, layers), "parcel_id", "p")
    o = _wkt(jobs._layer(spark, layers, "overlays").filter(G.is_nonempty(F.col("geom"))), "overlay_ufi", "o")
    brute = (
        f.join(o, _boxes_meet("p", "o", 1e-6))
        .select("p_id", "o_id", F.call_function("ps_intersects", "p_wkt", "o_wkt").alias("i"),
                F.call_function("ps_touches", "p_wkt", "o_wkt").alias("t"),
                F.call_function("ps_shared_boundary", "p_wkt", "o_wkt", F.lit(1e-6)).alias("len"))
        .filter(F.col("i") | (F.col("len") > 0))
        .collect()
    )
    want = {(r.p_id, r.o_id): r.t for r in brute}
    got = {(r.parcel_id, r.overlay_ufi): r.touches_only for r in jobs.overlay_spatial_join(spark, layers).collect()}
    assert set(got) == set(want)
    assert all(got[k] == want[k] for k in got if want[k] is not None)
