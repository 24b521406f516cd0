import math

import pytest
from pyspark.sql import functions as F

from parcelspark.functions import crs, sphere
from parcelspark.functions import geometry as G
from parcelspark.plans import features as feat

from .helpers import box, cover_zone, parcels


def _measure(spark, wkts):
    df = G.with_geometry(spark.createDataFrame([(w,) for w in wkts], "w string"), "w", "g")
    g = F.col("g")
    return df.select("w", G.area(g).alias("a"), G.perimeter(g).alias("p"), G.length(g).alias("l"),
                     G.centroid(g).alias("c"), G.num_points(g).alias("n")).collect()


def test_parse_and_measure(spark):
    rows = _measure(spark, [
        box(0, 0, 15, 30),
        "POLYGON((0 0,12 9,-6 33,-18 24,0 0))",
        "POLYGON ((0 0, 40 0, 40 30, 0 30, 0 0), (10 10, 10 20, 20 20, 20 10, 10 10))",
        "MULTIPOLYGON (((0 0, 1 0, 1 1, 0 0)), ((5 5, 6 5, 6 6, 5 5)))",
        "LINESTRING (0 0, 3 4)",
        "MULTILINESTRING ((0 0, 1 0), (0 1, 0 3))",
    ])
    assert [round(r.a, 9) for r in rows] == [450, 450, 1100, 1, 0, 0]
    assert [round(r.p, 9) for r in rows[:3]] == [90, 90, 180]
    assert [r.l for r in rows[4:]] == [5, 3]
    assert rows[2].c.x == pytest.approx(20.454545454545453) and rows[2].c.y == pytest.approx(15.0)
    assert rows[4].c.x == pytest.approx(1.5) and rows[4].c.y == pytest.approx(2.0)


def test_bad_text_gives_null_and_empty_is_not_null(spark):
    # made-up corrupt geometry text for the test
    df = spark.createDataFrame([("POLYGON ((1 2, 3 4, 5",), ("POLYGON EMPTY",), (None,), ("POLYGON ((0 0, 1 0, 1 1))",),
                                ("NOT WKT",), ("  POINT (1 2)  ",)], "w string")
    out = G.with_geometry(df, "w", "g").select(F.col("g").isNull().alias("null"),
                                               F.size(F.col("g.parts")).alias("parts")).collect()
    assert [r.null for r in out] == [True, False, True, True, True, False]
    assert out[1].parts == 0


def test_precision_far_from_origin(spark):
    shift = (2500000, 2400000)
    wkt = "POLYGON((0 0,12 9,-6 33,-18 24,0 0))"
    moved = "POLYGON((" + ",".join(f"{x + shift[0]} {y + shift[1]}" for x, y in
                                   [(0, 0), (12, 9), (-6, 33), (-18, 24), (0, 0)]) + "))"
    a, b = _measure(spark, [wkt, moved])
    assert b.a == pytest.approx(a.a, abs=1e-6)
    assert b.c.x - shift[0] == pytest.approx(a.c.x, abs=1e-6)


def test_haversine_and_projections(spark):
    df = spark.createDataFrame([(144.9631, -37.8136, 151.2093, -33.8688)], "a double, b double, c double, d double")
    r = df.select(
        sphere.haversine_m(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("d"),
        crs.lonlat_to_mercator(F.col("a"), F.col("b")).alias("m"),
        crs.lonlat_to_lcc(F.col("a"), F.col("b")).alias("l"),
    ).first()
    assert round(r.d, 2) == 713428.47
    assert (round(r.m.x, 2), round(r.m.y, 2)) == (16137218.48, -4553127.11)
    back = df.select(crs.lonlat_to_lcc(F.col("a"), F.col("b")).alias("l")).select(
        crs.lcc_to_lonlat(F.col("l.x"), F.col("l.y")).alias("ll")).first().ll
    assert back.x == pytest.approx(144.9631, abs=1e-9) and back.y == pytest.approx(-37.8136, abs=1e-9)
    # the projection origin maps to the false easting and northing
    o = spark.range(1).select(crs.lonlat_to_lcc(F.lit(145.0), F.lit(-37.0)).alias("o")).first().o
    assert o.x == pytest.approx(2500000.0, abs=1e-6) and o.y == pytest.approx(2500000.0, abs=1e-6)


SHAPES = [
    # name, wkt, area, perimeter, hull efficiency, compactness, width, depth
    ("standard", box(0, 0, 15, 30), 450, 90, 1, 0.6981, 15, 30),
    ("rotated", "POLYGON((0 0,12 9,-6 33,-18 24,0 0))", 450, 90, 1, 0.6981, 15, 30),
    ("narrow", box(0, 0, 8, 32), 256, 80, 1, 0.5027, 8, 32),
    ("sliver", box(0, 0, 0.125, 32), 4, 64.25, 1, 0.0122, 0.13, 32),
    ("concave", "POLYGON((0 0,40 0,40 5,5 5,5 40,0 40,0 0))", 375, 160, 0.3797, 0.1841, None, None),
    ("round", "POLYGON((10 0,20 0,30 10,30 20,20 30,10 30,0 20,0 10,10 0))", 700, 96.57, 1, 0.9433, None, None),
    ("holed", "POLYGON ((0 0, 40 0, 40 30, 0 30, 0 0), (10 10, 10 20, 20 20, 20 10, 10 10))", 1100, 180, 0.9167,
     0.4266, 30, 40),
]


@pytest.mark.parametrize("shift", [(0, 0), (2500000, 2400000)])
def test_shape_features(spark, shift):
    def moved(wkt):
        import re

        def sub(m):
            return f"{float(m.group(1)) + shift[0]} {float(m.group(2)) + shift[1]}"

        return re.sub(r"(-?[\d.]+) (-?[\d.]+)", sub, wkt)

    p = parcels(spark, [(f"{i:03d}", moved(w)) for i, (_, w, *_rest) in enumerate(SHAPES)])
    z = cover_zone(spark, extent=(shift[0] - 100, shift[1] - 100, shift[0] + 100, shift[1] + 100))
    f = feat.geometric_features(feat.assign_zones(p, z)).orderBy("parcel_id").collect()
    for row, (name, _, a, per, he, comp, w, d) in zip(f, SHAPES):
        assert row.area_sqm == pytest.approx(a, abs=0.01), name
        assert row.perimeter_m == pytest.approx(per, abs=0.01), name
        assert row.hull_efficiency == pytest.approx(he, abs=1e-4), name
        assert row.compactness_index == pytest.approx(comp, abs=1e-4), name
        if w is None:
            assert row.est_width_m is None, name
        else:
            assert row.est_width_m == pytest.approx(w, abs=0.01), name
            assert row.est_depth_m == pytest.approx(d, abs=0.01), name
    flags = {r.parcel_id: r for r in f}
    assert flags["003"].is_sliver and not flags["003"].below_min_area_500
    assert flags["002"].narrow_lot and flags["000"].below_frontage_15m is False


def test_zone_choice_smallest_and_strict(spark):
    # parcel centroid (5, 5); an outer zone, a smaller inner zone, and a zone whose edge passes the centroid
    p = parcels(spark, [("1", box(0, 0, 10, 10)), ("2", box(100, 100, 110, 110))])
    from .helpers import zones

    z = zones(spark, [(1, "GRZ1", box(-50, -50, 50, 50)), (2, "NRZ1", box(-5, -5, 20, 20)),
                      (3, "MUZ", box(5, -10, 30, 30)), (4, "C1Z", box(104, 104, 106, 106))])
    out = {r.parcel_pfi: r for r in feat.assign_zones(p, z).collect()}
    assert out["1"].zone_code == "NRZ1"
    # centroid of parcel 2 (105, 105) lies inside the small zone C1Z
    assert out["2"].zone_code == "C1Z"


def test_hull_of_collinear_points(spark):
    from parcelspark.operators import kernels

    df = G.with_geometry(spark.createDataFrame([("POLYGON ((0 0, 5 0, 10 0, 10 10, 0 10, 0 0))",)], "w string"), "w", "g")
    h = kernels.hull_measures(df.withColumn("f", kernels.flat_rings(F.col("g"))), "f", ["w"]).first()
    assert h.hull_area == pytest.approx(100) and h.hull_perimeter == pytest.approx(40) and h.hull_vertices == 4
    assert math.isfinite(h.hull_area)


def test_hull_fast_path_agrees_with_exact_path(spark):
    from parcelspark.operators import kernels

    rows = [
        ("POLYGON ((0 0, 10 0, 10 0, 10 10, 0 10, 0 0))",),  # repeated vertex
        ("POLYGON ((0 0, 5 0, 10 0, 10 10, 0 10, 0 0))",),  # collinear vertex
        ("POLYGON ((0 0, 10 0, 10 10, 5 3, 0 10, 0 0))",),  # concave
        ("POLYGON ((0 0, 4 8, 8 0, 0 5, 8 5, 0 0))",),  # self-crossing star
        ("POLYGON ((0 0, 10 0, 10 10, 0 10, 0 0), (2 2, 2 4, 4 4, 4 2, 2 2))",),  # with a hole
    ]
    df = G.with_geometry(spark.createDataFrame(rows, "w string"), "w", "g")
    h = kernels.hull_measures(df.withColumn("f", kernels.flat_rings(F.col("g"))), "f", ["w"]).collect()
    assert [(round(r.hull_area, 9), r.hull_vertices) for r in h] == [(100, 4), (100, 4), (100, 4), (52, 5), (100, 4)]


def test_point_inside_reads_vertices_without_building_edges(spark):
    from parcelspark.functions.predicates import point_strictly_inside
    from parcelspark.sources.layers import parse_layer

    two = "MULTIPOLYGON (((0 0, 10 0, 10 10, 0 10, 0 0), (4 4, 6 4, 6 6, 4 6, 4 4)), ((20 0, 30 0, 25 10, 20 0)))"
    places = [(2.0, 2.0, True), (5.0, 5.0, False), (4.0, 5.0, False), (0.0, 5.0, False), (10.0, 10.0, False),
              (25.0, 5.0, True), (20.0, 9.0, False), (15.0, 5.0, False), (2.0, 4.0, True)]
    df = parse_layer(spark.createDataFrame([(two, *p) for p in places], "geometry string, x double, y double, inside boolean"), 3111)
    df = df.localCheckpoint()
    out = df.select("inside", point_strictly_inside(F.col("geom"), F.col("x"), F.col("y")).alias("got"))
    assert [r.got for r in out.collect()] == [r.inside for r in out.collect()]
    assert "x1" not in out._jdf.queryExecution().optimizedPlan().toString()

