import math

import pytest
from pyspark.sql import functions as F

from parcelspark.functions import geometry as G
from parcelspark.plans import polygons
from parcelspark.sources.layers import parse_layer

from .helpers import box


def _layer(spark, rows, schema):
    return parse_layer(spark.createDataFrame(rows, schema), 3111)


def test_repair_even_odd(spark):
    # a self-crossing quadrilateral (bowtie) becomes its two triangles
    p = _layer(spark, [(1, "POLYGON ((0 0, 10 10, 10 0, 0 10, 0 0))"), (2, box(0, 0, 4, 5))], "ufi bigint, geometry string")
    out = {r.ufi: r for r in polygons.repair_layer(p).collect()}
    assert out[1].was_valid is False and out[1].repaired_parts == 2 and out[1].repaired_area == pytest.approx(50.0)
    assert out[2].was_valid is True and out[2].repaired_parts == 1 and out[2].repaired_area == pytest.approx(20.0)


def test_clipping_keeps_areas_where_another_part_only_touches_the_box(spark):
    from parcelspark.operators import jts

    jts.register(spark)
    rows = [(1, "POLYGON ((0 0, 30 0, 30 10, 20 10, 20 5, 10 5, 10 20, 0 20, 0 0))"), (2, box(0, -5, 9, 5))]
    clipped = spark.createDataFrame(rows, "id int, geometry string").select("id", jts.clip("geometry", F.lit(box(5, 5, 40, 30))).alias("geometry"))
    # The first keeps two areas (and loses the edge between them), the second only touches the box.
    out = {r.id: r.a for r in parse_layer(clipped, 3111).select("id", G.area(F.col("geom")).alias("a")).collect()}
    assert out[1] == pytest.approx(5 * 15 + 10 * 5) and not out[2]


def test_buffer_area_and_bounds(spark):
    r = _layer(spark, [(1, "LINESTRING (0 0, 100 0)"), (2, "MULTILINESTRING ((0 0, 10 0), (0 1, 10 1))")],
               "road_ufi bigint, geometry string")
    out = {x.road_ufi: x for x in polygons.buffer_layer(r).collect()}
    exact = 4 * 100 + math.pi * 4
    assert out[1].corridor_area == pytest.approx(exact, rel=0.005)
    assert (out[1].corridor_xmin, out[1].corridor_ymax) == (pytest.approx(-2.0, abs=0.05), pytest.approx(2.0, abs=0.05))
    # the two parts lie 1 m apart, so their corridors overlap and count once
    assert out[2].corridor_area < 2 * (4 * 10 + math.pi * 4)


def test_overlay_areas_laws(spark):
    feats = _layer(spark, [("a", box(0, 0, 10, 10))], "parcel_id string, geometry string")
    ovs = _layer(spark, [(7, "HO1", box(5, 5, 15, 15)), (8, "LSIO", box(10, 0, 20, 10))],
                 "overlay_ufi bigint, zone_code string, geometry string")
    joined = spark.createDataFrame([("a", 7, "HO1", False), ("a", 8, "LSIO", True)],
                                   "parcel_id string, overlay_ufi bigint, overlay_code string, touches_only boolean")
    out = {r.overlay_ufi: r for r in polygons.overlay_intersection_areas(joined, feats, ovs).collect()}
    assert (out[7].intersection_area, out[7].union_area, out[7].difference_area) == (25.0, 175.0, 75.0)
    assert out[7].overlap_share == pytest.approx(0.25)
    assert out[8].intersection_area == 0.0 and out[8].union_area == 200.0


def test_dissolve(spark):
    z = _layer(spark, [(1, "GRZ1", box(0, 0, 10, 10)), (2, "GRZ1", box(5, 0, 15, 10)), (3, "GRZ1", box(15, 10, 20, 20)),
                       (4, "NRZ1", box(100, 100, 110, 110))], "zone_ufi bigint, zone_code string, geometry string")
    out = {r.zone_code: r for r in polygons.dissolve(z, "zone_code", cell_m=7.0).collect()}
    g = out["GRZ1"]
    assert g.features == 3 and g.sum_area == 250.0 and g.merged_area == pytest.approx(200.0)
    assert g.merged_parts == 2  # the third box touches the union only at a point
    assert out["NRZ1"].merged_parts == 1


def test_a_star_keeps_only_its_points(spark):
    """The middle of a five-pointed star lies inside its outline twice, so it is not part of the shape."""
    corner = [(50 + 10 * math.sin(4 * math.pi * (k % 5) / 5), 50 + 10 * math.cos(4 * math.pi * (k % 5) / 5)) for k in range(6)]
    star = _layer(spark, [(1, f"POLYGON (({', '.join(f'{x} {y}' for x, y in corner)}))")], "ufi bigint, geometry string")
    out = polygons.repair_layer(star).first()
    inner = math.cos(2 * math.pi / 5) / math.cos(math.pi / 5)
    tips = 500 * inner * math.sin(math.pi / 5) * (1 - inner * math.cos(math.pi / 5))
    assert (out.was_valid, out.repaired_parts) == (False, 5) and out.repaired_area == pytest.approx(tips)


def test_overlay_cover_counts_land_once(spark):
    lots = _layer(spark, [("a", box(0, 0, 10, 10)), ("b", box(20, 0, 30, 10))], "parcel_id string, geometry string")
    rows = [(1, box(0, 0, 6, 10)), (2, box(4, 0, 8, 10)), (3, box(4, 0, 8, 10)), (4, box(10, 0, 20, 10)), (5, box(-9, -9, 99, 99))]
    overlays = _layer(spark, rows, "overlay_ufi bigint, geometry string")
    joined = [("a", 1, "HO1"), ("a", 2, "HO2"), ("a", 3, "HO3"), ("a", 4, "LSIO"), ("b", 4, "SBO"), ("b", 5, "VPO1"), ("b", 5, "DDO1"), ("b", 1, None)]
    joined = spark.createDataFrame(joined, "parcel_id string, overlay_ufi bigint, overlay_code string")
    found = {(r.parcel_id, r.family): (r.covered_sqm, r.covered_share) for r in polygons.overlay_coverage(joined, lots, overlays).collect()}
    assert found == {("a", "heritage"): (pytest.approx(80), pytest.approx(0.8)), ("b", "vegetation"): (pytest.approx(100), 1.0)}


def test_merged_sites_leave_no_seam(spark):
    rows = [("a", box(0, 0, 10, 40), True, True), ("b", box(10 + 4e-7, 0, 20, 40), True, True), ("c", box(0, 40, 10, 50), False, False)]
    lots = _layer(spark, rows, "parcel_id string, geometry string, below_min_area_500 boolean, below_frontage_15m boolean")
    pairs = spark.createDataFrame([("a", "b"), ("a", "c")], "parcel_1 string, parcel_2 string")
    found = {r.parcel_2: r for r in polygons.merged_sites(pairs, lots).collect()}
    b, c = found["b"], found["c"]
    assert (b.site_area_sqm, b.site_perimeter_m, b.site_width_m) == (pytest.approx(800), pytest.approx(120), pytest.approx(20))
    assert b.cures_area and b.cures_width
    assert (c.site_area_sqm, c.site_perimeter_m, c.site_width_m) == (pytest.approx(500), pytest.approx(120), pytest.approx(10))
    assert c.cures_area == (c.site_area_sqm >= 500) and not c.cures_width
