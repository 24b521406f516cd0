"""Geometry read and measured by batches gives what the column expressions give, without their work on each vertex."""

import pytest
from pyspark.sql import functions as F

from parcelspark.functions import crs
from parcelspark.functions import geometry as G
from parcelspark.functions.predicates import point_strictly_inside
from parcelspark.operators import shapes
from parcelspark.plans import features as feat
from parcelspark.session import cut_lineage
from parcelspark.sources.layers import parse_layer

from .helpers import box, cover_zone, parcels

TEXTS = [
    box(0, 0, 4, 3), "POLYGON((0 0,5 0,5 5,0 0))", "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 2 1, 2 2, 1 2, 1 1))",
    "MULTIPOLYGON (((0 0, 1 0, 1 1, 0 0)), ((5 5, 9 5, 9 9, 5 5), (6 5.5, 7 5.5, 7 6, 6 5.5)))", "LINESTRING (0 0, 3 4)",
    "MULTILINESTRING ((0 0, 1 1), (5 5, 5 9))", "POINT (2 3)", "MULTIPOINT ((1 2), (3 4))", "multipoint (1 2, 3 4)",
    "POLYGON Z ((0 0 1, 4 0 1, 4 4 1, 0 0 1))", "  polygon ( ( 0 0 ,1e1 0, 1 1, 0 0 ) ) ", "POLYGON ((0 0, 3 3, 3 0, 0 3, 0 0))",
    "POLYGON EMPTY", "POLYGON ((0 0, 1 0, 1 1, 0 1))", "POLYGON ((0 0, 1 0, 0 0))", "LINESTRING (0 0)", "POLYGON ((0 0, 1 0,", "CIRCLE (1 2)", "", None,
]


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "id int, geometry string")


def test_reads_every_notation_as_the_expressions_do(texts):
    want = G.with_geometry(texts, "geometry", "geom", 3111).orderBy("id").collect()
    assert parse_layer(texts, 3111).orderBy("id").collect() == want


def test_measures_equal_the_expressions(texts):
    g = F.col("geom")
    ll = crs.transform(g, 3111, 4326)
    df = G.with_geometry(texts, "geometry", "geom", 3111).where(G.is_nonempty(g))
    want = df.select("id", G.centroid(g).alias("c"), G.area(g).alias("a"), G.perimeter(g).alias("p"), G.centroid(ll).alias("l")).orderBy("id").collect()
    got = df.select("id", shapes.centroid(g).alias("c"), shapes.grid_measures(g).alias("m")).orderBy("id").collect()
    for w, r in zip(want, got, strict=True):
        assert (*r.c, r.m.area, r.m.perimeter, r.m.lon, r.m.lat) == pytest.approx((*w.c, w.a, w.p, *w.l), abs=1e-9)


def test_containment_equals_the_expressions(spark, texts):
    long = "POLYGON ((" + ", ".join(f"{i} 0" for i in range(150)) + ", 149 9, 0 9, 0 0))"  # more vertices than go by batches
    shaped = parse_layer(texts.unionByName(spark.createDataFrame([(99, long)], texts.schema)), 3111)
    at = spark.createDataFrame([(x / 2, y / 2) for x in range(-1, 20) for y in range(-1, 20)], "x double, y double")
    x, y, g = F.col("x"), F.col("y"), F.col("geom")
    both = shaped.crossJoin(at).select("id", "x", "y", shapes.point_strictly_inside(g, x, y).alias("got"), point_strictly_inside(g, x, y).alias("want"))
    rows = both.where("want is not null").collect()
    assert {r.want for r in rows} == {True, False}
    assert [r for r in rows if bool(r.got) != r.want] == []


def test_features_do_not_visit_vertices_one_by_one(spark):
    """Lambdas over vertices run interpreted: they were most of the time on a large layer."""
    layer = parcels(spark, [("1", box(0, 0, 10, 10)), ("2", box(10, 0, 20, 10))])
    measured = feat.geometric_features(cut_lineage(feat.assign_zones(layer, cover_zone(spark))))
    for df in (layer, measured.select("parcel_id", "area_sqm", "centroid_lon")):
        assert "lambda" not in df._jdf.queryExecution().optimizedPlan().toString()
