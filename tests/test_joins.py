import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from parcelspark.functions.sphere import haversine_m
from parcelspark.operators import grid
from parcelspark.operators.grid import grid_pairs
from parcelspark.operators.nearest import nearest_by_label
from parcelspark.plans import features as feat
from parcelspark.plans import frontage as fr
from parcelspark.plans import overlays as ov
from parcelspark.plans import topology as topo
from parcelspark.session import cut_lineage
from parcelspark.sources.layers import parse_layer

from .helpers import box, cover_zone, parcels


def _features(spark, rows, zone="GRZ1"):
    # written and read back, as the pipeline does with its stage tables
    return cut_lineage(feat.geometric_features(feat.assign_zones(parcels(spark, rows), cover_zone(spark, zone))))


def test_adjacency_cases(spark):
    rows = [
        ("10", box(0, 0, 10, 20)),  # shares its east edge with "9"
        ("9", box(10, 0, 20, 20)),
        ("11", box(20, 20, 30, 30)),  # meets "9" only at the corner (20, 20)
        ("12", box(0, 20, 5, 30)),  # T-junction: sits on top of "10", sharing 5 m
        ("13", box(0, 20, 5, 30)),  # stacked copy of "12": shares its whole perimeter
        ("14", box(50, 50, 60, 60)),  # isolated
    ]
    f = _features(spark, rows)
    a = cut_lineage(topo.parcel_adjacency(f))
    adj = {(r.parcel_1, r.parcel_2): r.shared_boundary_m for r in a.collect()}
    assert adj[("10", "9")] == 20.0
    assert adj[("11", "9")] == 0.0
    assert adj[("10", "12")] == 5.0 and adj[("10", "13")] == 5.0
    assert adj[("12", "13")] == 30.0
    assert not any("14" in k for k in adj)
    t = {r.parcel_id: r for r in topo.edge_topology(f, a).collect()}
    assert t["14"].is_isolated_lot and t["14"].num_adjacent_parcels == 0
    assert t["12"].is_internal_lot  # 5 + 30 shared of a 30 m perimeter
    assert t["9"].num_adjacent_parcels == 1  # the corner contact has no length
    edges = topo.neighbour_edges(a)
    assert edges.count() == 2 * sum(1 for v in adj.values() if v > 0)


def test_adjacency_rotated_t_junction(spark):
    # rotate a T-junction layout by 30 degrees around a far-away origin
    c, s = math.cos(math.pi / 6), math.sin(math.pi / 6)

    def rot(pts):
        return "POLYGON ((" + ", ".join(f"{2500000 + x * c - y * s!r} {2400000 + x * s + y * c!r}" for x, y in pts) + "))"

    big = [(0, 0), (30, 0), (30, 10), (0, 10), (0, 0)]
    left = [(0, 10), (12, 10), (12, 20), (0, 20), (0, 10)]
    right = [(12, 10), (30, 10), (30, 20), (12, 20), (12, 10)]
    rows = [("a", rot(big)), ("b", rot(left)), ("c", rot(right))]
    p = parcels(spark, rows)
    from .helpers import zones

    z = zones(spark, [(1, "GRZ1", box(2499000, 2399000, 2501000, 2401000))])
    f = cut_lineage(feat.geometric_features(feat.assign_zones(p, z)))
    adj = {(r.parcel_1, r.parcel_2): r.shared_boundary_m for r in topo.parcel_adjacency(f).collect()}
    assert adj == {("a", "b"): 12.0, ("a", "c"): 18.0, ("b", "c"): 10.0}


def test_frontage_standard_lot(spark):
    f = _features(spark, [("1", box(0, 0, 15, 30)), ("2", box(100, 100, 115, 130))])
    roads = spark.createDataFrame(
        [
            (1, "Front St", 6, "LINESTRING (-50 -1, 50 -1)"),
            (2, "Side St", 3, "LINESTRING (-1 -50, -1 50)"),
            (3, "Far St", 6, "LINESTRING (-50 -8, 50 -8)"),
            (4, "Split St", 8, "LINESTRING (50 99, 107 99)"),
            (5, "Split St", 8, "LINESTRING (107 99, 150 99)"),
        ],
        "road_ufi bigint, road_name string, class_code int, geometry string",
    )
    r = cut_lineage(fr.road_intersections(f, parse_layer(roads, 3111)))
    got = {(x.parcel_id, x.road_ufi): x.frontage_length_m for x in r.collect()}
    assert got[("1", 1)] == 17.0
    assert got[("1", 2)] == 32.0
    assert ("1", 3) not in got
    # a road split at x = 107 measures each piece with exact round ends
    assert got[("2", 4)] == pytest.approx(9.73, abs=0.01)
    assert got[("2", 5)] == pytest.approx(10.73, abs=0.01)
    t = cut_lineage(topo.edge_topology(f, topo.parcel_adjacency(f)))
    fro = {x.parcel_id: x for x in fr.road_frontage(t, r).collect()}
    assert fro["1"].is_corner_lot and fro["1"].road_names == ["Front St", "Side St"]
    assert fro["1"].arterial_frontage_m == 32.0 and fro["1"].has_arterial_frontage
    assert fro["2"].num_road_frontages == 1 and fro["2"].has_laneway_access


@pytest.mark.parametrize("module", [topo, ov])
def test_joins_of_areas_copy_few_outlines(spark, monkeypatch, module):
    f = _features(spark, [(str(i), box(25 * (i % 20), 30 * (i // 20), 25 * (i % 20) + 25, 30 * (i // 20) + 30)) for i in range(400)])
    sizes = []

    def spy(*args, **options):
        sizes.append(options["base"])
        return grid_pairs(*args, **options)

    monkeypatch.setattr(module, "grid_pairs", spy)
    if module is topo:
        assert topo.parcel_adjacency(f).count() == 2 * 20 * 19 + 2 * 19 * 19
    else:
        areas = f.select(F.col("parcel_id").alias("overlay_ufi"), "zone_code", "geom")
        assert ov.overlay_spatial_join(f, areas).count() == 400 + 2 * (2 * 20 * 19 + 2 * 19 * 19)
    copies = grid._explode_cells(f.select(F.col("geom.bbox").alias("b")).withColumn(grid._LVL, F.lit(0)), "b", 0.0, sizes[0], 4)
    assert copies.count() < 2 * 400


@pytest.mark.parametrize("base", [1.0, 7.0, 50.0])
def test_grid_pairs_equal_brute_force(spark, base):
    rnd = random.Random(7)
    boxes = []
    for i in range(120):
        x, y = rnd.uniform(0, 300), rnd.uniform(0, 300)
        w, h = rnd.choice([0.0, 1.0, 5.0, 40.0, 250.0]), rnd.choice([0.0, 2.0, 10.0, 120.0])
        boxes.append((i, x, y, x + w, y + h))
    df = spark.createDataFrame(boxes, "id int, xmin double, ymin double, xmax double, ymax double").select(
        "id", F.struct("xmin", "ymin", "xmax", "ymax").alias("b"))
    left = df.select(F.col("id").alias("l"), F.col("b").alias("lb"))
    right = df.select(F.col("id").alias("r"), F.col("b").alias("rb"))
    got = sorted((x.l, x.r) for x in grid_pairs(left, right, "lb", "rb", pad=0.5, base=base).collect())
    want = sorted(
        (a[0], b[0]) for a, b in itertools.product(boxes, boxes)
        if a[1] - 0.5 <= b[3] and b[1] <= a[3] + 0.5 and a[2] - 0.5 <= b[4] and b[2] <= a[4] + 0.5
    )
    assert got == want


def test_grid_pairs_join_once_where_no_right_box_is_finer(spark):
    def boxes(key, side):
        box = F.struct(F.col("id").cast("double").alias("xmin"), F.lit(0.0).alias("ymin"), (F.col("id") + side).alias("xmax"), F.lit(side).alias("ymax"))
        return spark.range(0, 1000, 25).select(F.col("id").alias(key), box.alias(f"{key}_box"))

    for left, right, joins in ((1.0, 1.0, 1), (1.0, 900.0, 1), (900.0, 1.0, 1)):
        pairs = grid_pairs(boxes("l", left), boxes("r", right), "l_box", "r_box")
        assert pairs._jdf.queryExecution().optimizedPlan().toString().count("Join ") == joins
        assert pairs.count() == sum(a <= b + right and b <= a + left for a in range(0, 1000, 25) for b in range(0, 1000, 25))
    known = grid_pairs(boxes("l", 1.0), boxes("r", 1.0), "l_box", "r_box", longest=1.0)
    assert sorted(known.select("l", "r").collect()) == sorted(grid_pairs(boxes("l", 1.0), boxes("r", 1.0), "l_box", "r_box").select("l", "r").collect())


def test_nearest_equals_brute_force(spark):
    rnd = random.Random(3)
    pts = [(f"p{i}", 144 + rnd.uniform(-1, 1), -37 + rnd.uniform(-1, 1)) for i in range(200)]
    pts.append(("remote", 100.0, 10.0))  # far from every site
    sites = [(rnd.choice(["Bus", "Train", None]), f"s{i}", 144 + rnd.uniform(-0.5, 0.5), -37 + rnd.uniform(-0.5, 0.5))
             for i in range(40)]
    P = spark.createDataFrame(pts, "pid string, lon double, lat double")
    S = spark.createDataFrame(sites, "label string, name string, lon double, lat double")
    got = {(r.pid, r.label): (r.dist_m, r.name) for r in nearest_by_label(P, S, start_m=2000.0).collect()}
    brute = (
        P.join(S.withColumnRenamed("lon", "slon").withColumnRenamed("lat", "slat"), how="cross")
        .select("pid", "label", "name",
                F.round(haversine_m(F.col("lon"), F.col("lat"), F.col("slon"), F.col("slat")), 2).alias("d"))
        .groupBy("pid", "label").agg(F.min(F.struct("d", "name")).alias("b"))
        .collect()
    )
    want = {(r.pid, r.label): (r.b.d, r.b.name) for r in brute}
    assert got == want


def test_nearest_keeps_pairs_of_points_and_sites_where_they_meet(spark, monkeypatch):
    from parcelspark.operators import nearest

    plans = []
    write = nearest.cut_lineage

    def recorded(df, label="cut"):
        if label == "nearest":
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, label)

    monkeypatch.setattr(nearest, "cut_lineage", recorded)
    points = spark.createDataFrame([("a", 145.0, -37.0), ("b", 145.3, -37.0), ("b", 145.1, -37.0)], "pid string, lon double, lat double")
    sites = spark.createDataFrame(
        [("Bus", "z", 145.01, -37.0), ("Bus", "y", 145.01, -37.0), ("Tram", None, 145.2, -37.0), ("Tram", "x", 145.2, -37.0)],
        "label string, name string, lon double, lat double",
    )
    got = sorted((r.pid, r.label, round(r.dist_m), r.name) for r in nearest_by_label(points, sites, start_m=2000.0).collect())
    # equal distances: the first name in text order, no name before any; an id with two places has its nearest of both
    assert got == [("a", "Bus", 888, "y"), ("a", "Tram", 17761, None), ("b", "Bus", 7992, "y"), ("b", "Tram", 8880, None)]
    assert plans and all("SortAggregate" not in p for p in plans)
    assert all(p.count("Exchange hashpartitioning(pid") <= 1 for p in plans)


def test_centre_groups_take_the_farthest_of_their_categories(spark):
    from parcelspark.plans.proximity import centre_proximity
    from parcelspark.sources.layers import parse_layer

    rows = [(1, "Near", "Major", 145.01), (2, "Planned", "Future Major", 145.05), (3, "Far", "Major", 145.2), (4, "Shops", "Local", 145.002)]
    centres = parse_layer(spark.createDataFrame(
        [(i, name, kind, f"POLYGON (({x - 0.001} -37.001, {x + 0.001} -37.001, {x + 0.001} -36.999, {x - 0.001} -36.999, {x - 0.001} -37.001))")
         for i, name, kind, x in rows], "centre_ufi int, centre_nam string, pm2017_cat string, geometry string"), 3111)
    features = spark.createDataFrame([("a", 145.0, -37.0), ("remote", 20.0, 50.0), ("b", None, None)],
                                     "parcel_id string, centroid_lon double, centroid_lat double")
    got = {r.parcel_id: r for r in centre_proximity(features, centres).collect()}
    assert set(got) == {"a", "remote"}
    # The nearest "Major" is 888 m away, the nearest "Future Major" 4440 m; the group takes the larger distance.
    assert 4400 < got["a"].nearest_major_m < 4480 and got["a"].nearest_major_name == "Planned"
    assert 170 < got["a"].nearest_any_ac_m < 185 and got["a"].nearest_neighbourhood_name == "Shops"
    assert got["a"].nearest_mac_m is None and got["a"].within_400m_ac


def test_distance_join_equals_brute_force(spark):
    from parcelspark.operators.nearest import distance_join

    rnd = random.Random(11)
    pts = [(f"p{i}", 145 + rnd.uniform(-0.02, 0.02), -37 + rnd.uniform(-0.02, 0.02)) for i in range(150)]
    sites = [(i, 145 + rnd.uniform(-0.02, 0.02), -37 + rnd.uniform(-0.02, 0.02)) for i in range(30)]
    P = spark.createDataFrame(pts, "pid string, lon double, lat double")
    S = spark.createDataFrame(sites, "sid int, lon double, lat double")
    got = sorted((r.pid, r.sid, r.distance_m) for r in distance_join(P, S, 400.0).collect())
    brute = (
        P.join(S.withColumnRenamed("lon", "slon").withColumnRenamed("lat", "slat"), how="cross")
        .select("pid", "sid", F.round(haversine_m(F.col("lon"), F.col("lat"), F.col("slon"), F.col("slat")), 2).alias("d"))
        .filter(F.col("d") <= 400.0)
        .collect()
    )
    assert got == sorted((r.pid, r.sid, r.d) for r in brute)


def test_connected_components_match_union_find(spark):
    from parcelspark.operators.components import connected_components

    rnd = random.Random(5)
    nodes = [f"n{i:03d}" for i in range(80)]
    edges = [tuple(sorted(rnd.sample(nodes, 2))) for _ in range(70)]
    edges += [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(40)]  # a long chain
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    df = spark.createDataFrame(edges, "parcel_1 string, parcel_2 string")
    got = {r.node: r.component for r in connected_components(df, "parcel_1", "parcel_2").collect()}
    members = {}
    for n in got:
        members.setdefault(find(n), []).append(n)
    for root, ms in members.items():
        assert {got[m] for m in ms} == {min(ms)}


def test_long_chain_with_low_ids_at_both_ends_is_one_component(spark):
    from parcelspark.operators.components import connected_components

    chain = [0, *range(1999, 1, -1), 1]
    edges = spark.createDataFrame([*zip(chain, chain[1:]), (5000, 5000), (None, 3)], "src bigint, dst bigint")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**{k: 0 for k in range(2000)}, 5000: 5000}


def test_route_distances_with_stub_router(spark):
    import numpy as np

    from parcelspark.plans.routing import route_distances

    feats = spark.createDataFrame([("a", 145.0, -37.0), ("b", 145.015, -37.0), ("c", None, None)],
                                  "parcel_id string, centroid_lon double, centroid_lat double")
    stops = parse_layer(spark.createDataFrame([(1, "POINT (145.001 -37.0)"), (2, "POINT (145.02 -37.0)")],
                                              "stop_id bigint, geometry string"), 4326)

    def stub(olon, olat, dlon, dlat):
        # made-up router for the test: 1000 m per 0.01 degree of longitude, failing west of 145.005
        d = np.abs(dlon - olon) * 100000.0
        return np.where(olon < 145.005, np.nan, d)

    out = {r.parcel_id: r for r in route_distances(feats, stops, stub).collect()}
    assert set(out) == {"a", "b"}
    assert out["a"].stop_id == 1 and out["a"].walking_m is None
    assert out["b"].stop_id == 2 and out["b"].walking_m == pytest.approx(500.0)

    def broken(*args):
        raise RuntimeError("service down")

    assert all(r.walking_m is None for r in route_distances(feats, stops, broken).collect())


def test_touches_only_cases(spark):
    from parcelspark.plans.overlays import overlay_spatial_join

    f = _features(spark, [("a", box(0, 0, 10, 10))])
    ovs = parse_layer(spark.createDataFrame([
        (1, "HO1", box(0, 0, 10, 10)),  # identical outline: interiors overlap
        (2, "HO2", box(10, 0, 20, 10)),  # shares an edge only
        (3, "HO3", box(10, 10, 20, 20)),  # shares a corner only
        (4, "HO4", box(5, 5, 15, 15)),  # overlaps
        (5, "HO5", box(30, 30, 40, 40)),  # apart
    ], "overlay_ufi bigint, zone_code string, geometry string"), 3111)
    got = {r.overlay_ufi: r.touches_only for r in overlay_spatial_join(f, ovs).collect()}
    assert got == {1: False, 2: True, 3: True, 4: False}
