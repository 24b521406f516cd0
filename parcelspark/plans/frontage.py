"""Road frontage: how much of each parcel's boundary lies within a buffer of each road.

The boundary of every parcel and every road line is cut into short pieces.
The grid join pairs parcel pieces with road pieces whose boxes come within the
buffer distance. For each pair, the part of the parcel piece within that true
distance of the road piece is one interval of the piece's parameter (distance
to a segment is convex along a line), computed by a vectorized NumPy kernel
over Arrow batches (``kernels.near_intervals``): as column expressions the
arithmetic outgrows Spark's 64 KB generated-method limit and runs interpreted.
Intervals are merged per parcel piece and road feature and their lengths
summed, which measures the boundary inside the round-ended corridor exactly,
with no buffer polygon built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, Params
from ..functions import geometry as G
from ..operators import kernels
from ..operators.grid import grid_pairs

ROAD_CLASSES = (((1, 2), "highway"), ((3, 4), "arterial"), ((5,), "collector"), ((6,), "local"), ((8,), "laneway"))


def road_class(code: Column) -> Column:
    """Road class from class_code: 1-2 highway, 3-4 arterial, 5 collector, 6 local, 8 laneway, else other."""
    expr = None
    for codes, label in ROAD_CLASSES:
        cond = code.isin(*codes)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise("other")


def boundary_pieces(df: DataFrame, dims: tuple[int, ...], max_len: float, pad: float = 0.0) -> DataFrame:
    """Explode the ring edges of ``geom`` into pieces no longer than ``max_len``.

    Adds edge_idx, piece_idx, px1, py1, px2, py2, plen and a ``pbbox`` padded by
    ``pad``; other columns are kept.
    """
    parts = F.filter(F.col("geom.parts"), lambda p: p["dim"].isin(*dims))
    edges = F.flatten(F.transform(parts, lambda p: F.flatten(F.transform(p["rings"], G.ring_edges))))
    e = df.select(*[c for c in df.columns if c != "geom"], F.posexplode(edges).alias("edge_idx", "e"))
    e = e.withColumn("elen", F.hypot(F.col("e.x2") - F.col("e.x1"), F.col("e.y2") - F.col("e.y1"))).filter(
        F.col("elen") > 0
    )
    n = F.greatest(F.lit(1), F.ceil(F.col("elen") / max_len).cast("int"))
    e = e.withColumn("npieces", n).withColumn("piece_idx", F.explode(F.sequence(F.lit(0), F.col("npieces") - 1)))
    t0 = F.col("piece_idx") / F.col("npieces")
    t1 = (F.col("piece_idx") + 1) / F.col("npieces")
    dx, dy = F.col("e.x2") - F.col("e.x1"), F.col("e.y2") - F.col("e.y1")
    e = e.select(
        *[c for c in df.columns if c != "geom"],
        "edge_idx",
        "piece_idx",
        (F.col("e.x1") + dx * t0).alias("px1"),
        (F.col("e.y1") + dy * t0).alias("py1"),
        F.when(t1 >= 1, F.col("e.x2")).otherwise(F.col("e.x1") + dx * t1).alias("px2"),
        F.when(t1 >= 1, F.col("e.y2")).otherwise(F.col("e.y1") + dy * t1).alias("py2"),
        (F.col("elen") / F.col("npieces")).alias("plen"),
    )
    return e.withColumn(
        "pbbox",
        F.struct(
            (F.least("px1", "px2") - pad).alias("xmin"),
            (F.least("py1", "py2") - pad).alias("ymin"),
            (F.greatest("px1", "px2") + pad).alias("xmax"),
            (F.greatest("py1", "py2") + pad).alias("ymax"),
        ),
    )


def road_intersections(features: DataFrame, roads: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Per (parcel, road feature): boundary length within the buffer of the road line.

    Kept when the length exceeds ``min_frontage_m``, then rounded to 2 dp.
    Split or repeated road features are measured separately.
    """
    r = params.road_buffer_m
    piece = params.grid_base_m
    parcels = features.filter(G.is_nonempty(F.col("geom"))).select("parcel_id", "zone_code", "perimeter_m", "geom")
    pp = boundary_pieces(parcels, (2,), piece).drop("npieces")
    rd = roads.filter(G.is_nonempty(F.col("geom"))).select(
        "road_ufi", "road_name", "class_code", F.col("geom")
    )
    rp = boundary_pieces(rd, (1,), piece).select(
        "road_ufi",
        "road_name",
        "class_code",
        F.col("px1").alias("rx1"),
        F.col("py1").alias("ry1"),
        F.col("px2").alias("rx2"),
        F.col("py2").alias("ry2"),
        F.col("pbbox").alias("rbbox"),
    )
    cand = grid_pairs(pp, rp, "pbbox", "rbbox", pad=r, base=params.grid_base_m, longest=piece + 2 * r)
    keep = ["parcel_id", "zone_code", "perimeter_m", "road_ufi", "road_name", "class_code", "edge_idx", "piece_idx", "plen"]
    iv = kernels.with_near_intervals(cand, r, keep).filter(
        F.col("t0").isNotNull() & F.col("t1").isNotNull() & (F.col("t0") < F.col("t1"))
    )
    merged = iv.groupBy("parcel_id", "zone_code", "perimeter_m", "road_ufi", "road_name", "class_code").agg(
        _union_length(
            F.collect_list(F.struct("edge_idx", "piece_idx", "t0", "t1", "plen"))
        ).alias("frontage")
    )
    return merged.filter(F.col("frontage") > params.min_frontage_m).select(
        "parcel_id",
        "zone_code",
        "road_ufi",
        "road_name",
        "class_code",
        road_class(F.col("class_code")).alias("road_class"),
        "perimeter_m",
        F.round("frontage", 2).alias("frontage_length_m"),
    )


def _union_length(intervals: Column) -> Column:
    """Total length of the union of parameter intervals, per piece, times piece length."""
    srt = F.array_sort(intervals)
    zero = F.struct(
        F.lit(-1).alias("edge_idx"),
        F.lit(-1).alias("piece_idx"),
        F.lit(0.0).alias("s"),
        F.lit(0.0).alias("e"),
        F.lit(0.0).alias("plen"),
        F.lit(0.0).alias("tot"),
    )

    def step(acc: Column, iv: Column) -> Column:
        same = (iv["edge_idx"] == acc["edge_idx"]) & (iv["piece_idx"] == acc["piece_idx"]) & (iv["t0"] <= acc["e"])
        closed = acc["tot"] + (acc["e"] - acc["s"]) * acc["plen"]
        return F.when(
            same,
            F.struct(
                acc["edge_idx"], acc["piece_idx"], acc["s"],
                F.greatest(acc["e"], iv["t1"]).alias("e"), acc["plen"], acc["tot"],
            ),
        ).otherwise(
            F.struct(
                iv["edge_idx"].alias("edge_idx"), iv["piece_idx"].alias("piece_idx"),
                iv["t0"].alias("s"), iv["t1"].alias("e"), iv["plen"].alias("plen"), closed.alias("tot"),
            )
        )

    return F.aggregate(srt, zero, step, lambda acc: acc["tot"] + (acc["e"] - acc["s"]) * acc["plen"])


def road_frontage(topology: DataFrame, intersections: DataFrame) -> DataFrame:
    """Per parcel: named roads, frontage totals by class, corner/laneway flags and minimum-frontage tests."""
    L, cls = F.col("frontage_length_m"), F.col("road_class")

    def class_sum(name: str) -> Column:
        return F.sum(F.when(cls == name, L).otherwise(0.0))

    per = intersections.groupBy("parcel_id").agg(
        F.array_sort(F.collect_set("road_name")).alias("names"),
        F.sum(L).alias("total"),
        F.max(L).alias("longest"),
        class_sum("arterial").alias("arterial"),
        class_sum("collector").alias("collector"),
        class_sum("local").alias("local"),
        class_sum("laneway").alias("laneway"),
        F.max(cls == "arterial").alias("any_arterial"),
        F.max(cls == "laneway").alias("any_laneway"),
    )
    t = topology.select("parcel_id", "perimeter_m").join(per, "parcel_id", "left")
    n = F.coalesce(F.size("names"), F.lit(0))
    names = F.when(F.size("names") > 0, F.col("names"))
    total = F.round(F.coalesce("total", F.lit(0.0)), 2)
    longest = F.coalesce("longest", F.lit(0.0))
    P = F.col("perimeter_m")
    return t.select(
        "parcel_id",
        names.alias("road_names"),
        F.when(F.size("names") > 0, n).otherwise(0).cast("int").alias("num_road_frontages"),
        (F.when(F.size("names") > 0, n).otherwise(0) >= 2).alias("is_corner_lot"),
        total.alias("total_frontage_m"),
        longest.alias("longest_frontage_m"),
        F.round(F.coalesce("arterial", F.lit(0.0)), 2).alias("arterial_frontage_m"),
        F.round(F.coalesce("collector", F.lit(0.0)), 2).alias("collector_frontage_m"),
        F.round(F.coalesce("local", F.lit(0.0)), 2).alias("local_frontage_m"),
        F.round(F.coalesce("laneway", F.lit(0.0)), 2).alias("laneway_frontage_m"),
        F.coalesce("any_arterial", F.lit(False)).alias("has_arterial_frontage"),
        F.coalesce("any_laneway", F.lit(False)).alias("has_laneway_access"),
        (longest >= 15).alias("meets_min_frontage_15m"),
        (longest >= 20).alias("meets_min_frontage_20m"),
        F.when(P > 0, F.round(total / P, 4)).otherwise(0.0).alias("frontage_to_perimeter_ratio"),
    )
