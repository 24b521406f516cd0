"""Geometry as a plain Spark struct column, with JVM-side parsing and measures.

A geometry column has the type ``GEOMETRY`` below. ``parts`` holds points
(dim 0), lines (dim 1) and polygons (dim 2) alike: a polygon part's ring 0 is
the shell and the rest are holes; a line part has one ring, which is the line;
a point part has one ring holding the point. An empty geometry has no parts and
differs from NULL. Z and M are dropped.

Every function here returns a Column built from built-in Spark expressions and
higher-order functions, so Catalyst can prune, push down and fuse them; no
Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

POINT_T = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
RING_T = T.ArrayType(POINT_T)
PART_T = T.StructType([T.StructField("dim", T.IntegerType()), T.StructField("rings", T.ArrayType(RING_T))])
BBOX_T = T.StructType([T.StructField(n, T.DoubleType()) for n in ("xmin", "ymin", "xmax", "ymax")])
GEOMETRY = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("srid", T.IntegerType()),
        T.StructField("bbox", BBOX_T),
        T.StructField("parts", T.ArrayType(PART_T)),
    ]
)

# WKT grammar pieces (OGC simple features text); possessive repeats keep the
# Java regex engine linear on long coordinate lists.
_NUM = r"[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?"
_PT = rf"{_NUM}\s+{_NUM}(?:\s+{_NUM}){{0,2}}"
_PL = rf"\(\s*{_PT}(?:\s*,\s*{_PT})*+\s*\)"
_RL = rf"\(\s*{_PL}(?:\s*,\s*{_PL})*+\s*\)"
_MPL = rf"\(\s*{_RL}(?:\s*,\s*{_RL})*+\s*\)"
_MPT_ITEM = rf"(?:{_PT}|\(\s*{_PT}\s*\))"
_MPT = rf"\(\s*{_MPT_ITEM}(?:\s*,\s*{_MPT_ITEM})*+\s*\)"
_BODY = {
    "POINT": rf"\(\s*{_PT}\s*\)",
    "LINESTRING": _PL,
    "POLYGON": _RL,
    "MULTIPOINT": _MPT,
    "MULTILINESTRING": _RL,
    "MULTIPOLYGON": _MPL,
}
_DIM = {"POINT": 0, "MULTIPOINT": 0, "LINESTRING": 1, "MULTILINESTRING": 1, "POLYGON": 2, "MULTIPOLYGON": 2}


def _case(key: Column, mapping: dict, default=None) -> Column:
    expr = None
    for k, v in mapping.items():
        v = v if isinstance(v, Column) else F.lit(v)
        expr = F.when(key == k, v) if expr is None else expr.when(key == k, v)
    return expr.otherwise(default if isinstance(default, Column) else F.lit(default))


def _point_of(text: Column) -> Column:
    c = F.split(F.trim(text), r"\s+")
    return F.struct(c[0].cast("double").alias("x"), c[1].cast("double").alias("y"))


def _ring_of(text: Column) -> Column:
    return F.transform(F.split(F.trim(text), r"\s*,\s*"), _point_of)


def bbox_of_parts(parts: Column) -> Column:
    """Bounding box over every vertex of every part (NULL for no vertices)."""
    pts = F.flatten(F.flatten(F.transform(parts, lambda p: p["rings"])))
    xs = F.transform(pts, lambda q: q["x"])
    ys = F.transform(pts, lambda q: q["y"])
    return F.when(
        F.size(pts) > 0,
        F.struct(
            F.array_min(xs).alias("xmin"),
            F.array_min(ys).alias("ymin"),
            F.array_max(xs).alias("xmax"),
            F.array_max(ys).alias("ymax"),
        ),
    )


def make_geometry(typ: Column, srid: Column, parts: Column) -> Column:
    return let(
        parts,
        lambda ps: F.struct(
            typ.alias("type"), srid.cast("int").alias("srid"), bbox_of_parts(ps).alias("bbox"), ps.alias("parts")
        ),
    )


def with_geometry(df: DataFrame, wkt_col: str = "geometry", out: str = "geom", srid: int | Column = 3111) -> DataFrame:
    """Parse a WKT text column into a geometry struct column ``out``.

    NULL, blank, truncated or otherwise unparsable text gives a NULL geometry and
    the row is kept; ``... EMPTY`` gives an empty geometry. Polygon rings must be
    closed with at least four points and lines need two points, as in OGC WKT.
    """
    srid_c = srid if isinstance(srid, Column) else F.lit(srid)
    t = F.trim(F.col(wkt_col))
    typ = F.upper(F.regexp_extract(t, r"^([A-Za-z]+)", 1))
    rest = F.regexp_extract(t, r"(?s)^[A-Za-z]+(?:\s+(?:[Zz][Mm]|[ZzMm]))?\s*(.*)$", 1)
    body_ok = _case(typ, {k: rest.rlike("^" + v + "$") for k, v in _BODY.items()}, False)
    core = F.regexp_replace(rest, r"^[\s(]+|[\s)]+$", "")
    parts_txt = _case(
        typ,
        {
            "MULTIPOLYGON": F.split(core, r"\)\s*\)\s*,\s*\(\s*\("),
            "MULTILINESTRING": F.split(core, r"\)\s*,\s*\("),
            "MULTIPOINT": F.split(F.regexp_replace(core, r"[()]", ""), r"\s*,\s*"),
        },
        F.array(core),
    )
    dim = _case(typ, _DIM, None).cast("int")
    tmp_dim, tmp_parts = f"__{out}_dim", f"__{out}_parts"
    df = df.withColumn(tmp_dim, dim).withColumn(
        tmp_parts,
        F.when(
            body_ok,
            F.transform(
                parts_txt,
                lambda p: F.struct(
                    F.col(tmp_dim).alias("dim"),
                    F.transform(
                        F.when(F.col(tmp_dim) == 2, F.split(p, r"\)\s*,\s*\(")).otherwise(F.array(p)),
                        _ring_of,
                    ).alias("rings"),
                ),
            ),
        ),
    )
    parts = F.col(tmp_parts)
    rings_ok = F.forall(
        parts,
        lambda p: F.forall(
            p["rings"],
            lambda r: F.when(
                p["dim"] == 2,
                (F.size(r) >= 4)
                & (F.get(r, 0)["x"] == F.get(r, F.size(r) - 1)["x"])
                & (F.get(r, 0)["y"] == F.get(r, F.size(r) - 1)["y"]),
            )
            .when(p["dim"] == 1, F.size(r) >= 2)
            .otherwise(F.size(r) == 1),
        ),
    )
    is_empty = F.upper(rest) == "EMPTY"
    empty_parts = F.array().cast(T.ArrayType(PART_T))
    geom = (
        F.when(F.col(wkt_col).isNull(), F.lit(None).cast(GEOMETRY))
        .when(is_empty & F.col(tmp_dim).isNotNull(), make_geometry(typ, srid_c, empty_parts))
        .when(body_ok & rings_ok, make_geometry(typ, srid_c, parts))
        .otherwise(F.lit(None).cast(GEOMETRY))
    )
    return df.withColumn(out, geom).drop(tmp_dim, tmp_parts)


def let(value: Column, fn) -> Column:
    """Evaluate ``value`` once and pass it to ``fn`` as a lambda variable.

    Spark has no LET; binding through a one-element ``transform`` stops a large
    sub-expression (a reprojected geometry, a moment sum) from being evaluated
    again at every place it is used.
    """
    return F.get(F.transform(F.array(value), fn), 0)


def is_nonempty(g: Column) -> Column:
    return g.isNotNull() & (F.size(g["parts"]) > 0)


# ---------------------------------------------------------------- measures


def ring_edges(r: Column) -> Column:
    """Consecutive vertex pairs of a ring or line as structs (x1, y1, x2, y2)."""
    m = F.greatest(F.size(r) - 1, F.lit(0))
    return F.zip_with(
        F.slice(r, 1, m),
        F.slice(r, 2, m),
        lambda a, b: F.struct(
            a["x"].alias("x1"), a["y"].alias("y1"), b["x"].alias("x2"), b["y"].alias("y2")
        ),
    )


def ring_signed_area(r: Column) -> Column:
    """Shoelace area of a ring as given (positive when counter-clockwise).

    Coordinates are taken relative to the ring's first vertex, so state-grid
    coordinates in the millions keep their small-area digits.
    """
    o = F.get(r, 0)
    return (
        F.aggregate(
            ring_edges(r),
            F.lit(0.0),
            lambda acc, e: acc
            + (e["x1"] - o["x"]) * (e["y2"] - o["y"])
            - (e["x2"] - o["x"]) * (e["y1"] - o["y"]),
        )
        / 2.0
    )


def ring_length(r: Column) -> Column:
    return F.aggregate(
        ring_edges(r), F.lit(0.0), lambda acc, e: acc + F.hypot(e["x2"] - e["x1"], e["y2"] - e["y1"])
    )


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda a, v: a + v)


def area(g: Column) -> Column:
    """Planar area: per polygon part, |shell| minus the |holes|; 0 for lines and points."""
    return _sum(
        F.transform(
            F.filter(g["parts"], lambda p: p["dim"] == 2),
            lambda p: _sum(
                F.transform(
                    p["rings"],
                    lambda r, i: F.abs(ring_signed_area(r)) * F.when(i == 0, 1.0).otherwise(-1.0),
                )
            ),
        )
    )


def perimeter(g: Column) -> Column:
    """Length of all polygon rings (shells and holes)."""
    return _sum(
        F.transform(
            F.filter(g["parts"], lambda p: p["dim"] == 2),
            lambda p: _sum(F.transform(p["rings"], ring_length)),
        )
    )


def length(g: Column) -> Column:
    """Total length of line parts; 0 for polygons and points."""
    return _sum(
        F.transform(
            F.filter(g["parts"], lambda p: p["dim"] == 1),
            lambda p: _sum(F.transform(p["rings"], ring_length)),
        )
    )


def num_points(g: Column) -> Column:
    return F.aggregate(
        g["parts"], F.lit(0), lambda acc, p: acc + F.aggregate(p["rings"], F.lit(0), lambda a, r: a + F.size(r))
    )


def all_points(g: Column) -> Column:
    return F.flatten(F.flatten(F.transform(g["parts"], lambda p: p["rings"])))


def max_dim(g: Column) -> Column:
    return F.array_max(F.transform(g["parts"], lambda p: p["dim"]))


# Net area at or below this share of the bounding-box area is treated as zero by ``centroid``.
ZERO_AREA_SHARE = 1e-6


def centroid(g: Column) -> Column:
    """Planar centroid as struct(x, y), as OGC ST_Centroid defines it.

    Polygons: area-weighted over all polygon parts, shells adding and holes
    subtracting whatever their orientation; with zero net area (up to float
    noise, ``ZERO_AREA_SHARE`` of the box), the length-weighted centroid of the
    rings. Lines: length-weighted. Points: the
    mean. Moments use the bounding-box corner as local origin for precision.
    """
    return F.when(g.isNotNull() & (F.size(g["parts"]) > 0), let(g, _centroid))


def _centroid(g: Column) -> Column:
    ox, oy = g["bbox"]["xmin"], g["bbox"]["ymin"]
    zero3 = F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))

    def edge_moments(acc: Column, e: Column) -> Column:
        x1, y1, x2, y2 = e["x1"] - ox, e["y1"] - oy, e["x2"] - ox, e["y2"] - oy
        return let(
            x1 * y2 - x2 * y1,
            lambda c: F.struct(
                (acc["a"] + c).alias("a"), (acc["mx"] + (x1 + x2) * c).alias("mx"), (acc["my"] + (y1 + y2) * c).alias("my")
            ),
        )

    def ring_moments(r: Column, is_shell: Column) -> Column:
        def scaled(m: Column) -> Column:
            f = F.signum(m["a"]) * F.when(is_shell, 1.0).otherwise(-1.0)
            return F.struct(
                (m["a"] * f / 2.0).alias("a"), (m["mx"] * f / 6.0).alias("mx"), (m["my"] * f / 6.0).alias("my")
            )

        return F.aggregate(ring_edges(r), zero3, edge_moments, scaled)

    def add3(a: Column, b: Column) -> Column:
        return F.struct(
            (a["a"] + b["a"]).alias("a"), (a["mx"] + b["mx"]).alias("mx"), (a["my"] + b["my"]).alias("my")
        )

    def length_moments(acc: Column, e: Column) -> Column:
        return let(
            F.hypot(e["x2"] - e["x1"], e["y2"] - e["y1"]),
            lambda ln: F.struct(
                (acc["a"] + ln).alias("a"),
                (acc["mx"] + ln * ((e["x1"] + e["x2"]) / 2.0 - ox)).alias("mx"),
                (acc["my"] + ln * ((e["y1"] + e["y2"]) / 2.0 - oy)).alias("my"),
            ),
        )

    polys = F.filter(g["parts"], lambda p: p["dim"] == 2)
    am = F.aggregate(
        F.flatten(F.transform(polys, lambda p: F.transform(p["rings"], lambda r, i: ring_moments(r, i == 0)))),
        zero3,
        add3,
    )
    top = max_dim(g)
    tops = F.flatten(F.transform(F.filter(g["parts"], lambda p: p["dim"] == top), lambda p: p["rings"]))
    lm = F.aggregate(F.flatten(F.transform(tops, ring_edges)), zero3, length_moments)
    pts = all_points(g)

    def pick(s: Column) -> Column:
        a, m = s["am"], s["lm"]
        mean = F.struct(
            (F.aggregate(pts, F.lit(0.0), lambda acc, q: acc + (q["x"] - ox)) / F.size(pts) + ox).alias("x"),
            (F.aggregate(pts, F.lit(0.0), lambda acc, q: acc + (q["y"] - oy)) / F.size(pts) + oy).alias("y"),
        )
        # Net area counts as zero when it is float noise next to the box: a self-crossing
        # "bowtie" cancels to ~1e-15 m2, and to ~1e-8 of its box once reprojected.
        box = (g["bbox"]["xmax"] - ox) * (g["bbox"]["ymax"] - oy)
        return (
            F.when(
                (s["top"] == 2) & (F.abs(a["a"]) > F.lit(ZERO_AREA_SHARE) * box),
                F.struct((a["mx"] / a["a"] + ox).alias("x"), (a["my"] / a["a"] + oy).alias("y")),
            )
            .when((s["top"] >= 1) & (m["a"] > 0), F.struct((m["mx"] / m["a"] + ox).alias("x"), (m["my"] / m["a"] + oy).alias("y")))
            .otherwise(mean)
        )

    return let(F.struct(am.alias("am"), lm.alias("lm"), top.alias("top")), pick)


def map_points(g: Column, fn) -> Column:
    """Apply ``fn(x, y) -> struct(x, y)`` to every vertex, recomputing the bbox."""
    return let(g, lambda v: _map_points(v, fn))


def _map_points(g: Column, fn) -> Column:
    parts = F.transform(
        g["parts"],
        lambda p: F.struct(
            p["dim"].alias("dim"),
            F.transform(p["rings"], lambda r: F.transform(r, lambda q: fn(q["x"], q["y"]))).alias("rings"),
        ),
    )
    return F.when(g.isNotNull(), make_geometry(g["type"], g["srid"], parts))


def with_srid(g: Column, srid: int) -> Column:
    return let(
        g,
        lambda v: F.when(
            v.isNotNull(), F.struct(v["type"].alias("type"), F.lit(srid).alias("srid"), v["bbox"], v["parts"])
        ),
    )


def point(x: Column, y: Column, srid: int) -> Column:
    """A point geometry from two coordinate columns (NULL if either is NULL)."""
    pt = F.struct(x.cast("double").alias("x"), y.cast("double").alias("y"))
    parts = F.array(F.struct(F.lit(0).alias("dim"), F.array(F.array(pt)).alias("rings")))
    return F.when(x.isNotNull() & y.isNotNull(), make_geometry(F.lit("POINT"), F.lit(srid), parts))


# ---------------------------------------------------------------- writers


def _coord_txt(q: Column) -> Column:
    return F.concat_ws(" ", q["x"].cast("string"), q["y"].cast("string"))


def _ring_txt(r: Column) -> Column:
    return F.concat(F.lit("("), F.array_join(F.transform(r, _coord_txt), ", "), F.lit(")"))


def _rings_txt(rs: Column) -> Column:
    return F.concat(F.lit("("), F.array_join(F.transform(rs, _ring_txt), ", "), F.lit(")"))


def to_wkt(g: Column) -> Column:
    """OGC WKT text with x first; doubles print as shortest round-trip decimals."""
    return let(g, _to_wkt)


def _to_wkt(g: Column) -> Column:
    parts = g["parts"]
    first = F.get(parts, 0)
    body = (
        F.when(F.size(parts) == 0, F.lit(" EMPTY"))
        .when(g["type"] == "POINT", F.concat(F.lit(" ("), _coord_txt(F.get(first["rings"][0], 0)), F.lit(")")))
        .when(g["type"].isin("LINESTRING"), F.concat(F.lit(" "), _ring_txt(first["rings"][0])))
        .when(g["type"] == "POLYGON", F.concat(F.lit(" "), _rings_txt(first["rings"])))
        .when(
            g["type"] == "MULTIPOINT",
            F.concat(
                F.lit(" ("),
                F.array_join(F.transform(parts, lambda p: _ring_txt(p["rings"][0])), ", "),
                F.lit(")"),
            ),
        )
        .when(
            g["type"] == "MULTILINESTRING",
            F.concat(
                F.lit(" ("),
                F.array_join(F.transform(parts, lambda p: _ring_txt(p["rings"][0])), ", "),
                F.lit(")"),
            ),
        )
        .otherwise(
            F.concat(
                F.lit(" ("), F.array_join(F.transform(parts, lambda p: _rings_txt(p["rings"])), ", "), F.lit(")")
            )
        )
    )
    return F.when(g.isNotNull(), F.concat(g["type"], body))


_GEOJSON_TYPE = {
    "POINT": "Point",
    "LINESTRING": "LineString",
    "POLYGON": "Polygon",
    "MULTIPOINT": "MultiPoint",
    "MULTILINESTRING": "MultiLineString",
    "MULTIPOLYGON": "MultiPolygon",
}


def geojson_type(g: Column) -> Column:
    return _case(g["type"], _GEOJSON_TYPE, None)


def to_geojson(g: Column) -> Column:
    """RFC 7946 geometry object text, coordinates as [x, y] arrays."""
    return let(g, _to_geojson)


def _to_geojson(g: Column) -> Column:

    def xy(q):
        return F.array(q["x"], q["y"])

    def ring(r):
        return F.transform(r, xy)

    parts = g["parts"]
    first = F.get(parts, 0)
    coords = (
        F.when(g["type"] == "POINT", F.to_json(xy(F.get(first["rings"][0], 0))))
        .when(g["type"] == "LINESTRING", F.to_json(ring(first["rings"][0])))
        .when(g["type"] == "POLYGON", F.to_json(F.transform(first["rings"], ring)))
        .when(g["type"] == "MULTIPOINT", F.to_json(F.transform(parts, lambda p: xy(F.get(p["rings"][0], 0)))))
        .when(g["type"] == "MULTILINESTRING", F.to_json(F.transform(parts, lambda p: ring(p["rings"][0]))))
        .otherwise(F.to_json(F.transform(parts, lambda p: F.transform(p["rings"], ring))))
    )
    return F.when(
        g.isNotNull(),
        F.concat(F.lit('{"type":"'), geojson_type(g), F.lit('","coordinates":'), coords, F.lit("}")),
    )
