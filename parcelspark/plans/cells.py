"""Square-grid cell index of parcels: every closed cell a parcel touches, and whether it lies inside.

Cell (i, j) is the closed square [s*i, s*i + s] x [s*j, s*j + s]. Candidate
cells come from the parcel's bounding box (a boundary on a grid line yields the
cells on both sides); the exact test clips every polygon edge against the
square (Liang-Barsky) in JVM expressions. A cell is ``core`` when no edge
enters its open interior and its centre is inside the parcel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import geometry as G
from ..functions.predicates import point_strictly_inside
from ..session import cut_lineage

_BIG = 1e300


def _axis(p0: Column, d: Column, lo: Column, hi: Column, strict: bool):
    """Parameter range of the segment inside [lo, hi] (or (lo, hi)) along one axis; NULL when empty."""
    inside = (p0 > lo) & (p0 < hi) if strict else (p0 >= lo) & (p0 <= hi)
    a, b = (lo - p0) / d, (hi - p0) / d
    t0 = F.when(d == 0, F.when(inside, F.lit(-_BIG))).otherwise(F.least(a, b))
    t1 = F.when(d == 0, F.when(inside, F.lit(_BIG))).otherwise(F.greatest(a, b))
    return t0, t1


def _edge_meets_box(e: Column, bx0, by0, bx1, by1, strict: bool) -> Column:
    dx, dy = e["x2"] - e["x1"], e["y2"] - e["y1"]
    tx0, tx1 = _axis(e["x1"], dx, bx0, bx1, strict)
    ty0, ty1 = _axis(e["y1"], dy, by0, by1, strict)
    te = F.greatest(F.lit(0.0), tx0, ty0)
    tl = F.least(F.lit(1.0), tx1, ty1)
    ok = tx0.isNotNull() & ty0.isNotNull()
    return ok & ((te < tl) if strict else (te <= tl))


def index_cells(features: DataFrame, size: float = 100.0) -> DataFrame:
    """(parcel_id, cell_x, cell_y, core) for every closed grid cell meeting each parcel."""
    p = features.filter(G.is_nonempty(F.col("geom"))).select("parcel_id", "geom")
    b = F.col("geom.bbox")
    xs = F.sequence((F.ceil(b["xmin"] / size) - 1).cast("bigint"), F.floor(b["xmax"] / size).cast("bigint"))
    ys = F.sequence((F.ceil(b["ymin"] / size) - 1).cast("bigint"), F.floor(b["ymax"] / size).cast("bigint"))
    cells = F.flatten(F.transform(xs, lambda i: F.transform(ys, lambda j: F.struct(i.alias("cell_x"), j.alias("cell_y")))))
    c = p.select("parcel_id", "geom", F.inline(cells))
    polys = F.filter(F.col("geom.parts"), lambda q: q["dim"] == 2)
    c = c.withColumn("__edges", F.flatten(F.transform(polys, lambda q: F.flatten(F.transform(q["rings"], G.ring_edges)))))
    bx0, by0 = F.col("cell_x") * size, F.col("cell_y") * size
    bx1, by1 = bx0 + size, by0 + size
    cx, cy = bx0 + size / 2, by0 + size / 2
    touches = F.exists(F.col("__edges"), lambda e: _edge_meets_box(e, bx0, by0, bx1, by1, strict=False))
    enters = F.exists(F.col("__edges"), lambda e: _edge_meets_box(e, bx0, by0, bx1, by1, strict=True))
    centre_in = point_strictly_inside(F.col("geom"), cx, cy, tol=0.0)
    c = c.select("parcel_id", "cell_x", "cell_y", touches.alias("__touch"), enters.alias("__enter"), centre_in.alias("__centre"))
    # Written before filtering, so the filter does not repeat the edge tests it reads.
    c = cut_lineage(c, "cell-tests")
    return c.filter(F.col("__touch") | F.col("__centre")).select(
        "parcel_id", "cell_x", "cell_y", (~F.col("__enter") & F.col("__centre")).alias("core")
    )


def index_stats(index: DataFrame) -> DataFrame:
    """One row: index rows, parcels and distinct cells covered, cells per parcel, core and edge cells."""
    s = index.agg(
        F.count(F.lit(1)).alias("total_cells"),
        F.count_distinct("parcel_id").alias("parcels_indexed"),
        F.count_distinct("cell_x", "cell_y").alias("unique_cells"),
        F.count_if("core").alias("core_cells"),
        F.count_if(~F.col("core")).alias("edge_cells"),
    )
    return s.select(
        "total_cells",
        "parcels_indexed",
        "unique_cells",
        F.when(F.col("parcels_indexed") > 0, F.round(F.col("total_cells") / F.col("parcels_indexed"), 1)).alias(
            "avg_cells_per_parcel"
        ),
        "core_cells",
        "edge_cells",
    )
