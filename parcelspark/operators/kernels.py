"""Vectorized NumPy kernels over Arrow batches, for the exact geometric tests.

Spark finds the candidate pairs and moves the data; these kernels only do the
edge-by-edge arithmetic that SQL expressions cannot express cheaply. Each one
takes a whole Arrow record batch and works on flat NumPy arrays built from the
list offsets, with no per-row Python loop except in the convex hull.

Geometries reach the kernels flattened (see ``flat_rings``): ``xy`` holds the
coordinates x0, y0, x1, y1, ... of every ring in order and ``rs`` the number of
points of each ring.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Boundary points closer than this (in CRS units) count as coincident.
DEFAULT_EPS = 1e-6

# Cap on edge combinations evaluated at once, to bound kernel memory.
_MAX_COMBOS = 4_000_000


def flat_rings(g: Column, dims: tuple[int, ...] = (2,)) -> Column:
    """struct(xy array<double>, rs array<int>) over the rings of parts with a dim in ``dims``."""
    rings = F.flatten(F.transform(F.filter(g["parts"], lambda p: p["dim"].isin(*dims)), lambda p: p["rings"]))
    xy = F.flatten(F.transform(F.flatten(rings), lambda q: F.array(q["x"], q["y"])))
    rs = F.transform(rings, lambda r: F.size(r))
    return F.struct(xy.alias("xy"), rs.alias("rs"))


class _Side:
    """Points, rings and segments of one flattened geometry column in a batch."""

    def __init__(self, xy: pa.ListArray, rs: pa.ListArray):
        xo = xy.offsets.to_numpy()
        ro = rs.offsets.to_numpy()
        vals = xy.values.to_numpy(zero_copy_only=False)[xo[0] : xo[-1]]
        self.pts = vals.reshape(-1, 2)
        self.n_rows = len(xo) - 1
        pts_per_row = (np.diff(xo) // 2).astype(np.int64)
        self.pt_row = np.repeat(np.arange(self.n_rows), pts_per_row)
        ring_sizes = rs.values.to_numpy(zero_copy_only=False)[ro[0] : ro[-1]].astype(np.int64)
        ring_end = np.cumsum(ring_sizes)
        keep = np.ones(len(self.pts), dtype=bool)
        keep[ring_end[ring_sizes > 0] - 1] = False
        self.seg = np.nonzero(keep)[0]  # index of each segment's first point
        self.seg_row = self.pt_row[self.seg]
        self.n_seg = np.bincount(self.seg_row, minlength=self.n_rows).astype(np.int64)
        self.seg_first = np.concatenate([[0], np.cumsum(self.n_seg)[:-1]]).astype(np.int64)
        self.n_pts = pts_per_row
        self.pt_first = np.concatenate([[0], np.cumsum(pts_per_row)[:-1]]).astype(np.int64)


def _combos(rows: np.ndarray, na: np.ndarray, nb: np.ndarray):
    """For the given rows, every (i, j) with i < na[row], j < nb[row]."""
    cnt = na[rows] * nb[rows]
    rep_row = np.repeat(rows, cnt)
    start = np.concatenate([[0], np.cumsum(cnt)[:-1]])
    k = np.arange(cnt.sum()) - np.repeat(start, cnt)
    nbr = nb[rep_row]
    return rep_row, k // np.maximum(nbr, 1), k % np.maximum(nbr, 1)


def _chunks(cost: np.ndarray) -> Iterator[np.ndarray]:
    rows = np.arange(len(cost))
    if cost.sum() <= _MAX_COMBOS:
        yield rows
        return
    cum = np.cumsum(cost)
    bounds = np.searchsorted(cum, np.arange(_MAX_COMBOS, cum[-1] + _MAX_COMBOS, _MAX_COMBOS), side="right")
    lo = 0
    for hi in bounds:
        hi = max(hi, lo + 1)
        if lo < len(rows):
            yield rows[lo : min(hi, len(rows))]
        lo = hi


def _seg_point_dist(px, py, x1, y1, x2, y2):
    dx, dy = x2 - x1, y2 - y1
    l2 = dx * dx + dy * dy
    t = np.where(l2 > 0, ((px - x1) * dx + (py - y1) * dy) / np.where(l2 > 0, l2, 1.0), 0.0)
    t = np.clip(t, 0.0, 1.0)
    return np.hypot(px - (x1 + t * dx), py - (y1 + t * dy))


def _points_vs_segments(P: _Side, Q: _Side, origin: np.ndarray, rows: np.ndarray, eps: float):
    """Per point of P (for the given rows): strictly inside Q, and on Q's boundary."""
    row, i, j = _combos(rows, P.n_pts, Q.n_seg)
    pi = P.pt_first[row] + i
    sj = Q.seg[Q.seg_first[row] + j]
    ox, oy = origin[row, 0], origin[row, 1]
    px, py = P.pts[pi, 0] - ox, P.pts[pi, 1] - oy
    x1, y1 = Q.pts[sj, 0] - ox, Q.pts[sj, 1] - oy
    x2, y2 = Q.pts[sj + 1, 0] - ox, Q.pts[sj + 1, 1] - oy
    straddle = (y1 > py) != (y2 > py)
    xint = x1 + (py - y1) * (x2 - x1) / np.where(y2 != y1, y2 - y1, 1.0)
    cross = straddle & (px < xint)
    dist = _seg_point_dist(px, py, x1, y1, x2, y2)
    n_pts = int(P.n_pts.sum())
    crossings = np.bincount(pi, weights=cross, minlength=n_pts)
    return crossings, _group_min(pi, dist, n_pts)


def _group_min(key: np.ndarray, val: np.ndarray, n: int) -> np.ndarray:
    """Minimum of ``val`` per ``key``; keys arrive in non-decreasing runs."""
    out = np.full(n, np.inf)
    if len(key) == 0:
        return out
    starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    out[key[starts]] = np.minimum.reduceat(val, starts)
    return out


def contact(
    df: DataFrame, ids: list[str], a: str, b: str, eps: float = DEFAULT_EPS, shared: bool = True, interior: bool = True
) -> DataFrame:
    """Exact contact between two polygonal geometries per row.

    ``a`` and ``b`` are ``flat_rings`` struct columns. Returns ``ids`` plus:

    * ``intersects``: the geometries share a point (boundary contact within
      ``eps`` counts, as does containment);
    * ``interiors_meet``: some point lies inside both (proper edge crossing, or
      a vertex or edge midpoint of one strictly inside the other);
    * ``shared_len``: length of the intersection of the two boundaries, the sum
      of collinear edge overlaps within ``eps`` (only when ``shared``).

    With ``interior=False`` the edge-midpoint test is skipped and
    ``interiors_meet`` only reflects crossings and vertices.
    """
    src = df.select(*ids, F.col(a)["xy"].alias("a_xy"), F.col(a)["rs"].alias("a_rs"),
                    F.col(b)["xy"].alias("b_xy"), F.col(b)["rs"].alias("b_rs"))
    id_fields = [f for f in src.schema.fields if f.name in ids]
    out_schema = T.StructType(
        id_fields
        + [
            T.StructField("intersects", T.BooleanType()),
            T.StructField("interiors_meet", T.BooleanType()),
            T.StructField("shared_len", T.DoubleType()),
        ]
    )

    want_interior = interior
    names = [f.name for f in out_schema.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            A = _Side(batch.column("a_xy"), batch.column("a_rs"))
            B = _Side(batch.column("b_xy"), batch.column("b_rs"))
            origin = np.zeros((n, 2))
            has = A.n_pts > 0
            origin[has] = A.pts[A.pt_first[has]]
            inter = np.zeros(n, dtype=bool)
            interior_hit = np.zeros(n, dtype=bool)
            slen = np.zeros(n)
            cost = A.n_seg * B.n_seg + A.n_pts * B.n_seg + B.n_pts * A.n_seg
            for rows in _chunks(cost):
                _edge_pairs(A, B, origin, rows, eps, inter, interior_hit, slen)
                covered = []
                for P, Q in ((A, B), (B, A)):
                    cr, md = _points_vs_segments(P, Q, origin, rows, eps)
                    prow = P.pt_row
                    sel = np.isin(prow, rows)
                    inside = (cr % 2 == 1) & (md > eps) & sel
                    hit = np.bincount(prow[inside], minlength=n) > 0
                    inter |= hit
                    interior_hit |= hit
                    # every vertex of P on Q's boundary (rows without vertices do not count)
                    off = np.bincount(prow[sel & ~(md <= eps)], minlength=n)
                    covered.append((off == 0) & (P.n_pts > 0))
                    if want_interior:
                        _midpoints_inside(P, Q, origin, rows, eps, interior_hit)
                # identical outlines: each shape's vertices all lie on the other's boundary, so the
                # interiors coincide although no single vertex or midpoint is strictly inside
                same = covered[0] & covered[1] & np.isin(np.arange(n), rows)
                interior_hit |= same
            cols = [batch.column(c) for c in ids] + [
                pa.array(inter),
                pa.array(interior_hit),
                pa.array(slen if shared else np.full(n, np.nan)),
            ]
            yield pa.RecordBatch.from_arrays(cols, names=names)

    return src.mapInArrow(run, out_schema)


def _edge_pairs(A: _Side, B: _Side, origin, rows, eps, inter, interior, slen):
    row, i, j = _combos(rows, A.n_seg, B.n_seg)
    if len(row) == 0:
        return
    sa = A.seg[A.seg_first[row] + i]
    sb = B.seg[B.seg_first[row] + j]
    ox, oy = origin[row, 0], origin[row, 1]
    ax1, ay1 = A.pts[sa, 0] - ox, A.pts[sa, 1] - oy
    ax2, ay2 = A.pts[sa + 1, 0] - ox, A.pts[sa + 1, 1] - oy
    bx1, by1 = B.pts[sb, 0] - ox, B.pts[sb, 1] - oy
    bx2, by2 = B.pts[sb + 1, 0] - ox, B.pts[sb + 1, 1] - oy
    adx, ady = ax2 - ax1, ay2 - ay1
    bdx, bdy = bx2 - bx1, by2 - by1
    la = np.hypot(adx, ady)
    lb = np.hypot(bdx, bdy)
    la_s = np.where(la > 0, la, 1.0)
    lb_s = np.where(lb > 0, lb, 1.0)
    # signed distances of each segment's ends from the other's line
    d1 = (adx * (by1 - ay1) - ady * (bx1 - ax1)) / la_s
    d2 = (adx * (by2 - ay1) - ady * (bx2 - ax1)) / la_s
    d3 = (bdx * (ay1 - by1) - bdy * (ax1 - bx1)) / lb_s
    d4 = (bdx * (ay2 - by1) - bdy * (ax2 - bx1)) / lb_s
    proper = (
        (d1 * d2 < 0) & (d3 * d4 < 0)
        & (np.abs(d1) > eps) & (np.abs(d2) > eps) & (np.abs(d3) > eps) & (np.abs(d4) > eps)
    )
    near = np.minimum(
        np.minimum(_seg_point_dist(bx1, by1, ax1, ay1, ax2, ay2), _seg_point_dist(bx2, by2, ax1, ay1, ax2, ay2)),
        np.minimum(_seg_point_dist(ax1, ay1, bx1, by1, bx2, by2), _seg_point_dist(ax2, ay2, bx1, by1, bx2, by2)),
    )
    touch = proper | (near <= eps) | ((d1 * d2 < 0) & (d3 * d4 < 0))
    n = len(inter)
    inter |= np.bincount(row[touch], minlength=n) > 0
    interior |= np.bincount(row[proper], minlength=n) > 0
    coll = (la > 0) & (lb > 0) & (np.abs(d1) <= eps) & (np.abs(d2) <= eps) & (np.abs(d3) <= eps) & (np.abs(d4) <= eps)
    if coll.any():
        ux, uy = adx / la_s, ady / la_s
        t1 = ux * (bx1 - ax1) + uy * (by1 - ay1)
        t2 = ux * (bx2 - ax1) + uy * (by2 - ay1)
        ov = np.minimum(la, np.maximum(t1, t2)) - np.maximum(0.0, np.minimum(t1, t2))
        ov = np.where(coll & (ov > 0), ov, 0.0)
        slen += np.bincount(row, weights=ov, minlength=n)


def _midpoints_inside(P: _Side, Q: _Side, origin, rows, eps, interior):
    """Flag rows where a midpoint of one of P's edges lies strictly inside Q."""
    row, i, j = _combos(rows, P.n_seg, Q.n_seg)
    if len(row) == 0:
        return
    si = P.seg_first[row] + i
    sp = P.seg[si]
    sq = Q.seg[Q.seg_first[row] + j]
    ox, oy = origin[row, 0], origin[row, 1]
    px = (P.pts[sp, 0] + P.pts[sp + 1, 0]) / 2 - ox
    py = (P.pts[sp, 1] + P.pts[sp + 1, 1]) / 2 - oy
    x1, y1 = Q.pts[sq, 0] - ox, Q.pts[sq, 1] - oy
    x2, y2 = Q.pts[sq + 1, 0] - ox, Q.pts[sq + 1, 1] - oy
    straddle = (y1 > py) != (y2 > py)
    xint = x1 + (py - y1) * (x2 - x1) / np.where(y2 != y1, y2 - y1, 1.0)
    cross = straddle & (px < xint)
    dist = _seg_point_dist(px, py, x1, y1, x2, y2)
    n_seg = len(P.seg)
    crossings = np.bincount(si, weights=cross, minlength=n_seg)
    mind = _group_min(si, dist, n_seg)
    touched = np.zeros(n_seg, dtype=bool)
    touched[np.unique(si)] = True
    inside = touched & (crossings % 2 == 1) & (mind > eps)
    interior |= np.bincount(P.seg_row[inside], minlength=len(interior)) > 0


# ---------------------------------------------------------------- convex hull


def _hull(pts: np.ndarray):
    """Andrew's monotone chain; returns hull vertices without collinear points."""
    corners = sorted(set(map(tuple, pts.tolist())))
    if len(corners) < 3:
        return np.array(corners)
    ox, oy = corners[0]
    p = [(x - ox, y - oy) for x, y in corners]
    lower: list = []
    for q in p:
        while len(lower) >= 2 and _cross(lower[-2], lower[-1], q) <= 0:
            lower.pop()
        lower.append(q)
    upper: list = []
    for q in reversed(p):
        while len(upper) >= 2 and _cross(upper[-2], upper[-1], q) <= 0:
            upper.pop()
        upper.append(q)
    return np.array(lower[:-1] + upper[:-1]) + corners[0]


def _cross(o, a, b) -> float:
    return (a[0] - o[0]) * (b[1] - o[1]) - (a[1] - o[1]) * (b[0] - o[0])


HULL_T = T.StructType(
    [
        T.StructField("hull_area", T.DoubleType()),
        T.StructField("hull_perimeter", T.DoubleType()),
        T.StructField("hull_vertices", T.IntegerType()),
    ]
)


def _convex_single_rings(pts: np.ndarray, begins: np.ndarray, nrings: np.ndarray):
    """Hull measures for rows whose single ring is a convex simple polygon (the ring is its own hull).

    A ring is convex and simple when every turn has the same direction and the
    turns add up to one full circle. Returns (mask, area, perimeter, corners)
    arrays over the batch rows, or None when no row has one ring that encloses anything.
    """
    n = len(nrings)
    size = np.diff(begins)
    single = np.nonzero((nrings == 1) & (size >= 4))[0]  # at least 4 points with the closing one
    if not len(single):
        return None
    counts = (size[single] - 1).astype(np.int64)  # ring points without the closing point
    starts = begins[:-1][single].astype(np.int64)
    row = np.repeat(np.arange(len(single)), counts)
    k = np.arange(counts.sum()) - np.repeat(np.concatenate([[0], np.cumsum(counts)[:-1]]), counts)
    i0 = starts[row] + k
    i1 = starts[row] + (k + 1) % counts[row]
    i2 = starts[row] + (k + 2) % counts[row]
    o = pts[starts[row]]
    p0, p1, p2 = pts[i0] - o, pts[i1] - o, pts[i2] - o
    e1, e2 = p1 - p0, p2 - p1
    cross = e1[:, 0] * e2[:, 1] - e1[:, 1] * e2[:, 0]
    dot = e1[:, 0] * e2[:, 0] + e1[:, 1] * e2[:, 1]
    m = len(single)
    pos = np.bincount(row, weights=cross > 0, minlength=m)
    neg = np.bincount(row, weights=cross < 0, minlength=m)
    turning = np.bincount(row, weights=np.arctan2(cross, dot), minlength=m)
    corners = np.bincount(row, weights=cross != 0, minlength=m)
    area2 = np.bincount(row, weights=p0[:, 0] * p1[:, 1] - p1[:, 0] * p0[:, 1], minlength=m)
    perim = np.bincount(row, weights=np.hypot(e1[:, 0], e1[:, 1]), minlength=m)
    # a repeated vertex (zero-length edge) would hide a corner from the count: such rows take the exact path
    repeats = np.bincount(row, weights=(e1[:, 0] == 0) & (e1[:, 1] == 0), minlength=m)
    conv = ((pos == 0) | (neg == 0)) & (np.abs(np.abs(turning) - 2 * np.pi) < 1e-6) & (corners >= 3) & (repeats == 0)
    mask = np.zeros(n, dtype=bool)
    area = np.zeros(n)
    per = np.zeros(n)
    nv = np.zeros(n, dtype=np.int32)
    mask[single[conv]] = True
    area[single] = np.abs(area2) / 2.0
    per[single] = perim
    nv[single] = corners.astype(np.int32)
    return mask, area, per, nv


def hull_arrays(pts: np.ndarray, begins: np.ndarray, ring_begins: np.ndarray):
    """(area, perimeter, corners, has vertices) of the convex hull of each row's points.

    ``begins`` holds the place of each row's first point and ``ring_begins`` that of its first ring, both with the end
    of the last row added.
    """
    n = len(begins) - 1
    area, per, nv = np.full(n, np.nan), np.full(n, np.nan), np.zeros(n, dtype=np.int32)
    ok = np.zeros(n, dtype=bool)
    convex = _convex_single_rings(pts, begins, np.diff(ring_begins))
    if convex is not None:
        ok_c, a_c, p_c, v_c = convex
        area[ok_c] = a_c[ok_c]
        per[ok_c] = p_c[ok_c]
        nv[ok_c] = v_c[ok_c]
        ok |= ok_c
    for r in np.flatnonzero(~ok & (np.diff(begins) > 0)):
        h = _hull(pts[begins[r] : begins[r + 1]])
        ok[r] = True
        nv[r] = len(h)
        if len(h) < 3:
            area[r] = 0.0
            per[r] = 0.0
            continue
        q = h - h[0]
        x, y = q[:, 0], q[:, 1]
        area[r] = 0.5 * abs(np.dot(x, np.roll(y, -1)) - np.dot(np.roll(x, -1), y))
        per[r] = np.hypot(np.roll(x, -1) - x, np.roll(y, -1) - y).sum()
    return area, per, nv, ok


def hull_measures(df: DataFrame, flat: str, keep: list[str] | None = None) -> DataFrame:
    """Add ``hull_area``, ``hull_perimeter`` and ``hull_vertices`` per row.

    The hull is the convex hull of every vertex of the ``flat`` column (a
    ``flat_rings`` struct); collinear points on hull edges are not corners.
    Rows with no vertices get NULLs. ``keep`` columns (default: all but
    ``flat``) pass through unchanged.
    """
    keep = [c for c in (keep if keep is not None else df.columns) if c != flat]
    src = df.select(*keep, F.col(flat)["xy"].alias("__hull_xy"), F.col(flat)["rs"].alias("__hull_rs"))
    out_schema = T.StructType([src.schema[c] for c in keep] + list(HULL_T.fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            xy, rs = batch.column("__hull_xy"), batch.column("__hull_rs")
            pts = xy.values.to_numpy(zero_copy_only=False).reshape(-1, 2)
            area, per, nv, ok = hull_arrays(pts, xy.offsets.to_numpy() // 2, rs.offsets.to_numpy())
            names = keep + [f.name for f in HULL_T.fields]
            cols = [batch.column(c) for c in keep] + [
                pa.array(area, mask=~ok),
                pa.array(per, mask=~ok),
                pa.array(nv, mask=~ok),
            ]
            yield pa.RecordBatch.from_arrays(cols, names=names)

    return src.mapInArrow(run, out_schema)


# ---------------------------------------------------------------- distance intervals


def _circle_interval(wx, wy, dx, dy, a, r):
    b = 2.0 * (wx * dx + wy * dy)
    c = wx * wx + wy * wy - r * r
    disc = b * b - 4.0 * a * c
    ok = disc >= 0
    sq = np.sqrt(np.where(ok, disc, 0.0))
    return np.where(ok, (-b - sq) / (2.0 * a), np.nan), np.where(ok, (-b + sq) / (2.0 * a), np.nan)


def _linear_interval(c0, c1, lo, hi):
    with np.errstate(divide="ignore", invalid="ignore"):
        a = (lo - c0) / c1
        b = (hi - c0) / c1
    flat = c1 == 0
    inside = (c0 >= lo) & (c0 <= hi)
    s = np.where(flat, np.where(inside, -np.inf, np.nan), np.minimum(a, b))
    e = np.where(flat, np.where(inside, np.inf, np.nan), np.maximum(a, b))
    return s, e


def near_intervals(p1x, p1y, p2x, p2y, r1x, r1y, r2x, r2y, r: float):
    """Parameter interval [t0, t1] of each piece P1->P2 lying within distance r of segment R1-R2.

    The set is convex, the union of the discs around the segment ends and the
    slab beside the segment, so its ends are the least start and the greatest
    end of those parts, clipped to [0, 1]. Empty sets give NaN.
    """
    dx, dy = p2x - p1x, p2y - p1y
    a = dx * dx + dy * dy
    a_safe = np.where(a > 0, a, 1.0)
    a0, a1 = _circle_interval(p1x - r1x, p1y - r1y, dx, dy, a_safe, r)
    b0, b1 = _circle_interval(p1x - r2x, p1y - r2y, dx, dy, a_safe, r)
    sx, sy = r2x - r1x, r2y - r1y
    l2 = sx * sx + sy * sy
    seg = l2 > 0
    l2s = np.where(seg, l2, 1.0)
    ls = np.sqrt(l2s)
    wax, way = p1x - r1x, p1y - r1y
    u0, u1 = _linear_interval((wax * sx + way * sy) / l2s, (dx * sx + dy * sy) / l2s, 0.0, 1.0)
    v0, v1 = _linear_interval((sx * way - sy * wax) / ls, (sx * dy - sy * dx) / ls, -r, r)
    ss, se = np.fmax(u0, v0), np.fmin(u1, v1)
    slab = seg & ~np.isnan(u0) & ~np.isnan(v0) & (ss <= se)
    ss, se = np.where(slab, ss, np.nan), np.where(slab, se, np.nan)
    start = np.fmin(np.fmin(a0, b0), ss)
    end = np.fmax(np.fmax(a1, b1), se)
    empty = np.isnan(start) | np.isnan(end) | (a <= 0)
    t0 = np.where(empty, np.nan, np.maximum(start, 0.0))
    t1 = np.where(empty, np.nan, np.minimum(end, 1.0))
    return t0, t1


def with_near_intervals(df: DataFrame, r: float, keep: list[str]) -> DataFrame:
    """Add t0, t1 (NULL when empty) from columns px1..py2 and rx1..ry2, passing ``keep`` through."""
    coords = ["px1", "py1", "px2", "py2", "rx1", "ry1", "rx2", "ry2"]
    src = df.select(*keep, *[F.col(c).alias(f"__{c}") for c in coords])
    out_schema = T.StructType(
        [src.schema[c] for c in keep] + [T.StructField("t0", T.DoubleType()), T.StructField("t1", T.DoubleType())]
    )
    names = [f.name for f in out_schema.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            v = [b.column(f"__{c}").to_numpy(zero_copy_only=False) for c in coords]
            t0, t1 = near_intervals(*v, r)
            bad = np.isnan(t0)
            cols = [b.column(c) for c in keep] + [pa.array(t0, mask=bad), pa.array(t1, mask=bad)]
            yield pa.RecordBatch.from_arrays(cols, names=names)

    return src.mapInArrow(run, out_schema)
