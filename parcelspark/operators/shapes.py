"""Geometry columns read and measured a batch at a time.

The expressions in ``functions.geometry`` visit every vertex through interpreted lambdas, which is most of the work
on a large layer. The functions here do the same on NumPy arrays over whole Arrow batches. They are ordinary column
functions: other columns stay in the JVM, and Spark splits the rows.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import crs
from ..functions import geometry as G
from ..functions.predicates import point_strictly_inside as exactly_inside
from .kernels import hull_arrays

_POINT = pa.struct([("x", pa.float64()), ("y", pa.float64())])
_PART = pa.struct([("dim", pa.int32()), ("rings", pa.list_(pa.list_(_POINT)))])
_BOX = pa.struct([(n, pa.float64()) for n in ("xmin", "ymin", "xmax", "ymax")])

# ---------------------------------------------------------------- reading text

_PAIR = r"-?\d+(?:\.\d+)? -?\d+(?:\.\d+)?"
_ONE_RING = rf"^(?:POLYGON ?\(\({_PAIR}(?:, ?{_PAIR})*\)\)|LINESTRING ?\({_PAIR}(?:, ?{_PAIR})*\))$"


def _one_ring_shapes(text: pa.Array, srid: int) -> pa.Array:
    """Geometry of the texts that are a polygon without holes or a line in plain notation, null for all others."""
    n = len(text)
    plain = pc.fill_null(pc.match_substring_regex(text, _ONE_RING), False)
    rows = np.flatnonzero(plain.to_numpy(zero_copy_only=False))
    chosen = text.take(pa.array(rows))
    area = pc.starts_with(chosen, "POLYGON").to_numpy(zero_copy_only=False)
    numbers = pc.replace_substring(pc.ascii_trim(chosen, " ()ABCDEFGHIJKLMNOPQRSTUVWXYZ"), ", ", ",")
    points = pc.split_pattern(numbers, ",")
    try:
        xy = pc.split_pattern(points.flatten(), " ").flatten().cast(pa.float64()).to_numpy().reshape(-1, 2)
    except pa.ArrowInvalid:  # a number too large for a double
        return pa.nulls(n, _BATCH_GEOMETRY)
    first = points.offsets.to_numpy().astype(np.int64) - points.offsets[0].as_py()
    last = first[1:] - 1
    size = np.diff(first)
    closed = (xy[first[:-1]] == xy[last]).all(axis=1) if len(rows) else np.zeros(0, bool)
    good = np.where(area, closed & (size >= 4), size >= 2)
    at = np.full(n, -1)
    at[rows[good]] = np.flatnonzero(good)
    made = _geometry(
        np.where(area, "POLYGON", "LINESTRING"), np.full(len(rows), srid), xy, first, np.arange(len(rows) + 1),
        np.where(area, 2, 1), np.arange(len(rows) + 1),
    )
    return made.take(pa.array(at, mask=at < 0))


# The grammar of ``functions.geometry``, for the few texts with holes, several parts or unusual notation.
_BODY = {kind: re.compile(f"^{body}$", re.ASCII) for kind, body in G._BODY.items()}
_WORD = re.compile(r"([A-Za-z]+)(?:\s+(?:[Zz][Mm]|[ZzMm]))?\s*(.*)$", re.ASCII | re.DOTALL)
_BETWEEN_PARTS = {"MULTIPOLYGON": r"\)\s*\)\s*,\s*\(\s*\(", "MULTILINESTRING": r"\)\s*,\s*\(", "MULTIPOINT": r"\)?\s*,\s*\(?"}


def _read_text(text: str | None, srid: int) -> dict | None:
    """One geometry by the rules of ``functions.geometry.with_geometry``."""
    word = _WORD.match(text.strip(" ")) if text is not None else None
    if word is None or (kind := word[1].upper()) not in _BODY:
        return None
    made = {"type": kind, "srid": srid, "bbox": None, "parts": []}
    if word[2].upper() == "EMPTY":
        return made
    if not _BODY[kind].search(word[2]):
        return None
    dim = G._DIM[kind]
    core = re.sub(r"^[\s(]+|[\s)]+$", "", word[2], flags=re.ASCII)
    for part in re.split(_BETWEEN_PARTS[kind], core, flags=re.ASCII) if kind in _BETWEEN_PARTS else [core]:
        rings = re.split(r"\)\s*,\s*\(", part, flags=re.ASCII) if dim == 2 else [part]
        rings = [[tuple(map(float, p.split()[:2])) for p in ring.split(",")] for ring in rings]
        if any(len(r) < (1, 2, 4)[dim] or dim == 2 and r[0] != r[-1] for r in rings):
            return None
        made["parts"].append({"dim": dim, "rings": [[{"x": x, "y": y} for x, y in r] for r in rings]})
    x, y = ([p[k] for part in made["parts"] for r in part["rings"] for p in r] for k in "xy")
    made["bbox"] = {"xmin": min(x), "ymin": min(y), "xmax": max(x), "ymax": max(y)}
    return made


def _geometry(types, srids, xy: np.ndarray, ring_at, part_at, dims, row_at) -> pa.Array:
    """Geometry structs from points and the places where each ring, part and row begins (and the last one ends)."""
    n = len(row_at) - 1
    begins = np.asarray(ring_at)[np.asarray(part_at)[np.asarray(row_at)]]
    some = np.diff(begins) > 0
    low, high = np.zeros((n, 2)), np.zeros((n, 2))
    if some.any():
        low[some] = np.minimum.reduceat(xy, begins[:-1][some])
        high[some] = np.maximum.reduceat(xy, begins[:-1][some])
    box = pa.StructArray.from_arrays([pa.array(v) for v in (*low.T, *high.T)], fields=list(_BOX), mask=pa.array(~some))
    points = pa.StructArray.from_arrays([pa.array(xy[:, 0]), pa.array(xy[:, 1])], fields=list(_POINT))
    rings = pa.ListArray.from_arrays(pa.array(ring_at, pa.int32()), points)
    rings = pa.ListArray.from_arrays(pa.array(part_at, pa.int32()), rings)
    parts = pa.StructArray.from_arrays([pa.array(dims, pa.int32()), rings], fields=list(_PART))
    parts = pa.ListArray.from_arrays(pa.array(row_at, pa.int32()), parts)
    columns = [pa.array(types, pa.string()), pa.array(srids, pa.int32()), box, parts]
    return pa.StructArray.from_arrays(columns, fields=list(_BATCH_GEOMETRY))


_BATCH_GEOMETRY = pa.struct([("type", pa.string()), ("srid", pa.int32()), ("bbox", _BOX), ("parts", pa.list_(_PART))])


def read_shapes(text: pa.Array, srid: int) -> pa.Array:
    """The geometry of each text, null where it does not parse."""
    shapes = _one_ring_shapes(text, srid)
    left = np.flatnonzero(shapes.is_null().to_numpy(zero_copy_only=False))
    others = pa.array([_read_text(t, srid) for t in text.take(pa.array(left)).to_pylist()], _BATCH_GEOMETRY)
    place = np.arange(len(text))
    place[left] = len(text) + np.arange(len(left))
    return pa.concat_arrays([shapes, others]).take(pa.array(place))


def with_geometry(df: DataFrame, wkt_col: str, out: str, srid: int) -> DataFrame:
    """``functions.geometry.with_geometry`` by batches."""
    schema = T.StructType([*df.schema.fields, T.StructField(out, G.GEOMETRY)])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([*b.columns, read_shapes(b.column(wkt_col), srid)], names=schema.names)

    return df.mapInArrow(read, schema)


# ---------------------------------------------------------------- measures


class Shapes:
    """The vertices of a batch of geometries, with the ring, part and row that each belongs to."""

    def __init__(self, g: pa.StructArray):
        self.n = len(g)
        parts = pc.struct_field(g, "parts")  # null where the geometry is
        self.row_at = _starts(parts)
        members = parts.flatten()
        self.dims = members.field("dim").to_numpy(zero_copy_only=False)
        rings = members.field("rings")
        self.part_at = _starts(rings)
        points = rings.flatten()
        self.ring_at = _starts(points)
        points = points.flatten()
        self.xy = np.column_stack([points.field(n).to_numpy(zero_copy_only=False) for n in ("x", "y")]).reshape(-1, 2)
        self.part_row = np.repeat(np.arange(self.n), np.diff(self.row_at))
        self.ring_part = np.repeat(np.arange(len(self.dims)), np.diff(self.part_at))
        self.ring_row = self.part_row[self.ring_part]
        self.ring_dim = self.dims[self.ring_part]
        self.is_shell = np.arange(len(self.ring_part)) == self.part_at[self.ring_part]
        self.point_ring = np.repeat(np.arange(len(self.ring_part)), np.diff(self.ring_at))
        # an edge is named by its first point
        inner = np.ones(len(self.xy), bool)
        ends = self.ring_at[1:][np.diff(self.ring_at) > 0] - 1
        inner[ends] = False
        self.edge = np.flatnonzero(inner)
        self.edge_ring = self.point_ring[self.edge]

    def per_row(self, values: np.ndarray, of_rings: np.ndarray) -> np.ndarray:
        return np.bincount(self.ring_row[of_rings], weights=values[of_rings], minlength=self.n)

    def per_ring(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.edge_ring, weights=values, minlength=len(self.ring_row))

    def edge_lengths(self) -> np.ndarray:
        step = self.xy[self.edge + 1] - self.xy[self.edge]
        return np.hypot(step[:, 0], step[:, 1])

    def area(self) -> np.ndarray:
        o = self.xy[np.minimum(self.ring_at[:-1], max(len(self.xy) - 1, 0))][self.edge_ring]
        a, b = self.xy[self.edge] - o, self.xy[self.edge + 1] - o
        rings = np.abs(self.per_ring(a[:, 0] * b[:, 1] - b[:, 0] * a[:, 1]) / 2.0)
        return self.per_row(np.where(self.is_shell, rings, -rings), self.ring_dim == 2)

    def perimeter(self) -> np.ndarray:
        return self.per_row(self.per_ring(self.edge_lengths()), self.ring_dim == 2)

    def moved(self, g: pa.StructArray, xy: np.ndarray) -> pa.Array:
        """The same shapes ``g`` with their vertices at ``xy``."""
        return _geometry(g.field("type"), g.field("srid"), xy, self.ring_at, self.part_at, self.dims, self.row_at)

    def centroid(self, xy: np.ndarray) -> np.ndarray:
        """(x, y) of every row with its vertices at ``xy``, by the rules of ``functions.geometry.centroid``."""
        out = np.full((self.n, 2), np.nan)
        begins = self.ring_at[self.part_at[self.row_at]]
        count = np.diff(begins)
        some = count > 0
        if not some.any():
            return out
        low, high = np.zeros((self.n, 2)), np.zeros((self.n, 2))
        low[some] = np.minimum.reduceat(xy, begins[:-1][some])
        high[some] = np.maximum.reduceat(xy, begins[:-1][some])
        local = xy - np.repeat(low, count, axis=0)
        a, b = local[self.edge], local[self.edge + 1]
        cross = a[:, 0] * b[:, 1] - b[:, 0] * a[:, 1]
        twice = self.per_ring(cross)
        sign = np.sign(twice) * np.where(self.is_shell, 1.0, -1.0)
        areas = self.ring_dim == 2
        net = self.per_row(twice * sign / 2.0, areas)
        top = np.full(self.n, -1)
        np.maximum.at(top, self.part_row, self.dims)
        tops = self.ring_dim == top[self.ring_row]
        length = np.hypot(b[:, 0] - a[:, 0], b[:, 1] - a[:, 1])
        total = self.per_row(self.per_ring(length), tops)
        box = (high - low).prod(axis=1)
        by_area = (top == 2) & (np.abs(net) > G.ZERO_AREA_SHARE * box)
        by_length = ~by_area & (top >= 1) & (total > 0)
        by_count = some & ~by_area & ~by_length
        point_row = self.ring_row[self.point_ring]
        for k in (0, 1):
            moment = self.per_row(self.per_ring((a[:, k] + b[:, k]) * cross) * sign / 6.0, areas)
            along = self.per_row(self.per_ring(length * (a[:, k] + b[:, k]) / 2.0), tops)
            out[by_area, k] = moment[by_area] / net[by_area] + low[by_area, k]
            out[by_length, k] = along[by_length] / total[by_length] + low[by_length, k]
            summed = np.bincount(point_row, weights=local[:, k], minlength=self.n)
            out[by_count, k] = summed[by_count] / count[by_count] + low[by_count, k]
        return out


def _starts(lists: pa.ListArray) -> np.ndarray:
    """Where each list begins among the flattened members, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))]).astype(np.int64)


def _struct(missing: np.ndarray, **columns: np.ndarray) -> pa.Array:
    fields = [pa.field(n, pa.float64()) for n in columns]
    return pa.StructArray.from_arrays([pa.array(v.astype(float), from_pandas=True) for v in columns.values()], fields=fields, mask=pa.array(missing))


_XY_T = T.StructType([T.StructField(n, T.DoubleType()) for n in ("x", "y")])
_MEASURES = ("area", "perimeter", "hull_area", "hull_perimeter", "lon", "lat")


@F.arrow_udf(_XY_T)
def _centroid(g: pa.Array) -> pa.Array:
    s = Shapes(g)
    x, y = s.centroid(s.xy).T
    return _struct(np.diff(s.row_at) == 0, x=x, y=y)


def centroid(g: Column) -> Column:
    """``functions.geometry.centroid`` by batches."""
    return _centroid(g)


@F.arrow_udf(T.StructType([T.StructField(n, T.DoubleType()) for n in _MEASURES]))
def _grid_measures(g: pa.Array) -> pa.Array:
    s = Shapes(g)
    hull_area, hull_perimeter, _, _ = hull_arrays(s.xy, s.ring_at[s.part_at[s.row_at]], s.part_at[s.row_at])
    lon, lat = s.centroid(_lonlat(s.xy)).T
    found = (s.area(), s.perimeter(), hull_area, hull_perimeter, lon, lat)
    return _struct(np.diff(s.row_at) == 0, **dict(zip(_MEASURES, found, strict=True)))


def grid_measures(g: Column) -> Column:
    """Area, perimeter, convex hull's area and perimeter, and the centroid of the outline in lon/lat, of shapes in EPSG:3111."""
    return _grid_measures(g)


# Outlines of up to this many vertices are compared by batches; a longer one is not copied for each of its points.
_MOST_VERTICES = 100


def point_strictly_inside(g: Column, px: Column, py: Column, tol: float = 1e-9) -> Column:
    """``functions.predicates.point_strictly_inside``, by batches unless the outline is long."""

    @F.arrow_udf(T.BooleanType())
    def inside(g: pa.Array, px: pa.Array, py: pa.Array) -> pa.Array:
        s = Shapes(g)
        row = s.ring_row[s.edge_ring]
        at = np.column_stack([v.to_numpy(zero_copy_only=False) for v in (px, py)])[row]
        a, b = s.xy[s.edge] - at, s.xy[s.edge + 1] - at
        step = b - a
        with np.errstate(all="ignore"):
            crosses = ((a[:, 1] > 0) != (b[:, 1] > 0)) & (a[:, 0] - a[:, 1] * step[:, 0] / step[:, 1] > 0)
            along = np.clip(np.nan_to_num(-(a * step).sum(axis=1) / (step * step).sum(axis=1)), 0.0, 1.0)
        near = np.hypot(*(a + along[:, None] * step).T) <= tol
        areas = s.ring_dim[s.edge_ring] == 2
        odd = np.bincount(s.ring_part[s.edge_ring], weights=crosses & areas, minlength=len(s.dims)) % 2 == 1
        found = np.bincount(s.part_row, weights=odd, minlength=s.n) > 0
        on_edge = np.bincount(row, weights=near & areas, minlength=s.n) > 0
        return pa.array(found & ~on_edge)

    short = G.num_points(g) <= _MOST_VERTICES
    return F.when(short, inside(F.when(short, g), px, py)).otherwise(exactly_inside(g, px, py, tol))


# ---------------------------------------------------------------- projection


def _lonlat(xy: np.ndarray) -> np.ndarray:
    """EPSG:3111 metres to lon/lat degrees, by the formulas of ``functions.crs.lcc_to_lonlat``."""
    sgn = 1.0 if crs._N > 0 else -1.0
    dx, dy = xy[:, 0] - crs.LCC_FE, crs._RHO0 - (xy[:, 1] - crs.LCC_FN)
    rho = sgn * np.sqrt(dx * dx + dy * dy)
    theta = np.arctan2(sgn * dx, sgn * dy)
    chi = math.pi / 2 - 2 * np.arctan(np.power(rho / (crs.GRS80_A * crs._F), 1.0 / crs._N))
    phi = (
        chi + crs._C2 * np.sin(2 * chi) + crs._C4 * np.sin(4 * chi) + crs._C6 * np.sin(6 * chi) + crs._C8 * np.sin(8 * chi)
    )
    return np.column_stack([np.degrees(theta / crs._N + crs._LAM0), np.degrees(phi)]).reshape(-1, 2)
