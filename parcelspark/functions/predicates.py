"""Point predicates as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _edge_tests(r: Column, px: Column, py: Column, test) -> Column:
    """``test(x1, y1, x2, y2)`` for every edge of a ring or line, with (px, py) as the origin.

    Works on the vertices as they are stored: no list of edges or of shifted edges is built for each point.
    """
    m = F.greatest(F.size(r) - 1, F.lit(0))
    return F.zip_with(
        F.slice(r, 1, m), F.slice(r, 2, m), lambda a, b: test(a["x"] - px, a["y"] - py, b["x"] - px, b["y"] - py)
    )


def _origin_dist(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    dx, dy = x2 - x1, y2 - y1
    l2 = dx * dx + dy * dy
    t = F.when(l2 > 0, F.least(F.lit(1.0), F.greatest(F.lit(0.0), -(x1 * dx + y1 * dy) / l2))).otherwise(0.0)
    return F.hypot(x1 + t * dx, y1 + t * dy)


def _crosses_ray(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """The edge crosses the ray from the origin towards +x (half-open rule)."""
    straddle = (y1 > 0) != (y2 > 0)
    return straddle & (x1 + (-y1) * (x2 - x1) / (y2 - y1) > 0)


def _near_origin(tol: float):
    """Test for edges within ``tol`` of the origin; those whose box is farther away are not measured."""

    def test(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
        box = (F.least(x1, x2) <= tol) & (F.greatest(x1, x2) >= -tol) & (F.least(y1, y2) <= tol) & (F.greatest(y1, y2) >= -tol)
        return box & (_origin_dist(x1, y1, x2, y2) <= tol)

    return test


def point_on_boundary(g: Column, px: Column, py: Column, tol: float = 1e-9) -> Column:
    polygons = F.filter(g["parts"], lambda p: p["dim"] == 2)
    return F.exists(
        polygons, lambda p: F.exists(p["rings"], lambda r: F.exists(_edge_tests(r, px, py, _near_origin(tol)), lambda hit: hit))
    )


def point_strictly_inside(g: Column, px: Column, py: Column, tol: float = 1e-9) -> Column:
    """The point lies in the interior of a polygon part: inside its shell, outside its
    holes (even-odd over the part's rings) and farther than ``tol`` from any edge."""

    def crossings(r: Column) -> Column:
        return F.size(F.filter(_edge_tests(r, px, py, _crosses_ray), lambda hit: hit))

    def part_inside(p: Column) -> Column:
        return F.aggregate(p["rings"], F.lit(0), lambda n, r: n + crossings(r)) % 2 == 1

    inside = F.exists(F.filter(g["parts"], lambda p: p["dim"] == 2), part_inside)
    return inside & ~point_on_boundary(g, px, py, tol)
