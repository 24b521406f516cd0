"""Multi-level square-grid spatial join: candidate pairs by bounding box.

Every feature gets its own grid level, the finest at which its (padded)
bounding box spans at most ``max_cells`` cells per axis, with cell size
``base * fanout ** level``. A pair is found at the coarser of its two levels:

* join 1: left rows exploded at every level from their own level upward,
  equi-joined on (level, cell) with right rows exploded at their own level;
* join 2: left rows at their own level with right rows from strictly finer
  levels, exploded upward. It is left out if no right row is finer than a left one.

Each ordered pair therefore meets at exactly one level, and inside that level
it is kept only in the cell holding the lower-left corner of the two boxes'
intersection (Dittrich and Seeger, ICDE 2000), so no ``distinct`` is needed.
Large polygons land on coarse levels instead of copying themselves into
thousands of fine cells, and the shuffle key (level, cell) spreads dense areas
over many tasks. AQE's skew-join splitting covers cells that are still hot.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LVL, _CX, _CY = "__g_level", "__g_cx", "__g_cy"


def _level(bbox: Column, pad: float, base: float, fanout: int, max_cells: int, max_level: int) -> Column:
    span = F.greatest(bbox["xmax"] - bbox["xmin"], bbox["ymax"] - bbox["ymin"]) + 2 * pad
    need = F.ceil(F.log(span / F.lit(base * max_cells)) / F.lit(math.log(fanout)))
    return F.when(span <= base * max_cells, F.lit(0)).otherwise(F.least(F.lit(max_level), need.cast("int")))


def _at_levels(df: DataFrame, own: str, levels: list[int], above: bool = False) -> DataFrame:
    """Copy each row to those of ``levels`` that are not finer than its own, or only to coarser ones if ``above``."""
    reached = (lambda v: v > F.col(own)) if above else (lambda v: v >= F.col(own))
    if len(levels) == 1:
        return df.where(reached(F.lit(levels[0]))).withColumn(_LVL, F.lit(levels[0]))
    return df.withColumn(_LVL, F.explode(F.filter(F.array(*map(F.lit, levels)).cast("array<int>"), reached)))


def _explode_cells(df: DataFrame, bbox: str, pad: float, base: float, fanout: int) -> DataFrame:
    """Copy each row to the cells of its level that its padded box meets."""
    b = F.col(bbox)
    size = F.lit(base) * F.pow(F.lit(float(fanout)), F.col(_LVL))
    for name, low, high in ((_CX, b["xmin"], b["xmax"]), (_CY, b["ymin"], b["ymax"])):
        df = df.withColumn(name, F.explode(F.sequence(F.floor((low - pad) / size), F.floor((high + pad) / size))))
    return df


def grid_pairs(
    left: DataFrame,
    right: DataFrame,
    left_bbox: str,
    right_bbox: str,
    pad: float = 0.0,
    base: float = 50.0,
    fanout: int = 4,
    max_cells: int = 4,
    max_level: int = 10,
    longest: float | None = None,
) -> DataFrame:
    """All (left row, right row) pairs whose boxes meet, left box padded by ``pad``.

    Column names of ``left`` and ``right`` must be distinct. Rows with a NULL
    box never match. Returns the columns of both sides. If no side of any box,
    padding included, exceeds ``longest`` and that fits the finest level,
    neither input is read to find the levels in use.
    """
    lb, rb = F.col(left_bbox), F.col(right_bbox)
    l_own, r_own = "__g_l_own", "__g_r_own"
    small = longest is not None and longest <= base * max_cells

    def own_level(bbox: Column, padding: float) -> Column:
        return F.lit(0) if small else _level(bbox, padding, base, fanout, max_cells, max_level)

    left = left.filter(lb.isNotNull()).withColumn(l_own, own_level(lb, pad))
    right = right.filter(rb.isNotNull()).withColumn(r_own, own_level(rb, 0.0))

    # Levels in use on each side: at most max_level + 1 small integers. A row
    # is exploded upward only to levels the other side occupies, so coarse
    # cells never collect rows that have nothing to meet there.
    l_levels, r_levels = (
        [0] if small else sorted(r[0] for r in df.select(own).distinct().collect()) or [0]
        for df, own in ((left, l_own), (right, r_own))
    )

    def cells(df: DataFrame, bbox: str, padding: float) -> DataFrame:
        return _explode_cells(df, bbox, padding, base, fanout)

    keys = [_LVL, _CX, _CY]
    joins = []
    if l_levels[0] <= r_levels[-1]:
        l_up = cells(_at_levels(left, l_own, r_levels), left_bbox, pad)
        joins.append(l_up.join(cells(right.withColumn(_LVL, F.col(r_own)), right_bbox, 0.0), keys))
    if r_levels[0] < l_levels[-1]:
        l_at = left.where(F.col(l_own) > r_levels[0]).withColumn(_LVL, F.col(l_own))
        r_up = cells(_at_levels(right, r_own, l_levels, above=True), right_bbox, 0.0)
        joins.append(cells(l_at, left_bbox, pad).join(r_up, keys))
    both = joins[0] if len(joins) == 1 else joins[0].unionByName(joins[1])

    size = F.lit(base) * F.pow(F.lit(float(fanout)), F.col(_LVL))
    meets = (
        (lb["xmin"] - pad <= rb["xmax"])
        & (rb["xmin"] <= lb["xmax"] + pad)
        & (lb["ymin"] - pad <= rb["ymax"])
        & (rb["ymin"] <= lb["ymax"] + pad)
    )
    corner = (F.floor(F.greatest(lb["xmin"] - pad, rb["xmin"]) / size) == F.col(_CX)) & (
        F.floor(F.greatest(lb["ymin"] - pad, rb["ymin"]) / size) == F.col(_CY)
    )
    return both.filter(meets & corner).drop(_LVL, _CX, _CY, l_own, r_own)
