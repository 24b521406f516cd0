"""Connected components of a graph given as an edge table.

Two steps alternate (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). The large-star step
joins every node's larger neighbours to the smallest node around it, the small-star step does the same with its
smaller neighbours and itself. Both keep components as they are while distances halve, so a chain of n nodes
takes about log n rounds, however its ids are ordered. The rounds end when the table no longer changes; there is
no limit on them.

Minima are taken with map-side aggregation and only then joined back, so a node with very many neighbours does
not gather them in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import Scratch


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) for every node of an edge; a component is named by its smallest node.

    Edges may repeat or run either way. An edge from a node to itself only adds the node; an edge with a null
    end is ignored.
    """
    scratch = Scratch(edges.sparkSession, "components")
    given = scratch.save(edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).where("u is not null and v is not null").distinct())
    loops = given.where("u = v").select("u", "v")
    table, before = given.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), None
    while True:
        table, old = scratch.save(_small_star(_large_star(table))), table
        state = table.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if before is not None:
            scratch.drop(old)
        if state == before:
            break
        before = state
    roots = table.select(F.col("v").alias("u"), "v").union(loops)
    return table.union(roots).groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))


def _large_star(table: DataFrame) -> DataFrame:
    both = table.union(table.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(table: DataFrame) -> DataFrame:
    least = table.groupBy("u").agg(F.min("v").alias("m"))
    others = table.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return least.select("u", F.col("m").alias("v")).union(others).distinct()
