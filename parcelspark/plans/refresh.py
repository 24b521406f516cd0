"""Keep the candidate table up to date as parcel layers are delivered again.

A delivery holds the whole parcel layer, most of it as before. What costs most is spatial and depends on a parcel's
own rows: its zone, shape, neighbours, roads, stops, centres and overlays. These tables are kept from delivery to
delivery, and only parcels whose rows changed are worked out again; pairs of neighbours are, if one of the two
changed. Plan sizes, scores, tiers and ranks follow from them by counting and are made anew for all, so a parcel that
was delivered unchanged still gets another score when a neighbour or a lot of its plan changes.

Each delivery leaves a new set of tables beside the earlier ones. The candidate table is written last: a set without
it was never finished and does not count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, Params
from ..session import write_stage
from . import features as feat
from . import frontage as fr
from . import overlays as ov
from . import proximity as prox
from . import scoring as sc
from . import topology as topo

_COMPARED = {"suitability_score": "score", "suitability_tier": "tier", "rank": "rank"}


def _finished(spark, folder: str) -> int:
    """The number of the last finished delivery, 0 without any."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    n = 0
    while files.exists(path(f"{folder}/{n + 1}/candidates/_SUCCESS")):
        n += 1
    return n


def _digest(df: DataFrame, *keys: str) -> DataFrame:
    """Per group: how many rows there are and a sum of their hashes, which does not depend on their order."""
    row = F.xxhash64(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}))
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), F.sum(row.cast("decimal(38,0)")).alias("digest"))


def take_delivery(parcels: DataFrame, layers: dict[str, DataFrame], folder: str, params: Params = DEFAULT) -> DataFrame:
    """Bring the candidate table in ``folder`` up to a new delivery of the parcel layer and report every parcel.

    ``layers`` holds the parsed zones, overlays, roads, pt_stops and activity_centres. Where one of them is no longer
    what it was at the last delivery, all parcels are worked out again. The report has a row for every parcel of
    either delivery: whether it was 'added', 'removed', 'changed' (in its score) or is 'unchanged', with both scores,
    tiers and ranks. Taking in the same delivery again leaves everything as it is. ``candidates(spark, folder)`` reads
    the table.
    """
    spark = parcels.sparkSession
    last = _finished(spark, folder)
    new = f"{folder}/{last + 1}"

    def before(name: str) -> DataFrame | None:
        return spark.read.parquet(f"{folder}/{last}/{name}") if last else None

    delivered = parcels.drop("geom") if "geometry" in parcels.columns else parcels
    rows = write_stage(_digest(delivered, "parcel_pfi"), f"{new}/rows")
    surroundings = [_digest(layers[n].drop("geom")).select(F.lit(n).alias("layer"), "rows", "digest") for n in sorted(layers)]
    context = surroundings[0]
    for other in surroundings[1:]:
        context = context.unionByName(other)
    context = write_stage(context, f"{new}/context")
    ids = rows.select(F.col("parcel_pfi").alias("parcel_id"), "rows", "digest")
    if last and context.exceptAll(before("context")).isEmpty():
        old = before("rows").select(F.col("parcel_pfi").alias("parcel_id"), F.col("rows").alias("r"), F.col("digest").alias("d"))
        same = F.col("rows").eqNullSafe(F.col("r")) & F.col("digest").eqNullSafe(F.col("d"))
        ids = ids.join(old, "parcel_id", "full").where(~same)
    elif last:
        ids = ids.select("parcel_id").union(before("rows").select("parcel_pfi")).distinct()
    changed = write_stage(ids.select("parcel_id"), f"{new}/changed")
    if last and changed.isEmpty():
        return _report(before("candidates"), before("candidates"))

    def renewed(name: str, made: DataFrame, *keys: str) -> DataFrame:
        """The rows of the last delivery that no changed parcel is in, and the new ones."""
        kept = before(name)
        if kept is not None:
            for key in keys or ("parcel_id",):
                kept = kept.join(changed.select(F.col("parcel_id").alias(key)), key, "left_anti")
            made = kept.select(*made.columns).unionByName(made)
        return write_stage(made, f"{new}/{name}")

    theirs = parcels.join(changed.withColumnRenamed("parcel_id", "parcel_pfi"), "parcel_pfi", "left_semi")
    own = feat.geometric_features(feat.assign_zones(theirs, layers["zones"], params), params).drop("lots_in_plan")
    shapes = renewed("shapes", own)
    theirs = shapes.join(changed, "parcel_id", "left_semi")
    pairs = renewed("adjacency", topo.parcel_adjacency(shapes, params, among=changed), "parcel_1", "parcel_2")
    roads = renewed("roads", fr.road_intersections(theirs, layers["roads"], params))
    centres = renewed("centres", prox.centre_proximity(theirs, layers["activity_centres"]))
    transit = renewed("transit", prox.transit_proximity(theirs, layers["pt_stops"]))
    covers = renewed("overlays", ov.overlay_spatial_join(theirs, layers["overlays"], params))

    shapes = feat.with_plan_sizes(shapes, shapes)
    edges = write_stage(topo.edge_topology(shapes, pairs, params), f"{new}/topology")
    parts = sc.assemble_features(edges, shapes, transit, centres, fr.road_frontage(edges, roads), ov.overlay_flags(edges, covers))
    scores = write_stage(sc.score(parts, params), f"{new}/scores")
    now = write_stage(sc.candidates(scores, shapes), f"{new}/candidates")
    return _report(before("candidates") if last else now.limit(0), now)


def candidates(spark, folder: str) -> DataFrame:
    """The candidate table as the last delivery left it."""
    return spark.read.parquet(f"{folder}/{_finished(spark, folder)}/candidates")


def _report(old: DataFrame, new: DataFrame) -> DataFrame:
    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select("parcel_id", F.lit(True).alias(name), *[F.col(c).alias(f"{name}_{short}") for c, short in _COMPARED.items()])

    both = side(old, "old").join(side(new, "new"), "parcel_id", "full")
    change = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(~F.col("old_score").eqNullSafe(F.col("new_score")), "changed")
        .otherwise("unchanged")
    )
    return both.select("parcel_id", change.alias("change"), *[f"{s}_{short}" for short in _COMPARED.values() for s in ("old", "new")])
