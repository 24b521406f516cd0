"""Vector layers as DataFrames, and their stage tables with parsed geometry.

A layer arrives as rows of attributes plus ``geometry_type`` and ``geometry``
(WKT text). ``materialize_layer`` parses the text once into the geometry struct
(``geom``), tags an SRID without reprojecting, and writes the stage table, so
later jobs read typed geometry with column pruning instead of reparsing text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import geometry as G
from ..operators import shapes
from ..session import write_stage

LAYERS = ("parcels", "zones", "overlays", "roads", "pt_stops", "activity_centres")

# SRID each layer is tagged with on load; centres are tagged with the state grid
# as delivered even when they hold degrees (see plans.proximity.normalize_centres).
LAYER_SRID = {
    "parcels": 3111,
    "zones": 3111,
    "overlays": 3111,
    "roads": 3111,
    "pt_stops": 4326,
    "activity_centres": 3111,
}


def read_layer(spark: SparkSession, layer_dir: str, name: str) -> DataFrame:
    """The raw layer ``name`` stored as Parquet under ``layer_dir``."""
    return spark.read.parquet(os.path.join(layer_dir, f"{name}.parquet"))


# Smallest scan (as estimated by the planner) worth dealing out over the cores before parsing.
SPREAD_MIN_BYTES = 1024 * 1024


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over the cluster's cores when it has fewer input splits.

    A layer stored as one large row group scans as a single task; geometry
    parsing is CPU-bound, so those rows are dealt round-robin first. A scan
    that already has enough splits is left as it is, with no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    # a layer under a megabyte of Parquet parses in well under a second on one core: no shuffle
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return df.repartition(cores) if size > SPREAD_MIN_BYTES else df


def parse_layer(df: DataFrame, srid: int, wkt_col: str = "geometry") -> DataFrame:
    """Add the parsed ``geom`` column; rows whose text does not parse keep a NULL."""
    return shapes.with_geometry(df, wkt_col, "geom", srid)


def materialize_layer(df: DataFrame, path: str, srid: int, keep_wkt: bool = True) -> DataFrame:
    """Parse, tag and overwrite one stage table (table and schema), then read it back."""
    out = parse_layer(df, srid)
    if not keep_wkt:
        out = out.drop("geometry")
    return write_stage(out, path)


def staged_layer(spark: SparkSession, layer_dir: str, name: str) -> DataFrame:
    """The parsed stage table of a layer, written once per session and folder."""
    from ..plans.stages import cached_stage

    return cached_stage(
        spark, layer_dir, f"layer_{name}", lambda: parse_layer(spread(read_layer(spark, layer_dir, name)), LAYER_SRID[name])
    )


def layer_report(raw: DataFrame, staged: DataFrame, name: str) -> DataFrame:
    """Rows read and written, and NULL or empty geometry counts, for one layer."""
    g = F.col("geom")
    both = raw.select(F.lit(True).alias("is_in"), F.lit(False).alias("g_null"), F.lit(False).alias("g_empty")).unionByName(
        staged.select(
            F.lit(False).alias("is_in"),
            g.isNull().alias("g_null"),
            (g.isNotNull() & (F.size(g["parts"]) == 0)).alias("g_empty"),
        )
    )
    return both.agg(
        F.lit(name).alias("layer"),
        F.count_if(F.col("is_in")).alias("rows_in"),
        F.count_if(~F.col("is_in")).alias("rows_written"),
        F.count_if(F.col("g_null")).alias("null_geometry"),
        F.count_if(F.col("g_empty")).alias("empty_geometry"),
    )
