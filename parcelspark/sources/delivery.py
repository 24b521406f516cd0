"""A whole delivery of vector files as one table in one coordinate system.

A delivery is a folder of shapefiles, GeoPackages, GeoJSON and KML files in any mixture. Every feature table of a
GeoPackage is a layer of that name. Any other file is a layer named after itself, or after the sub-folder it lies in:
so a layer may be spread over many files. Each layer is read by its format's own reader, which splits it by record
ranges, and reprojected in the same pass.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import crs
from ..functions import geometry as G
from ..operators.formats import wkb_round_trip
from . import vector_files as vf


def delivered_layers(spark: SparkSession, folder: str) -> list[tuple[str, str, str, int]]:
    """(format, path, layer, SRID) of every layer in a delivery.

    Raises ValueError for a file that cannot be read, a folder without any layer, and a layer whose coordinate
    system is unknown or differs between its files.
    """
    found: dict[tuple[str, str, str], set[str | None]] = {}
    for row in vf.catalog_files(spark, folder).collect():
        if row["error"]:
            raise ValueError(f"cannot read {row['path']}: {row['error']}")
        parent = os.path.dirname(row["path"])
        inside = os.path.normpath(parent.removeprefix("file:")) != os.path.normpath(folder.removeprefix("file:"))
        layer = row["layer"] if row["format"] == "geopackage" or not inside else os.path.basename(parent)
        found.setdefault((row["format"], parent if inside else row["path"], layer), set()).add(row["crs"])
    if not found:
        raise ValueError(f"no vector files in {folder}")
    out = []
    for (kind, path, layer), systems in sorted(found.items()):
        known = [f"EPSG:{srid}" for srid in crs.SUPPORTED]
        if len(systems) > 1 or not systems <= set(known):
            raise ValueError(f"cannot reproject layer {layer!r} of {path}: it is in {sorted(map(str, systems))}, known are {known}")
        out.append((kind, path, layer, int(next(iter(systems)).split(":")[1])))
    return out


def _features(spark: SparkSession, kind: str, path: str, layer: str) -> DataFrame:
    if kind == "shapefile":
        return vf.read_shapefile(spark, path)
    if kind == "geopackage":
        return vf.read_geopackage(spark, path, layer)
    if kind == "kml":
        return vf.read_kml(spark, path)
    return vf.read_geojson(spark, path, collection=vf.is_collection(path))


def read_delivery(spark: SparkSession, folder: str, srid: int = 4326, geometry_format: str = "wkt") -> DataFrame:
    """One row per feature: its layer, its attributes as text, and its geometry in the wanted coordinate system.

    Columns: ``layer``, ``properties`` (a map, without nulls), ``geometry`` (WKT, or hex WKB with
    ``geometry_format='wkb'``) and ``geom``, the parsed shape. Features without a geometry, or with one that cannot be
    read, are kept with nulls. EPSG:4326 and GDA94 count as the same.
    """
    if geometry_format not in ("wkt", "wkb"):
        raise ValueError(f"unknown geometry format {geometry_format!r}")
    layers = []
    for kind, path, layer, source in delivered_layers(spark, folder):
        features = _features(spark, kind, path, layer)
        given = [c for c in features.columns if c not in ("geometry", "geometry_type", "data")]
        pairs = [x for c in given for x in (F.lit(c), F.col(f"`{c}`").cast("string"))]
        named = F.create_map(*pairs) if pairs else F.lit(None).cast("map<string,string>")
        if "data" in features.columns:
            named = F.map_concat(named, "data")
        shaped = G.with_geometry(features.select(F.lit(layer).alias("layer"), F.map_filter(named, lambda _, v: v.isNotNull()).alias("properties"), "geometry"), "geometry", "geom", source)
        geom = F.when(G.is_nonempty(F.col("geom")), crs.transform(F.col("geom"), source, srid) if source != srid else F.col("geom"))
        layers.append(shaped.select("layer", "properties", geom.alias("geom")))
    out = reduce(DataFrame.unionByName, layers)
    if geometry_format == "wkb":
        coded = wkb_round_trip(out.withColumn("g", F.col("geom")), "g", ["layer", "properties", "geom"])
        return coded.select("layer", "properties", F.col("wkb_hex").alias("geometry"), "geom")
    return out.select("layer", "properties", G.to_wkt(F.col("geom")).alias("geometry"), "geom")
