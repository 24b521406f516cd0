"""Polygon operations (buffer, repair, overlay, union, simplify) as JVM UDFs over JTS.

Spark already ships the JTS Topology Suite on its classpath. ``GeometryOps.java``
beside this module wraps a few JTS calls as Spark SQL UDF classes over WKT
text; ``register`` compiles it once per session (with the JDK's ``javac``),
adds the jar to the session so executors load it, and registers the
functions. Spark still does all of the joining, grouping and shuffling; each
call handles one row's shapes.

Registered SQL functions:

* ``ps_buffer(wkt, distance, quadrant_segments)`` -> WKT
* ``ps_is_valid(wkt)`` -> boolean (OGC validity)
* ``ps_repair(wkt)`` -> WKT of the even-odd polygonal repair (valid input unchanged)
* ``ps_overlay_area(a, b, op)`` -> area of 'intersection', 'union' or 'difference'
* ``ps_union_all(geometrycollection_wkt)`` -> WKT of the union of the members
* ``ps_covered_area(wkt, geometrycollection_wkt)`` -> area that at least one member covers
* ``ps_merge(a, b, tolerance)`` -> WKT of the union, edges within the tolerance coinciding
* ``ps_simplify(wkt, tolerance, preserve_topology)`` -> WKT
* ``ps_polygon_count(wkt)`` -> number of polygon parts
* ``ps_clip(wkt, box_wkt)`` -> WKT of the part inside the box
* ``ps_intersects(a, b)``, ``ps_shared_boundary(a, b, tolerance)``,
  ``ps_contains_point(wkt, x, y)``, ``ps_boundary_in_buffer(a, b, distance)``,
  ``ps_measure(wkt, what)``, ``ps_touches(a, b)``:
  the general-purpose JTS answers, used to cross-check the grid joins
"""

from __future__ import annotations

import glob
import hashlib
import os
import shutil
import subprocess
import tempfile

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from ..session import shared_dir

_SOURCE = os.path.join(os.path.dirname(os.path.abspath(__file__)), "jvm", "GeometryOps.java")
_CLASS = "parcelspark.geom.GeometryOps"
_FUNCTIONS = {
    "ps_buffer": ("Buffer", T.StringType()),
    "ps_is_valid": ("IsValid", T.BooleanType()),
    "ps_repair": ("Repair", T.StringType()),
    "ps_overlay_area": ("OverlayArea", T.DoubleType()),
    "ps_union_all": ("UnionAll", T.StringType()),
    "ps_covered_area": ("CoveredArea", T.DoubleType()),
    "ps_merge": ("Merge", T.StringType()),
    "ps_simplify": ("Simplify", T.StringType()),
    "ps_polygon_count": ("PolygonCount", T.IntegerType()),
    "ps_clip": ("ClipToBox", T.StringType()),
    "ps_intersects": ("Intersects", T.BooleanType()),
    "ps_shared_boundary": ("SharedBoundary", T.DoubleType()),
    "ps_contains_point": ("ContainsPoint", T.BooleanType()),
    "ps_boundary_in_buffer": ("BoundaryInBuffer", T.DoubleType()),
    "ps_measure": ("Measure", T.DoubleType()),
    "ps_touches": ("Touches", T.BooleanType()),
}
_REGISTERED: set[str] = set()


def _spark_jars() -> str:
    import pyspark

    home = os.environ.get("SPARK_HOME") or os.path.dirname(pyspark.__file__)
    return os.path.join(home, "jars")


def _build_jar(target_dir: str) -> str:
    with open(_SOURCE, "rb") as fh:
        digest = hashlib.sha1(fh.read()).hexdigest()[:12]
    jar = os.path.join(target_dir, f"parcelspark-geometry-{digest}.jar")
    if os.path.exists(jar):
        return jar
    javac = shutil.which("javac")
    jar_tool = shutil.which("jar")
    if not javac or not jar_tool:
        raise RuntimeError("polygon operations need a JDK (javac and jar) on the driver to build their UDF jar")
    os.makedirs(target_dir, exist_ok=True)
    build = tempfile.mkdtemp(prefix="parcelspark-javac-", dir=target_dir)
    cp = os.pathsep.join(glob.glob(os.path.join(_spark_jars(), "*.jar")))
    subprocess.run([javac, "-nowarn", "-d", build, "-cp", cp, _SOURCE], check=True, capture_output=True)
    partial = jar + f".{os.getpid()}.part"
    subprocess.run([jar_tool, "cf", partial, "-C", build, "."], check=True, capture_output=True)
    os.replace(partial, jar)
    return jar


def register(spark: SparkSession) -> None:
    """Build (once), add and register the polygon UDFs for this session."""
    key = spark.sparkContext.applicationId
    if key in _REGISTERED:
        return
    base = shared_dir(spark)
    local = base[len("file:") :] if base.startswith("file:") else base
    target = os.path.join(local, "jars") if "://" not in local else tempfile.mkdtemp(prefix="parcelspark-jar-")
    jar = _build_jar(target)
    spark.sql(f"ADD JAR '{jar}'")
    for name, (cls, rtype) in _FUNCTIONS.items():
        spark.udf.registerJavaFunction(name, f"{_CLASS}${cls}", rtype)
    _REGISTERED.add(key)


# Column wrappers with the argument types the UDF classes expect.


def _f(name, *args):
    from pyspark.sql import functions as F

    return F.call_function(name, *args)


def buffer(wkt, distance: float, quadrant_segments: int = 8):
    from pyspark.sql import functions as F

    return _f("ps_buffer", wkt, F.lit(float(distance)).cast("double"), F.lit(int(quadrant_segments)))


def is_valid(wkt):
    return _f("ps_is_valid", wkt)


def repair(wkt):
    return _f("ps_repair", wkt)


def overlay_area(a, b, op: str):
    from pyspark.sql import functions as F

    return _f("ps_overlay_area", a, b, F.lit(op))


def union_all(collection_wkt):
    return _f("ps_union_all", collection_wkt)


def covered_area(wkt, collection_wkt):
    return _f("ps_covered_area", wkt, collection_wkt)


def merge(a, b, tolerance: float):
    from pyspark.sql import functions as F

    return _f("ps_merge", a, b, F.lit(float(tolerance)))


def simplify(wkt, tolerance, preserve_topology: bool):
    """``tolerance`` may be a number or a double Column."""
    from pyspark.sql import Column
    from pyspark.sql import functions as F

    tol = tolerance.cast("double") if isinstance(tolerance, Column) else F.lit(float(tolerance)).cast("double")
    return _f("ps_simplify", wkt, tol, F.lit(bool(preserve_topology)))


def polygon_count(wkt):
    return _f("ps_polygon_count", wkt)


def clip(wkt, box_wkt):
    return _f("ps_clip", wkt, box_wkt)
