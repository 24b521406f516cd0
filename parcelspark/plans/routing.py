"""Walking distance from parcels to their nearest stop, from an external routing service.

The nearest stop per parcel comes from the exact nearest-site search. Only the
distinct (origin, destination) coordinate pairs go to the router, in Arrow
batches through an iterator pandas UDF, and the answers are joined back. Any
failure (no router configured, a network error, a bad answer) gives NULL for
the pairs it touches; the job itself never fails on the router.
"""

from __future__ import annotations

import json
import urllib.request
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ..functions import geometry as G
from ..operators.nearest import nearest_by_label

# router(origin_lon, origin_lat, dest_lon, dest_lat) -> metres per pair (NaN where unknown)
Router = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]

ROUTER_CONF = "spark.parcelspark.routerUrl"


class HttpRouter:
    """An OSRM-style HTTP route service: GET {base}/route/v1/foot/{lon},{lat};{lon},{lat}."""

    def __init__(self, base_url: str, timeout_s: float = 5.0):
        self.base_url = base_url.rstrip("/")
        self.timeout_s = timeout_s

    def __call__(self, olon, olat, dlon, dlat) -> np.ndarray:
        out = np.full(len(olon), np.nan)
        for i in range(len(olon)):
            url = f"{self.base_url}/route/v1/foot/{olon[i]},{olat[i]};{dlon[i]},{dlat[i]}?overview=false"
            try:
                with urllib.request.urlopen(url, timeout=self.timeout_s) as resp:
                    body = json.loads(resp.read().decode())
                if body.get("code") == "Ok" and body.get("routes"):
                    out[i] = float(body["routes"][0]["distance"])
            except Exception:  # any failure of the service leaves this pair NULL
                continue
        return out


def _route_column(router: Router | None):
    @pandas_udf("double")
    def walk(it: Iterator[tuple[pd.Series, pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for olon, olat, dlon, dlat in it:
            if router is None:
                yield pd.Series(np.full(len(olon), np.nan))
                continue
            try:
                d = np.asarray(router(olon.to_numpy(), olat.to_numpy(), dlon.to_numpy(), dlat.to_numpy()), dtype=float)
                if d.shape != (len(olon),):
                    raise ValueError("router answered the wrong number of distances")
            except Exception:  # a failed batch gives NULLs, not a failed job
                d = np.full(len(olon), np.nan)
            yield pd.Series(d)

    return walk


def route_distances(features: DataFrame, stops: DataFrame, router: Router | None) -> DataFrame:
    """Per parcel: its nearest stop, the straight-line metres and the routed walking metres (or NULL)."""
    pts = features.select(
        F.col("parcel_id").alias("pid"), F.col("centroid_lon").alias("lon"), F.col("centroid_lat").alias("lat")
    )
    st = (
        stops.filter(G.is_nonempty(F.col("geom")) & (F.col("geom.type") == "POINT"))
        .dropDuplicates(["stop_id"])
        .select("stop_id", F.get(F.get(F.col("geom.parts"), 0)["rings"][0], 0).alias("p"))
        .select("stop_id", F.col("p.x").alias("s_lon"), F.col("p.y").alias("s_lat"))
    )
    sites = st.select(F.lit("any").alias("label"), F.col("stop_id").cast("string").alias("name"),
                      F.col("s_lon").alias("lon"), F.col("s_lat").alias("lat"))
    near = nearest_by_label(pts, sites).select(
        F.col("pid").alias("parcel_id"), F.col("name").cast("bigint").alias("stop_id"), F.col("dist_m").alias("straight_m")
    )
    near = near.join(pts.withColumnRenamed("pid", "parcel_id"), "parcel_id").join(st, "stop_id")
    pairs = near.select("lon", "lat", "s_lon", "s_lat").distinct()
    walk = _route_column(router)
    routed = pairs.withColumn("walk_m", walk("lon", "lat", "s_lon", "s_lat"))
    out = near.join(routed, ["lon", "lat", "s_lon", "s_lat"], "left")
    return out.select(
        "parcel_id", "stop_id", "straight_m",
        F.when(F.isnan("walk_m"), F.lit(None)).otherwise(F.round("walk_m", 2)).alias("walking_m"),
    )
