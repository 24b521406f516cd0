"""Stage tables follow their layers, and exports are complete GeoJSON."""

import glob
import json
import os
import shutil

from pyspark.sql import functions as F

from parcelspark.functions import geometry as G
from parcelspark.plans import jobs


def test_materializing_again_replaces_the_tables(spark, data_dir, tmp_path):
    layers = str(tmp_path / "layers")
    os.mkdir(layers)
    for file in glob.glob(os.path.join(data_dir, "sf0.001", "*.parquet")):
        shutil.copyfile(file, os.path.join(layers, os.path.basename(file)))
    first = {r.layer: r.rows_written for r in jobs.materialize_layers(spark, layers).collect()}
    few = spark.read.parquet(os.path.join(data_dir, "sf0.001", "parcels.parquet")).limit(50)
    few.write.parquet(str(tmp_path / "few"))
    os.replace(glob.glob(str(tmp_path / "few" / "*.parquet"))[0], os.path.join(layers, "parcels.parquet"))
    again = {r.layer: (r.rows_in, r.rows_written) for r in jobs.materialize_layers(spark, layers).collect()}
    assert again["parcels"] == (50, 50) and first["parcels"] > 50


def test_text_with_line_breaks_is_parsed(spark):
    df = spark.createDataFrame([("POLYGON ((0 0,\n 2 0,\n 2 2, 0 0))",)], "geometry string")
    assert G.with_geometry(df).select(G.area(F.col("geom"))).first()[0] == 2
