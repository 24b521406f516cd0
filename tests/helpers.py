"""Small layers built inside the tests."""

from pyspark.sql import functions as F

from parcelspark.sources.layers import parse_layer

PARCEL_SCHEMA = "parcel_pfi string, pc_planno string, pc_lotno string, pc_lgac string, ufi bigint, geometry string"
ZONE_SCHEMA = "zone_ufi bigint, zone_code string, zone_description string, lga string, geometry string"


def box(x0, y0, x1, y1):
    return f"POLYGON (({x0} {y0}, {x1} {y0}, {x1} {y1}, {x0} {y1}, {x0} {y0}))"


def parcels(spark, rows):
    """rows: (pfi, wkt) or (pfi, plan, wkt); ufi follows the row order."""
    full = []
    for i, r in enumerate(rows):
        if len(r) == 2:
            pfi, wkt = r
            plan = f"PS{100000 + i}A"
        else:
            pfi, plan, wkt = r
        full.append((pfi, plan, str(i), "325", 1000 + i, wkt))
    df = spark.createDataFrame(full, PARCEL_SCHEMA)
    return parse_layer(df.withColumn("parcel_spi", F.lit(None).cast("string")).withColumn(
        "pc_crstate", F.lit("A")), 3111)


def zones(spark, rows):
    """rows: (zone_ufi, code, wkt)."""
    full = [(u, c, f"{c} zone", "CASEY", w) for u, c, w in rows]
    return parse_layer(spark.createDataFrame(full, ZONE_SCHEMA), 3111)


def cover_zone(spark, code="GRZ1", extent=(-1000, -1000, 1000, 1000)):
    return zones(spark, [(1, code, box(*extent))])
