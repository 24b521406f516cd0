"""Structured Streaming ingest of parcel features into the parcel stage table.

New parcel files arriving in the source folder are appended to the stage
table with a ``geometry_ok`` flag. The file sink and the checkpoint folder
record progress durably, so a stop at any point followed by a restart
continues where it left off and never writes a row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import geometry as G

PARCEL_COLUMNS = (
    "parcel_pfi", "parcel_spi", "pc_planno", "pc_lotno", "pc_lgac", "pc_crstate", "pfi_created", "ufi",
    "ufi_created", "geometry_type", "geometry",
)


def with_geometry_ok(df: DataFrame) -> DataFrame:
    """Flag rows whose geometry text parses as non-empty WKT (NULL, blank, bad or empty text is false)."""
    parsed = G.with_geometry(df, "geometry", "__g", 3111)
    return parsed.withColumn("geometry_ok", F.coalesce(G.is_nonempty(F.col("__g")), F.lit(False))).drop("__g")


def ingest_parcels(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint: str,
    file_glob: str = "parcels*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the stream until all available input is in the table, then return the table.

    ``source_dir`` is the folder new parcel files land in; ``file_glob``
    selects them by name. Each step of the stream takes ``max_files_per_trigger``
    of them, by default one for every core.
    """
    schema = spark.read.option("pathGlobFilter", file_glob).parquet(source_dir).schema
    stream = (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", file_glob)
        .option("maxFilesPerTrigger", max_files_per_trigger or spark.sparkContext.defaultParallelism)
        .parquet(source_dir)
    )
    out = with_geometry_ok(stream.select(*PARCEL_COLUMNS))
    query = (
        out.writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(table_path)
