"""Session helpers: the shared working folder for stage tables and checkpoints."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

STAGE_CONF = "spark.parcelspark.stageDir"

# Coordinates shrink more under it than under Parquet's usual codec.
_CODEC = "zstd"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for stage tables and lineage cuts.

    Uses ``spark.parcelspark.stageDir`` if set, else the folder named by
    ``spark.checkpoint.dir``. Only a local-mode session with neither set gets
    a fresh temporary folder (tests); a cluster session must name one.
    """
    conf = spark.conf
    base = conf.get(STAGE_CONF, None) or conf.get("spark.checkpoint.dir", None)
    if not base:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        base = jdir.get() if jdir.isDefined() else None
    if not base:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="parcelspark-")
        spark.conf.set("spark.checkpoint.dir", base)
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(os.path.join(base, "rdd-checkpoints"))
    return base


def bound_batches(spark: SparkSession, size: str = "8m") -> None:
    """Limit the bytes that Spark hands to a Python worker at once, unless the session has a limit of its own.

    The default counts rows, and ten thousand long texts do not fit beside an executor's other memory.
    """
    if spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)


def stage_path(spark: SparkSession, name: str) -> str:
    return os.path.join(shared_dir(spark), "stages", name)


def write_stage(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet stage table (schema included) and read it back.

    Reading the written table cuts lineage, so a lost executor recomputes
    from this table and not from the raw layers.
    """
    df.write.mode("overwrite").option("compression", _CODEC).parquet(path)
    return df.sparkSession.read.parquet(path)


def cut_lineage(df: DataFrame, label: str = "cut") -> DataFrame:
    """Persist an intermediate result to the shared folder and continue from it.

    The copy is removed when the application ends.
    """
    return Scratch(df.sparkSession, label).save(df)


class Scratch:
    """A folder of its own inside the shared folder, for tables that only this run needs.

    ``drop`` removes a table that no result depends on any more; whatever is left goes when the JVM ends.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = os.path.join(shared_dir(spark), "tmp", f"{label}-{uuid.uuid4().hex}")
        self._saved: list[tuple[DataFrame, str]] = []
        path = self._path(self._folder)
        self._files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._files.deleteOnExit(path)

    def _path(self, name: str):
        return self._spark._jvm.org.apache.hadoop.fs.Path(name)

    def save(self, df: DataFrame) -> DataFrame:
        """Write a table and continue from what was written."""
        path = f"{self._folder}/{len(self._saved)}"
        df.write.option("compression", _CODEC).parquet(path)
        saved = self._spark.read.schema(df.schema).parquet(path)
        self._saved.append((saved, path))
        return saved

    def drop(self, saved: DataFrame) -> None:
        """Remove a table that ``save`` wrote."""
        path = next(path for table, path in self._saved if table is saved)
        self._files.delete(self._path(path), True)
