"""Stage tables shared by the jobs of one session.

Each pipeline stage is written once as a Parquet table in the shared folder and
read back; later jobs in the same session that need the stage reuse the table
instead of recomputing its whole lineage. ``reset`` forgets the tables so a full
run recomputes and replaces every stage.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ..session import stage_path, write_stage

_CACHE: dict[tuple[str, str, str], DataFrame] = {}


def _session_key(spark: SparkSession) -> str:
    return spark.sparkContext.applicationId


def stage_location(spark: SparkSession, layer_dir: str, name: str) -> str:
    digest = hashlib.sha1(os.path.abspath(layer_dir).encode()).hexdigest()[:12]
    return stage_path(spark, f"{digest}/{name}")


def cached_stage(spark: SparkSession, layer_dir: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Return the stage ``name`` for ``layer_dir``, building it on first use.

    ``build`` returns a lazy DataFrame, which is written to the stage location
    (replacing table and schema) and read back. Each application has tables of
    its own, so two jobs over the same layers do not overwrite each other's.
    """
    key = (_session_key(spark), os.path.abspath(layer_dir), name)
    if key not in _CACHE:
        _CACHE[key] = write_stage(build(), stage_location(spark, layer_dir, f"{_session_key(spark)}/{name}"))
    return _CACHE[key]


def reset(spark: SparkSession, layer_dir: str | None = None) -> None:
    """Forget the stage tables of a session (of one folder, if given)."""
    sid = _session_key(spark)
    target = os.path.abspath(layer_dir) if layer_dir else None
    for key in list(_CACHE):
        if key[0] == sid and (target is None or key[1] == target):
            del _CACHE[key]
