"""The place of each document in the corpus, for rows that share an id or have none as well.

Rows are ordered by ``doc_id`` (those without one last), then by a hash of their text. Only identical rows share
that place, and they are numbered.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LAST = (1 << 63) - 1
#: Columns that operators add while they work.
WORKING = ("_doc", "_tie", "_copy", "_starts", "_spans", "_of")


def keeps_columns(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let an operator on documents use its working columns although the caller has columns of these names."""

    @wraps(operator)
    def run(documents: DataFrame, *args, **kwargs) -> DataFrame:
        aside = {c: f"{c} given" for c in documents.columns if c.lower() in WORKING}
        if not aside:
            return operator(documents, *args, **kwargs)
        done = operator(documents.withColumnsRenamed(aside), *args, **kwargs)
        return done.withColumnsRenamed({held: name for name, held in aside.items()})

    return run


def place_rows(documents: DataFrame) -> DataFrame:
    """Add ``_doc`` and ``_tie``, the place of a row with a bigint ``doc_id`` and a ``text``."""
    return documents.withColumns({"_doc": F.coalesce(F.col("doc_id").cast("bigint"), F.lit(LAST)), "_tie": F.xxhash64("text")})


def number_rows(placed: DataFrame) -> DataFrame:
    """Add ``_copy``, which counts the rows of one place from 1."""
    return placed.withColumn("_copy", F.row_number().over(Window.partitionBy("_doc", "_tie").orderBy("_tie")))
