"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def training_texts(documents: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """(doc_id, label, text) of at most ``max_rows`` labelled documents, chosen by a hash of their ids.

    Rows without an id or label are left out. The chosen labels are at most ``max_rows`` narrow rows, which
    bounds the broadcast.
    """
    chosen = (
        labels.select("doc_id", F.col(label).cast("int").alias("label"))
        .where(F.col("doc_id").isNotNull() & F.col("label").isNotNull())
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(max_rows)
    )
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
