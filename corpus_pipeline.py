"""From raw documents to token ids: filter, deduplicate, decontaminate and encode a corpus.

Each stage takes the session, the documents its predecessor kept and the data folder, and returns the documents
it keeps. ``run`` writes every stage's result as Parquet in the shared folder and reads it back, so an executor
lost late does not cost the earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark.llm import decontamination, jobs, line_dedup, ngram_join, piece_codec, quality_classifier
from parcelspark.session import Scratch, bound_batches


def accept_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text statistics mark them as of poor quality."""
    score = quality_classifier.quality_score(docs["text"], jobs.quality_model(spark, sf_dir))
    return docs.where(score >= jobs.ACCEPT)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of three or more lines and whole shorter texts that stood earlier, and documents left without text."""
    left = line_dedup.drop_repeated_passages(docs).where((F.col("lines_removed") == 0) | F.col("text").rlike(r"\S"))
    changed = F.when(F.col("lines_removed") > 0, F.length("text").cast("bigint")).otherwise(F.col("n_chars"))
    return left.withColumn("n_chars", changed).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates: the one with the smallest id, if any has one.

    Rows are compared under numbers of their own, as several may share an id or have none. The numbers are written
    with the rows, so that they stay the same each time they are read.
    """
    rows = Scratch(spark, "numbered-rows").save(docs.withColumn("_row", F.monotonically_increasing_id()))
    groups = ngram_join.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"))
    grouped = rows.select("_row", "doc_id").join(groups.select(F.col("doc_id").alias("_row"), "component_id"), "_row")
    first = grouped.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first"))
    return rows.join(first.select("first._row"), "_row", "left_semi").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    found = decontamination.find_test_passages(docs, jobs.read(spark, sf_dir, "benchmark"), "benchmark_match")
    return found.where(~decontamination.contamination("benchmark_match")).select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document; ``token_ids`` replaces the text, which decoding gives back."""
    bound_batches(spark)
    ids = piece_codec.encode_column(docs["text"], jobs.piece_model()).alias("token_ids")
    return docs.select("doc_id", "lang", "source", ids)


STAGES = [
    ("quality classifier", accept_quality),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("SentencePiece encoding and decoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    scratch, docs = Scratch(spark, "pipeline"), jobs.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, sf_dir))
    return docs
