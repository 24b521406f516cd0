"""Corpus jobs: each reads the Parquet tables of a data folder and returns one row per document or conversation."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import bound_batches
from . import chat_tree, decontamination, host_rules, line_dedup, ngram_join, page_text, periodic_runs, piece_codec, quality_classifier, sharding, suffix_dedup, toxicity, whitening
from .labelled import fold, training_texts

#: Labelled documents that a classifier is fitted on, at most.
QUALITY_ROWS = 20_000
TOXICITY_ROWS = 10_000
ACCEPT = 0.7


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A table of the folder; texts will reach Python workers in batches of bounded size."""
    bound_batches(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def quality_model(spark: SparkSession, data_dir: str) -> quality_classifier.BoostedTrees:
    """Quality trees fitted on labelled documents outside fold 2 of 4, which is held out."""
    labels = read(spark, data_dir, "labels").where(fold(F.col("doc_id"), 4) != 2)
    return quality_classifier.train(training_texts(read(spark, data_dir, "documents"), labels, "quality", QUALITY_ROWS))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, and whether it is accepted."""
    scored = read(spark, data_dir, "documents").select(
        "doc_id", quality_classifier.quality_score("text", quality_model(spark, data_dir)).alias("score")
    )
    return scored.select("doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic; labelled documents of fold 1 of 3 are held out."""
    documents = read(spark, data_dir, "documents")
    labels = read(spark, data_dir, "labels").where(fold(F.col("doc_id"), 3) != 1)
    model = toxicity.train(training_texts(documents, labels, "toxic", TOXICITY_ROWS))
    scored = documents.select("doc_id", toxicity.toxicity_score("text", model).alias("score"))
    return scored.select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which benchmark items each document contains passages of, and how many of its words they cover."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_test_passages(documents, read(spark, data_dir, "benchmark"), "m")
    return found.select(
        "doc_id",
        F.col("m.n_words"),
        F.size("m.covered").cast("long").alias("n_hit"),
        F.size("m.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("m.items", ","), 256).alias("items_sha256"),
        decontamination.contamination("m").alias("contaminated"),
    )


def piece_model(tokenizer_dir: str | None = None) -> piece_codec.PieceCodec:
    """The vocabulary ``piece_bpe_32k.model`` of a folder, by default the one that TOKENIZER_DIR names."""
    return piece_codec.PieceCodec.load(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document into tokens and decode them again, with digests of both."""
    codec = piece_model()
    encoded = read(spark, data_dir, "documents").select("doc_id", piece_codec.encode_column("text", codec).alias("ids"))
    both = encoded.select("doc_id", "ids", piece_codec.decode_column("ids", codec).alias("decoded"))
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def shuffled_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Shuffle the corpus into shards whose row counts differ by one at most."""
    sharded = sharding.shuffle_into_shards(read(spark, data_dir, "documents"), shards)
    return sharded.select(
        "doc_id",
        sharding.text_bytes().alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations as prefix trees and read each one back from the packs."""
    return chat_tree.digest_packs(chat_tree.pack_conversations(conversations))


def host_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure every document, judge the sources by their failures, and say which documents are kept."""
    judged = host_rules.apply_host_rules(read(spark, data_dir, "documents").select("doc_id", "source", "text"))
    return judged.select("doc_id", *host_rules.MEASURES, "base_failed", "kept", "host_rate")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return ngram_join.near_duplicates(read(spark, data_dir, "documents"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the passages of three or more lines, and the whole shorter texts, that occurred earlier."""
    return line_dedup.drop_repeated_passages(read(spark, data_dir, "documents").select("doc_id", "text"))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the strings of 100 bytes that occurred earlier."""
    found = suffix_dedup.drop_repeated_strings(read(spark, data_dir, "documents").select("doc_id", "text"), "d")
    return found.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "d.n_removed",
        "d.n_spans",
        F.sha2("d.kept", 256).alias("kept_sha256"),
    )


def run_digests(documents: DataFrame) -> DataFrame:
    """The longest periodic run of each text, with digests of all its runs and of the text without their repetitions."""
    found = documents.select("doc_id", periodic_runs.periodic_runs("text").alias("p"))
    order = F.transform("p.runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("s"), (-r["period"]).alias("p")))
    lines = F.transform("p.runs", lambda r: F.concat(F.array_join(F.array(r["start"], r["length"], r["period"]), ","), F.lit("\n")))
    found = found.select("doc_id", "p", F.array_max(order).alias("top"), F.array_join(lines, "").alias("lines"))
    return found.select(
        "doc_id",
        F.size("p.runs").cast("long").alias("n_runs"),
        (-F.col("top.s")).alias("start"),
        "top.length",
        (-F.col("top.p")).alias("period"),
        F.floor(1000 * F.col("top.length") / -F.col("top.p")).alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"),
        F.sha2("p.collapsed", 256).alias("collapsed_sha256"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding along the four components with the largest variance, scaled to variance 1.

    ``deviation`` is null where it does not fit a bigint.
    """
    vectors = read(spark, data_dir, "embeddings").select("vec_id", whitening.whole_steps("embedding").alias("x")).where("x is not null")
    model = whitening.fit(vectors)
    columns = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    if model is None:
        return spark.createDataFrame([], columns)
    shares = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances])
    rows = vectors.select("vec_id", whitening.whiten("x", model).alias("w"))
    return rows.select("vec_id", "w.deviation", F.posexplode("w.whitened").alias("k", "whitened")).select(
        "vec_id",
        (F.col("k") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        F.get(shares, F.col("k")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read(spark, data_dir, "pages")
    text = page_text.page_text("html", page_text.common_words(pages))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
