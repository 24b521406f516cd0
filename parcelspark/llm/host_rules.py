"""Quality rules per document, and verdicts on the hosts that documents come from.

Each document is measured and held against fixed rules. Failures are counted per host, and the rate of each
host is shrunk towards the rate of all hosts by a beta prior whose strength is estimated from the spread
between hosts: a host with few documents is judged mostly by what is usual, a host with many by its own. All
documents of a host whose shrunken rate is too high are turned down.

Everything is built from Spark's own functions. Words are runs of characters other than the ASCII white space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .places import keeps_columns

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
LEAST_WORDS = 50
MOST_REPEATED = 0.5
#: The largest shrunken failure rate at which a host's documents are still taken.
HOST_LIMIT = 0.5


def _repeated_words(windows: Column) -> Column:
    """How many words lie in a window that occurs twice or more, given the hashes of all windows in order."""
    order = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def covered(order: Column) -> Column:
        again = F.filter(order, lambda x, i: x["h"].eqNullSafe(F.get(order, i - 1)["h"]) | x["h"].eqNullSafe(F.get(order, i + 1)["h"]))
        return F.aggregate(
            F.sort_array(F.transform(again, lambda x: x["i"])),
            F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda s, i: F.struct((s["n"] + i + 3 - F.greatest(s["end"], i)).alias("n"), (i + 3).alias("end")),
            lambda s: s["n"],
        )

    # The sorted windows are bound to a lambda's argument, so that they are sorted once.
    twice = F.element_at(F.transform(F.array(order), covered), 1)
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(twice)


def measure(documents: DataFrame) -> DataFrame:
    """Add ``MEASURES`` of the whole ``text``, all bigint and 0 for null; columns of those names are replaced."""
    others = [documents[c] for c in documents.columns if c not in MEASURES]
    text = F.coalesce(documents["text"], F.lit(""))
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    split = documents.select(F.struct(*others).alias("row"), text.alias("text"), words.alias("words"))
    windows = F.transform(
        F.sequence(F.lit(1), F.size("words") - 2),
        lambda i: F.xxhash64(*[F.element_at("words", i + k) for k in range(3)]),
    )
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    hashed = split.select(
        "row",
        F.size("words").alias("n_words"),
        F.length(F.regexp_replace("text", SPACE, "")).alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).alias("n_symbols"),
        lines.alias("lines"),
        F.when(F.size("words") >= 3, windows).otherwise(F.array().cast("array<bigint>")).alias("windows"),
    )
    return hashed.select(
        "row.*",
        *[F.col(c).cast("long") for c in ("n_words", "word_chars", "n_symbols")],
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("windows")).cast("long").alias("n_repeat_words"),
    )


def fails_rules() -> Column:
    """Whether a measured document is too short or repeats too much of itself."""
    return (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def host_rates(judged: DataFrame) -> DataFrame:
    """(host, n, failures, rate) from documents with ``host`` and ``failed``.

    The prior is a beta distribution with the mean m of all documents. Its strength is m (1 - m) / v - 1, where
    v is the variance of the hosts' rates, weighted by documents, less what chance alone would give. Hosts that
    do not differ beyond chance all get the rate m.
    """
    hosts = judged.groupBy("host").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("failed").cast("long")).alias("failures"))
    total = hosts.agg(F.sum("n").alias("N"), F.sum("failures").alias("K"), F.count(F.lit(1)).alias("H"), F.sum(F.col("failures") ** 2 / F.col("n")).alias("S"))
    m = F.col("K") / F.col("N")
    chance = m * (1 - m)
    spread = (F.col("S") / F.col("N") - m**2 - chance * F.col("H") / F.col("N"))
    prior = total.select(m.alias("m"), F.when((spread > 0) & (chance > 0), F.greatest(chance / spread - 1, F.lit(0.0))).alias("strength"))
    rate = F.when(F.col("strength").isNull(), F.col("m")).otherwise(
        (F.col("failures") + F.col("m") * F.col("strength")) / (F.col("n") + F.col("strength"))
    )
    # The prior is one row.
    return hosts.join(F.broadcast(prior)).select("host", "n", "failures", rate.alias("rate"))


@keeps_columns
def apply_host_rules(documents: DataFrame, host: str = "source", limit: float = HOST_LIMIT) -> DataFrame:
    """Add ``MEASURES``, ``base_failed``, ``host_rate`` and ``kept`` to every document.

    ``host`` names the column that holds a document's domain; documents without one form a host of their own.
    Measures are written to the shared folder once and used for both the rates and the verdicts, without the
    texts. Columns other than ``text`` are kept; those named like a result are replaced.
    """
    results = ("base_failed", "host_rate", "kept")
    kept = [c for c in documents.columns if c not in (*MEASURES, *results, "text")]
    judged = measure(documents.select(*[documents[c] for c in kept], "text")).withColumn("base_failed", fails_rules()).drop("text")
    judged = cut_lineage(judged, "measures")
    same = F.coalesce(F.col(host).cast("string"), F.lit(""))
    rates = host_rates(judged.select(same.alias("host"), F.col("base_failed").alias("failed"))).select(F.struct("host", "rate").alias("_of"))
    return judged.join(rates, same == F.col("_of.host"), "left").select(
        *[judged[c] for c in judged.columns],
        F.col("_of.rate").alias("host_rate"),
        (~F.col("base_failed") & (F.col("_of.rate") <= limit)).alias("kept"),
    )
