"""Line dedup: remove passages of three or more lines that occurred before in the corpus.

Every three consecutive lines of a document form a window, and a text of one or two lines is a window as a whole. Windows are compared over the whole corpus by a
128-bit hash; of equal windows the first (smallest document id, then smallest line) stays. A line goes if any
later window covers it, so overlapping windows merge into whole passages, while lines that merely look alike in
different surroundings stay.

Lines are compared without surrounding white space; blank lines belong to no window. Only the hashes of windows
are shuffled, combined on the map side first, so a passage that most documents share does not gather in one
task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import bound_batches
from .places import keeps_columns, number_rows, place_rows

WIDTH = 3


def solid_lines(text: str | Column) -> Column:
    """The lines of a text that are not blank, without white space at their ends."""
    text = F.col(text) if isinstance(text, str) else text
    return F.filter(F.transform(F.split(text, "\n"), lambda x: F.regexp_replace(x, r"^\s+|\s+$", "")), lambda x: x != "")


def line_windows(placed: DataFrame, width: int = WIDTH) -> DataFrame:
    """(high, low, _doc, _tie, line): the hash of each window and where it starts, lines counted without blank ones.

    A text of fewer lines has one window, which ends with its last line and so starts before its first.
    """
    lines = placed.where(F.col("text").isNotNull()).select("_doc", "_tie", solid_lines("text").alias("lines"))
    hashed = lines.select("_doc", "_tie", F.transform("lines", lambda x: F.struct(F.xxhash64(x).alias("a"), F.xxhash64(F.lit(1), x).alias("b"))).alias("h"))
    windows = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("h") - width, F.lit(0))),
        lambda i: F.struct(
            F.xxhash64(*[F.get("h", i + k)["a"] for k in range(width)]).alias("high"),
            F.xxhash64(*[F.get("h", i + k)["b"] for k in range(width)]).alias("low"),
            F.least(i, F.size("h") - width).alias("line"),
        ),
    )
    return hashed.where(F.size("h") > 0).select("_doc", "_tie", F.explode(windows).alias("w")).select("w.high", "w.low", "_doc", "_tie", "w.line")


@F.arrow_udf(T.StringType())
def _without(arrays: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Drop the lines that windows starting at the given solid lines cover."""
    for texts, starts, widths in arrays:
        out = []
        for text, own, width in zip(texts.to_pylist(), starts.to_pylist(), widths.to_pylist(), strict=True):
            if text is not None and own:
                gone = {k for start in own for k in range(start, start + width)}
                kept, solid = [], -1
                for line in text.split("\n"):
                    solid += bool(line.strip("\t\n\x0b\x0c\r "))
                    if solid not in gone:
                        kept.append(line)
                text = "\n".join(kept)
            out.append(text)
        yield pa.array(out, pa.string())


#: Later filters on the text would otherwise run the function a second time.
_without = _without.asNondeterministic()


@keeps_columns
def drop_repeated_passages(documents: DataFrame, width: int = WIDTH) -> DataFrame:
    """Documents without the passages that occurred earlier; ``lines_removed`` counts the lines that went.

    A document without a repeated passage keeps its text to the byte, null and empty texts included. Rows that
    share a ``doc_id`` (bigint), or have none, are documents of their own; those without one come last. All other
    columns are kept, but for an earlier ``lines_removed``.
    """
    bound_batches(documents.sparkSession)
    placed = place_rows(documents)
    windows = line_windows(placed, width)
    place = F.struct("_doc", "_tie", "line")
    first = windows.groupBy("high", "low").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
    later = (
        windows.join(first, ["high", "low"])
        .where(place > F.col("first"))
        .groupBy("_doc", "_tie")
        .agg(F.sort_array(F.collect_set("line")).alias("_starts"))
    )
    # Of identical rows, all but one repeat every window.
    n = F.size(solid_lines("text"))
    every = F.when(n > 0, F.sequence(F.least(n - width, F.lit(0)), n - width))
    starts = F.when(F.col("_copy") > 1, every).otherwise(F.col("_starts"))
    joined = number_rows(placed).join(later, ["_doc", "_tie"], "left").withColumn("_starts", starts)
    covered = F.aggregate(
        F.coalesce("_starts", F.array().cast("array<int>")),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda s, x: F.struct((s["n"] + x + width - F.greatest(s["end"], x)).alias("n"), (x + width).alias("end")),
        lambda s: s["n"],
    )
    return joined.select(
        *[_without("text", "_starts", F.lit(width)).alias("text") if c == "text" else c for c in documents.columns if c != "lines_removed"],
        covered.alias("lines_removed"),
    )
