"""Shuffle a corpus of any size into shards, in two passes.

The first pass scatters records over buckets by a seeded hash of their id. There are as many buckets as it takes
for each to fit in memory. The second pass shuffles each bucket (Fisher-Yates, Spark's ``shuffle``), puts the
buckets one after another and deals the records out to the shards in turn. So every order of the records is
about equally likely, and shard sizes differ by one record at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BUCKET_BYTES = 8 << 20


def text_bytes(text: str | Column = "text") -> Column:
    """UTF-8 bytes of a text (null: none) plus one for its end."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def shuffle_into_shards(
    records: DataFrame, shards: int, key: str = "doc_id", size: Column | None = None, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot``, the gapless place of each record in its shard.

    ``key`` identifies records; rows that share a key, null included, are all kept and meet in one bucket.
    ``size`` estimates a record's bytes, by default from its ``text``. Columns named like a result are replaced.
    The same records, seed and bucket size give the same shards.
    """
    records = records.drop("shard", "slot")
    size = text_bytes() if size is None else size
    total = records.agg(F.sum(size)).first()[0] or 0
    buckets = max(1, -(-total // bucket_bytes))
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(key).cast("string")), F.lit(buckets))

    counts = records.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select(F.struct("bucket", F.coalesce(before, F.lit(0)).alias("start")).alias("known"))

    row = F.struct(*[records[c] for c in records.columns]).alias("row")
    scattered = records.select(bucket.alias("bucket"), row).repartition(int(-(-buckets // 4)), "bucket")
    ordered = scattered.sortWithinPartitions("bucket", F.xxhash64(F.lit(seed + 1), f"row.{key}"), f"row.{key}")
    shuffled = ordered.groupBy("bucket").agg(F.collect_list("row").alias("rows")).select("bucket", F.posexplode(F.shuffle("rows", seed)).alias("place", "row"))
    at = F.col("known.start") + F.col("place")
    return shuffled.join(starts, F.col("bucket") == F.col("known.bucket")).select(
        "row.*", (at % shards).cast("int").alias("shard"), F.floor(at / shards).cast("long").alias("slot")
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write one subfolder of Parquet files per shard; ``slot`` gives the order to read the records in."""
    sharded.write.partitionBy("shard").parquet(folder)
