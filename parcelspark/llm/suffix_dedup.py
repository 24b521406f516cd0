"""Remove every long byte string that stood earlier in the corpus, by merging Burrows-Wheeler transforms.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts earlier: in a document with a smaller id,
or further ahead in the same one. Rows that share an id, or have none, are documents of their own (see ``places``).

1. Each window of ``LENGTH`` bytes is assigned to an anchor, the 32 bytes in it with the smallest hash. Equal
   windows have equal anchors, so only stretches around anchors that occur twice can hold repeats. All other text
   is left out from here on.
2. These stretches are dealt out by their anchor, which brings equal windows together. Equal stretches are merged
   before that.
3. Stretches that meet are cut into shards, and each shard gets its Burrows-Wheeler transform. The transforms are
   merged by refining how their rows interleave: given the order of all suffixes by their first k bytes, dealing
   them out by the byte in front of each gives the order by k + 1 bytes. Rows that stay together share a common
   prefix, rows on their own are settled and drop out. What is together after ``LENGTH`` steps are the repeated
   intervals; no suffixes are sorted again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import Scratch, bound_batches
from .blocks import Spans, blocks, grams, hashes
from .places import keeps_columns, number_rows, place_rows

LENGTH = 100
ANCHOR = 32
#: Bytes in one shard's transform, and in the transforms merged at once (a single anchor may need more).
SHARD_BYTES = 1 << 18
MERGE_BYTES = 1 << 21


def anchored(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of window starts that share an anchor: the anchor's hash, the first start and the end of the starts."""
    n = len(data)
    if n < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    gram = grams(data, ANCHOR)
    bits = np.uint64(max(21, n.bit_length()))
    least = ((gram >> bits) << bits) | np.arange(len(gram), dtype=np.uint64)
    width, have = length - ANCHOR + 1, 1
    while have < width:
        step = min(have, width - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    anchor = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    ends = np.repeat(offsets[1:], np.diff(offsets))
    inside = np.arange(len(anchor)) + length <= ends[: len(anchor)]
    fresh = inside.copy()
    fresh[1:] &= (anchor[1:] != anchor[:-1]) | ~inside[:-1]
    first = np.flatnonzero(fresh)
    last = inside.copy()
    last[:-1] &= fresh[1:] | ~inside[1:]
    return gram[anchor[first]], first, np.flatnonzero(last) + 1


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, again, doc, tie, start, stop) of all runs; ``again`` if the batch had the key before."""
    for batch in batches:
        ids, ties, parts = batch["_doc"].to_numpy(), batch["_tie"].to_numpy(), []
        for block in blocks(batch["text"]):
            key, start, stop = anchored(block.data, block.offsets)
            text = np.searchsorted(block.offsets, start, "right") - 1
            base = block.offsets[text]
            parts.append([key.view(np.int64), ids[block.first + text], ties[block.first + text], start - base, stop - base])
        if not parts:
            continue
        key, doc, tie, start, stop = (np.concatenate(x) for x in zip(*parts, strict=True))
        _, first, inverse, count = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
        again = np.where(np.arange(len(key)) == first[inverse], 0, 1).astype(np.int32)
        # The first of several is told apart from an only one, as it needs no partner from elsewhere.
        again[first[count > 1]] = 2
        columns = (key, again, doc, tie, start.astype(np.int32), stop.astype(np.int32))
        yield pa.record_batch([pa.array(x) for x in columns], ["key", "again", "_doc", "_tie", "start", "stop"])


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by key, those whose key occurs twice or more."""
    held, columns = None, ["key", "_doc", "_tie", "start", "stop"]
    for batch in batches:
        if not batch.num_rows:
            continue
        if held is not None:
            batch = pa.concat_batches([held, batch])
        key, again = batch["key"].to_numpy(), batch["again"].to_numpy()
        same = key[1:] == key[:-1]
        keep = again > 0
        keep[1:] |= same
        keep[:-1] |= same
        # The last row waits for the next batch, with a mark if it has a partner already.
        held = batch.slice(batch.num_rows - 1)
        mark = pa.array([int(keep[-1])], pa.int32())
        held = pa.RecordBatch.from_arrays([mark if name == "again" else held[name] for name in batch.schema.names], schema=batch.schema)
        keep[-1] = False
        yield batch.filter(pa.array(keep)).select(columns)
    if held is not None and held["again"][0].as_py():
        yield held.select(columns)


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, doc, tie, start, stop, bytes) of the listed runs; null bytes if the batch has an equal earlier stretch."""
    for batch in batches:
        ids, ties, rows = batch["_doc"].to_numpy(), batch["_tie"].to_numpy(), batch["runs"]
        parts = []
        for block in blocks(batch["text"]):
            own = rows.slice(block.first, len(block.offsets) - 1)
            count = np.diff(np.asarray(own.offsets))
            runs = own.flatten()
            text = np.repeat(np.arange(len(count)), count)
            start, stop, key = (np.asarray(runs.field(k)).astype(np.int64) for k in range(3))
            at = block.offsets[text] + start
            whole = hashes(block.data, Spans(at, at + stop - start + LENGTH - 1, block.offsets))
            data, own = block.data.tobytes(), np.empty(len(at), object)
            own[:] = [data[a:b] for a, b in zip(at, at + stop - start + LENGTH - 1, strict=True)]
            parts.append([key, ids[block.first + text], ties[block.first + text], start, stop, whole, own])
        if not parts:
            continue
        key, doc, tie, start, stop, whole, data = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.lexsort((start, tie, doc, whole))
        # Identical rows list the same stretches; one of each is enough.
        twin = np.zeros(len(order), bool)
        twin[1:] = np.all([x[order[1:]] == x[order[:-1]] for x in (start, tie, doc, whole)], axis=0)
        order = order[~twin]
        key, doc, tie, start, stop, whole, data = (x[order] for x in (key, doc, tie, start, stop, whole, data))
        later = np.zeros(len(order), bool)
        later[1:] = whole[1:] == whole[:-1]
        data[later] = None
        yield pa.record_batch(
            [pa.array(key), pa.array(doc), pa.array(tie), pa.array(start.astype(np.int32)), pa.array(stop.astype(np.int32)), pa.array(data, pa.binary())],
            ["key", "_doc", "_tie", "start", "stop", "data"],
        )


def transform(data: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The Burrows-Wheeler transform of strings that each end in a 0, with suffixes ordered by ``limit`` symbols.

    Returns the position of each row's suffix, the symbol in front of it and, for each row, the row of the
    suffix that is one symbol longer.
    """
    rank, width, n = data.astype(np.int64), 1, len(data)
    order = np.argsort(rank, kind="stable")
    while width < limit:
        after = np.zeros(n, np.int64)
        after[:-width] = rank[width:] + 1
        key = rank * (n + 260) + after
        order = np.argsort(key)
        fresh = np.concatenate([[0], np.diff(key[order]) != 0])
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(fresh)
        width *= 2
        if rank.max() == n - 1:
            break
    row = np.empty(n, np.int64)
    row[order] = np.arange(n)
    return order, data[order - 1], row[order - 1]


def merge_transforms(shards: list[tuple[np.ndarray, np.ndarray, np.ndarray]], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge transforms until suffixes are ordered by ``length`` symbols, and keep the repeated intervals.

    Returns positions (shards one after another) and the number of the interval each belongs to.
    """
    base = np.cumsum([0, *(len(order) for order, _, _ in shards)])
    place = np.concatenate([order + b for (order, _, _), b in zip(shards, base, strict=False)])
    front = np.concatenate([symbols for _, symbols, _ in shards])
    longer = np.concatenate([rows + b for (_, _, rows), b in zip(shards, base, strict=False)])
    rows, group = np.arange(len(front)), np.zeros(len(front), np.int64)
    for _ in range(length):
        symbol = front[rows]
        deal = np.argsort(symbol, kind="stable")
        deal = deal[np.searchsorted(symbol[deal], 1) :]
        symbol, group, rows = symbol[deal], group[deal], longer[rows[deal]]
        edge = np.ones(len(rows) + 1, bool)
        edge[1:-1] = (symbol[1:] != symbol[:-1]) | (group[1:] != group[:-1])
        group = np.cumsum(edge[:-1])
        together = ~(edge[:-1] & edge[1:])
        rows, group = rows[together], group[together]
    return place[rows], group


def _spans(doc: np.ndarray, tie: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(x) for x in (doc, tie, start.astype(np.int32), end.astype(np.int32))], ["_doc", "_tie", "start", "end"])


def _later_windows(doc: np.ndarray, tie: np.ndarray, start: np.ndarray, data: list[bytes]) -> pa.RecordBatch:
    """(doc, tie, start, end): merged bytes of all windows in some stretches that have an equal one earlier."""
    text = np.frombuffer(b"\0".join(data) + b"\0", np.uint8).astype(np.uint16)
    size = np.array([len(x) + 1 for x in data])
    ends = np.cumsum(size)
    # Bytes count from 1, as 0 ends a stretch.
    symbols = text + np.uint16(1)
    symbols[ends - 1] = 0
    cuts = np.searchsorted(ends, np.arange(SHARD_BYTES, ends[-1], SHARD_BYTES), "right")
    bounds = np.unique(np.concatenate([[0], ends[cuts[cuts < len(ends)]], [ends[-1]]]))
    at, group = merge_transforms([transform(symbols[a:b], LENGTH) for a, b in zip(bounds[:-1], bounds[1:], strict=True)], LENGTH)
    owner = np.searchsorted(ends, at, "right")
    # Documents are told apart by their rank among the places.
    places, rank = np.unique(np.column_stack([doc, tie]), axis=0, return_inverse=True)
    where, of = start[owner] + at - (ends - size)[owner], rank.reshape(-1)[owner]
    order = np.lexsort((where, of, group))
    later = order[1:][group[order[1:]] == group[order[:-1]]]
    of, where = of[later], where[later]
    order = np.lexsort((where, of))
    of, where = of[order], where[order]
    head = np.ones(len(of), bool)
    head[1:] = (of[1:] != of[:-1]) | (where[1:] != where[:-1] + 1)
    tail = np.append(head[1:], True)[: len(head)]
    return _spans(*places[of[head]].T, where[head], where[tail] + LENGTH)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the stretches of whole keys, about ``MERGE_BYTES`` at a time, from rows sorted by key."""
    first, size, last = {}, 0, None

    def merged() -> pa.RecordBatch:
        doc, tie, start = np.array(list(first.values())).T
        return _later_windows(doc, tie, start, list(first))

    for batch in batches:
        text = batch["data"]
        known = ~text.is_valid().to_numpy(zero_copy_only=False)
        if known.any():
            gone = batch.filter(pa.array(known))
            yield _spans(*(gone[c].to_numpy() for c in ("_doc", "_tie", "start")), gone["stop"].to_numpy() + LENGTH - 1)
        rows = batch.filter(pa.array(~known))
        later = []
        for key, doc, tie, start, own in zip(*(rows[c].to_pylist() for c in ("key", "_doc", "_tie", "start", "data")), strict=True):
            if size > MERGE_BYTES and key != last:
                yield merged()
                first, size = {}, 0
            # Of equal stretches, all but the first go as a whole.
            at, before = (doc, tie, start), first.get(own)
            if before is None:
                size += len(own)
            elif at != before:
                later.append((*max(at, before), len(own)))
            first[own] = at if before is None else min(at, before)
            last = key
        if later:
            doc, tie, start, length = np.array(later).T
            yield _spans(doc, tie, start, start + length)
    if first:
        yield merged()


def repeated_spans(placed: DataFrame) -> DataFrame:
    """(_doc, _tie, spans): the sorted byte ranges of each place that stood earlier in the corpus; they may overlap.

    ``placed`` needs a ``text`` and its place. Identical rows count once here. Null texts, texts shorter than
    ``LENGTH`` bytes and those without repeats have no row.
    """
    bound_batches(placed.sparkSession)
    scratch = Scratch(placed.sparkSession, "suffix-dedup")
    place = ["_doc", "_tie"]
    texts = placed.select(*place, "text").where(F.octet_length("text") >= LENGTH)
    # Of equal texts only the first is searched; the others go as a whole.
    same = ["_tie", "b", "size"]
    marks = texts.select("_doc", "_tie", F.xxhash64(F.lit(1), "text").alias("b"), F.octet_length("text").alias("size"))
    first = marks.groupBy(*same).agg(F.min("_doc").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    copies = scratch.save(marks.join(first, same).where("_doc > first").select(*place, "size").distinct())
    texts = texts.join(copies, place, "left_anti")

    anchors = texts.mapInArrow(_anchors, "key bigint, again int, _doc bigint, _tie bigint, start int, stop int")
    dealt = anchors.repartition(F.when(F.col("again") == 1, F.xxhash64("key", *place)).otherwise(F.col("key"))).sortWithinPartitions("key")
    runs = dealt.mapInArrow(_repeated, "key bigint, _doc bigint, _tie bigint, start int, stop int")
    listed = runs.groupBy(*place).agg(F.sort_array(F.collect_set(F.struct("start", "stop", "key"))).alias("runs"))
    stretches = texts.join(listed, place).select(*place, "text", "runs").mapInArrow(
        _stretches, "key bigint, _doc bigint, _tie bigint, start int, stop int, data binary"
    )
    met = stretches.repartition(F.when(F.col("data").isNull(), F.xxhash64("key", *place)).otherwise(F.col("key"))).sortWithinPartitions("key")
    spans = met.mapInArrow(_merge, "_doc bigint, _tie bigint, start int, end int")
    whole = copies.select(*place, F.lit(0).alias("start"), F.col("size").alias("end"))
    return spans.union(whole).groupBy(*place).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))


@F.arrow_udf(T.StructType().add("kept", "binary").add("n_removed", "long").add("n_spans", "long"))
def cut_spans(arrays: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """The UTF-8 bytes of a text outside some sorted ranges, how many went, and in how many runs."""
    for texts, lists in arrays:
        out = []
        for text, own in zip(texts, lists, strict=True):
            data = text.as_buffer().to_pybytes() if text.is_valid else b""
            kept, at, removed, runs, end = [], 0, 0, 0, -1
            for x in own.as_py() or ():
                runs += x["start"] > end
                kept.append(data[at : x["start"]])
                removed += max(0, x["end"] - max(at, x["start"]))
                at = end = max(at, x["end"])
            kept.append(data[at:])
            out.append({"kept": b"".join(kept), "n_removed": removed, "n_spans": runs})
        yield pa.array(out, pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]))


@keeps_columns
def drop_repeated_strings(documents: DataFrame, column: str = "deduplicated") -> DataFrame:
    """Add what is left of each text (``kept``, as bytes), ``n_removed`` bytes and ``n_spans`` runs of them.

    A null text counts as empty. Removal may cut a character of several bytes, so the result is binary. Of identical
    rows one stays, whichever comes first.
    """
    placed = place_rows(documents.drop(column))
    found = repeated_spans(placed).withColumnRenamed("spans", "_spans")
    size = F.octet_length("text")
    whole = F.array(F.struct(F.lit(0).alias("start"), size.alias("end")))
    spans = F.when((F.col("_copy") > 1) & (size >= LENGTH), whole).otherwise(F.col("_spans"))
    joined = number_rows(placed).join(found, ["_doc", "_tie"], "left")
    return joined.select(*[c for c in documents.columns if c != column], cut_spans("text", spans).alias(column))
