"""Near-duplicate documents by an exact Jaccard join on word shingles.

A document's set holds its distinct runs of five words. Two documents link if their sets overlap by at least
three quarters of their union. Then, for sizes a and b, the sets differ in at most (a + b) / 7 shingles.

Candidates come from parity sketches. Every shingle flips one bit of a wide sketch (wide enough for each shingle
to have its own bit), so two sketches differ in at most as many bits as the sets in shingles. Sketches of one size
band are cut into the same number of parts. With more parts than possible differences, linked documents agree in
some part, and a part's bits, hashed by XOR, are the key of an ordinary equi-join.

Two refinements keep this exact while no key gathers unrelated documents:

* Parts cover only shingles that are not frequent in the corpus, so a passage that many documents share makes no
  keys of its own.
* If a document has no more filled parts than differences are possible, a pair might agree in empty parts only.
  Both documents are then in this position, and both add single shingles as keys: the first of their sets in an
  order common to all, as many as ensures that overlapping sets share one.

Documents that meet under a key are compared with the one of them that shares most keys: first by the distance of short sketches, of
about a bit per shingle, and if that allows a link, on their full texts. Equal sets are found by their hash and never
compared.

Keys whose documents are not in one component after that may hide links between the components. Where few documents
share such a key, all of them are compared. With many, that would take the square of a large group of copies that fall
just short of linking. What tells such copies apart is what each of them changed: shingles that only a few open documents have. Two documents either share such
a scarce shingle, and are then found by it, or all scarce shingles of both are differences. The second kind of pair is
compared only if these differences, and those that the numbers of other shingles imply, still allow a link. So no
link between different texts is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.components import connected_components
from ..session import Scratch, bound_batches
from .blocks import LOWER, NOT_SPACE, blocks, hashes, mix, shingles, spans

WORDS = 5
#: Shingles found in more than this share of documents are left out of the sketches.
FREQUENT = 0.005
#: At most so many frequent shingles are told to the executors. The number affects speed, never results.
FREQUENT_KEPT = 200_000
#: Parts of a sketch per shingle of its band's largest documents: enough for more filled parts than differences.
PARTS = 0.32
#: A shingle is scarce if at most so many open documents have it. The number affects speed, never results.
SCARCE = 8
#: Keys with at most so many documents have all their pairs compared. The number affects speed, never results.
FEW = 16


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each block of texts: its first row, all distinct shingles by text in ascending order, and their bounds."""
    for block in blocks(texts):
        data = LOWER[block.data]
        words = spans(data, block.offsets, NOT_SPACE)
        value, text = shingles(hashes(data, words), words.by_text, WORDS)
        order = np.lexsort((value, text))
        value, text = value[order], text[order]
        fresh = np.ones(len(value), bool)
        fresh[1:] = (value[1:] != value[:-1]) | (text[1:] != text[:-1])
        value, text = value[fresh], text[fresh]
        yield block.first, value, np.searchsorted(text, np.arange(len(block.offsets)))


def _sums(value: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A hash of each whole set: the sum of its mixed shingles modulo 2^64."""
    total = np.zeros(len(value) + 1, np.uint64)
    np.cumsum(mix(value), out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def sketches(value: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """The parity sketch of each set: one bit per shingle, rounded up to a power of two, flipped by hash."""
    bits = 2 ** np.ceil(np.log2(np.maximum(np.diff(bounds), 64))).astype(np.int64)
    first = np.concatenate([[0], np.cumsum(bits)])
    text = np.repeat(np.arange(len(bits)), np.diff(bounds))
    place = first[text] + (mix(value + np.uint64(3)) & (bits[text] - 1).astype(np.uint64)).astype(np.int64)
    data = np.packbits(np.bincount(place, minlength=first[-1]).astype(np.uint8) & 1, bitorder="little").tobytes()
    return [data[a:b] for a, b in zip(first[:-1] // 8, first[1:] // 8, strict=True)]


def distance(a: bytes, b: bytes) -> int:
    """The Hamming distance of two sketches, the longer folded to the length of the shorter."""
    a, b = (np.frombuffer(x, np.uint64) for x in sorted((a, b), key=len))
    while len(b) > len(a):
        b = b[: len(b) // 2] ^ b[len(b) // 2 :]
    return int(np.bitwise_count(a ^ b).sum())


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per document with the size, hashes and sketch of its set, then the shingles frequent in the batch."""
    for batch in batches:
        ids, every = batch["doc_id"], []
        for first, value, bounds in shingle_sets(batch["text"]):
            a, b = (_sums(value + np.uint64(k), bounds).view(np.int64) for k in (1, 2))
            n = len(bounds) - 1
            none = pa.nulls(n, pa.int64())
            yield pa.record_batch([ids[first : first + n], pa.array(np.diff(bounds)), pa.array(a), pa.array(b), pa.array(sketches(value, bounds), pa.binary()), none, none], _MEASURED)
            every.append(value)
        value, found = np.unique(np.concatenate(every), return_counts=True) if every else (np.zeros(0, np.uint64), np.zeros(0, int))
        often = found > max(8, FREQUENT * batch.num_rows)
        none = pa.nulls(int(often.sum()), pa.int64())
        yield pa.record_batch([none, none, none, none, pa.nulls(len(none), pa.binary()), pa.array(value[often].view(np.int64)), pa.array(found[often].astype(np.int64))], _MEASURED)


_MEASURED = ["doc_id", "n_shingles", "set_a", "set_b", "sketch", "shingle", "found"]


def band(size: np.ndarray) -> np.ndarray:
    """Size bands double: band k holds sets of 2^k to 2^(k+1) - 1 shingles."""
    return np.frexp(size.astype(float))[1] - 1


def sketch_keys(value: np.ndarray, bounds: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The join keys of some sets, and the set each belongs to. ``frequent`` is sorted."""
    size = np.diff(bounds)
    text = np.repeat(np.arange(len(size)), size)
    rare = np.ones(len(value), bool)
    if len(frequent):
        rare = frequent[np.searchsorted(frequent, value).clip(max=len(frequent) - 1)] != value
    keys, owners = [], []
    # A set may link with one of up to 4/3 its size, which can lie in the next band.
    largest = size * 4 // 3
    for up in (0, 1):
        level = band(np.maximum(size, 1)) + up
        there = (size > 0) & (band(np.maximum(largest, 1)) >= level)
        parts = (PARTS * 2.0 ** (level + 1)).astype(np.int64) + 2
        differ = (size + np.minimum(largest, 2 ** (level + 1) - 1)) // 7
        use = rare & there[text]
        spread = mix(value[use] ^ np.uint64(0x5851F42D4C957F2D))
        part = ((spread >> np.uint64(32)) * parts[text[use]].astype(np.uint64)) >> np.uint64(32)
        slot = text[use] * np.int64(1 << 32) + part.astype(np.int64)
        order = np.argsort(slot, kind="stable")
        slot, flips = slot[order], mix(value[use][order])
        heads = np.flatnonzero(np.diff(slot, prepend=-1))
        if len(heads):
            owner = slot[heads] >> 32
            place = (slot[heads] & 0xFFFFFFFF) * 64 + level[owner]
            keys.append(mix(np.bitwise_xor.reduceat(flips, heads) + mix(place.astype(np.uint64))))
            owners.append(owner)
        filled = np.bincount(slot[heads] >> 32, minlength=len(size))
        short = np.flatnonzero(there & (filled <= differ))
        for k in short:
            own = slice(bounds[k], bounds[k + 1])
            first = np.lexsort((value[own], ~rare[own]))[: size[k] - -(-3 * size[k] // 4) + 1]
            keys.append(mix(value[own][first] + np.uint64(level[k] + 1)))
            owners.append(np.full(len(first), k))
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(keys), np.concatenate(owners)


def _emit(frequent: np.ndarray):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(key, hub, doc_id): documents of a batch that share a key are tied to the first of them here."""
        known: set[bytes] = set()
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            keys, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for first, value, bounds in shingle_sets(batch["text"]):
                same = np.column_stack([_sums(value + np.uint64(k), bounds) for k in (1, 2)])
                fresh = np.zeros(len(same), bool)
                for k, mark in enumerate(map(bytes, same)):
                    fresh[k] = mark not in known
                    if len(known) < 1_000_000:
                        known.add(mark)
                key, owner = sketch_keys(value, bounds, frequent)
                keys.append(key[fresh[owner]]), owners.append(ids[first + owner[fresh[owner]]])
            # 48 bits tell keys apart well enough and travel lighter.
            key, owner = np.concatenate(keys) >> np.uint64(16), np.concatenate(owners)
            order = np.lexsort((owner, key))
            key, owner = key[order], owner[order]
            head = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
            hub = np.repeat(owner[head], np.diff(np.append(head, len(key))))
            tied = hub != owner
            tied[head] = False
            keep = tied.copy()
            keep[head] = True
            yield pa.record_batch([pa.array(key[keep].astype(np.int64)), pa.array(hub[keep], mask=~tied[keep]), pa.array(owner[keep])], ["key", "hub", "doc_id"])

    return emit


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by key, those that share their key with another: each tied to the first of its key."""
    last_key, last_hub = None, None
    for batch in batches:
        key, owner = batch["key"].to_numpy(), batch["doc_id"].to_numpy()
        tied = batch["hub"].is_valid().to_numpy(zero_copy_only=False)
        local = batch["hub"].fill_null(0).to_numpy()
        free_key, free = key[~tied], owner[~tied]
        if len(free):
            head = np.concatenate([[free_key[0] != last_key], free_key[1:] != free_key[:-1]])
            start = np.where(head, np.arange(len(free)), -1)
            start = np.maximum.accumulate(start)
            hub = np.where(start < 0, last_hub if last_hub is not None else 0, free[start])
            last_key, last_hub = free_key[-1], hub[-1]
            free_key, hub, free = free_key[~head], hub[~head], free[~head]
        else:
            hub = free
        yield pa.record_batch(
            [pa.array(np.concatenate([free_key, key[tied]])), pa.array(np.concatenate([hub, local[tied]])), pa.array(np.concatenate([free, owner[tied]]))],
            ["key", "hub", "doc_id"],
        )


def _runs(value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of equal numbers begin, and their lengths."""
    head = np.flatnonzero(np.concatenate([[True], value[1:] != value[:-1]])) if len(value) else np.zeros(0, np.int64)
    return head, np.diff(np.append(head, len(value)))


def _open_shingles(frequent: np.ndarray):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(shingle, id, part) of each document; a shingle that too many of a batch have gives one row without an id."""
        for batch in batches:
            ids, parts = batch["doc_id"].to_numpy(), batch["part"].to_numpy()
            found = [np.zeros((2, 0), np.int64)]
            for first, value, bounds in shingle_sets(batch["text"]):
                row = first + np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                found.append(np.stack([value.view(np.int64), row])[:, ~np.isin(value, frequent)])
            value, row = np.concatenate(found, axis=1)
            order = np.argsort(value, kind="stable")
            value, row = value[order], row[order]
            head, length = _runs(value)
            common = np.repeat(length > SCARCE, length)
            keep = ~common
            keep[head] = True
            value, row, common = value[keep], row[keep], common[keep]
            yield pa.record_batch([pa.array(value), pa.array(ids[row], mask=common), pa.array(parts[row])], ["shingle", "id", "part"])

    return emit


def _share_scarce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by shingle and id: (a, b, scarce) with the scarce shingles that documents of two components
    share here, and (a, null, scarce) with those that a document has."""

    def found(rows: np.ndarray) -> pa.RecordBatch:
        value, own, part, common = rows
        head, length = _runs(value)
        value, own, part = rows[:3, np.repeat((length <= SCARCE) & (common[head] == 0), length)]
        pairs = [np.zeros((0, 2), np.int64)]
        for lag in range(1, SCARCE):
            at = np.flatnonzero((value[lag:] == value[:-lag]) & (part[lag:] != part[:-lag]))
            pairs.append(np.sort(np.column_stack([own[at], own[at + lag]]), axis=1))
        pair, both = np.unique(np.concatenate(pairs), axis=0, return_counts=True)
        ids, alone = np.unique(own, return_counts=True)
        b = pa.concat_arrays([pa.array(pair[:, 1]), pa.nulls(len(ids), pa.int64())])
        return pa.record_batch([pa.array(np.concatenate([pair[:, 0], ids])), b, pa.array(np.concatenate([both, alone]).astype(np.int64))], ["a", "b", "scarce"])

    held = np.zeros((4, 0), np.int64)
    for batch in batches:
        columns = [batch["shingle"], batch["id"].fill_null(0), batch["part"], batch["id"].is_null().cast(pa.int64())]
        rows = np.concatenate([held, np.stack([c.to_numpy(zero_copy_only=False) for c in columns])], axis=1)
        # The last shingle may go on in the next batch. More rows of it than make it common need not be kept.
        last = int(np.searchsorted(rows[0], rows[0, -1])) if rows.shape[1] else 0
        held = rows[:, last : last + SCARCE + 1]
        yield found(rows[:, :last])
    yield found(held)


@F.arrow_udf(T.BooleanType())
def _near(arrays: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    """Whether two sketches are no further apart than linked sets of these sizes can be."""
    for a, b, a_size, b_size in arrays:
        reach = (a_size.to_numpy() + b_size.to_numpy()) // 7
        yield pa.array([distance(x, y) <= r for x, y, r in zip(a.to_pylist(), b.to_pylist(), reach, strict=True)], pa.bool_())


@F.arrow_udf(T.BooleanType())
def _linked(arrays: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Whether the shingle sets of two texts overlap by three quarters or more."""
    for left, right in arrays:
        sides = [left.dictionary_encode(), right.dictionary_encode()]
        sets = []
        for side in sides:
            own = []
            for _, value, bounds in shingle_sets(side.dictionary):
                own += np.split(value, bounds[1:-1])
            sets.append(own)
        out = []
        for a, b in zip(*(side.indices.to_numpy() for side in sides), strict=True):
            a, b = sets[0][a], sets[1][b]
            both = len(np.intersect1d(a, b, assume_unique=True)) if 4 * min(len(a), len(b)) >= 3 * max(len(a), len(b)) else 0
            out.append(both > 0 and 100 * both >= 75 * (len(a) + len(b) - both))
        yield pa.array(out, pa.bool_())


def near_duplicates(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document of ``doc_id`` (bigint) and ``text``.

    ``component_id`` is the smallest id that links lead to, the document's own included. A text with fewer than
    five words is one shingle; null texts and those without words link with nothing. Rows that share an id count
    as one document whose texts all count: each row is returned, all with one component. Rows without an id are
    returned on their own. Other columns are ignored.
    """
    bound_batches(documents.sparkSession)
    scratch = Scratch(documents.sparkSession, "near-duplicates")
    documents = documents.select(F.col("doc_id").cast("bigint"), "text")
    measured = scratch.save(documents.mapInArrow(_measure, "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, sketch binary, shingle bigint, found bigint"))
    sets = measured.where("n_shingles is not null").select("doc_id", "n_shingles", "set_a", "set_b", "sketch")
    full = sets.where("n_shingles > 0 and doc_id is not null")
    least = FREQUENT * full.count()
    often = (
        measured.where("shingle is not null").groupBy("shingle").agg(F.sum("found").alias("found")).where(F.col("found") > least)
        .orderBy(F.desc("found"), "shingle").limit(FREQUENT_KEPT).toPandas()
    )
    frequent = np.sort(often["shingle"].to_numpy(np.int64).view(np.uint64))

    # Copies: every document stands for the first one with an equal set.
    first = full.groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("rep"))
    sketch = F.when(F.col("doc_id") == F.col("rep"), F.col("sketch")).alias("sketch")
    stands = scratch.save(full.join(first, ["set_a", "set_b", "n_shingles"]).select("doc_id", "rep", "n_shingles", sketch))

    keys = documents.where("doc_id is not null and text is not null").mapInArrow(_emit(frequent), "key bigint, hub bigint, doc_id bigint")
    dealt = keys.repartition(F.xxhash64("key", "hub")).sortWithinPartitions("key", "hub", "doc_id")
    met = dealt.mapInArrow(_meet, "key bigint, hub bigint, doc_id bigint")
    of = stands.select("doc_id", "rep", "n_shingles").distinct()
    stood = met.select("key", F.explode(F.array("hub", "doc_id")).alias("doc_id")).join(of, "doc_id")
    members = scratch.save(stood.select("key", F.col("rep").alias("id"), F.col("n_shingles").alias("size")).distinct())

    def in_reach(a: str, b: str) -> Column:
        return 4 * F.least(a, b) >= 3 * F.greatest(a, b)

    def verified(pairs: DataFrame) -> DataFrame:
        """The pairs of ``a`` and ``b`` that link, by their texts."""
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        own = stands.where("sketch is not null")
        for side in "ab":
            pairs = pairs.join(own.select(F.col("doc_id").alias(side), F.col("n_shingles").alias(f"{side}_size"), F.col("sketch").alias(f"{side}_sketch")), side)
        pairs = scratch.save(pairs.where(_near("a_sketch", "b_sketch", "a_size", "b_size")).select("a", "b").distinct())
        wanted = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
        texts = scratch.save(documents.join(wanted, "doc_id"))
        both = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("left")), "a").join(
            texts.select(F.col("doc_id").alias("b"), F.col("text").alias("right")), "b"
        )
        links = scratch.save(both.select("a", "b", _linked("left", "right").alias("linked")).where("linked").select("a", "b"))
        scratch.drop(texts)
        return links

    nearby = in_reach("size", "hub.size") & (F.col("part") != F.col("hub.part"))

    def meet_hubs(links: DataFrame | None, members: DataFrame, order: Column) -> tuple[DataFrame, DataFrame]:
        """Compare the members of each key with the one of highest order; all links, and the keys with several components."""
        hub = members.groupBy("key").agg(F.max(F.struct(order.alias("order"), "id", "size", "part")).alias("hub"))
        found = verified(members.join(hub, "key").where(nearby).select(F.col("hub.id").alias("a"), F.col("id").alias("b")))
        links = found if links is None else links.union(found)
        parts = scratch.save(connected_components(links, "a", "b"))
        placed = members.drop("part").join(parts, F.col("id") == F.col("node"), "left").select("key", "id", "size", F.coalesce("component", "id").alias("part"))
        open_keys = placed.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high"), F.count(F.lit(1)).alias("held")).where("low < high").select("key", "held")
        return links, scratch.save(placed.join(open_keys, "key"))

    # The document that shares most of its keys is near to the others.
    weight = members.groupBy("id").agg(F.count(F.lit(1)).alias("order"))
    links, still_open = meet_hubs(None, members.join(weight, "id").withColumn("part", F.col("id")), F.col("order"))

    def sides(rows: DataFrame, *shared: str) -> list[DataFrame]:
        return [rows.select(*shared, *[F.col(c).alias(f"{side}_{c}") for c in rows.columns if c not in shared]) for side in "ab"]

    apart = F.col("a_part") != F.col("b_part")
    a, b = sides(still_open.where(F.col("held") <= FEW).drop("held"), "key")
    few = a.join(b, "key").where((F.col("a_id") < F.col("b_id")) & apart & in_reach("a_size", "b_size")).select("a_id", "b_id")

    # The scarce shingles of the documents that are still under a key with many others.
    still_open = still_open.where(F.col("held") > FEW)
    left = scratch.save(still_open.select("id", "size", "part").distinct())
    texts = documents.join(left.select(F.col("id").alias("doc_id"), "part"), "doc_id")
    rows = texts.mapInArrow(_open_shingles(frequent), "shingle bigint, id bigint, part bigint")
    scarce = scratch.save(rows.repartition("shingle").sortWithinPartitions("shingle", "id").mapInArrow(_share_scarce, "a bigint, b bigint, scarce bigint"))
    scarce = scarce.groupBy("a", "b").agg(F.sum("scarce").alias("scarce"))
    # An id with several texts has no one number of scarce shingles, so its pairs are all compared.
    several = documents.groupBy(F.col("doc_id").alias("id")).count().where("count > 1").select("id", F.lit(True).alias("several"))
    own = left.join(scarce.where("b is null").select(F.col("a").alias("id"), "scarce"), "id", "left").join(several, "id", "left")
    own = scratch.save(own.select("id", "size", "part", F.when(F.col("several").isNull(), F.coalesce("scarce", F.lit(0))).alias("scarce")))
    # An original has fewer of them than its edited copies, so it is nearer to each copy than these are to one another.
    links, still_open = meet_hubs(links, still_open.join(own.select("id", "scarce"), "id"), -F.coalesce("scarce", "size"))

    # What is left: documents of two components whose scarce shingles leave room for a link.
    own = own.drop("part").join(still_open.select("id", "part").distinct(), "id")
    a, b = sides(own)

    def may_link(shared: Column) -> Column:
        rest = F.abs((F.col("a_size") - F.col("a_scarce")) - (F.col("b_size") - F.col("b_scarce")))
        differ = F.col("a_scarce") + F.col("b_scarce") - 2 * shared + rest
        return in_reach("a_size", "b_size") & F.coalesce(7 * differ <= F.col("a_size") + F.col("b_size"), F.lit(True))

    sharing = scarce.where("b is not null").select(F.col("a").alias("a_id"), F.col("b").alias("b_id"), "scarce")
    sharing = sharing.join(a, "a_id").join(b, "b_id").where(apart & may_link(F.col("scarce"))).select("a_id", "b_id")
    # Where more than a quarter of a set is scarce, no other set links without sharing some of it.
    keyed = still_open.join(own.where("scarce is null or 4 * scarce <= size").select("id").distinct(), "id").select("key", "id")
    others = keyed.join(a, F.col("id") == F.col("a_id")).drop("id").join(keyed.join(b, F.col("id") == F.col("b_id")).drop("id"), "key")
    others = others.where((F.col("a_id") < F.col("b_id")) & apart & may_link(F.lit(0))).select("a_id", "b_id")
    links = links.union(verified(few.union(sharing).union(others).toDF("a", "b")))

    copies = stands.where("rep <> doc_id").select(F.col("rep").alias("a"), F.col("doc_id").alias("b"))
    component = connected_components(links.union(copies), "a", "b")
    return sets.join(component, sets["doc_id"] == component["node"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
