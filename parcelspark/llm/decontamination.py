"""Benchmark decontamination: find test passages in documents with a Wu-Manber search over words.

A test item counts through its windows of 13 consecutive words (an item with fewer words is one window). Words
are lower-cased runs of ASCII letters, digits and characters beyond ASCII, compared by 64-bit hashes.

All windows of one length are searched together. The search looks at the two words that would end a match:

* the shift table says how far they stand from the end of any window, so impossible positions are skipped,
  usually twelve words at a time;
* where the shift is zero, the windows that end in these two words form a bucket;
* those of the bucket that also begin alike are compared word by word.

Every text is searched whole. Many stretches of text move forward together as numpy arrays.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .blocks import ALPHANUMERIC, LOWER, blocks, hashes, mix, spans

WINDOW = 13
#: Windows searched in one pass over the documents; a larger test set takes several passes.
WINDOWS_AT_ONCE = 500_000
STRETCH = 256
_SLOTS = 16
FOUND = "struct<n_words: bigint, covered: array<int>, items: array<string>>"


def _words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for block in blocks(texts):
        data = LOWER[block.data]
        found = spans(data, block.offsets, ALPHANUMERIC)
        yield block.first, hashes(data, found), found.by_text


@dataclass
class WindowTable:
    """The windows of one length, sorted by their last words."""

    windows: np.ndarray
    ends: np.ndarray
    shift: np.ndarray
    item_from: np.ndarray
    items: np.ndarray

    @classmethod
    def build(cls, windows: np.ndarray, items: np.ndarray) -> WindowTable:
        """``windows``: one row of word hashes each; ``items``: the item number each row comes from."""
        length = windows.shape[1]
        ends = _ending(windows[:, -1], windows[:, -2] if length > 1 else None)
        order = np.lexsort((items, *windows.T[::-1], ends))
        windows, items, ends = windows[order], items[order], ends[order]
        fresh = np.ones(len(windows), bool)
        fresh[1:] = (windows[1:] != windows[:-1]).any(1)
        shift = np.full(1 << _SLOTS, max(1, length - 1), np.int64)
        for last in range(1 if length > 1 else 0, length):
            slots = _slot(_ending(windows[:, last], windows[:, last - 1] if length > 1 else None))
            np.minimum.at(shift, slots, length - 1 - last)
        return cls(windows[fresh], ends[fresh], shift, np.append(np.flatnonzero(fresh), len(items)), items)

    def search(self, words: np.ndarray, by_text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences: the position of the first word and the number of the window."""
        length = self.windows.shape[1]
        first, stop = by_text[:-1] + length - 1, by_text[1:]
        pieces = np.maximum(0, -(-(stop - first) // STRETCH))
        text = np.repeat(np.arange(len(first)), pieces)
        at = first[text] + STRETCH * (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        until = np.minimum(at + STRETCH, stop[text])
        met = []
        while len(at):
            end = _ending(words[at], words[at - 1] if length > 1 else None)
            step = self.shift[_slot(end)]
            here = step == 0
            met.append(np.column_stack([at[here], end[here].view(np.int64)]))
            at = at + np.maximum(step, 1)
            going = at < until
            at, until = at[going], until[going]
        if not met:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        place, end = np.concatenate(met).T
        end = end.view(np.uint64) if end.flags.c_contiguous else np.ascontiguousarray(end).view(np.uint64)
        low, high = np.searchsorted(self.ends, end, "left"), np.searchsorted(self.ends, end, "right")
        out = []
        # The buckets are walked side by side: the first window of each, then the second.
        place, alive = place - length + 1, low < high
        while alive.any():
            place, low, high = place[alive], low[alive], high[alive]
            alike = np.flatnonzero(words[place] == self.windows[low, 0])
            if len(alike):
                same = (words[place[alike][:, None] + np.arange(length)] == self.windows[low[alike]]).all(1)
                out.append(np.column_stack([place[alike][same], low[alike][same]]))
            low = low + 1
            alive = low < high
        return tuple(np.concatenate(out).T) if out else (np.zeros(0, np.int64), np.zeros(0, np.int64))


def _ending(last: np.ndarray, before: np.ndarray | None) -> np.ndarray:
    return last if before is None else mix(last * np.uint64(3) + before)


def _slot(ending: np.ndarray) -> np.ndarray:
    return (ending >> np.uint64(64 - _SLOTS)).astype(np.int64)


def window_tables(texts: list[str], length: int = WINDOW) -> list[WindowTable]:
    """Search tables for the windows of some items; items are numbered by their place in ``texts``."""
    rows: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    for first, words, by_text in _words(pa.array(texts, pa.string())):
        for k, (a, b) in enumerate(zip(by_text[:-1], by_text[1:], strict=True)):
            if b > a:
                size = min(length, b - a)
                windows = np.lib.stride_tricks.sliding_window_view(words[a:b], size)
                rows.setdefault(size, []).append((windows, np.full(len(windows), first + k)))
    return [WindowTable.build(*(np.concatenate(x) for x in zip(*found, strict=True))) for _, found in sorted(rows.items())]


def _in_passes(items: Iterable, length: int, most: int) -> Iterator[tuple[list[str], list[str]]]:
    names, texts, size = [], [], 0
    for row in items:
        more = max(1, len(row["text"]) // 2 - length + 2)
        if texts and size + more > most:
            yield names, texts
            names, texts, size = [], [], 0
        names.append(row["item_id"] or ""), texts.append(row["text"])
        size += more
    if texts:
        yield names, texts


def _searcher(names: list[str], texts: list[str], length: int):
    tables, labels = window_tables(texts, length), np.array(names, object)

    @F.arrow_udf(FOUND)
    def search(arrays: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for documents, before in arrays:
            out = []
            for first, words, by_text in _words(documents):
                n = len(by_text) - 1
                change, pairs = np.zeros(len(words) + 1, np.int64), [np.zeros((0, 2), np.int64)]
                for table in tables:
                    place, window = table.search(words, by_text)
                    np.add.at(change, place, 1)
                    np.add.at(change, place + table.windows.shape[1], -1)
                    count = np.diff(table.item_from)[window]
                    within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                    item = table.items[np.repeat(table.item_from[window], count) + within]
                    text = np.searchsorted(by_text, np.repeat(place, count), "right") - 1
                    pairs.append(np.unique(np.column_stack([text, item]), axis=0))
                hit = np.flatnonzero(np.cumsum(change[:-1]) > 0)
                hit_from = np.searchsorted(hit, by_text)
                found = np.unique(np.concatenate(pairs), axis=0)
                found_from = np.searchsorted(found[:, 0], np.arange(n + 1))
                for k in range(n):
                    covered = hit[hit_from[k] : hit_from[k + 1]] - by_text[k]
                    known = set(labels[found[found_from[k] : found_from[k + 1], 1]])
                    if (earlier := before[first + k].as_py()) is not None:
                        covered = np.union1d(covered, np.array(earlier["covered"], np.int64))
                        known |= set(earlier["items"])
                    out.append({"n_words": int(by_text[k + 1] - by_text[k]), "covered": covered, "items": sorted(known)})
            yield pa.array(out, pa.struct([("n_words", pa.int64()), ("covered", pa.list_(pa.int32())), ("items", pa.list_(pa.string()))]))

    return search


def find_test_passages(
    documents: DataFrame, benchmark: DataFrame, column: str = "benchmark_match",
    length: int = WINDOW, windows_at_once: int = WINDOWS_AT_ONCE,
) -> DataFrame:
    """Add what each document's ``text`` shares with the items (``item_id``, ``text``) of a test set.

    ``column`` gets the number of words, the positions of the words inside any occurrence of a window, and
    the ids (as text, sorted) of the items these windows belong to. Null texts have no words; items without
    words match nothing; items that share an id count once. All other columns are kept.

    The test set is read in blocks of at most ``windows_at_once`` windows. Each block is searched in all
    documents; between blocks the table is written to the shared folder.
    """
    items = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("string"), "text").toLocalIterator()
    passes = _in_passes(items, length, windows_at_once)
    out = documents.withColumn(column, F.lit(None).cast(FOUND))
    out = out.withColumn(column, _searcher(*next(passes, ([], [])), length)("text", column))
    for names, texts in passes:
        out = cut_lineage(out, "benchmark-pass")
        out = out.withColumn(column, _searcher(names, texts, length)("text", column))
    return out


def contamination(match: str = "benchmark_match", percent: int = 5):
    """Whether at least ``percent`` of a document's words lie inside test passages."""
    hit = F.size(F.col(match)["covered"])
    return (hit > 0) & (hit * 100 >= F.col(match)["n_words"] * percent)
