"""Periodic runs: stretches of a text in which the same words come round again and again.

A run is a stretch of consecutive words that repeats with some smallest period, at least twice and over at least
twelve words, and that neither neighbouring word continues. Runs come from loops in generated text and from pages
pasted over and over.

A word of a run stands in it at least twice. So a word that occurs only once in a stretch of text belongs to no run
inside that stretch and splits it in two, where more words become rare. Ordinary prose falls apart this way within
a few rounds. What is left is compared with itself at every lag: a run with period q makes so many words in a row
equal to those q further on that it is enough to look at a few places for each lag, about n log n for n words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: The shortest run, in words.
MIN_WORDS = 12
#: Places compared at once.
_CHUNK = 1 << 20
_PRIMES = np.array([[2147483647], [2147483629]])
_BASES = np.array([[911382323], [972663749]])

RUNS_TYPE = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"


def dense_stretches(words: np.ndarray) -> list[tuple[int, int]]:
    """The (start, end) of stretches in which hardly any word occurs only once; all runs lie inside them.

    The splitting ends with a round that takes away less than a hundredth of the words.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    again = np.flatnonzero(words[order[1:]] == words[order[:-1]])
    before, after = np.full(n, -1), np.full(n, n)
    before[order[again + 1]] = order[again]
    after[order[again]] = order[again + 1]
    starts, ends = np.array([0]), np.array([n])
    while True:
        sizes = ends - starts
        offsets = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(starts - offsets, sizes)
        rest = at[(before[at] >= np.repeat(starts, sizes)) | (after[at] < np.repeat(ends, sizes))]
        if not len(rest):
            return []
        gaps = np.flatnonzero(np.diff(rest) > 1)
        starts, ends = rest[np.r_[0, gaps + 1]], rest[np.r_[gaps, len(rest) - 1]] + 1
        enough = ends - starts >= MIN_WORDS
        starts, ends = starts[enough], ends[enough]
        if len(at) - (ends - starts).sum() <= len(at) // 100:
            return list(zip(starts.tolist(), ends.tolist(), strict=True))


class _Repeats:
    """Tells whether words come again at a lag, by polynomial hashes modulo two primes."""

    def __init__(self, words: np.ndarray):
        powers, n = np.ones((2, 1), np.int64), len(words)
        step = _BASES
        while powers.shape[1] <= n:
            powers = np.concatenate([powers, powers * step % _PRIMES], axis=1)
            step = step * step % _PRIMES
        self._powers = powers
        self._sums = np.zeros((2, n + 1), np.int64)
        np.cumsum((words + 1) % _PRIMES * powers[:, :n] % _PRIMES, axis=1, out=self._sums[:, 1:])
        self._sums %= _PRIMES

    def __call__(self, at: np.ndarray, lag: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Whether the ``size`` words from ``at`` equal those ``lag`` words further on."""
        sums = self._sums
        here, there = sums[:, at + size] - sums[:, at], sums[:, at + lag + size] - sums[:, at + lag]
        return ((here % _PRIMES * self._powers[:, lag] - there) % _PRIMES == 0).all(axis=0)


def _meetings(words: np.ndarray, repeats: _Repeats) -> tuple[np.ndarray, np.ndarray]:
    """(place, lag) of at least one repetition inside every run."""
    n = len(words)
    lags = np.arange(1, n // 2 + 1)
    least = np.maximum(lags, MIN_WORDS - lags)  # words in a row that a run with this period repeats
    sizes = least // 2 + 1
    steps = least - sizes + 1
    counts = (n - lags - sizes) // steps + 1
    found = []
    ends = np.cumsum(counts)
    cuts = np.unique(np.r_[0, np.searchsorted(ends, np.arange(_CHUNK, ends[-1], _CHUNK)), len(lags)])
    for low, high in pairwise(cuts.tolist()):
        count = counts[low:high]
        k = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        lag, size, step = (np.repeat(x[low:high], count) for x in (lags, sizes, steps))
        at = k * step
        hit = np.flatnonzero(words[at] == words[at + lag])
        hit = hit[repeats(at[hit], lag[hit], size[hit])]
        # Neighbouring places of one lag overlap, so they show the same repetition.
        first = np.ones(len(hit), bool)
        first[1:] = (np.diff(hit) > 1) | (np.diff(lag[hit]) > 0)
        found.append((at[hit[first]], lag[hit[first]]))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _scan(words: np.ndarray) -> np.ndarray:
    """All runs within some words, as rows (start, length, period)."""
    repeats = _Repeats(words)
    at, lag = _meetings(words, repeats)
    back, ahead = np.zeros_like(at), np.zeros_like(at)
    for bit in reversed(range(len(words).bit_length())):
        more = ahead + (1 << bit)
        ok = np.flatnonzero(at + lag + more <= len(words))
        ok = ok[repeats(at[ok], lag[ok], more[ok])]
        ahead[ok] = more[ok]
        more = back + (1 << bit)
        ok = np.flatnonzero(more <= at)
        ok = ok[repeats(at[ok] - more[ok], lag[ok], more[ok])]
        back[ok] = more[ok]
    start, length = at - back, back + ahead + lag
    runs = np.stack([start, length, lag], axis=1)[length >= np.maximum(MIN_WORDS, 2 * lag)]
    # A stretch also repeats at multiples of its period: the smallest one counts.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.ones(len(runs), bool)
    first[1:] = (np.diff(runs[:, :2], axis=0) != 0).any(axis=1)
    return runs[first]


def find_runs(words: list) -> np.ndarray:
    """The runs of a list of words as rows (start, length, period), by start and then period."""
    if len(words) < MIN_WORDS:
        return np.zeros((0, 3), np.int64)
    numbers: dict = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    runs = [_scan(ids[start:end]) + [start, 0, 0] for start, end in dense_stretches(ids)]
    runs = np.concatenate([np.zeros((0, 3), np.int64), *runs])
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse(words: list, runs: np.ndarray) -> list:
    """The words without those that a run repeats: each run keeps its first period."""
    if not len(runs):
        return words
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def periodic_runs(text: str | Column) -> Column:
    """The runs of each text, and the text without their repetitions, its words joined by single spaces.

    Words are separated by ASCII white space. Null and empty texts have no runs and an empty text left. Texts of any
    length are compared as a whole; memory grows in proportion to the longest one.
    """

    @F.arrow_udf(RUNS_TYPE)
    def run(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays:
            found, left = [], []
            for value in texts.cast(pa.large_binary()):
                words = (value.as_py() or b"").split()
                runs = find_runs(words)
                found.append(runs)
                left.append(b" ".join(collapse(words, runs)))
            ends = np.cumsum([0, *map(len, found)])
            flat = np.concatenate([np.zeros((0, 3), np.int64), *found])
            rows = pa.StructArray.from_arrays([pa.array(flat[:, i]) for i in range(3)], ["start", "length", "period"])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)
            yield pa.StructArray.from_arrays([lists, pa.array(left, pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    return run(text)
