"""Vectorised access to the words of many texts at once.

Python stages receive texts as Arrow arrays. The helpers here view such an array as one byte buffer, find
the words of all its texts with byte tables and hash them with prefix sums, so no text is walked character
by character. Texts are never cut: a text longer than the block size gets a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19
BLOCK_ROWS = 1 << 16
_BASE = 0x9E3779B97F4A7C15 | 1


def _table(wanted: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(wanted)] = True
    return out


LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Everything but the white space bytes 9-13 and 32.
NOT_SPACE = ~_table(bytes([*range(9, 14), 32]))
#: Lower-case letters, digits and all characters beyond ASCII.
ALPHANUMERIC = _table(bytes([*range(48, 58), *range(97, 123), *range(128, 256)]))
NOT_NEWLINE = ~_table(b"\n")


class Block(NamedTuple):
    """Some consecutive texts: text i is ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Spans(NamedTuple):
    """Runs of bytes; text i holds the runs ``by_text[i]`` to ``by_text[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    by_text: np.ndarray

    def texts(self) -> np.ndarray:
        """For each run, the number of its text within the block."""
        return np.repeat(np.arange(len(self.by_text) - 1), np.diff(self.by_text))


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Blocks of about ``size`` bytes over whole texts; a null text counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        end = int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1
        end = min(max(end, at + 1), at + BLOCK_ROWS, len(texts))
        yield Block(at, data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at])
        at = end


def spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> Spans:
    """Maximal runs of bytes that the table ``inside`` accepts; runs never cross texts."""
    member = inside[data]
    fresh, last = member.copy(), member.copy()
    fresh[1:] &= ~member[:-1]
    last[:-1] &= ~member[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    fresh[edges] = member[edges]
    last[edges - 1] = member[edges - 1]
    starts = np.flatnonzero(fresh)
    return Spans(starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(1 << bits, base, np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def _hash_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    up, down = _powers(max(20, int(len(data)).bit_length()))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=total[1:])
    return total, down


def grams(data: np.ndarray, size: int) -> np.ndarray:
    """The hash of every ``size`` consecutive bytes."""
    total, down = _hash_sums(data)
    return mix((total[size:] - total[:-size]) * down[: len(total) - size])


def hashes(data: np.ndarray, runs: Spans) -> np.ndarray:
    """A 64-bit hash of the bytes of each run, the same wherever the run stands."""
    total, down = _hash_sums(data)
    return mix((total[runs.ends] - total[runs.starts]) * down[runs.starts])


def shingles(words: np.ndarray, by_text: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within a text, and the text of each.

    A text with fewer words, but not none, gives one run of all its words.
    """
    counts = np.diff(by_text)
    text = np.repeat(np.arange(len(counts)), counts)
    left = by_text[1:][text] - np.arange(len(text))
    out = np.full(len(text), width, np.uint64)
    for k in range(width):
        out = mix(out * np.uint64(_BASE) + np.where(left > k, np.pad(words[k:], (0, min(k, len(words)))), np.uint64(0)))
    first = np.arange(len(text)) == by_text[:-1][text]
    keep = (left >= width) | (first & (counts[text] < width))
    return out[keep], text[keep]
