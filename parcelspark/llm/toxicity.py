"""Toxicity: a convolutional text classifier over hashed words, trained in numpy.

Each lower-cased word, and its first four and five bytes as stand-ins for its stem, fall into buckets of an
embedding table; a word's embedding is the sum of the three, so inflected forms share what is learned. Filters
of one to three words slide over the whole text, the largest response of each filter is kept, and a logistic layer turns these maxima into a
probability. Because a filter is a sum of one product per word position, the products are tabulated per
bucket once and scoring is table lookups and additions.

Languages differ in how far toxic and other texts lie apart, so the decision threshold is calibrated per
language. The language is recognised from the frequent short words of the text itself. Scores are rescaled
so that every language's threshold becomes the same published value, ``THRESHOLD``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .blocks import ALPHANUMERIC, LOWER, Block, Spans, blocks, hashes, mix, spans

THRESHOLD = 0.7
BITS = 16
WIDTHS = (1, 2, 3)
STEMS = (4, 5)
#: Frequent function words by which a text's language is recognised.
FUNCTION_WORDS = {
    "en": "the of and to in is that for it was with on as be by",
    "de": "der die und das von den zu mit ist des im auf ein nicht",
    "fr": "le la les des et un une du est que dans qui pour sur",
    "es": "el los las y una por con para del se no su lo como",
}


def _word_hashes(words: list[str]) -> np.ndarray:
    block = next(blocks(pa.array(words)))
    return hashes(block.data, Spans(block.offsets[:-1], block.offsets[1:], np.arange(len(words) + 1)))


_KNOWN = {name: np.sort(_word_hashes(words.split())) for name, words in FUNCTION_WORDS.items()}


def block_words(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets (word x 3), the word range of each text, and each text's language (0 if no known word occurs)."""
    data = LOWER[block.data]
    found = spans(data, block.offsets, ALPHANUMERIC)
    value, text, n = hashes(data, found), found.texts(), len(block.offsets) - 1
    votes = [np.full(n, 0.5)]
    for known in _KNOWN.values():
        hit = known[np.searchsorted(known, value).clip(max=len(known) - 1)] == value
        votes.append(np.bincount(text, hit, minlength=n))
    parts = [value]
    for size in STEMS:
        stem = hashes(data, found._replace(ends=np.minimum(found.starts + size, found.ends)))
        parts.append(mix(stem + np.uint64(size)))
    return (np.column_stack(parts) >> np.uint64(64 - BITS)).astype(np.int32), found.by_text, np.argmax(votes, 0)


def _looked_up(table: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    total = table[buckets[:, 0]]
    for k in range(1, buckets.shape[1]):
        total += table[buckets[:, k]]
    return total


@dataclass
class ConvolutionalModel:
    """``embed``: bucket x size; ``filters``: per width, an array of width x size x count."""

    embed: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    weight: np.ndarray
    offset: float
    thresholds: np.ndarray

    def __post_init__(self):
        self.products = None

    def tabulate(self) -> None:
        """Multiply every bucket's embedding with every filter position once."""
        self.products = [[(self.embed @ part).astype(np.float32) for part in one] for one in self.filters]

    def pooled(self, buckets: np.ndarray, by_text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per text, each filter's largest response and the word position it came from (-1: no words)."""
        count = self.filters[0].shape[2]
        n, some = len(by_text) - 1, np.diff(by_text) > 0
        value = np.zeros((n, count * len(self.filters)), np.float32)
        at = np.full(value.shape, -1)
        if not len(buckets):
            return value, at
        left = np.repeat(by_text[1:], np.diff(by_text)) - np.arange(len(buckets))
        first = by_text[:-1][some]
        for k, parts in enumerate(self.products):
            total = _looked_up(parts[0], buckets)
            for step in range(1, len(parts)):
                total[:-step] += np.where((left > step)[:-step, None], _looked_up(parts[step], buckets[step:]), 0)
            top = np.maximum.reduceat(total, first, axis=0)
            columns = slice(k * count, (k + 1) * count)
            value[some, columns] = top
            if self.training:
                equal = total == np.repeat(top, np.diff(by_text)[some], axis=0)
                place = np.where(equal, np.arange(len(buckets))[:, None], len(buckets))
                at[some, columns] = np.minimum.reduceat(place, first, axis=0)
        return value, at

    training = False

    def probability(self, buckets: np.ndarray, by_text: np.ndarray) -> np.ndarray:
        value, _ = self.pooled(buckets, by_text)
        return 1 / (1 + np.exp(-(np.maximum(value + self.bias, 0) @ self.weight + self.offset)))

    def score(self, probability: np.ndarray, language: np.ndarray) -> np.ndarray:
        """Move the threshold of each text's language to ``THRESHOLD``, keeping the order within it."""
        cut = self.thresholds[language]
        low = probability / cut * THRESHOLD
        return np.where(probability < cut, low, 1 - (1 - probability) / (1 - cut) * (1 - THRESHOLD))


def _select(buckets: np.ndarray, by_text: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of some texts, put one after another."""
    size = np.diff(by_text)[rows]
    ends = np.cumsum(size)
    within = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - size, size)
    return buckets[np.repeat(by_text[rows], size) + within], np.concatenate([[0], ends])


def fit(
    buckets: np.ndarray, by_text: np.ndarray, language: np.ndarray, y: np.ndarray,
    size: int = 4, count: int = 4, epochs: int = 12, batch: int = 64, rate: float = 0.05, seed: int = 7,
) -> ConvolutionalModel:
    """Train by Adagrad on the logistic loss.

    Embeddings start from each bucket's smoothed log-odds of occurring in a toxic text, so that rare toxic
    words count from the first step; buckets met in few texts start nearer to zero.
    """
    rng, n = np.random.default_rng(seed), len(y)
    toxic, seen = np.zeros(1 << BITS), np.zeros(1 << BITS)
    for start, stop, label in zip(by_text[:-1], by_text[1:], y, strict=True):
        own = np.unique(buckets[start:stop])
        seen[own] += 1
        toxic[own] += label
    share = (y.sum() + 1) / (n + 2)
    odds = np.log((toxic + share) / (seen - toxic + 1 - share)) - np.log(share / (1 - share))
    odds *= np.minimum(seen, 4) / 4
    embed = rng.normal(0, 0.05, (1 << BITS, size))
    embed[:, 0] = odds / 3
    filters = [rng.normal(0, 0.1, (width, size, count)) for width in WIDTHS]
    for one in filters:
        one[:, 0, :] += 1 / len(one)
    wide = count * len(WIDTHS)
    model = ConvolutionalModel(embed, filters, np.zeros(wide), np.full(wide, 1 / wide), np.log(share / (1 - share)), np.full(len(FUNCTION_WORDS) + 1, 0.5))
    model.training = True
    sums = {k: np.full(np.shape(v), 1e-3) for k, v in {"embed": embed, "bias": model.bias, "weight": model.weight, "offset": 0.0}.items()}
    filter_sums = [np.full(one.shape, 1e-3) for one in filters]

    def step(value, slope, total):
        total += slope**2
        value -= rate * slope / np.sqrt(total)

    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(n), max(1, n // batch)):
            if not len(rows):
                continue
            words, bounds = _select(buckets, by_text, rows)
            model.tabulate()
            value, at = model.pooled(words, bounds)
            active = np.maximum(value + model.bias, 0)
            p = 1 / (1 + np.exp(-(active @ model.weight + model.offset)))
            slope = (p - y[rows]) / len(rows)
            back = slope[:, None] * model.weight * (value + model.bias > 0) * (at >= 0)
            row_ends = np.broadcast_to(bounds[1:, None], at.shape)
            changed, slopes = [], []
            for k, one in enumerate(filters):
                columns = slice(k * count, (k + 1) * count)
                change = np.zeros_like(one)
                for place in range(len(one)):
                    there = (at[:, columns] >= 0) & (at[:, columns] + place < row_ends[:, columns])
                    doc, column = np.nonzero(there)
                    near = words[at[:, columns][there] + place]
                    force = back[:, columns][there]
                    np.add.at(change[place].T, column, force[:, None] * embed[near].sum(1))
                    changed.append(near.ravel()), slopes.append(np.repeat(force[:, None] * one[place].T[column], near.shape[1], 0))
                step(one, change, filter_sums[k])
            near, where = np.unique(np.concatenate(changed), return_inverse=True)
            total = np.zeros((len(near), size))
            np.add.at(total, where, np.concatenate(slopes))
            sums["embed"][near] += total**2
            embed[near] -= 0.2 * rate * total / np.sqrt(sums["embed"][near])
            step(model.weight, slope @ active, sums["weight"])
            step(model.bias, back.sum(0), sums["bias"])
            sums["offset"] += slope.sum() ** 2
            model.offset -= rate * slope.sum() / np.sqrt(sums["offset"])
    model.training = False
    model.tabulate()
    p = np.concatenate([model.probability(*_select(buckets, by_text, rows)) for rows in np.array_split(np.arange(n), n // 500 + 1)])
    model.thresholds = calibrate(p, y, language)
    return model


def calibrate(p: np.ndarray, y: np.ndarray, language: np.ndarray, least: int = 20) -> np.ndarray:
    """Per language the threshold with the fewest errors, in the middle of the gap it lies in.

    A language with fewer than ``least`` texts of either class takes the threshold of all texts.
    """

    def best(rows: np.ndarray) -> float:
        order = np.argsort(p[rows], kind="stable")
        value, label = p[rows][order], y[rows][order]
        errors = np.concatenate([[0], np.cumsum(label)]) + np.concatenate([np.cumsum((1 - label)[::-1])[::-1], [0]])
        edges = np.concatenate([[0.0], value, [1.0]])
        open_ = np.concatenate([[True], value[1:] > value[:-1], [True]]) if len(value) else np.array([True])
        at = np.argmin(np.where(open_, errors, np.inf))
        return float(np.clip((edges[at] + edges[at + 1]) / 2, 0.05, 0.95))

    common = best(np.arange(len(p)))
    out = np.full(len(FUNCTION_WORDS) + 1, common)
    for k in range(len(out)):
        rows = np.flatnonzero(language == k)
        if min(y[rows].sum(), (1 - y[rows]).sum()) >= least:
            out[k] = best(rows)
    return out


def train(texts: DataFrame) -> ConvolutionalModel:
    """Fit on the columns ``doc_id``, ``text`` and ``label`` (0 or 1) of a bounded number of rows.

    Executors turn the texts into word buckets; the driver trains on those, in the order of the ids.
    """

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                buckets, by_text, language = block_words(block)
                rows = slice(block.first, block.first + len(language))
                packed = [x.astype(np.uint16).tobytes() for x in np.split(buckets, by_text[1:-1])]
                yield pa.record_batch(
                    [batch["doc_id"][rows], batch["label"][rows], pa.array(language, pa.int32()), pa.array(packed, pa.binary())],
                    ["doc_id", "label", "language", "buckets"],
                )

    table = texts.select("doc_id", "text", "label").mapInArrow(words, "doc_id bigint, label int, language int, buckets binary").toArrow()
    table = table.sort_by([("doc_id", "ascending"), ("label", "ascending")])
    texts = [np.frombuffer(x.as_buffer(), np.uint16).reshape(-1, 1 + len(STEMS)) for x in table["buckets"]]
    by_text = np.cumsum([0, *map(len, texts)])
    buckets = np.concatenate(texts) if texts else np.zeros((0, 1 + len(STEMS)), np.uint16)
    return fit(buckets, by_text, table["language"].to_numpy(), table["label"].to_numpy().astype(float))


def toxicity_score(text: str | Column, model: ConvolutionalModel) -> Column:
    """How likely a text is toxic (0 to 1); ``THRESHOLD`` or more means toxic. Null texts count as empty."""
    ready = replace(model, embed=model.embed[:0])
    ready.products = model.products

    @F.arrow_udf("double")
    def score(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays:
            out = [np.zeros(0)]
            for block in blocks(texts):
                buckets, by_text, language = block_words(block)
                out.append(ready.score(ready.probability(buckets, by_text), language))
            yield pa.array(np.concatenate(out), pa.float64())

    return score(text)
