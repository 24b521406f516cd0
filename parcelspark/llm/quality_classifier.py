"""Document quality: gradient-boosted trees over text statistics.

The statistics describe how a text is written (case, symbols, repetition, line and word lengths), not what
it is about. Trees are grown on histograms of binned statistics with numpy, from a bounded sample of
labelled documents, and kept as flat arrays: node i has the children 2i+1 and 2i+2, so a whole batch of
documents descends all trees with a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .blocks import LOWER, NOT_NEWLINE, NOT_SPACE, Block, blocks, hashes, shingles, spans

FEATURES = (
    "log_words", "word_length", "upper", "digits", "marks", "exclamations", "symbols", "bars", "beyond_ascii",
    "spaces", "lines_per_word", "new_words", "new_triples", "new_lines", "sentence_ends", "marked_words",
)
_UPPER, _LETTER, _DIGIT, _MARK, _SYMBOL = (
    np.isin(np.arange(256), list(chars))
    for chars in (range(65, 91), [*range(65, 91), *range(97, 123)], range(48, 58), b"!\"'(),-./:;?[]_`{}~", b"#*$%&|<>@^+=\\")
)
_ENDS = np.isin(np.arange(256), list(b".!?"))


def _new_share(values: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """Per text, the share of its values that are distinct; 1 for a text without values."""
    key = np.sort((values >> np.uint64(18)) | (text.astype(np.uint64) << np.uint64(46)))
    fresh = np.ones(len(key), bool)
    fresh[1:] = key[1:] != key[:-1]
    distinct = np.bincount((key[fresh] >> np.uint64(46)).astype(np.int64), minlength=n)
    total = np.bincount(text, minlength=n)
    return np.where(total > 0, distinct / np.maximum(total, 1), 1.0)


def block_statistics(block: Block) -> np.ndarray:
    """One row of ``FEATURES`` for each text of a block."""
    data, offsets = block.data, block.offsets
    n = len(offsets) - 1
    size = np.maximum(np.diff(offsets), 1)

    def count(table: np.ndarray) -> np.ndarray:
        total = np.zeros(len(data) + 1, np.int32)
        np.cumsum(table[data], out=total[1:])
        return np.diff(total[offsets])

    words = spans(data, offsets, NOT_SPACE)
    lines = spans(data, offsets, NOT_NEWLINE)
    text = words.texts()
    many = np.maximum(np.diff(words.by_text), 1)
    lower = hashes(LOWER[data], words)
    triples, of = shingles(lower, words.by_text, 3)
    letters = np.maximum(count(_LETTER), 1)
    odd_end = np.bincount(text, _SYMBOL[data[words.ends - 1]] | (data[words.ends - 1] == 33), minlength=n)
    return np.column_stack([
        np.log1p(np.diff(words.by_text)),
        np.bincount(text, words.ends - words.starts, minlength=n) / many,
        count(_UPPER) / letters,
        count(_DIGIT) / size,
        count(_MARK) / size,
        count(np.arange(256) == 33) / many,
        count(_SYMBOL) / size,
        count(np.arange(256) == 124) / many,
        count(np.arange(256) > 127) / size,
        1 - np.bincount(text, words.ends - words.starts, minlength=n) / size,
        np.diff(lines.by_text) / many,
        _new_share(lower, text, n),
        _new_share(triples, of, n),
        _new_share(hashes(data, lines), lines.texts(), n),
        count(_ENDS) / many,
        odd_end / many,
    ]).astype(np.float32)


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` for each text; nulls count as empty texts."""
    parts = [block_statistics(b) for b in blocks(texts)]
    return np.concatenate(parts) if parts else np.zeros((0, len(FEATURES)), np.float32)


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees of one depth: ``feature`` and ``cut`` per inner node, ``value`` per leaf."""

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray
    base: float

    def margin(self, x: np.ndarray) -> np.ndarray:
        rows, inner = np.arange(len(x)), self.feature.shape[1]
        out = np.full(len(x), self.base)
        for feature, cut, value in zip(self.feature, self.cut, self.value, strict=True):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            out += value[node - inner]
        return out

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.margin(x)))


def fit_trees(
    x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 64, smooth: float = 2.0
) -> BoostedTrees:
    """Boost trees on the logistic loss; every split is searched on histograms of ``bins`` quantile bins."""
    n, wide = x.shape
    edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, bins + 1)[1:-1])) if n else np.zeros(1) for j in range(wide)]
    binned = np.column_stack([np.searchsorted(e, x[:, j], "left") for j, e in enumerate(edges)])
    share = (y.sum() + 0.5) / (n + 1)
    base = float(np.log(share / (1 - share)))
    margin, inner = np.full(n, base), 2**depth - 1
    features, cuts, values = [], [], []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-margin))
        slope, bend = y - p, p * (1 - p)
        node, feature, cut = np.zeros(n, np.int64), np.zeros(inner, np.int64), np.full(inner, np.inf)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            best = np.zeros(count)
            for j in range(wide):
                key = (node - first) * bins + binned[:, j]
                g = np.bincount(key, slope, count * bins).reshape(count, bins).cumsum(1)
                h = np.bincount(key, bend, count * bins).reshape(count, bins).cumsum(1)
                gain = g**2 / (h + smooth) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + smooth) - g[:, -1:] ** 2 / (h[:, -1:] + smooth)
                gain = gain[:, : len(edges[j])]
                at = gain.argmax(1)
                better = gain[np.arange(count), at] > best + 1e-9
                best = np.where(better, gain[np.arange(count), at], best)
                feature[first : first + count][better] = j
                cut[first : first + count][better] = edges[j][at[better]]
            node = 2 * node + 1 + (x[np.arange(n), feature[node]] > cut[node])
        leaf = node - inner
        value = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + smooth)
        margin += value[leaf]
        features.append(feature), cuts.append(cut), values.append(value)
    return BoostedTrees(np.array(features), np.array(cuts), np.array(values), base)


def train(texts: DataFrame) -> BoostedTrees:
    """Fit on the columns ``text`` and ``label`` (0 or 1) of a bounded number of rows.

    Executors compute the statistics; only those reach the driver. The rows are put in a fixed order, so the
    same sample gives the same trees.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pd.DataFrame(statistics(batch["text"]), columns=list(FEATURES))
            table["label"] = batch["label"].to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_pandas(table, preserve_index=False)

    schema = ", ".join(f"{name} float" for name in FEATURES) + ", label int"
    rows = texts.select("text", "label").mapInArrow(measure, schema).toPandas().sort_values([*FEATURES, "label"])
    return fit_trees(rows[list(FEATURES)].to_numpy(np.float32), rows["label"].to_numpy(float))


def quality_score(text: str | Column, model: BoostedTrees) -> Column:
    """The probability (0 to 1) that a text is of good quality; null and empty texts get a score too."""

    @F.arrow_udf("double")
    def score(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays:
            yield pa.array(model.probability(statistics(texts)), pa.float64())

    return score(text)
