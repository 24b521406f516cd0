"""Encode and decode texts with a SentencePiece vocabulary of the merge type (BPE).

Merging always joins the neighbouring pieces whose union ranks highest. The same tokens are found without
merging whole texts: a sequence of tokens is the result of merging exactly if every two neighbours stay apart
when their joined text is merged again. So the encoder walks forward, taking the longest token that an
Aho-Corasick automaton finds at each position, falls back to shorter tokens while the pair with the previous
token does not hold, and steps back where no token fits. A bit field remembers positions that led nowhere, so
none is tried twice.

No token of such a vocabulary holds a space after another character, so a text is encoded word by word, each
word with the spaces before it, and frequent words are remembered.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Words remembered at once, in each of two generations, and pairs of tokens. Every worker has its own, about 100 MB.
REMEMBERED = 120_000
REMEMBERED_PAIRS = 300_000


class PieceCodec:
    """A vocabulary of text pieces with scores, and one token per byte for all other characters."""

    def __init__(self, pieces: dict[str, tuple[int, float]], byte_ids: list[int]):
        self.pieces, self.byte_ids = pieces, byte_ids

    @classmethod
    def load(cls, model_file: str) -> PieceCodec:
        """Read the vocabulary of a SentencePiece BPE model with byte fallback and no normalisation."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces, byte_ids = {}, [0] * 256
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                byte_ids[int(piece[3:5], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                pieces[piece] = (i, model.get_score(i))
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in pieces):
            raise ValueError("the vocabulary has pieces that cross words")
        if not all(c in pieces for piece in pieces for c in piece):
            raise ValueError("the vocabulary has pieces with characters that are no pieces themselves")
        return cls(pieces, byte_ids)

    def __reduce__(self):
        return _restored, (self._mark, tuple(self.pieces.items()), tuple(self.byte_ids))

    @cached_property
    def _mark(self) -> str:
        return hashlib.sha256(repr((self.pieces, self.byte_ids)).encode()).hexdigest()

    def merge(self, text: str) -> list[str]:
        """Plain merging: join the best-scored pair, the leftmost of equals, until none is left."""
        parts, pieces = list(text), self.pieces
        while True:
            best, at = None, -1
            for k in range(len(parts) - 1):
                known = pieces.get(parts[k] + parts[k + 1])
                if known and (best is None or known[1] > best):
                    best, at = known[1], k
            if at < 0:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    @cached_property
    def _automaton(self):
        """Finds all tokens that merging can produce."""
        found = ahocorasick.Automaton()
        for piece in self.pieces:
            if len(piece) == 1 or self.merge(piece) == [piece]:
                found.add_word(piece, piece)
        found.make_automaton()
        return found

    @cached_property
    def _shorter(self) -> dict[str, str | None]:
        """For each token, the longest token that it starts with."""
        tokens = set(self._automaton)
        return {t: next((t[:n] for n in range(len(t) - 1, 0, -1) if t[:n] in tokens), None) for t in tokens}

    @cached_property
    def _together(self) -> dict[tuple[str, str], bool]:
        return {}

    def _hold(self, left: str, right: str) -> bool:
        """Whether two neighbouring tokens stay as they are when their text is merged again."""
        if len(self._together) > REMEMBERED_PAIRS:
            self._together.clear()
        known = self._together[left, right] = self.merge(left + right) == [left, right]
        return known

    def _encode_known(self, text: str) -> list[str]:
        # As every character is a token, the first match from a position starts there and is its longest.
        longest, shorter, known = self._automaton.iter_long, self._shorter, self._together
        out: list[str] = []
        at, dead, size, last = 0, 0, len(text), None
        token = next(longest(text))[1]
        while True:
            while token is not None:
                end = at + len(token)
                if not (dead and dead >> end & 1):
                    if last is None:
                        break
                    fits = known.get((last, token))
                    if self._hold(last, token) if fits is None else fits:
                        break
                token = shorter[token]
            if token is not None:
                out.append(token)
                if end == size:
                    return out
                at, last = end, token
                token = next(longest(text, at))[1]
            else:
                dead |= 1 << at
                token = out.pop()
                at -= len(token)
                last = out[-1] if out else None

    @cached_property
    def _characters(self) -> set[str]:
        return {piece for piece in self.pieces if len(piece) == 1}

    def _encode_word(self, word: str) -> array:
        known = self._characters
        if known.issuperset(word):
            return array("i", [self.pieces[t][0] for t in self._encode_known(word)])
        ids, run = [], ""
        for c in [*word, ""]:
            if c in known:
                run += c
                continue
            ids += [self.pieces[t][0] for t in self._encode_known(run)] if run else []
            ids += [self.byte_ids[b] for b in c.encode()]
            run = ""
        return array("i", ids)

    @cached_property
    def _remembered(self) -> list[dict[str, array]]:
        return [{}, {}]

    def encode(self, text: str | None) -> list[int]:
        """The token ids of a text. A null or empty text has none."""
        return self.encode_compact(text).tolist()

    def encode_compact(self, text: str | None) -> array:
        """The token ids of a text as a compact array."""
        ids = array("i")
        if not text:
            return ids
        young, old = self._remembered
        for word in _WORDS.findall(SPACE + text.replace(" ", SPACE)):
            found = young.get(word)
            if found is None:
                found = old.get(word)
                if found is None:
                    found = self._encode_word(word)
                if len(word) < 40:
                    if len(young) >= REMEMBERED:
                        young, old = {}, young
                        self._remembered[:] = young, old
                    young[word] = found
            ids += found
        return ids

    @cached_property
    def _bytes_of(self) -> list[bytes]:
        out = [b""] * (1 + max([*self.byte_ids, *(i for i, _ in self.pieces.values())]))
        for piece, (i, _) in self.pieces.items():
            out[i] = piece.replace(SPACE, " ").encode()
        for b, i in enumerate(self.byte_ids):
            out[i] = bytes([b])
        return out

    def decode(self, ids: list[int]) -> str:
        """The text of some tokens, without the space that encoding puts in front."""
        out = b"".join(map(self._bytes_of.__getitem__, ids))
        return out[out[:1] == b" " :].decode("utf-8", "replace")


_IN_PROCESS: dict[str, PieceCodec] = {}


def _restored(mark: str, pieces: tuple, byte_ids: tuple) -> PieceCodec:
    """One codec per vocabulary and process, so that what it remembers serves all tasks of a worker."""
    if mark not in _IN_PROCESS:
        _IN_PROCESS.clear()
        _IN_PROCESS[mark] = PieceCodec(dict(pieces), list(byte_ids))
    return _IN_PROCESS[mark]


def encode_column(text: str | Column, codec: PieceCodec) -> Column:
    """Token ids of each text, as an array of int."""

    @F.arrow_udf("array<int>")
    def encode(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays:
            yield _lists(codec.encode_compact(t.as_py()) for t in texts)

    return encode(text)


def _lists(rows: Iterator[array]) -> pa.Array:
    ids, ends = array("i"), [0]
    for row in rows:
        ids += row
        ends.append(len(ids))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.array(ids, np.int32)))


def decode_column(ids: str | Column, codec: PieceCodec) -> Column:
    """The text of each array of token ids; a null array gives an empty text."""

    @F.arrow_udf("string")
    def decode(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in arrays:
            yield pa.array([codec.decode(x.values.to_numpy().tolist() if x.is_valid else []) for x in lists], pa.string())

    return decode(ids)
