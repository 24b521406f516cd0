"""Format conversations for training as prefix trees.

Conversations that begin with the same turns share them: each shared turn is written once. A pack is one
training sequence. It holds the turns of a tree depth first and says for every turn

* ``position``: the position id of its first character, counted along its own conversation, and
* ``attends``: the stretches of the pack that hold the turns before it, which are all it may attend to.

Conversations are sorted by their turns, so those that share a beginning stand together, and packs are filled
while reading in that order. A beginning that very many conversations share is written once in each of several
packs; no group of conversations has to fit in memory, only one conversation and one pack.

A turn reads ``### role: text</turn>`` and a line break. Inside texts and roles, a backslash goes before anything
that could be taken for such a mark, so that formatted text can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PACK_CHARS = 32_768
_MARK = re.compile(r"\\|(?<=#)#|(?<=<)/")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(r"### ((?:[^\\:]|\\.)*): (.*?)</turn>\n", re.DOTALL)
_STRETCH = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_NODE = pa.struct([
    ("start", pa.int32()), ("end", pa.int32()), ("parent", pa.int32()), ("position", pa.int32()),
    ("attends", pa.list_(_STRETCH)), ("loss", _STRETCH),
])
PACKS = (
    "text string, turns array<struct<start: int, end: int, parent: int, position: int, "
    "attends: array<struct<start: int, end: int>>, loss: struct<start: int, end: int>>>, "
    "conversations array<struct<conv_id: bigint, last: int>>"
)
_PACK_SCHEMA = pa.schema([
    ("text", pa.string()), ("turns", pa.list_(_NODE)),
    ("conversations", pa.list_(pa.struct([("conv_id", pa.int64()), ("last", pa.int32())]))),
])
DIGESTS = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def escape(text: str) -> str:
    return _MARK.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """A formatted turn, and where its text starts and ends in it."""
    head = f"### {escape(role).replace(':', chr(92) + ':')}: "
    body = escape(text)
    return f"{head}{body}</turn>\n", len(head), len(head) + len(body)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs of formatted turns."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


class Pack:
    """One training sequence under construction."""

    def __init__(self):
        self.parts, self.size, self.turns, self.conversations = [], 0, [], []
        self.open: list[tuple[tuple[str, str], int]] = []

    def shared(self, turns: list[tuple[str, str]]) -> int:
        """How many turns at the start are those of the conversation before."""
        n = 0
        while n < min(len(turns), len(self.open)) and self.open[n][0] == turns[n]:
            n += 1
        return n

    def add(self, conv_id: int | None, turns: list[tuple[str, str]]) -> None:
        del self.open[self.shared(turns) :]
        for turn in turns[len(self.open) :]:
            text, begin, end = format_turn(*turn)
            parent = self.open[-1][1] if self.open else -1
            above = self.turns[parent] if self.open else None
            attends = [dict(x) for x in above["attends"]] if above else []
            if above and attends and attends[-1]["end"] == above["start"]:
                attends[-1]["end"] = above["end"]
            elif above:
                attends.append({"start": above["start"], "end": above["end"]})
            loss = {"start": self.size + begin, "end": self.size + end} if turn[0] == "assistant" else None
            position = above["position"] + above["end"] - above["start"] if above else 0
            self.turns.append({"start": self.size, "end": self.size + len(text), "parent": parent, "position": position, "attends": attends, "loss": loss})
            self.open.append((turn, len(self.turns) - 1))
            self.parts.append(text)
            self.size += len(text)
        self.conversations.append({"conv_id": conv_id, "last": self.open[-1][1]})

    def row(self) -> dict:
        return {"text": "".join(self.parts), "turns": self.turns, "conversations": self.conversations}


def pack_conversations(conversations: DataFrame, pack_chars: int = PACK_CHARS) -> DataFrame:
    """Packs (``PACKS``) from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are ordered by ``turn``, then role and text; repeated rows are repeated turns. A null role or text is
    empty. Rows without a ``conv_id`` form one conversation. Other columns are ignored. A pack ends before the
    conversation that would take it beyond ``pack_chars`` characters; a longer conversation gets its own.
    """
    turn = F.struct("turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    whole = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    path = F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"]))
    ordered = whole.select("conv_id", "turns", path.alias("path")).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = Pack()
        for batch in batches:
            for conv_id, turns in zip(batch["conv_id"], batch["turns"], strict=True):
                turns = [(t["role"], t["text"]) for t in turns.as_py()]
                more = sum(len(text) for _, text in turns[pack.shared(turns) :])
                if pack.conversations and (pack.size + more > pack_chars or len(pack.conversations) >= pack_chars // 16):
                    yield pa.RecordBatch.from_pylist([pack.row()], _PACK_SCHEMA)
                    pack = Pack()
                pack.add(conv_id.as_py(), turns)
        if pack.conversations:
            yield pa.RecordBatch.from_pylist([pack.row()], _PACK_SCHEMA)

    return ordered.select("conv_id", "turns").mapInArrow(fill, PACKS)


def digest_packs(packs: DataFrame) -> DataFrame:
    """Read every conversation back from its pack (``DIGESTS``).

    The formatted text is put together from the stretches that the last turn attends to and that turn itself;
    the loss text is what the loss spans of these turns cover.
    """

    def sha(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def read(pack: dict) -> Iterator[dict]:
        text, nodes, known = pack["text"], pack["turns"], {}
        for conversation in pack["conversations"]:
            last = conversation["last"]
            if last not in known:
                stretches = [*nodes[last]["attends"], nodes[last]]
                formatted = "".join(text[x["start"] : x["end"]] for x in stretches)
                turns, loss, at = parse_turns(formatted), [], last
                while at >= 0:
                    if (span := nodes[at]["loss"]) is not None:
                        loss.append(unescape(text[span["start"] : span["end"]]))
                    at = nodes[at]["parent"]
                learned = "".join(reversed(loss))
                known[last] = {
                    "n_turns": len(turns), "turns_sha256": sha("".join(f"{role}\n{said}\n" for role, said in turns)),
                    "loss_chars": len(learned), "loss_sha256": sha(learned), "formatted_chars": len(formatted),
                }
            yield {"conv_id": conversation["conv_id"], **known[last]}

    schema = pa.schema([(n, pa.string() if t == "string" else pa.int64()) for n, t in (x.split(" ") for x in DIGESTS.split(", "))])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                yield pa.RecordBatch.from_pylist(list(read(batch.slice(k, 1).to_pylist()[0])), schema)

    return packs.mapInArrow(digest, DIGESTS)
