"""Chat conversations as packed prefix trees of tokens.

Conversations that begin with the same turns share them: a training sequence
is a tree of turns written depth-first, each turn's tokens once. Position ids
run along every conversation as if it stood alone, and each turn lists the
intervals of the sequence it may attend to: those of its ancestors.

The template marks turns with control strings::

    [INST]user text[/INST]          assistant text</s>          [ROLE]name[/ROLE]any other text</s>

A control string inside a text or a role name gets a backslash after its first
character, one more if it has some already, so reading back is exact.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratiform.llm.vocabulary import encoding, read_vocabulary
from stratiform.session import ship_package

_ESCAPE = re.compile(r"(<|\[)(?=\\*/?(?:s>|INST\]|ROLE\]))")
_UNESCAPE = re.compile(r"(<|\[)\\(?=\\*/?(?:s>|INST\]|ROLE\]))")
_TURN = re.compile(r"\[INST\](.*?)\[/INST\]|\[ROLE\](.*?)\[/ROLE\](.*?)</s>|(.*?)</s>", re.DOTALL)
# Conversations that one sequence holds at most, so that repeats of one conversation don't pile up in a row.
SEQUENCE_MEMBERS = 1_024

PACKED = (
    "tokens array<int>, position_ids array<int>, loss_mask array<boolean>,"
    " turns array<struct<first:int,last:int,attends:array<struct<first:int,last:int>>>>,"
    " members array<struct<conv_id:bigint,turn:int>>"
)
_SPAN = [("first", pa.int32()), ("last", pa.int32())]
_PACKED_ARROW = pa.schema([
    ("tokens", pa.list_(pa.int32())),
    ("position_ids", pa.list_(pa.int32())),
    ("loss_mask", pa.list_(pa.bool_())),
    ("turns", pa.list_(pa.struct([*_SPAN, ("attends", pa.list_(pa.struct(_SPAN)))]))),
    ("members", pa.list_(pa.struct([("conv_id", pa.int64()), ("turn", pa.int32())]))),
])
UNPACKED = "conv_id bigint, formatted string, turns array<struct<role:string,text:string>>, trained string"
_UNPACKED_ARROW = pa.schema([
    ("conv_id", pa.int64()),
    ("formatted", pa.string()),
    ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
    ("trained", pa.string()),
])


def escape(text: str) -> str:
    return _ESCAPE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1", text)


def template(role: str, text: str) -> list[tuple[str, bool]]:
    """The strings of a turn, and whether the model is trained on them."""
    if role == "user":
        return [(f"[INST]{escape(text)}[/INST]", False)]
    if role == "assistant":
        return [(escape(text), True), ("</s>", False)]
    return [(f"[ROLE]{escape(role)}[/ROLE]{escape(text)}</s>", False)]


def parse(formatted: str) -> list[dict[str, str]]:
    """The turns of a formatted conversation."""
    turns = []
    for user, role, other, assistant in (m.groups() for m in _TURN.finditer(formatted)):
        name, text = ("user", user) if user is not None else ("assistant", assistant) if assistant is not None else (unescape(role), other)
        turns.append({"role": name, "text": unescape(text)})
    return turns


class _Sequence:
    """One training sequence in the making; ``path`` holds the turns of the latest conversation."""

    def __init__(self) -> None:
        self.row: dict[str, list] = {name: [] for name in _PACKED_ARROW.names}
        self.path: list[tuple[tuple[str, str], int]] = []

    def shared(self, turns: list[tuple[str, str]]) -> int:
        n = 0
        while n < min(len(turns), len(self.path)) and self.path[n][0] == turns[n]:
            n += 1
        return n

    def add(self, conv_id: int | None, turns: list[tuple[str, str]], tokens: list[tuple[list[int], list[bool]]]) -> None:
        """``tokens``: those of the turns that the latest conversation doesn't share."""
        row = self.row
        del self.path[len(turns) - len(tokens) :]
        for turn, (ids, mask) in zip(turns[len(self.path) :], tokens, strict=True):
            attends: list[dict[str, int]] = []
            position = 0
            if self.path:
                parent = row["turns"][self.path[-1][1]]
                attends = [dict(x) for x in parent["attends"]]
                if attends and attends[-1]["last"] == parent["first"]:
                    attends[-1]["last"] = parent["last"]
                else:
                    attends.append({"first": parent["first"], "last": parent["last"]})
                position = sum(x["last"] - x["first"] for x in attends)
            first = len(row["tokens"])
            self.path.append((turn, len(row["turns"])))
            row["turns"].append({"first": first, "last": first + len(ids), "attends": attends})
            row["tokens"] += ids
            row["loss_mask"] += mask
            row["position_ids"] += range(position, position + len(ids))
        row["members"].append({"conv_id": conv_id, "turn": self.path[-1][1]})


def _gathered(conversations: DataFrame) -> DataFrame:
    """One row a conversation: its turns in order, and a hash of each prefix to sort by."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    turns = F.array_sort(F.collect_list(F.struct("turn", role, text)))
    chained = F.aggregate(
        "turns",
        F.array().cast("array<bigint>"),
        lambda path, x: F.concat(path, F.array(F.xxhash64(F.try_element_at(path, F.lit(-1)), x["role"], x["text"]))),
    )
    return conversations.groupBy(F.col("conv_id").cast("bigint").alias("conv_id")).agg(turns.alias("turns")).withColumn("path", chained)


def pack_conversations(conversations: DataFrame, vocabulary: str | None = None, max_tokens: int = 8_192) -> DataFrame:
    """Conversations (rows of conv_id, turn, role, text) as training sequences.

    Turns are ordered by ``turn``, ties by role and text; repeated rows are
    repeated turns. Null roles and texts count as empty, null conv_id is a
    conversation of its own, other columns are ignored. Sequences fill up to
    ``max_tokens``; a longer conversation gets a sequence to itself, whole.
    Intervals exclude their last number. ``members`` names each conversation's
    last turn, an index into ``turns``.

    Sorting by prefix brings conversations that share turns together however
    many they are; where a sequence ends, the next one repeats what it shares.
    """
    ship_package(conversations.sparkSession)
    ranks = conversations.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(ranks.value).encode_ordinary

        def tokens_of(turn: tuple[str, str]) -> tuple[list[int], list[bool]]:
            ids, mask = [], []
            for part, trained in template(*turn):
                new = encode(part)
                ids += new
                mask += [trained] * len(new)
            return ids, mask

        sequence = _Sequence()
        for batch in batches:
            for conv in batch.to_pylist():
                turns = [(t["role"], t["text"]) for t in conv["turns"]]
                tokens = [tokens_of(t) for t in turns[sequence.shared(turns) :]]
                size = len(sequence.row["tokens"]) + sum(len(ids) for ids, _ in tokens)
                if sequence.row["members"] and (size > max_tokens or len(sequence.row["members"]) >= SEQUENCE_MEMBERS):
                    yield pa.RecordBatch.from_pylist([sequence.row], _PACKED_ARROW)
                    sequence = _Sequence()
                    tokens = [tokens_of(t) for t in turns]
                sequence.add(conv["conv_id"], turns, tokens)
        if sequence.row["members"]:
            yield pa.RecordBatch.from_pylist([sequence.row], _PACKED_ARROW)

    partitions = int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = _gathered(conversations).repartitionByRange(partitions, "path", "conv_id").sortWithinPartitions("path", "conv_id")
    return ordered.select("conv_id", "turns").mapInArrow(pack, PACKED)


def unpack_conversations(packed: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Each conversation of ``pack_conversations`` read back from the tokens it attends to.

    ``trained`` is the text under the loss mask, unescaped.
    """
    ship_package(packed.sparkSession)
    ranks = packed.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = encoding(ranks.value).decode
        for batch in batches:
            for row in batch.to_pylist():
                out = []
                for member in row["members"]:
                    leaf = row["turns"][member["turn"]]
                    ids, trained, run = [], [], []
                    for span in [*leaf["attends"], leaf]:
                        ids += row["tokens"][span["first"] : span["last"]]
                        for i in range(span["first"], span["last"]):
                            if row["loss_mask"][i]:
                                run.append(row["tokens"][i])
                            elif run:
                                trained.append(unescape(decode(run)))
                                run = []
                    formatted = decode(ids)
                    out.append({"conv_id": member["conv_id"], "formatted": formatted, "turns": parse(formatted), "trained": "".join(trained)})
                yield pa.RecordBatch.from_pylist(out, _UNPACKED_ARROW)

    return packed.mapInArrow(unpack, UNPACKED)


def conversation_digests(conversations: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Sizes and SHA-256 digests of every conversation as its training sequence holds it, to compare with the source."""
    turns = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    return unpack_conversations(pack_conversations(conversations, vocabulary), vocabulary).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
