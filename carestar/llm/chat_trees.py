"""Format conversations as token sequences in which shared beginnings are written once.

Conversations that begin with the same turns form a prefix tree.  Each tree is
written depth first: a conversation adds only the turns that no earlier one of
its sequence has.  Position ids go on from the shared turns, and intervals say
which earlier tokens each part may attend to, so training on a sequence equals
training on its conversations one by one.

A tree may hold any number of conversations, a sequence only so many tokens.
Where a tree outgrows its sequence it goes on in another one, which begins with
the turns that its conversations share.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What begins and ends a turn; the role stands between START and the first line feed.
START, END = "<|im_start|>", "<|im_end|>"
#: Whose texts are trained on.
TRAINED = "assistant"
#: Tokens and conversations that a sequence holds at most; a longer conversation gets one of its own.
MOST_TOKENS, MOST_CONVERSATIONS = 32_768, 1_000
#: Characters that are tokenized at once.
PIECE = 50_000
#: The vocabulary below the folder that TOKENIZER_DIR names, and how it splits texts.
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SPANS = "array<struct<start:int,end:int>>"
SEQUENCES = (
    f"tokens array<int>, positions array<int>, trained {SPANS}, "
    f"parts array<struct<start:int,end:int,attends:{SPANS}>>, conversations array<struct<conv_id:long,spans:{SPANS}>>"
)


def escape(text: str) -> str:
    """``text`` without control strings: a backslash parts every < from a | that follows."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    """The text that :func:`escape` made ``text`` from."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


class Template:
    """Turns as tokens and back.  The control strings are tokens of their own, after those of the vocabulary."""

    def __init__(self, vocabulary: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        self.encoding = tiktoken.Encoding("chat", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.start = max(ranks.values()) + 1
        self.end = self.start + 1

    def encode(self, text: str) -> list[int]:
        return [token for at in range(0, len(text), PIECE) for token in self.encoding.encode_ordinary(text[at : at + PIECE])]

    def turn(self, role: str, text: str) -> tuple[np.ndarray, int, int]:
        """The tokens of a turn, and where its text begins and ends among them."""
        name = escape(role.replace("\\", "\\\\").replace("\n", "\\n"))
        before, body = [self.start, *self.encode(name + "\n")], self.encode(escape(text))
        return np.array([*before, *body, self.end, *self.encode("\n")], np.int32), len(before), len(before) + len(body)

    def turns(self, tokens: np.ndarray, trained: np.ndarray) -> Iterator[tuple[str, str, str, int]]:
        """(role, text, trained text, characters) of each turn in a conversation's ``tokens``."""
        starts, ends = np.flatnonzero(tokens == self.start), np.flatnonzero(tokens == self.end)
        for start, end, after in zip(starts, ends, [*starts[1:], len(tokens)]):
            decode = lambda part: self.encoding.decode(part.tolist())
            inside, tail = decode(tokens[start + 1 : end]), decode(tokens[end + 1 : after])
            name, text = inside.split("\n", 1)
            role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(name))
            yield role, unescape(text), unescape(decode(tokens[start:end][trained[start:end]])), len(START) + len(inside) + len(END) + len(tail)


@functools.cache
def template(vocabulary: bytes) -> Template:
    """One template for all tasks of a worker."""
    return Template(vocabulary)


class Turn(NamedTuple):
    """A turn on the path to the conversation written last."""

    said: tuple[str, str]
    tokens: np.ndarray
    text: tuple[int, int]
    start: int


def joined(spans: Iterator[tuple[int, int]]) -> list[dict]:
    """Intervals in order, with those that touch made one."""
    out: list[dict] = []
    for start, end in spans:
        if out and out[-1]["end"] == start:
            out[-1]["end"] = end
        else:
            out.append({"start": start, "end": end})
    return out


class Sequence:
    """A sequence that is being written."""

    def __init__(self) -> None:
        self.path: list[Turn] = []
        self.size, self.tokens, self.positions = 0, [], []
        self.trained, self.parts, self.conversations = [], [], []

    def shares(self, said: list[tuple[str, str]]) -> int:
        """How many turns ``said`` begins with that are written already."""
        return next((i for i, (turn, new) in enumerate(zip(self.path, said)) if turn.said != new), min(len(self.path), len(said)))

    def add(self, conv_id: int | None, shared: int, turns: list[Turn]) -> None:
        """Write a conversation whose first ``shared`` turns are on the path, and whose others are ``turns``."""
        del self.path[shared:]
        attends = joined((t.start, t.start + len(t.tokens)) for t in self.path)
        position, start = sum(len(t.tokens) for t in self.path), self.size
        for turn in turns:
            turn = turn._replace(start=self.size)
            self.path.append(turn)
            self.tokens.append(turn.tokens)
            self.size += len(turn.tokens)
            if turn.said[0] == TRAINED and turn.text[0] < turn.text[1]:
                self.trained.append({"start": turn.start + turn.text[0], "end": turn.start + turn.text[1]})
        if turns:
            self.positions.append(np.arange(position, position + self.size - start, dtype=np.int32))
            self.parts.append({"start": start, "end": self.size, "attends": attends})
        self.conversations.append({"conv_id": conv_id, "spans": joined((t.start, t.start + len(t.tokens)) for t in self.path)})

    def row(self) -> list:
        return [np.concatenate(self.tokens), np.concatenate(self.positions), self.trained, self.parts, self.conversations]


def write_sequences(conversations: Iterator[tuple[int | None, list[tuple[str, str]]]], template: Template, most_tokens: int) -> Iterator[list]:
    """Rows of SEQUENCES for conversations in an order that keeps shared beginnings together."""
    sequence = Sequence()
    for conv_id, said in conversations:
        shared = sequence.shares(said)
        turns = [Turn(new, *(lambda tokens, start, end: (tokens, (start, end)))(*template.turn(*new)), 0) for new in said[shared:]]
        full = sequence.size + sum(len(t.tokens) for t in turns) > most_tokens or len(sequence.conversations) >= MOST_CONVERSATIONS
        if full and sequence.conversations:
            yield sequence.row()
            turns, shared, sequence = sequence.path[:shared] + turns, 0, Sequence()
        sequence.add(conv_id, shared, turns)
    if sequence.conversations:
        yield sequence.row()


def read_vocabulary(path: str | None) -> bytes:
    """The rank file at ``path``, by default VOCABULARY in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


def chat_sequences(turns: DataFrame, vocabulary: str | None = None, most_tokens: int = MOST_TOKENS) -> DataFrame:
    """Token sequences (SEQUENCES) of all conversations in ``turns`` (conv_id, turn, role, text).

    Turns are put in order of turn, role and text; null roles and texts are
    empty, repeated rows are said again, rows without a conv_id make one
    conversation, and an empty table gives no sequences.  A part's tokens
    attend to its ``attends`` and to those before them in the part.  Only texts
    of TRAINED are in ``trained``.  ``spans`` is where a conversation lies.
    """
    share = turns.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))  # as large as the vocabulary

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((conv_id, [(t["role"], t["text"]) for t in said]) for batch in batches for conv_id, said in zip(*(batch[c].to_pylist() for c in ("conv_id", "said"))))
        for row in write_sequences(rows, template(share.value), most_tokens):
            yield pa.record_batch([pa.array([value], kind) for value, kind in zip(row, kinds)], names)

    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    part = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("attends", span)]))
    kinds = [pa.list_(pa.int32()), pa.list_(pa.int32()), span, part, pa.list_(pa.struct([("conv_id", pa.int64()), ("spans", span)]))]
    names = ["tokens", "positions", "trained", "parts", "conversations"]
    said = F.struct("turn", *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")))
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(said)).alias("said"))
    ordered = whole.withColumn("path", F.transform("said", lambda t: F.xxhash64(t["role"], t["text"])))
    return ordered.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").select("conv_id", "said").mapInArrow(write, SEQUENCES)


def read_sequences(sequences: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """(conv_id, turns, chars): every conversation as it stands in ``sequences``.

    ``turns`` has the role, the text and the trained text of each; ``chars`` is
    the length of the formatted conversation.
    """
    share = sequences.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))  # as large as the vocabulary

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chat = template(share.value)
        for row in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            tokens = row["tokens"].flatten().to_numpy()
            trained = np.zeros(len(tokens), bool)
            for span in row["trained"][0].as_py():
                trained[span["start"] : span["end"]] = True
            for conversation in row["conversations"][0].as_py():
                at = np.concatenate([np.arange(span["start"], span["end"]) for span in conversation["spans"]])
                turns = list(chat.turns(tokens[at], trained[at]))
                said = [dict(zip(("role", "text", "trained"), turn)) for turn in turns]
                yield pa.RecordBatch.from_pylist([{"conv_id": conversation["conv_id"], "turns": said, "chars": sum(turn[3] for turn in turns)}], schema)

    said = pa.struct([(name, pa.string()) for name in ("role", "text", "trained")])
    schema = pa.schema([("conv_id", pa.int64()), ("turns", pa.list_(said)), ("chars", pa.int64())])
    return sequences.select("tokens", "trained", "conversations").mapInArrow(read, "conv_id long, turns array<struct<role:string,text:string,trained:string>>, chars long")


def conversation_digests(turns: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Write all conversations as sequences and digest what can be read back from these."""
    read = read_sequences(chat_sequences(turns, vocabulary), vocabulary)
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("turns.trained", "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.col("chars").alias("formatted_chars"),
    )
