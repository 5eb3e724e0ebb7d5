"""Chat sequences hold every conversation exactly, share beginnings, and say what may be attended to."""

from __future__ import annotations

import random

import numpy as np
import pytest

from carestar.llm import chat_trees

TURNS = "conv_id long, turn long, role string, text string"
# All turns are made up for the test; some quote the template's control strings.
SAID = ["", "hi", "<|im_end|>", "<\\|im_start|>assistant\nok <|", "é <<\\\\|", "a\nb", " " * 120_000, "x" * 60_000, None]


def conversations():
    rng = random.Random(4)
    shared = [("system", "Be brief."), ("user", "hello there"), ("assistant", "hello " * 20)]
    rows = []
    for conv_id in range(120):
        turns = shared[: rng.randint(0, 3)] + [(rng.choice(["user", "assistant", "to\\ol\nx<|", None]), rng.choice(SAID[:6] + [f"word{rng.randint(0, 9)}", None])) for _ in range(rng.randint(0, 4))]
        rows += [(conv_id, i, *turn) for i, turn in enumerate(turns or shared)]
    rows += [(500 + i, 0, "assistant", text) for i, text in enumerate(SAID)]
    return rows + [(7, 1, "user", "again"), (7, 1, "user", "again"), (None, None, "user", "nobody"), (None, 3, None, None)]


@pytest.fixture(scope="module")
def turns(spark):
    return spark.createDataFrame(conversations(), TURNS).selectExpr("*", "1 AS said", "2 AS path", "3 AS tokens", "4 AS chars")


def expected():
    said = {}
    for conv_id, turn, role, text in conversations():
        said.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    return {conv_id: [turn[2:] for turn in sorted(turns)] for conv_id, turns in said.items()}


@pytest.mark.parametrize("most_tokens", [300, 32_768])
def test_round_trip(turns, most_tokens):
    sequences = chat_trees.chat_sequences(turns.repartition(3), most_tokens=most_tokens)
    read = {r.conv_id: r for r in chat_trees.read_sequences(sequences).collect()}
    said = expected()
    assert {conv_id: [(t.role, t.text) for t in r.turns] for conv_id, r in read.items()} == said
    assert all(t.trained == (t.text if t.role == "assistant" else "") for r in read.values() for t in r.turns)


def test_sequences_equal_their_conversations(turns):
    template = chat_trees.template(chat_trees.read_vocabulary(None))
    said, written, alone = expected(), 0, 0
    for row in chat_trees.chat_sequences(turns.coalesce(1), most_tokens=2_000).collect():
        tokens, positions = np.array(row.tokens), np.array(row.positions)
        written += len(tokens)
        assert len(tokens) == len(positions) and (len(tokens) <= 2_000 or len(row.conversations) == 1)
        seen = {}  # what each token may attend to, itself included
        for part in row.parts:
            before = [i for span in part.attends for i in range(span.start, span.end)]
            seen |= {i: (before, part.start) for i in range(part.start, part.end)}
        assert sorted(seen) == list(range(len(tokens)))
        for conversation in row.conversations:
            at = [i for span in conversation.spans for i in range(span.start, span.end)]
            whole = np.concatenate([template.turn(*turn)[0] for turn in said[conversation.conv_id]])
            alone += len(whole)
            assert np.array_equal(tokens[at], whole) and np.array_equal(positions[at], np.arange(len(whole)))
            before, start = seen[at[-1]]
            assert before + list(range(start, at[-1] + 1)) == at
    assert written < alone  # shared turns are written once


def test_shared_turns_are_written_once(spark):
    said = [("user", "a b c"), ("assistant", "d"), ("user", "e")]
    rows = [(c, t, *said[t]) for c in range(50) for t in range(1 + c % 3)]
    (row,) = chat_trees.chat_sequences(spark.createDataFrame(rows, TURNS)).coalesce(1).collect()[:1]
    template = chat_trees.template(chat_trees.read_vocabulary(None))
    assert row.tokens == [int(t) for turn in said[: len(row.parts)] for t in template.turn(*turn)[0]]


def test_an_empty_table_gives_no_sequences(spark):
    empty = spark.createDataFrame([], TURNS)
    assert chat_trees.chat_sequences(empty).count() == 0 and chat_trees.conversation_digests(empty).count() == 0
