"""Phrase mining against a plain version that counts every phrase of a small corpus."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from carestar.llm import phrases
from carestar.llm.byte_words import split_texts

DOCS = "doc_id long, text string, lang string"


def plain(docs, least, top):
    """What collocations() returns, from counts of all phrases."""
    counts, sizes = Counter(), Counter()
    for _, text, lang in docs:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            counts.update((lang, tuple(words[i : i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = {key: a for key, a in counts.items() if a >= least}
    rows = []
    for (lang, words), a in found.items():
        inside = lambda longer: any(longer[i : i + len(words)] == words for i in range(len(longer) - len(words) + 1))
        if len(words) == 1 or any(b >= a and len(w) > len(words) and of == lang and inside(w) for (of, w), b in found.items()):
            continue
        cuts = [(1000 * a * sizes[lang] // (counts[lang, words[:k]] * counts[lang, words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        rows.append((lang, -score, -a, " ".join(words).encode(), counts[lang, words[:k]], counts[lang, words[k:]], sizes[lang]))
    ranked = []
    for lang in {row[0] for row in rows}:
        mine = sorted(row for row in rows if row[0] == lang)[:top]
        ranked += [(lang, i, row[3].decode(), -row[2], *row[4:], -row[1]) for i, row in enumerate(mine, 1)]
    return sorted(ranked)


def corpus():
    rng = random.Random(7)
    common = ["the", "The", "of", "éa", "b\x00", "#1"]
    fixed = ["new york", "the  end\tof days", "one two three four five six", "a, b"]
    text = lambda: "".join(rng.choice([rng.choice(common), rng.choice(fixed), f"w{rng.randint(0, 60)}"]) + rng.choice([" "] * 8 + ["\n", ". ", "\t", "  "]) for _ in range(rng.randint(0, 60)))
    return [(i % 150, text(), rng.choice(["en", "fr", None])) for i in range(300)] + [(None, None, "en"), (1, "", ""), (2, "the " * 3000, "en"), (2, " .,. ", "fr")]


def test_every_phrase_is_counted_exactly(spark):
    docs = corpus()
    table = spark.createDataFrame(docs, DOCS).selectExpr("*", "1 AS key", "2 AS keys", "3 AS n", "4 AS words", "5 AS shard", "6 AS length")
    for least, top in ((12, 1000), (30, 4)):
        got = phrases.collocations(table.repartition(5), least, top)
        assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert sorted(map(tuple, got.collect())) == plain(docs, least, top)


def test_an_empty_table_has_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], DOCS)).count() == 0


@pytest.mark.parametrize("texts", [[], [None, ""], ["a"], ["", "Éa b", None, "b", " ", "cÉ a"]])
def test_words_of_a_column(texts):
    column = pa.array([*texts, "skipped"], pa.string()).slice(0, len(texts))
    words = split_texts(column, phrases.WORD_BYTES)
    expected = [(i, w) for i, text in enumerate(texts) for w in re.sub("[A-Z]", lambda m: m[0].lower(), text or "").split()]
    assert list(zip(words.text, words.strings(np.arange(len(words.starts))).to_pylist())) == expected
    assert len(set(words.hashes())) == len({w for _, w in expected})
