"""The source audit against a plain version that compares every source over every term."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from carestar.llm import source_audit

DOCS = "doc_id long, text string, lang string, source string"


def plain(docs, top):
    """What audit() returns."""
    counts, everywhere, held = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in docs:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang, source].update(terms)
        everywhere[lang].update(terms)
        held[lang].update(set(terms))
    rows = []
    for lang in everywhere:
        kept = {t for t, n in held[lang].items() if n >= 3}
        rates = lambda count: {t: 1 + 10**9 * (count[t] + 1) // (sum(count[k] for k in kept) + len(kept)) for t in kept}
        mine = {source: rates(count) for (of, source), count in counts.items() if of == lang}
        whole = rates(everywhere[lang])
        f = lambda p, q: (p - q) ** 2 // q
        for source, p in mine.items():
            pairs = [(-sum(f(p[t], q[t]) for t in kept), other.encode()) for other, q in mine.items() if other != source]
            terms = [(-f(p[t], whole[t]), t.encode()) for t in kept if counts[lang, source][t] and p[t] > whole[t]]
            for part, found, most in (("pair", pairs, len(pairs)), ("term", terms, top)):
                rows += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(sorted(found)[:most], 1)]
    return sorted(rows)


@pytest.mark.parametrize("sources, terms", [(16, 50_000), (2, 7)])
def test_distances_and_terms(spark, sources, terms):
    rng = random.Random(3)
    word = lambda: rng.choice(["the", "The", "éa", "É", "of's", f"w{'abcdefghij'[rng.randint(0, 9)]}{'xyz'[rng.randint(0, 2)]}"])
    docs = [(i % 90, " ".join(word() for _ in range(rng.randint(0, 40))), rng.choice(["en", "en", "fr", None]), rng.choice(["a", "a", "b", "é", "", None, "c", "Z"])) for i in range(200)]
    docs += [(1, None, "en", "silent"), (None, "", "xx", "a"), (2, "1 2 3", "xx", "b"), (3, "once", "de", "a"), (4, "the " * 5000, "en", "c")]
    table = spark.createDataFrame(docs, DOCS).selectExpr("*", "1 AS term", "2 AS n", "3 AS p", "4 AS size", "5 AS place")
    got = source_audit.audit(table.repartition(4), 6, sources, terms)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == plain(docs, 6)


def test_an_empty_table_has_no_sources(spark):
    assert source_audit.audit(spark.createDataFrame([], DOCS)).count() == 0
