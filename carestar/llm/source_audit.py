"""Audit how far the sources of each language differ in their words.

Sources are compared by the chi-squared distance of their term rates.  The work
is cut as a cube: sources are dealt into blocks, terms into others, and one task
owns a (source block, source block, term block) cell.  It receives the slices of
both source blocks, compares every pair of their sources over its terms, and the
parts of each pair are summed along the terms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .byte_words import CHUNK, chunks, split_texts
from .common import read_table, stored

#: Letters and all characters beyond ASCII make up terms.
TERM_BYTES = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
#: A language keeps terms that this many of its documents hold.
LEAST_DOCS = 3
#: Sources in a block, and terms in a block on average: a cell holds two slices of SOURCES x TERMS numbers.
SOURCES, TERMS = 16, 50_000
#: Telling terms that are reported for each source.
TOP = 200
#: Rates are whole numbers out of this.
SCALE = 1_000_000_000


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences of each term in a source, and documents with it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, most=2 * CHUNK):
            words = split_texts(chunk["text"], TERM_BYTES)
            _, first, term = np.unique(words.hashes(), return_index=True, return_inverse=True)
            held, n = np.unique(words.text * len(first) + term, return_counts=True)  # every text and term once
            row, term = np.divmod(held, max(1, len(first)))
            langs, sources = chunk["lang"].dictionary_encode(), chunk["source"].dictionary_encode()
            group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
            held, place = np.unique(group[row] * len(first) + term, return_inverse=True)
            group, term = np.divmod(held, max(1, len(first)))
            lang, source = np.divmod(group, len(sources.dictionary))
            counts = np.bincount(place, n, len(held)).astype(np.int64), np.bincount(place, minlength=len(held))
            names = langs.dictionary.take(pa.array(lang)), sources.dictionary.take(pa.array(source)), words.strings(first[term])
            yield pa.record_batch([*names, *map(pa.array, counts)], ["lang", "source", "term", "n", "docs"])

    counted = docs.mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def rate(count: str, size: str) -> Column:
    """``count`` among ``size`` occurrences of ``terms`` different terms, smoothed, out of SCALE."""
    return F.expr(f"1 + ({SCALE}BD * ({count} + 1)) div greatest(1, {size} + terms)")


def distance(p: Column | str, q: Column | str) -> Column:
    """What one term adds to the distance between rates ``p`` and ``q``."""
    return F.expr(f"({p} - {q}) * ({p} - {q}) div {q}")


def compare_cell(cell: pa.Table, sources: int) -> pa.Table:
    """Parts of the distances between all sources of two blocks, over the terms of one block.

    Blocks hold ``sources`` sources.  Rows are (i, j, place, source, term, p).  Each source has one row without a
    term, which names it and gives its rate for terms it lacks.
    """
    i, j, place, term, p = (cell[name].to_numpy() for name in ("i", "j", "place", "term", "p"))
    named = cell["source"].is_valid().to_numpy()
    order = np.argsort(place[named])
    places, common = place[named][order], p[named][order]
    names = cell["source"].filter(pa.array(named)).take(pa.array(order))
    terms, column = np.unique(term[~named], return_inverse=True)
    rates = np.repeat(common[:, None], len(terms), axis=1)
    rates[np.searchsorted(places, place[~named]), column] = p[~named]
    left, right = (np.flatnonzero(places // sources == block) for block in (i[0], j[0]))
    pairs = [(a, b) for a in left for b in right if a != b]
    if i[0] != j[0]:
        pairs += [(b, a) for a, b in pairs]
    value = [int(((rates[a] - rates[b]) ** 2 // rates[b]).sum()) for a, b in pairs]
    absent = [int((common[a] - common[b]) ** 2 // common[b]) for a, b in pairs]
    source, item = (names.take(pa.array([pair[side] for pair in pairs], pa.int64())) for side in (0, 1))
    numbers = (pa.array(column, pa.int64()) for column in (value, absent, [len(terms)] * len(pairs)))
    return pa.table([pa.repeat(cell["lang"][0], len(pairs)), source, item, *numbers], ["lang", "source", "item", "value", "absent", "seen"])


def source_distances(groups: DataFrame, counts: DataFrame, sources_in_block: int, terms_in_block: int) -> DataFrame:
    """(lang, source, item, value) for all pairs of sources of a language.

    ``groups`` has (lang, source, place, last, size, terms), ``counts`` (lang,
    source, term, n) of the kept terms.
    """
    blocks = F.ceil(F.greatest("terms", F.lit(1)) / F.lit(terms_in_block)).cast("long")
    own = F.floor(F.col("place") / sources_in_block).cast("int")
    rows = (
        counts.join(groups, ["lang", "source"])
        .select("lang", "place", "last", F.lit(None).cast("string").alias("source"), F.xxhash64("term").alias("term"), rate("n", "size").alias("p"), blocks.alias("blocks"))
        .withColumn("t", F.pmod("term", "blocks"))
        .drop("blocks")
        .union(groups.select("lang", "place", "last", "source", F.lit(0).cast("long"), rate("0", "size"), F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))))
    )
    cells = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.floor(F.col("last") / sources_in_block).cast("int"))))
    cells = cells.select("lang", F.least(own, "other").alias("i"), F.greatest(own, "other").alias("j"), "t", "place", "source", "term", "p")
    parts = cells.groupBy("lang", "i", "j", "t").applyInArrow(lambda cell: compare_cell(cell, sources_in_block), "lang string, source string, item string, value long, absent long, seen long")
    sums = parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"), F.first("absent").alias("absent"), F.sum("seen").alias("seen"))
    unseen = (F.col("terms") - F.col("seen")) * F.col("absent")  # terms that neither block has
    return sums.join(groups.select("lang", "source", "terms"), ["lang", "source"]).select("lang", "source", "item", (F.col("value") + unseen).alias("value"))


def audit(docs: DataFrame, top: int = TOP, sources_in_block: int = SOURCES, terms_in_block: int = TERMS) -> DataFrame:
    """How far each source is from the others of its language, and the terms that set it apart.

    ``docs`` has (text, lang, source).  Rows of part ``pair`` give the distance
    to another source, those of part ``term`` the ``top`` terms that the source
    uses more than its language does; both are ranked from the largest value.
    Null languages, sources and texts are empty, repeated rows count again,
    sources without terms are compared too, and an empty table gives no rows.
    """
    docs = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("text", "lang", "source")))
    everywhere = Window.partitionBy("lang", "term")  # one row for each source
    counts = term_counts(docs).withColumns({"docs": F.sum("docs").over(everywhere), "everywhere": F.sum("n").over(everywhere)})
    counts = stored(counts.where(F.col("docs") >= LEAST_DOCS).drop("docs"), "kept-terms")

    lang = Window.partitionBy("lang")  # one row for each source
    sizes = counts.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    terms = counts.groupBy("lang").agg(F.count_distinct("term").alias("terms"))
    groups = docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(terms, "lang", "left").na.fill(0)
    groups = groups.withColumns({"place": F.row_number().over(lang.orderBy("source")) - 1, "last": F.count("*").over(lang) - 1, "lang_size": F.sum("size").over(lang)})
    groups = stored(groups, "audited-sources")

    telling = (
        counts.join(groups, ["lang", "source"])
        .select("lang", "source", F.col("term").alias("item"), rate("n", "size").alias("p"), rate("everywhere", "lang_size").alias("q"))
        .where("p > q")
        .select("lang", "source", "item", distance("p", "q").alias("value"))
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda part, rows: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    return ranked("pair", source_distances(groups, counts, sources_in_block, terms_in_block)).union(ranked("term", telling).where(F.col("rank") <= top))


def source_divergence(spark: SparkSession, location: str) -> DataFrame:
    """Distances and telling terms of all sources in the ``documents`` table."""
    return audit(read_table(spark, location, "documents"))
