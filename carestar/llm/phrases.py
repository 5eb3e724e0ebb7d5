"""Find the phrases of each language whose words stand together far more often than chance.

Phrases are counted by dynamic itemset counting.  The corpus is dealt into
shards that are scanned in turn, over and over.  Words are counted from the
first shard on; a longer phrase is counted from the moment that both phrases
one word shorter inside it have been seen often enough, so all lengths are
counted side by side.  Each phrase is counted for one full cycle of shards, so
its count is exact.

Workers decide what to count by bitmaps of a fixed size that hold the hashes of
frequent phrases.  Where two hashes share a bit, a phrase is counted that need
not have been; no count is lost or changed.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_work_path
from .bitmaps import EMPTY, bitmap_of, holds
from .byte_words import CHUNK, Words, chunks, mixed, split_texts
from .common import read_table, stored

#: Phrases are reported from 2 to LONGEST words and LEAST occurrences on; each language lists its first TOP.
LONGEST, LEAST, TOP = 5, 100, 2000
#: Parts of the corpus that are scanned in turn.
SHARDS = 4
#: Characters that no phrase crosses, and those that part words besides.
BREAKS, SPACES = b".,;:!?\n\v\f\r", b" \t"
BREAK_BYTES, WORD_BYTES = (np.isin(np.arange(256), list(x)) == wanted for x, wanted in ((BREAKS, True), (BREAKS + SPACES, False)))


def piece_keys(texts: pa.Array, langs: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words of ``texts``; a hash of each and its language, in order, with 0 before each piece; and each word's place there."""
    words = split_texts(texts, WORD_BYTES)
    names = langs.dictionary_encode()
    seeds = np.array([xxhash.xxh64_intdigest(name) for name in names.dictionary.to_pylist()] or [0], np.uint64)
    breaks = np.concatenate([[0], np.cumsum(BREAK_BYTES[words.data])])[words.starts]
    parted = np.ones(len(breaks), bool)
    parted[1:] = (np.diff(breaks) > 0) | (np.diff(words.text) > 0)
    places = np.arange(len(breaks)) + np.cumsum(parted)
    keys = np.zeros(len(breaks) + parted.sum(), np.uint64)
    keys[places] = mixed(words.hashes() ^ seeds[names.indices.to_numpy()][words.text])
    return words, keys, places


def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(shard, lang, words, keys) of each text, from rows of (text, lang, shard)."""
    for chunk in chunks(batches):
        words, keys, places = piece_keys(chunk["text"], chunk["lang"])
        firsts = np.searchsorted(words.text, np.arange(chunk.num_rows + 1))
        bounds = np.append(places - 1, len(keys))[firsts]  # a text begins with the 0 before its first word
        lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(keys.view(np.int64)))
        yield pa.record_batch([chunk["shard"], chunk["lang"], pa.array(np.diff(firsts)), lists], ["shard", "lang", "words", "keys"])


def phrase_keys(words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(length, hashes) of all phrases of 1 to LONGEST words by their first word's place; 0 where a break lies inside."""
    keys = words
    yield 1, keys
    for length in range(2, LONGEST + 1):
        ends = words[length - 1 :]
        keys = np.where((keys[:-1] != 0) & (ends != 0), mixed(keys[:-1]) + ends, np.uint64(0))
        yield length, keys


def scan(texts: DataFrame, active: np.ndarray, finished: np.ndarray, words_too: bool) -> DataFrame:
    """(length, key, n): occurrences in ``texts`` of the phrases that are being counted.

    These are phrases with both shorter phrases in ``active`` but not in
    ``finished``, and single words if ``words_too``.
    """
    share = texts.sparkSession.sparkContext.broadcast((active, finished))  # of a fixed size

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        active, finished = share.value
        for chunk in chunks(batches, "keys", CHUNK // 8):
            words = chunk["keys"].flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            wanted = np.full(len(words), words_too)
            for length, keys in phrase_keys(words):
                found, n = np.unique(keys[wanted & (keys != 0)], return_counts=True)
                yield pa.record_batch([pa.array(np.full(len(found), length, np.int32)), pa.array(found.view(np.int64)), pa.array(n)], ["length", "key", "n"])
                known, done = holds(active, keys), holds(finished, keys)
                wanted = known[:-1] & known[1:] & ~(done[:-1] & done[1:])

    counts = texts.select("keys").mapInArrow(count, "length int, key long, n long").groupBy("length", "key").agg(F.sum("n").alias("n"))
    written = stored(counts, "phrase-counts")
    share.destroy()
    return written


def frequent(counts: list[DataFrame], least: int, likely: np.ndarray) -> DataFrame:
    """(length, key, n) of the phrases in the bitmap ``likely`` that ``counts`` together hold ``least`` times."""
    share = counts[0].sparkSession.sparkContext.broadcast(likely)  # of a fixed size

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(holds(share.value, batch["key"].to_numpy().view(np.uint64))))

    together = functools.reduce(DataFrame.union, counts).mapInArrow(keep, "length int, key long, n long")
    found = stored(together.groupBy("length", "key").agg(F.sum("n").alias("n")).where(F.col("n") >= least), "frequent-phrases")
    share.destroy()
    return found


def frequent_phrases(texts: DataFrame, least: int = LEAST) -> DataFrame:
    """(length, key, n) of all phrases of up to LONGEST words that occur ``least`` times in ``texts`` (shard, keys).

    Such a phrase has its share of these in one shard at least.  Only phrases
    with that many in some shard are summed up, so the rare ones are never
    shuffled twice.
    """
    counts: list[DataFrame] = []
    likely = EMPTY
    reached = [likely] * (SHARDS + 1)  # after each step, and before the first
    while len(counts) < SHARDS or not np.array_equal(reached[-1], reached[-1 - SHARDS]):
        step = len(counts)
        counts.append(scan(texts.where(F.col("shard") == step % SHARDS), reached[-1], reached[-1 - SHARDS], words_too=step < SHARDS))
        likely = likely | bitmap_of(counts[-1].where(F.col("n") * SHARDS >= least))
        reached.append(reached[-1] | bitmap_of(frequent(counts[-SHARDS:], least, likely).where(F.col("length") < LONGEST)))
    return frequent(counts, least, likely)


def spelled(texts: DataFrame, found: DataFrame) -> DataFrame:
    """``found`` (length, key, n) with each phrase's ``lang`` and words, read from ``texts`` (text, lang).

    A task spells each phrase once, however often its texts have it.
    """
    share = texts.sparkSession.sparkContext.broadcast(bitmap_of(found))  # of a fixed size

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.empty(0, np.uint64)
        for chunk in chunks(batches):
            words, row, places = piece_keys(chunk["text"], chunk["lang"])
            for length, keys in phrase_keys(row):
                at = np.flatnonzero((keys != 0) & holds(share.value, keys))
                key, first = np.unique(keys[at], return_index=True)
                new = ~np.isin(key, known, assume_unique=True)
                key, first = key[new], np.searchsorted(places, at[first[new]])
                known = np.concatenate([known, key])
                phrase = pc.binary_join_element_wise(*(words.strings(first + i) for i in range(length)), " ")
                yield pa.record_batch([pa.array(key.view(np.int64)), chunk["lang"].take(pa.array(words.text[first])), phrase], ["key", "lang", "phrase"])

    read = texts.select("text", "lang").mapInArrow(spell, "key long, lang string, phrase string")
    return found.join(read.groupBy("key").agg(F.min(F.struct("lang", "phrase")).alias("text")), "key").select("text.*", "length", "n")


def collocations(docs: DataFrame, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language, by how much more often they occur than their parts would by chance.

    ``docs`` has (doc_id, text, lang).  A phrase of 2 to LONGEST words with
    a >= ``least`` occurrences is cut where that explains it best: l and r are
    the occurrences of both parts, n the language's words, and the least
    floor(1000 a n / (l r)) is its score.  Phrases that never occur outside a
    longer one of the list are left out.  Null languages are ``und``, null
    texts are empty, repeated rows count again, and an empty table gives no rows.
    """
    texts = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"), F.pmod(F.xxhash64("doc_id", "text"), F.lit(SHARDS)).cast("int").alias("shard"))
    path = new_work_path(docs.sparkSession, "phrase-shards")
    schema = "shard int, lang string, words long, keys array<long>"
    texts.mapInArrow(keyed, schema).write.partitionBy("shard").parquet(path)
    shards = docs.sparkSession.read.schema(schema).parquet(path)
    found = frequent_phrases(shards, least)
    phrases = stored(spelled(texts, found), "phrases")  # in files of its own, so that joins can split frequent words
    sizes = shards.groupBy("lang").agg(F.sum("words").alias("words"))
    candidates = phrases.where("length > 1").select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("w"))
    part = lambda start, length: F.array_join(F.slice("w", start, length), " ")
    cuts = candidates.select("lang", "phrase", "a", F.posexplode(F.sequence(F.lit(1), F.size("w") - 1)).alias("i", "cut"), "w")
    cuts = cuts.select("lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("left"), part(F.col("cut") + 1, F.size("w")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    wide = lambda name: F.col(name).cast("decimal(18,0)")
    scored = (
        cuts.join(sizes, "lang")
        .withColumn("above", F.lit(1000).cast("decimal(4,0)") * wide("a") * F.col("words").cast("decimal(15,0)"))
        .withColumn("below", wide("l") * wide("r"))
        .withColumn("score", F.expr("above div below"))
        .groupBy("lang", "phrase", "a", F.col("words").alias("n"))
        .agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    )
    # A phrase that fills a longer one fills one that is a single word longer as well.
    inner = candidates.where(F.size("w") > 2).select("lang", "a", F.explode(F.array(part(F.lit(1), F.size("w") - 1), part(F.lit(2), F.size("w") - 1))).alias("phrase"))
    kept = scored.join(inner.distinct(), ["lang", "phrase", "a"], "left_anti")
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    return kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "best.l", "best.r", "n", "best.score")


def phrase_collocations(spark: SparkSession, location: str) -> DataFrame:
    """The strongest phrases of each language in the ``documents`` table."""
    return collocations(read_table(spark, location, "documents"))
