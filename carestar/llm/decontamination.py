"""Find benchmark items in texts by SimHash fingerprints of item-sized windows.

A text that holds an item shares shingles with it, so windows are cut only
where a shingle says one may lie.  Fingerprints are cut into blocks, and windows
and items of one length meet when some block differs in few bits; there are
enough blocks that no pair within the radius is missed.  Weighted shingle
similarity confirms a pair.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import let, read_table, stored

SHINGLE = 5
SIMILARITY = 0.8
#: A fingerprint has so many blocks of so many bits.  Items are looked up with up to NEAR bits of a block changed.
BLOCKS, BLOCK_BITS, NEAR = 4, 16, 3
#: Bits in which the fingerprints of a window and its item may differ.  With one
#: bit more, every block could differ in more than NEAR bits.
RADIUS = BLOCKS * (NEAR + 1) - 1
#: The changes of a block within NEAR bits.
CHANGES = [sum(1 << bit for bit in bits) for count in range(NEAR + 1) for bits in combinations(range(BLOCK_BITS), count)]


def text_key() -> Column:
    """96 hashed bits of ``text``: small enough to keep the tables of hits narrow, too many for two texts to share by chance."""
    return F.struct(F.xxhash64("text").alias("long"), F.hash("text").alias("short")).alias("text_key")


def plain_words(text: Column) -> Column:
    """Runs of letters, marks and digits in lower case, so that layout and punctuation hide nothing."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+"), "")


def shingles(words: Column, make=lambda parts: F.xxhash64(*parts), width: int = SHINGLE) -> Column:
    """One value per run of ``width`` words, in order; none for fewer words."""
    starts = F.when(F.size(words) >= width, F.sequence(F.lit(0), F.size(words) - width)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: make([F.get(words, i + k) for k in range(width)]))


def simhash(words: Column) -> Column:
    """The 64-bit SimHash of a bag of words: the bits that over half of their hashes have."""

    def majority(hashes: Column) -> Column:
        bit = lambda b: F.when(2 * F.size(F.filter(hashes, lambda h: F.getbit(h, b) == 1)) > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("long"), b)).otherwise(F.lit(0).cast("long"))
        return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda acc, b: acc.bitwiseOR(bit(b)))

    return let(F.transform(words, lambda w: F.xxhash64(w)), majority)


def block(print_: str, number: int) -> Column:
    """One of the blocks that make up a fingerprint."""
    return F.shiftrightunsigned(print_, BLOCK_BITS * number).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1)).cast("int")


def similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity of two word lists over their shingles with repeats; a shingle weighs its letters.

    Lists too short for a shingle are similar only when they are equal.
    """
    weighed = lambda words: shingles(words, lambda parts: F.struct(F.xxhash64(*parts).alias("hash"), F.length(F.concat(*parts)).alias("weight")))
    total = lambda x: F.aggregate(x, F.lit(0), lambda acc, e: acc + e["weight"])
    times = lambda x, e: F.size(F.filter(x, lambda o: o["hash"] == e["hash"]))

    def ratio(x: Column, y: Column) -> Column:
        shared = F.aggregate(F.array_distinct(x), F.lit(0), lambda acc, e: acc + e["weight"] * F.least(times(x, e), times(y, e)))
        return let(shared, lambda s: s / F.greatest(total(x) + total(y) - s, F.lit(1)))

    return F.when(F.size(b) < SHINGLE, (a == b).cast("double")).otherwise(let(weighed(a), lambda x: let(weighed(b), lambda y: ratio(x, y))))


def item_windows(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, text_key, length, start, window): stretches of texts that may hold an item of ``length`` words.

    ``items`` has (words).  Wherever a text shares a shingle with an item, the
    window is laid as the item would lie there.  ``text_key`` tells texts apart.
    Only shingles that items have leave the first join, which broadcasts the
    items' hashes when they are few; copies of a text are looked up once.
    An item shorter than a shingle is looked up whole.
    """
    length = F.size("words")
    widths = [r[0] for r in items.select(F.least(length, F.lit(SHINGLE)).alias("width")).distinct().collect()]  # SHINGLE at most
    looked_up = F.coalesce(*(F.when(F.least(length, F.lit(SHINGLE)) == n, shingles(F.col("words"), width=n)) for n in widths), F.array().cast("array<bigint>"))
    hashes = stored(items.select(length.alias("length"), F.posexplode(looked_up).alias("place", "shingle")).distinct(), "item-shingles")
    known = stored(hashes.select("shingle").distinct(), "known-shingles")
    numbered = lambda found: F.transform(found, lambda shingle, at: F.struct(at.alias("at"), shingle.alias("shingle")))
    placed = lambda words: F.concat(*(numbered(shingles(words, width=n)) for n in widths or [SHINGLE]))
    starts = (
        docs.select(text_key(), F.inline(let(plain_words(F.col("text")), placed)))
        .join(known, "shingle", "left_semi")
        .join(hashes, "shingle")
        .groupBy("text_key")
        .agg(F.collect_set(F.struct("length", F.greatest(F.col("at") - F.col("place"), F.lit(0)).alias("start"))).alias("windows"))
    )
    cut = lambda words: F.transform("windows", lambda w: F.struct(w["length"].alias("length"), w["start"].alias("start"), F.slice(words, w["start"] + 1, w["length"]).alias("window")))
    return (
        docs.select("doc_id", "text", text_key())
        .join(stored(starts, "window-starts"), "text_key")
        .select("doc_id", "text_key", F.inline(let(plain_words(F.col("text")), cut)))
    )


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, text_key, item_id, start, similarity) for every item found in a text, at its best place.

    ``benchmark`` has (item_id, text).  Items with fewer than SHINGLE words
    match only word for word; those without words match nothing.  Items with the
    same text are all reported; repeated rows of one document give one row.
    ``start`` counts words from 0.
    """
    words = benchmark.select("item_id", plain_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    items = stored(words.withColumn("print", simhash(F.col("words"))).withColumn("item", F.monotonically_increasing_id()), "items")
    windows = stored(item_windows(docs, items).withColumn("print", simhash(F.col("window"))), "windows")
    blocks = lambda name: F.posexplode(F.array(*(block(name, n) for n in range(BLOCKS)))).alias("block", "value")
    near = F.explode(F.expr(f"array({', '.join(map(str, CHANGES))})")).alias("change")
    left = windows.select("*", blocks("print"))
    # Written first, so that the planner knows how large the thousands of rows an item has are.
    right = stored(
        items.select("item", F.col("print").alias("item_print"), F.size("words").alias("length"), blocks("print"))
        .select("*", near)
        .withColumn("value", F.col("value").bitwiseXOR(F.col("change")))
        .drop("change"),
        "item-blocks",
    )
    #: The first block in which two fingerprints are near; a pair counts there only.
    first = F.coalesce(*(F.when(F.bit_count(block("print", n).bitwiseXOR(block("item_print", n))) <= NEAR, n) for n in range(BLOCKS)))
    return (
        left.join(right, ["length", "block", "value"])
        .where((F.col("block") == first) & (F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS))
        .join(items.select("item", "item_id", "words"), "item")
        .withColumn("similarity", similarity(F.col("window"), F.col("words")))
        .where(F.col("similarity") >= SIMILARITY)
        .groupBy("doc_id", "text_key", "item_id")
        .agg(F.max(F.struct("similarity", -F.col("start"))).alias("best"))
        .select("doc_id", "text_key", "item_id", (-F.col("best.col2")).alias("start"), F.col("best.similarity").alias("similarity"))
    )


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns.

    Items with fewer than SHINGLE words are left aside: clean texts hold such
    short phrases too.
    """
    telling = benchmark.where(F.size(plain_words(F.col("text"))) >= SHINGLE)
    leaks = stored(benchmark_matches(docs, telling).select("text_key").distinct(), "leaks")
    return docs.select(F.struct("*").alias("doc"), text_key()).join(leaks, "text_key", "left_anti").select("doc.*")


def benchmark_leaks(spark: SparkSession, location: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and similarity."""
    return benchmark_matches(read_table(spark, location, "documents"), read_table(spark, location, "benchmark")).drop("text_key")
