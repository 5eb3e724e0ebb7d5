"""Group near-copies of texts by the bit distance of their SimHash fingerprints.

Distinct fingerprints are laid out in tiles by the population counts of their
four quarters.  Two fingerprints within the radius have counts that differ by
no more than the radius in all, so every other pair of tiles is skipped; the
pairs that are left are compared exactly, block against block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_table, stored
from .components import components

SHINGLE = 3
RADIUS = 2
QUARTERS = 4
#: Fingerprints in one block, and rows of a block that are compared at a time.
BLOCK, SLAB = 4096, 256


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The 64-bit SimHash of a text's word shingles; zero for a text without words.

    A-Z are lower-cased.  A text with fewer words than a shingle counts as one
    shingle.  A bit is set when over half of the shingles' hashes have it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle, len(words))
    hashes = map(partial(xxhash.xxh64_intdigest, seed=42), map(b" ".join, zip(*(words[i:] for i in range(width)))))
    count = len(words) - width + 1
    hashed = np.fromiter(hashes, "<u8", count).view(np.uint8).reshape(count, 8)
    ones = sum(np.unpackbits(hashed[i : i + 65536], axis=1).sum(axis=0, dtype=np.int64) for i in range(0, count, 65536))
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "little")


def fingerprints(docs: DataFrame, *keep: str, shingle: int = SHINGLE) -> DataFrame:
    """The ``keep`` columns of every document and its fingerprint as a signed long."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), shingle) for t in texts], np.uint64).view(np.int64))

    return docs.select(*keep, of("text").alias("fingerprint"))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by tile to blocks of at most BLOCK fingerprints of one tile, numbered within the tile."""
    tile, held, number = None, [], 0

    def block() -> pa.RecordBatch:
        joined = np.concatenate(held)
        return pa.RecordBatch.from_pydict({"tile": pa.array([tile], pa.int32()), "number": pa.array([number], pa.int32()), "prints": [joined.tobytes()]})

    for batch in batches:
        tiles, prints = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        cuts = np.flatnonzero(np.diff(tiles)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(tiles)]):
            if start == end:
                continue
            if tiles[start] != tile:
                if held:
                    yield block()
                tile, held, number = int(tiles[start]), [], 0
            for at in range(start, end, BLOCK):
                part = prints[at : min(at + BLOCK, end)]
                if sum(map(len, held)) + len(part) > BLOCK:
                    yield block()
                    held, number = [], number + 1
                held.append(part)
    if held:
        yield block()


def _forest(a: np.ndarray, b: np.ndarray, radius: int) -> np.ndarray:
    """Links (n, 2) that connect the same fingerprints of two blocks as all pairs within the radius do."""
    found = []
    for at in range(0, len(a), SLAB):
        some = a[at : at + SLAB]
        i, j = np.nonzero(np.bitwise_count(some[:, None] ^ b[None, :]) <= radius)
        if not len(i):
            continue
        left, right = some.copy(), b.copy()
        while (left[i] != right[j]).any():  # the least fingerprint spreads along the links
            np.minimum.at(right, j, left[i])
            np.minimum.at(left, i, right[j])
        for own, least in ((some[i], left[i]), (b[j], right[j])):
            found.append(np.unique(np.stack([own, least], axis=1)[own != least], axis=0))
    return np.concatenate(found) if found else np.empty((0, 2), np.int64)


def links_within(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all pairs at most ``radius`` bits apart.

    No pair within the radius is lost, though a dense group gets a few links
    per member instead of all its pairs.
    """
    bits = 64 // QUARTERS
    counts = [F.bit_count(F.shiftrightunsigned("fingerprint", i * bits).bitwiseAND(F.lit((1 << bits) - 1))) for i in range(QUARTERS)]
    #: Counts are digits of the tile's number, with room for the radius on either side.
    base = bits + 1 + 2 * radius
    places = [base**i for i in range(QUARTERS)]
    tile = sum((count + radius) * place for count, place in zip(counts, places)).cast("int")
    blocks = stored(
        prints.select("fingerprint").distinct().select(tile.alias("tile"), "fingerprint")
        .repartition("tile").sortWithinPartitions("tile")
        .mapInArrow(_blocks, "tile int, number int, prints binary"),
        "blocks",
    )
    steps = [s for s in product(range(-radius, radius + 1), repeat=QUARTERS) if sum(map(abs, s)) <= radius]
    shifts = sorted({abs(sum(x * place for x, place in zip(s, places))) for s in steps})
    visitors = (
        blocks.select(F.explode(F.array(*map(F.lit, shifts))).alias("shift"), F.col("tile").alias("from_tile"), F.col("number").alias("from_number"), F.col("prints").alias("other"))
        .withColumn("tile", F.col("from_tile") + F.col("shift"))
    )
    pairs = blocks.join(visitors, "tile").where("tile <> from_tile OR number <= from_number").select("prints", "other")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in zip(*(c.to_pylist() for c in batch.columns)):
                links = _forest(np.frombuffer(a, np.int64), np.frombuffer(b, np.int64), radius)
                if len(links):
                    yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])

    return pairs.mapInArrow(compare, "a long, b long")


def group_keepers(rows: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(fingerprint, keeper): the least ``id`` among all rows whose fingerprints are linked, directly or in steps.

    ``rows`` has (id, fingerprint); ids order and may repeat or be null, and a
    group of nulls only has a null keeper.
    """
    roots = components(links_within(rows, radius)).withColumnRenamed("node", "fingerprint")
    firsts = rows.groupBy("fingerprint").agg(F.min("id").alias("first"))
    rooted = stored(firsts.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")), "rooted")
    keepers = stored(rooted.groupBy("root").agg(F.min("first").alias("keeper")), "keepers")
    return stored(rooted.join(keepers, "root").select("fingerprint", "keeper"), "print-keepers")


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    ``fingerprint`` is a signed long; ``component_id`` is the smallest doc_id
    that links of at most ``radius`` bits reach, the document's own included.
    Null, empty and blank texts share fingerprint zero and so one group.
    Repeated rows stay repeated.
    """
    rows = stored(fingerprints(docs, "doc_id", shingle=shingle), "fingerprints")
    keepers = group_keepers(rows.withColumnRenamed("doc_id", "id"), radius)
    return rows.join(keepers, "fingerprint").select("doc_id", "fingerprint", F.col("keeper").alias("component_id"))


def without_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """One document of each group, the one with the smallest doc_id, with all its columns.

    Documents without an id come after all others.  Of repeated rows one stays.
    """
    whole = docs.select(F.struct("*").alias("doc"), "doc_id", "text", F.monotonically_increasing_id().alias("row"))
    rows = stored(fingerprints(whole, "doc", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row").alias("id"), shingle=shingle), "fingerprinted")
    keepers = group_keepers(rows.select("id", "fingerprint"), radius)
    copies = rows.select("id", "fingerprint").join(keepers, "fingerprint").where("id.row <> keeper.row").select(F.col("id.row").alias("copy"))
    return rows.join(stored(copies, "copies"), F.col("id.row") == F.col("copy"), "left_anti").select("doc.*")


def simhash_groups(spark: SparkSession, location: str) -> DataFrame:
    """Fingerprint (16 hex digits) and group of every document."""
    groups = near_duplicate_groups(read_table(spark, location, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
