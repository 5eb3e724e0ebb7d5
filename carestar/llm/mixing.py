"""Mix sources to target weights by repeating or thinning their documents.

Each source gets a target number of words.  Target over size is its repetition
rate; a document is emitted floor(rate) times, and once more when a number
seeded by its hash falls below the rate's fraction.  Each source uses, of a few
seeds, the one that brings it nearest to its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import read_table, stored, words

#: Weights given in turn to the sources in code point order, null last.
WEIGHTS = (5.0, 2.0, 1.0)
#: All targets together, as a share of all words.
BUDGET = 1.5
#: No source is repeated more often than this.
MOST_REPEATS = 2.0
#: Seeds that each source may choose from.
SEEDS = 32


def copies(key: Column | str, seed: Column) -> Column:
    """How often the mix takes a document, from its ``key`` and its source's ``rate``."""
    draw = F.shiftrightunsigned(F.xxhash64(key, seed), 11) / F.lit(float(2**53))
    return (F.floor("rate") + (draw < F.col("rate") - F.floor("rate")).cast("int")).cast("int")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET, most_repeats: float = MOST_REPEATS) -> DataFrame:
    """(source, source_size, target) from rows of (source, size).

    The budget is shared by weight.  Where a share is above ``most_repeats``
    times the source's size, the target stops there and the excess goes to the
    others by weight, until none is above.  In order of that limit per weight
    the stopped sources come first, so running sums find the final share in
    one pass.  The windows hold one row per source, never documents.
    """
    limit, weight = F.col("source_size") * F.lit(most_repeats), F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("limit_per_weight", "place")
    before, onward = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("place", F.row_number().over(by_name) - 1)
        .withColumn("weight", weight)
        .withColumn("limit_per_weight", limit / F.col("weight"))
        .withColumn("left_over", F.sum("source_size").over(everything) * F.lit(budget) - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
        .withColumn("share", F.col("left_over") / F.sum("weight").over(onward))
        .withColumn("first_free", F.min(F.when(F.col("limit_per_weight") > F.col("share"), F.struct("limit_per_weight", "place", "share"))).over(everything))
        .withColumn("target", F.least(limit, F.coalesce(F.col("first_free.share") * F.col("weight"), limit)))
        .select("source", "source_size", "target")
    )


def mixing_plan(sizes: DataFrame) -> DataFrame:
    """Per source its size, target, repetition rate and chosen seed, from rows of (source, size, key)."""
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = stored(source_targets(sizes).withColumn("rate", rate), "source-targets")
    aimed = targets.select(F.col("source").alias("aimed_source"), "rate", "target")
    taken = [F.abs(F.sum(F.col("size") * copies("key", F.lit(seed))) - F.first("target")) for seed in range(SEEDS)]
    seeds = (
        sizes.join(aimed, F.col("source").eqNullSafe(F.col("aimed_source")))
        .groupBy("source")
        .agg(F.array_min(F.array(*(F.struct(miss.alias("miss"), F.lit(seed).alias("seed")) for seed, miss in enumerate(taken))))["seed"].alias("seed"))
        .withColumnRenamed("source", "seeded_source")
    )
    return stored(targets.join(seeds, F.col("source").eqNullSafe(F.col("seeded_source"))).drop("seeded_source"), "mixing-plan")


def with_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """``docs`` (source, key, ...) with their source's figures and ``copies``, how often the mix takes each.

    The same document gets the same number on every run.  A null source is a
    source of its own.
    """
    planned = plan.withColumnRenamed("source", "planned_source")
    return (
        docs.join(planned, F.col("source").eqNullSafe(F.col("planned_source")))
        .withColumn("copies", copies("key", F.col("seed")))
        .drop("planned_source", "rate", "seed")
    )


def document_sizes(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size in words, key) of every document, written once; a null text has no words."""
    sizes = docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"), F.xxhash64("doc_id", "text").alias("key"))
    return stored(sizes, "document-sizes")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with all its columns.

    Repeated rows are documents of their own and share one draw.  Documents
    without words do no harm and follow their source's rate.  An empty table
    gives an empty mix.
    """
    plan = mixing_plan(document_sizes(docs))
    whole = docs.select(F.struct("*").alias("doc"), "source", F.xxhash64("doc_id", "text").alias("key"))
    taken = with_copies(whole, plan).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).select("doc.*")


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words the mix takes from it."""
    sizes = document_sizes(read_table(spark, location, "documents"))
    return with_copies(sizes, mixing_plan(sizes)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).cast("long").alias("taken")
    )
