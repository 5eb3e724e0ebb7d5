"""Reject low-quality text by rules whose cutoffs keep false rejections under a proven limit.

A document fails outright when it has very few words or mostly repeats itself.
Beyond that, three shares (symbols, repeated lines, repeated word windows) are
compared with cutoffs that labelled good documents select: per stratum and
rule, the strictest cutoff for which an exact binomial test still shows that at
most ``LIMIT`` of good documents are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import let, read_table, stored, words

SYMBOLS = "#*$%&|<>"
WINDOW = 5
#: A rule may reject at most this share of good documents in any stratum ...
LIMIT = 0.005
#: ... except with this probability, over all strata and rules together.
RISK = 0.05
#: Shares are compared in steps of 1 / STEPS.
STEPS = 200


def _covered_words(hashes: Column, width: int) -> Column:
    """Words inside windows whose hash occurs more than once; windows start at the hashes' positions."""

    def positions(ordered: Column) -> Column:
        twice = F.filter(ordered, lambda e, i: (e["hash"] == F.get(ordered, i - 1)["hash"]) | (e["hash"] == F.get(ordered, i + 1)["hash"]))
        return F.sort_array(F.transform(twice, lambda e: e["at"]))

    ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    start = F.struct(F.lit(-width).alias("at"), F.lit(0).alias("total"))
    step = lambda acc, at: F.struct(at.alias("at"), (acc["total"] + F.least(F.lit(width), at - acc["at"])).alias("total"))
    return F.aggregate(let(ordered, positions), start, step, lambda acc: acc["total"])


def repeated_words(words: Column, width: int = WINDOW) -> Column:
    """How many words lie in a ``width``-word window that the text holds at least twice, its first place included."""
    windows = F.transform(F.sequence(F.lit(0), F.size(words) - width), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(width))))
    count = let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(_covered_words(h, width)))
    return F.when(F.size(words) > width, count).otherwise(0)


def text_measures(text: Column) -> Column:
    """A struct of counts over one whole text; a null or empty text has zeros."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def measures(w: Column, li: Column) -> Column:
        counts = {
            "n_words": F.size(w),
            "word_chars": F.length(F.array_join(w, "")),
            "n_symbols": F.length(text) - F.length(F.translate(text, SYMBOLS, "")),
            "n_lines": F.size(li),
            "n_dup_lines": F.size(li) - F.size(F.array_distinct(li)),
            "n_repeat_words": repeated_words(w),
        }
        return F.struct(*(c.cast("long").alias(name) for name, c in counts.items()))

    return let(words(text), lambda w: let(lines, lambda li: measures(w, li)))


def _step(part: str, whole: str) -> Column:
    return F.when(F.col(whole) > 0, F.floor(F.col(part) * STEPS / F.col(whole)).cast("int")).otherwise(0)


def rule_steps() -> dict[str, Column]:
    """Each rule's share in steps, from the columns of :func:`text_measures`; higher is worse."""
    return {
        "symbols": _step("n_symbols", "word_chars"),
        "repeated_lines": _step("n_dup_lines", "n_lines"),
        "repeated_words": _step("n_repeat_words", "n_words"),
    }


def binomial_tail(successes: Column, trials: Column, rate: float) -> Column:
    """P(X <= successes) for X ~ Binomial(trials, rate), summed term by term."""
    odds = F.log(F.lit(rate / (1 - rate)))
    start = F.struct((trials * F.log(F.lit(1 - rate))).alias("log_term"), F.lit(0.0).alias("total"))

    def add(acc: Column, i: Column) -> Column:
        following = acc["log_term"] + odds + F.log((trials - i).cast("double")) - F.log((i + 1).cast("double"))
        return F.struct(F.coalesce(following, F.lit(float("-inf"))).alias("log_term"), (acc["total"] + F.exp(acc["log_term"])).alias("total"))

    return F.aggregate(F.sequence(F.lit(0).cast("long"), successes.cast("long")), start, add, lambda acc: F.least(acc["total"], F.lit(1.0)))


def certified_cutoffs(measured: DataFrame, labels: DataFrame, limit: float = LIMIT, risk: float = RISK) -> DataFrame:
    """(stratum, cutoffs): per stratum a map from rule to its cutoff; a share above it rejects.

    Only labelled good documents count.  Cutoffs of a rule are tested from the
    most lenient to stricter ones and the first failure stops the search, so
    the risk has to be divided only among strata and rules.  A stratum with too
    few good documents to prove anything gets no cutoff.
    """
    good = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1")
    steps = F.explode(F.array(*(F.struct(F.lit(rule).alias("rule"), step.alias("step")) for rule, step in rule_steps().items())))
    counts = (
        measured.join(good.select("doc_id"), "doc_id")
        .select("stratum", steps.alias("r"))
        .groupBy("stratum", "r.rule", "r.step")
        .agg(F.count("*").alias("documents"))
    )
    group = Window.partitionBy("stratum", "rule")
    level = F.lit(risk) / F.size(F.collect_set(F.struct("stratum", "rule")).over(Window.partitionBy()))
    tested = (
        counts.withColumn("good", F.sum("documents").over(group))
        .withColumn("rejected", F.sum("documents").over(group.orderBy(F.desc("step"))))
        .withColumn("level", level)
        # Beyond the limit itself the tail is far above any level, so it needs no summing.
        .withColumn("tail", F.when(F.col("rejected") < F.col("good") * limit, binomial_tail(F.col("rejected"), F.col("good"), limit)).otherwise(1.0))
    )
    return (
        tested.groupBy("stratum", "rule")
        .agg(F.max(F.when(F.col("tail") > F.col("level"), F.col("step"))).alias("cutoff"), F.first("good").alias("good"), F.first("level").alias("level"))
        .where(F.pow(F.lit(1 - limit), F.col("good")) <= F.col("level"))
        .groupBy("stratum")
        .agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    )


def with_verdicts(measured: DataFrame, labels: DataFrame) -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept``.

    ``measured`` has doc_id, stratum and the columns of :func:`text_measures`.
    Null and empty texts have no words and fail.  Repeated rows are judged
    alike; a null stratum is a stratum of its own; without labels only the
    outright rules reject.
    """
    cutoffs = stored(certified_cutoffs(measured, labels), "quality-cutoffs").withColumnRenamed("stratum", "cutoff_stratum")
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rejected = F.lit(False)
    for rule, step in rule_steps().items():
        rejected |= F.coalesce(step > F.col("cutoffs")[rule], F.lit(False))
    return (
        measured.join(cutoffs, F.col("stratum").eqNullSafe(F.col("cutoff_stratum")), "left")
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & ~rejected)
        .drop("cutoff_stratum", "cutoffs")
    )


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the rules keep, with all their columns; strata are languages."""
    measures = docs.select(F.struct("*").alias("doc"), "doc_id", F.col("lang").alias("stratum"), text_measures(F.col("text")).alias("m"))
    measured = stored(measures.select("doc", "doc_id", "stratum", "m.*"), "measured-documents")
    return with_verdicts(measured, labels).where("kept").select("doc.*")


def quality_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Counts and verdict for every document."""
    docs, labels = read_table(spark, location, "documents"), read_table(spark, location, "labels")
    measures = docs.select("doc_id", F.col("lang").alias("stratum"), text_measures(F.col("text")).alias("m"))
    measured = stored(measures.select("doc_id", "stratum", "m.*"), "text-measures")
    return with_verdicts(measured, labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
