"""Score texts for toxicity by their highest-scoring passages.

Words get the log-odds of occurring in toxic rather than clean labelled texts,
with a Dirichlet prior from all texts; stems stand in for words that are too
rare.  A linear scan finds every passage whose score cannot be raised by
changing its ends.  Extreme-value statistics of clean texts say how surprising
a passage is for the length of its text, and a text's surprises are summed.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf

from .common import read_table
from .quality_classifier import held_out

#: Labelled texts of each class that are learned from, chosen by hash.
SAMPLE = 10_000
#: Letters of the stems that are counted beside whole words, longest first.
STEMS = (6, 5, 4)
#: A word or stem counts when this many texts hold it and its log-odds less so many standard deviations reach a least score.
LEAST_TEXTS, DEVIATIONS, LEAST_SCORE = 5, 2.0, 0.5
#: Weight of the prior, in texts, and what every other word takes from a passage's score.
PRIOR, DRIFT = 2.0, 0.1
FOLDS, HELD_OUT = 5, 0
WORD = re.compile(r"[^\W\d_]+")


class ToxicModel(NamedTuple):
    """Log-odds of words and stems (stems end in *), decay and rate of clean maxima, and the final scaling."""

    odds: dict[str, float]
    decay: float = 1.0
    rate: float = 1.0
    slope: float = 1.0
    offset: float = 0.0


class WordScores(dict):
    """Scores by word, from the word itself or its longest known stem; -DRIFT where neither is known."""

    def __init__(self, odds: dict[str, float]):
        super().__init__()
        self.odds = odds

    def __missing__(self, word: str) -> float:
        if len(self) > 500_000:
            self.clear()
        keys = (word, *(f"{word[:n]}*" for n in STEMS if len(word) >= n))
        self[word] = next((self.odds[k] for k in keys if k in self.odds), -DRIFT)
        return self[word]


def passages(scores: np.ndarray) -> list[tuple[float, int, int]]:
    """All maximal-scoring segments as (score, start, end), in order, end exclusive.

    Only positions with a positive score can begin or end one, so the scan
    visits these and takes the sums between them from running totals.
    """
    total = np.concatenate([[0.0], np.cumsum(scores)]).tolist()
    #: Total before the start, total at the end, start, end, and the nearest segment before it with a lower first total.
    held: list[tuple[float, float, int, int, int]] = []
    for at in np.flatnonzero(scores > 0).tolist():
        left, right, start, end = total[at], total[at + 1], at, at + 1
        lower = len(held) - 1
        while True:
            while lower >= 0 and held[lower][0] >= left:
                lower = held[lower][4]  # those in between begin no lower, so none is looked at twice
            if lower < 0 or held[lower][1] >= right:
                held.append((left, right, start, end, lower))
                break
            left, _, start, _, further = held[lower]
            del held[lower:]
            lower = further
    return [(right - left, start, end) for left, right, start, end, _ in held]


def evidence(text: str | None, scores: WordScores, decay: float, rate: float) -> tuple[float, float, int]:
    """Summed surprise of a text's significant passages, or that of its best one; also the best score and the words."""
    words = WORD.findall((text or "").lower())
    values = np.fromiter(map(scores.__getitem__, words), float, len(words))
    for at in np.flatnonzero(values > 0)[::-1]:
        if at and words[at] == words[at - 1]:  # a word said over and over counts once
            values[at] = -DRIFT
    found = passages(values)
    size = max(1, len(words))
    best = max((s for s, _, _ in found), default=0.0)
    surprise = [decay * s - np.log(rate * size) for s, _, _ in found]
    return sum(x for x in surprise if x > 3) or decay * best - np.log(rate * size), best, size


def text_words() -> Column:
    """One row for each different word of ``text``, in lower case."""
    return F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word")


def word_keys() -> Column:
    """One row for ``word`` itself and for each of its stems; null where it is too short for a stem."""
    return F.explode(F.array(F.col("word"), *(F.when(F.length("word") >= n, F.concat(F.substring("word", 1, n), F.lit("*"))) for n in STEMS))).alias("key")


def word_prior(docs: DataFrame) -> DataFrame:
    """(key, usual): how often a word or stem stands in a text of the whole corpus, counted over all of ``docs``.

    A stem's share adds up those of its words.
    """
    texts = docs.where("text IS NOT NULL")
    found = texts.select(text_words()).where("word != ''").groupBy("word").agg(F.count("*").alias("texts"))
    size = texts.agg(F.count("*").alias("size"))
    return (
        found.select("texts", word_keys())
        .where("key IS NOT NULL")
        .groupBy("key")
        .agg(F.sum("texts").alias("texts"))
        .select("key", F.least(F.lit(1.0), F.col("texts") / size.scalar()).alias("usual"))
    )


def key_counts(texts: DataFrame) -> DataFrame:
    """(key, toxic, clean): how many different texts of each class hold a word or stem, from rows of (text, toxic, row).

    A stem counts where it stands for at least two different words.  Equal texts
    are sent to one task before they are split, so only counts of whole tasks are
    sent on, not the words of each text.
    """
    return (
        texts.dropDuplicates(["toxic", "row"])
        .select("toxic", "row", text_words())
        .where("word != ''")
        .select("toxic", "row", "word", word_keys())
        .where("key IS NOT NULL")
        .groupBy("toxic", "row", "key")
        .agg(F.min("word").alias("first"), F.max("word").alias("last"))
        .groupBy("key")
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"), (F.min("first") < F.max("last")).alias("several"))
        .where("several OR NOT endswith(key, '*')")
        .drop("several")
    )


def word_odds(texts: DataFrame, docs: DataFrame) -> tuple[dict[str, float], float]:
    """Scores of telling words and stems, and their share of the words in clean texts, from rows of (text, toxic, row).

    The score is the log-odds less its uncertainty, so that chance finds weigh
    little.  The prior comes from all of ``docs``.
    """
    clean = 1 - F.col("toxic")
    sizes = texts.agg(F.sum("toxic").alias("toxic"), F.sum(clean).alias("clean"), F.sum(clean * F.size(F.split("text", r"\s+"))).alias("words")).first()
    if not sizes["toxic"] or not sizes["clean"]:
        return {}, 1.0
    prior = PRIOR * F.col("usual")
    side = lambda name: F.log((F.col(name) + prior) / (sizes[name] + PRIOR - F.col(name) - prior))
    deviation = F.sqrt(1 / (F.col("toxic") + prior + 0.5) + 1 / (F.col("clean") + prior + 0.5))
    telling = (
        key_counts(texts)
        .where(F.col("toxic") + F.col("clean") >= LEAST_TEXTS)
        .join(word_prior(docs), "key")
        .withColumn("score", side("toxic") - side("clean") - DEVIATIONS * deviation)
        .where(F.col("score") > LEAST_SCORE)
        .collect()
    )
    return {r["key"]: r["score"] for r in telling}, sum(r["clean"] + 0.5 for r in telling) / sizes["words"]


def solve_decay(odds: dict[str, float], clean_rate: float) -> float:
    """The decay x > 0 for which exp(x * score) averages one over the words of clean texts."""
    if not odds:
        return 1.0
    values, share = np.array(list(odds.values())), min(0.01, clean_rate) / len(odds)
    low, high = 1e-3, 20.0
    for _ in range(60):
        middle = (low + high) / 2
        grown = share * np.exp(np.minimum(middle * values, 700)).sum() + (1 - share * len(odds)) * np.exp(-middle * DRIFT)
        low, high = (low, middle) if grown > 1 else (middle, high)
    return low


def fit_scaling(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, lightly penalised."""
    z, theta = np.column_stack([np.clip(x, -30, 30), np.ones(len(x))]), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(z @ theta, -30, 30)))
        weight = p * (1 - p) + 1e-6
        theta += np.linalg.solve((z.T * weight) @ z + np.eye(2), z.T @ (y - p) - theta)
    return float(theta[0]), float(theta[1])


def learn(docs: DataFrame, labels: DataFrame) -> ToxicModel:
    """Fit on at most SAMPLE labelled texts of each class outside the held-out part."""
    open_labels = labels.where(~held_out(folds=FOLDS, part=HELD_OUT) & F.col("doc_id").isNotNull())
    chosen = [open_labels.where(F.col("toxic") == c).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE) for c in (0, 1)]
    sample = F.broadcast(chosen[0].union(chosen[1]))  # SAMPLE bounds its size
    texts = docs.join(sample, "doc_id").select("text", "toxic", F.xxhash64("text").alias("row")).where("text IS NOT NULL")
    odds, clean_rate = word_odds(texts, docs)
    decay = solve_decay(odds, clean_rate)

    @pandas_udf("struct<evidence:double,best:double,size:long>")
    def measure(column: pd.Series) -> pd.DataFrame:
        scores = WordScores(odds)
        return pd.DataFrame([evidence(t, scores, decay, 1.0) for t in column], columns=["evidence", "best", "size"])

    rows = texts.select("toxic", measure("text").alias("m")).select("toxic", "m.*").limit(4 * SAMPLE).toPandas()
    clean = rows[rows["toxic"] == 0]
    if not odds or clean.empty:
        return ToxicModel({})
    rate = len(clean) / float((clean["size"] * np.exp(-decay * clean["best"])).sum())
    slope, offset = fit_scaling((rows["evidence"] - np.log(rate)).to_numpy(), rows["toxic"].to_numpy(float))
    return ToxicModel(odds, decay, rate, max(slope, 1e-3), offset)


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score) for every document.

    ``labels`` has (doc_id, toxic).  Null texts and texts without words have no
    passage and score low.  Repeated rows stay and score alike.  When the labels
    lack a class, every score is zero.
    """
    model = learn(docs, labels)

    @pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        scores = WordScores(model.odds)
        found = np.array([evidence(t, scores, model.decay, model.rate)[0] for t in texts], float)
        return pd.Series(1 / (1 + np.exp(-np.clip(model.slope * found + model.offset, -30, 30))) if model.odds else np.zeros(len(found)))

    return docs.select("doc_id", held_out(folds=FOLDS, part=HELD_OUT).alias("held_out"), score("text").alias("score"))


def toxicity_predictions(spark: SparkSession, location: str) -> DataFrame:
    """Score every document and predict toxicity from 0.5 on."""
    scored = toxicity_scores(read_table(spark, location, "documents"), read_table(spark, location, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
