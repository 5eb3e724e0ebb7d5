"""Score texts for quality with a regularised quadratic discriminant.

Each text becomes a short vector of transformed statistics.  Every class is a
normal distribution whose covariance is drawn towards the average of both; the
score compares the two densities, by way of Mahalanobis distances from factors
that are inverted once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf

from .common import read_table, stored

#: How far a class's covariance moves towards the average of both classes, and what is added to each variance.
SHRINKAGE, RIDGE = 0.2, 0.02
#: A statistic counts at most this many standard deviations from the mean of all labelled texts.
CLIP = 6.0
#: Rows of the held-out part: the remainder of the id's CRC-32.
FOLDS, HELD_OUT = 4, 2
#: Kinds of bytes whose shares are statistics of their own.
BYTE_KINDS = (b"#*$%&|<>", b"!?", b".,;:", b"0123456789", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"\n")
SIZE = len(BYTE_KINDS) + 6
#: Shares count as if a text had this many more ordinary words, so that chance says little in short ones.
DAMPING = 20


def text_statistics(text: str | None) -> np.ndarray:
    """The vector of one whole text; zeros for a text without words."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return np.zeros(SIZE)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    letters = counts.sum() - counts[32]
    shares = np.array([counts[list(kind)].sum() for kind in BYTE_KINDS]) / (letters + 5 * DAMPING)
    seen = Counter(words)
    pairs = len(set(zip(words, words[1:])))
    lengths = [letters / len(words), len(max(seen, key=len))]
    return np.concatenate([
        np.log(shares + 0.002),
        np.log1p(lengths),
        [np.log1p(len(words))],
        np.sqrt(np.array([len(words) - len(seen), len(words) - 1 - pairs, max(seen.values()) - 1]) / (len(words) + DAMPING)),
    ])


class Discriminant(NamedTuple):
    """Scaling of the statistics and, per class, the mean, inverted factor and log density at the mean."""

    centre: np.ndarray
    scale: np.ndarray
    means: list[np.ndarray]
    factors: list[np.ndarray]
    heights: list[float]

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        z = self.scaled(x)
        logs = [height - ((z - mean) @ factor.T).__pow__(2).sum(axis=1) / 2 for mean, factor, height in zip(self.means, self.factors, self.heights)]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))

    def scaled(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.centre) / self.scale, -CLIP, CLIP)


def sums(rows: DataFrame) -> dict[int, np.ndarray]:
    """Per class the sums of products of (1, statistics), over all rows of (label, statistics).

    Tasks add up their own rows first, so that a few hundred numbers per task are shuffled.
    """

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, SIZE + 1, SIZE + 1))
        for batch in batches:
            for label, part in batch.groupby("label"):
                x = np.column_stack([np.ones(len(part)), np.stack(part["statistics"])])
                total[int(label)] += x.T @ x
        yield pd.DataFrame({"place": np.arange(total.size), "value": total.ravel()})

    added = rows.mapInPandas(partial, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    total = np.zeros(2 * (SIZE + 1) ** 2)
    total[added["place"]] = added["value"]
    return dict(enumerate(total.reshape(2, SIZE + 1, SIZE + 1)))


def fit(products: dict[int, np.ndarray]) -> Discriminant | None:
    """The discriminant from :func:`sums`; None when a class has no rows."""
    counts = np.array([products[c][0, 0] for c in (0, 1)])
    if not counts.all():
        return None
    everything = products[0] + products[1]
    centre = everything[0, 1:] / counts.sum()
    scale = np.sqrt(np.maximum(np.diag(everything)[1:] / counts.sum() - centre**2, 1e-6))
    means, spreads = [], []
    for c in (0, 1):
        mean = products[c][0, 1:] / counts[c]
        means.append((mean - centre) / scale)
        spreads.append((products[c][1:, 1:] / counts[c] - np.outer(mean, mean)) / np.outer(scale, scale))
    pooled = (spreads[0] * counts[0] + spreads[1] * counts[1]) / counts.sum()
    factors, heights = [], []
    for c in (0, 1):
        lower = np.linalg.cholesky((1 - SHRINKAGE) * spreads[c] + SHRINKAGE * pooled + RIDGE * np.eye(SIZE))
        factors.append(np.linalg.inv(lower))
        heights.append(float(np.log(counts[c] / counts.sum()) - np.log(np.diag(lower)).sum()))
    return Discriminant(centre, scale, means, factors, heights)


def held_out(doc_id: str = "doc_id", folds: int = FOLDS, part: int = HELD_OUT) -> Column:
    """Whether a row belongs to the part that no label is learned from; rows without an id do not."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == part, F.lit(False))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score) for every document.

    ``labels`` has (doc_id, quality); null labels and held-out rows are not
    learned from.  Empty and null texts have a vector of zeros and are scored
    like others.  When the labels lack a class every score is 0.5.
    """

    @pandas_udf("array<double>")
    def statistics(texts: pd.Series) -> pd.Series:
        return texts.map(text_statistics)

    rows = stored(docs.select("doc_id", held_out().alias("held_out"), statistics("text").alias("statistics")), "text-statistics")
    known = labels.where("quality IN (0, 1)").select("doc_id", F.col("quality").alias("label"))
    model = fit(sums(rows.where("NOT held_out").join(known, "doc_id").select("label", "statistics")))

    @pandas_udf("double")
    def score(vectors: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.stack(vectors)) if model and len(vectors) else np.full(len(vectors), 0.5))

    return rows.select("doc_id", "held_out", score("statistics").alias("score"))


def quality_predictions(spark: SparkSession, location: str) -> DataFrame:
    """Score every document and predict good quality from 0.7 on."""
    scored = quality_scores(read_table(spark, location, "documents"), read_table(spark, location, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
