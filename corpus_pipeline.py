"""Turn raw documents into a training mix, stage by stage.

Each stage takes (spark, docs, location), where location holds the tables, and
returns what the next one works on.  :func:`run` writes every stage's result
below the shared working folder, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carestar.llm.common import read_table, stored
from carestar.llm.decontamination import without_benchmark_items
from carestar.llm.mixing import mixed_documents
from carestar.llm.quality_rules import good_documents
from carestar.llm.secrets import without_secrets
from carestar.llm.simhash import without_near_duplicates


def quality_rules(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return good_documents(docs, read_table(spark, location, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    return without_near_duplicates(docs)


def benchmark_items(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_benchmark_items(docs, read_table(spark, location, "benchmark"))


def secrets(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Mask secrets in the texts."""
    return without_secrets(docs)


def source_mix(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Repeat or thin documents so that each source gets its share of words."""
    return mixed_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("benchmark_items", benchmark_items),
    ("secrets", secrets),
    ("source_mix", source_mix),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, location, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, location), name)
    return docs
