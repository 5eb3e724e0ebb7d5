"""Expressions and helpers that several text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_path

#: Words are runs of anything but space, tab, line feed, vertical tab, form feed and carriage return.
SPACES = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """The Parquet table ``name`` below ``location``."""
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def words(text: Column) -> Column:
    """The words of a text in order; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is evaluated once however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared working folder and read it back.

    This cuts the lineage like a checkpoint, survives lost executors, and lets
    the planner know the table's real size when it chooses a join.
    """
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hash_sample(df: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df`` with their ``draw``, the same ones on every run.

    Rows are chosen by the hash of their values without being moved; repeated
    rows are chosen together, so whoever collects the result sets a limit.
    """
    draw = F.xxhash64(*df.columns)
    last = df.select(draw.alias("draw")).orderBy("draw").limit(rows).agg(F.max("draw")).first()[0]
    return df.withColumn("draw", draw).where(F.col("draw") <= F.lit(last).cast("long"))
