"""Multiset comparison of report pairs across the source and star models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def multiset_difference(oltp: DataFrame, star: DataFrame, report: str) -> DataFrame:
    """Row counts and one-sided differences of two frames compared as multisets of whole rows.

    Rows are grouped on every column (grouping treats NULL as equal to NULL),
    each side's multiplicity is counted, and the surplus on each side summed.
    """
    cols = oltp.columns
    tagged = oltp.select(*cols, F.lit(1).alias("_a"), F.lit(0).alias("_b")).unionByName(
        star.select(*cols, F.lit(0).alias("_a"), F.lit(1).alias("_b"))
    )
    per_row = tagged.groupBy(*cols).agg(F.sum("_a").alias("_a"), F.sum("_b").alias("_b"))
    return per_row.agg(
        F.lit(report).alias("report"),
        F.coalesce(F.sum("_a"), F.lit(0)).cast("long").alias("oltp_rows"),
        F.coalesce(F.sum("_b"), F.lit(0)).cast("long").alias("star_rows"),
        F.coalesce(F.sum(F.greatest(F.col("_a") - F.col("_b"), F.lit(0))), F.lit(0)).cast("long").alias("only_oltp"),
        F.coalesce(F.sum(F.greatest(F.col("_b") - F.col("_a"), F.lit(0))), F.lit(0)).cast("long").alias("only_star"),
    )


def model_comparison(pairs: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """One row per report name of ``pairs`` (report -> (source-model frame, star-model frame))."""
    out = None
    for report, (oltp, star) in pairs.items():
        part = multiset_difference(oltp, star.select(*oltp.columns), report)
        out = part if out is None else out.unionByName(part)
    return out
