"""Dense surrogate keys without a single-partition window.

A global ``row_number()`` over the whole table moves every row into one task,
and ``monotonically_increasing_id`` is neither dense nor stable across
partitionings.  ``dense_keys`` instead cuts the integer natural key into range
buckets, numbers rows inside each bucket with a window partitioned by the
bucket, and adds the count of all earlier buckets.  Because the natural key is
unique, a bucket of width w holds at most w rows, so no task sees more than
its share; the table of bucket counts has at most ``buckets`` rows and is the
only thing broadcast.  The result does not depend on the input partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 4096


def dense_keys(
    df: DataFrame,
    order_col: str,
    key_name: str,
    *,
    bounds_of: DataFrame | None = None,
    buckets: int = DEFAULT_BUCKETS,
    order_extra: list[str] | None = None,
) -> DataFrame:
    """Add ``key_name`` = 1, 2, ... in ascending order of the integer ``order_col``.

    ``order_extra`` breaks ties when ``order_col`` repeats (for example a
    version number within a provider).  ``bounds_of`` is any DataFrame with an
    ``order_col`` column whose range covers ``df`` (for example the
    unfiltered source); its min and max pick the bucket width.  It defaults
    to ``df``.
    """
    src = df if bounds_of is None else bounds_of
    bounds = src.agg(F.min(order_col).alias("_lo"), F.max(order_col).alias("_hi"))
    width = _div(F.col("_hi") - F.col("_lo"), F.lit(buckets)) + F.lit(1)
    bucketed = (
        df.crossJoin(F.broadcast(bounds))
        .withColumn("_b", _div(F.col(order_col) - F.col("_lo"), width))
        .drop("_lo", "_hi")
    )
    in_bucket = Window.partitionBy("_b").orderBy(order_col, *(order_extra or []))
    ranked = bucketed.withColumn("_rn", F.row_number().over(in_bucket))
    counts = bucketed.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_b", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    keyed = ranked.join(F.broadcast(offsets), "_b").withColumn(
        key_name, (F.col("_off") + F.col("_rn")).cast("long")
    )
    return keyed.select(key_name, *df.columns)


def _div(a: Column, b: Column) -> Column:
    """Exact integral division of longs."""
    return F.call_function("div", a.cast("long"), b.cast("long"))


def small_dense_keys(df: DataFrame, order_cols: list[str] | str, key_name: str, key_type: str = "smallint") -> DataFrame:
    """Number the distinct rows of a small domain 1, 2, ... in binary order.

    For dimensions whose key type bounds the member count (a SMALLINT key
    holds at most 32,767 members), so one ordered window is cheap.
    """
    cols = [order_cols] if isinstance(order_cols, str) else list(order_cols)
    members = df.select(*cols).distinct()
    numbered = members.withColumn(
        key_name, F.row_number().over(Window.orderBy(*[F.col(c).asc_nulls_first() for c in cols])).cast(key_type)
    )
    return numbered.select(key_name, *cols)
