"""Join each row to the version of its key that was valid at the row's time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asof_join(rows: DataFrame, versions: DataFrame, key: str, at: str, since: str) -> DataFrame:
    """``rows`` with ``version``, the latest of ``versions`` that began at or before ``at``.

    Both have ``key``; versions begin at ``since``, or have always been valid
    where that is NULL, and no key has two that begin at once.  ``version`` is
    a struct of the columns of ``versions``, NULL for rows without a key, a
    time or a version.  No row is lost or repeated.

    Rows and the versions of the same day are sorted together, and the last
    version is carried forward.  Rows before a day's first version take the
    one carried over from earlier days, which is looked up in a summary with one
    row per key and day.  So no task holds all rows of a frequent key.
    """
    long_ago = F.lit("0001-01-01").cast("timestamp_ntz")
    day = lambda time: time.cast("date")
    nothing = F.lit(None)
    version = F.struct(*versions.columns)
    began = F.coalesce(F.col(since), long_ago)

    placed = versions.where(F.col(key).isNotNull()).select(F.col(key).alias("_key"), day(began).alias("_day"), began.alias("_time"), version.alias("version"), F.lit(0).alias("_kind"))
    kind = placed.schema["version"].dataType
    usable = F.col(key).isNotNull() & F.col(at).isNotNull()
    timed = rows.where(usable).select(F.col(key).alias("_key"), day(F.col(at)).alias("_day"), F.col(at).alias("_time"), F.struct("*").alias("_row"))

    latest: Column = F.max_by("version", "_time")
    days = placed.groupBy("_key", "_day").agg(latest.alias("version"))
    days = days.unionByName(timed.select("_key", "_day").distinct().withColumn("version", nothing.cast(kind)))
    days = days.groupBy("_key", "_day").agg(F.first("version", ignorenulls=True).alias("version"))
    earlier = Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("_key", "_day", F.last("version", ignorenulls=True).over(earlier).alias("_carried"))

    together = timed.withColumns({"version": nothing.cast(kind), "_kind": F.lit(1)}).unionByName(placed.withColumn("_row", nothing.cast(timed.schema["_row"].dataType)))
    so_far = Window.partitionBy("_key", "_day").orderBy("_time", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    same_day = together.withColumn("version", F.last("version", ignorenulls=True).over(so_far)).where("_kind = 1")
    found = same_day.join(carried, ["_key", "_day"], "left").select("_row.*", F.coalesce("version", "_carried").alias("version"))
    return found.unionByName(rows.where(~usable).withColumn("version", nothing.cast(kind)))
