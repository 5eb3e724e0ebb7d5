"""Exact distinct patients of any group of months, from what each month stores.

Distinct counts of single months cannot be added up, since a patient may come
in several.  Each month therefore keeps its patients as bitmaps over the dense
patient keys; the bitmaps of several months join to exactly the patients of all
of them, without reading a visit again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.months import MONTH, month_of_key

#: Stored bitmaps, of 4 KB each, that a task joins to those of longer periods.
BITMAPS_PER_TASK = 10_000
STORED = f"{MONTH} date, specialty_name string, bucket bigint, patients binary, encounters bigint"


def month_patients(fact: DataFrame, dim_specialty: DataFrame) -> DataFrame:
    """Patients and visits of each month and specialty name, one bitmap for every 32,768 patient keys that occur.

    Visits are dealt out before they are grouped, since a visit is much smaller
    than the bitmap that it would be sent in.
    """
    key = [MONTH, "specialty_name", "bucket"]
    return (
        fact.join(dim_specialty.select("specialty_key", "specialty_name"), "specialty_key")
        .select(
            month_of_key("encounter_date_key").alias(MONTH),
            "specialty_name",
            F.bitmap_bucket_number("patient_key").alias("bucket"),
            "patient_key",
        )
        .repartition(*key)
        .groupBy(*key)
        .agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("patient_key")).alias("patients"),
            F.count(F.lit(1)).alias("encounters"),
        )
    )


def store_months(patients: DataFrame, path: str) -> None:
    """Write :func:`month_patients` by month: the months it holds are replaced, files of all others stay as they are."""
    (
        patients.hint("rebalance", MONTH)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(MONTH)
        .parquet(path)
    )


def read_months(spark: SparkSession, path: str) -> DataFrame:
    """What :func:`store_months` wrote."""
    return spark.read.schema(STORED).parquet(path)


def unique_patients_by_period(months: DataFrame) -> DataFrame:
    """Visits and distinct patients per quarter and year, for each specialty name and for all specialties together.

    ``months`` are the stored months.  Rows over all specialties have
    ``all_specialties`` true and no name; specialties without a name have a row
    of their own.
    """
    periods = F.array(*(F.struct(F.lit(p).alias("period"), F.trunc(MONTH, p).alias("period_start")) for p in ("quarter", "year")))
    names = F.array(
        F.struct("specialty_name", F.lit(False).alias("all_specialties")),
        F.struct(F.lit(None).cast("string").alias("specialty_name"), F.lit(True).alias("all_specialties")),
    )
    # Quarters and years, with and without the specialty, are joined bucket by bucket before any count.
    joined = (
        months.repartition(months.count() // BITMAPS_PER_TASK + 1, "bucket")
        .select(F.inline(periods), names.alias("names"), "bucket", "patients", "encounters")
        .select("period", "period_start", F.inline("names"), "bucket", "patients", "encounters")
        .groupBy("period", "period_start", "all_specialties", "specialty_name", "bucket")
        .agg(F.bitmap_or_agg("patients").alias("patients"), F.sum("encounters").alias("encounters"))
    )
    return joined.groupBy("period", "period_start", "all_specialties", "specialty_name").agg(
        F.sum("encounters").alias("total_encounters"), F.sum(F.bitmap_count("patients")).alias("unique_patients")
    )
