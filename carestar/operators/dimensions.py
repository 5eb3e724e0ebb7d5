"""Dimension tables of the encounter star schema.

Each dimension is a projection of one source table plus a dense surrogate key
that follows natural-key order and restarts at 1 on every reload.  The small
domains (encounter types, claim statuses) are numbered in binary name order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import age_group, age_years, date_key
from ..functions.keys import dense_keys, small_dense_keys


def date_bounds(encounters: DataFrame, billing: DataFrame, encounter_procedures: DataFrame) -> DataFrame:
    """Earliest and latest calendar date among visit, discharge, claim and procedure dates.

    One aggregate per table, so each table is scanned once; NULLs are ignored
    and the result is one row, NULL when no table holds a date.
    """
    e = encounters.agg(
        F.least(F.min(F.col("encounter_date").cast("date")), F.min(F.col("discharge_date").cast("date"))).alias("lo1"),
        F.greatest(F.max(F.col("encounter_date").cast("date")), F.max(F.col("discharge_date").cast("date"))).alias("hi1"),
    )
    b = billing.agg(F.min("claim_date").alias("lo2"), F.max("claim_date").alias("hi2"))
    p = encounter_procedures.agg(F.min("procedure_date").alias("lo3"), F.max("procedure_date").alias("hi3"))
    return e.crossJoin(b).crossJoin(p).select(
        F.least("lo1", "lo2", "lo3").alias("min_date"),
        F.greatest("hi1", "hi2", "hi3").alias("max_date"),
    )


def dim_date(bounds: DataFrame) -> DataFrame:
    """One row per day from min_date to max_date with precomputed calendar parts.

    day_of_week is ISO (Monday 1 .. Sunday 7) and week_of_year the ISO week,
    paired with the calendar year.  The day count is bounded by the calendar
    span of the data, not by its volume.
    """
    days = bounds.select(
        F.explode(F.sequence(F.col("min_date"), F.col("max_date"), F.expr("INTERVAL 1 DAY"))).alias("calendar_date")
    )
    d = F.col("calendar_date")
    dow = (F.weekday(d) + 1).cast("smallint")
    return days.select(
        date_key(d).alias("date_key"),
        d,
        F.year(d).cast("smallint").alias("year"),
        F.quarter(d).cast("smallint").alias("quarter"),
        F.month(d).cast("smallint").alias("month"),
        F.date_format(d, "MMM").alias("month_name"),
        F.dayofmonth(d).cast("smallint").alias("day_of_month"),
        dow.alias("day_of_week"),
        F.weekofyear(d).cast("smallint").alias("week_of_year"),
        dow.isin(6, 7).alias("is_weekend"),
    )


def dim_encounter_type(encounters: DataFrame) -> DataFrame:
    """Distinct non-NULL encounter types, keyed 1.. in binary name order."""
    types = encounters.where(F.col("encounter_type").isNotNull()).select(F.col("encounter_type").alias("type_name"))
    return small_dense_keys(types, "type_name", "encounter_type_key")


def dim_claim_status(billing: DataFrame) -> DataFrame:
    """Distinct non-NULL claim statuses, compared exactly, keyed 1.. in binary order."""
    statuses = billing.where(F.col("claim_status").isNotNull()).select("claim_status")
    return small_dense_keys(statuses, "claim_status", "claim_status_key")


def _copy_with_key(df: DataFrame, natural_key: str, key_name: str, columns: list[str]) -> DataFrame:
    return dense_keys(df.select(natural_key, *columns), natural_key, key_name)


def dim_specialty(specialties: DataFrame) -> DataFrame:
    return _copy_with_key(specialties, "specialty_id", "specialty_key", ["specialty_name", "specialty_code"])


def dim_department(departments: DataFrame) -> DataFrame:
    return _copy_with_key(departments, "department_id", "department_key", ["department_name", "floor", "capacity"])


def dim_provider(providers: DataFrame) -> DataFrame:
    """Providers with their natural specialty and department ids kept as lineage."""
    return _copy_with_key(
        providers,
        "provider_id",
        "provider_key",
        ["first_name", "last_name", "credential", "specialty_id", "department_id"],
    )


def dim_diagnosis(diagnoses: DataFrame) -> DataFrame:
    return _copy_with_key(diagnoses, "diagnosis_id", "diagnosis_key", ["icd10_code", "icd10_description"])


def dim_procedure(procedure_codes: DataFrame) -> DataFrame:
    return _copy_with_key(procedure_codes, "procedure_id", "procedure_key", ["cpt_code", "cpt_description"])


def patient_age(patients: DataFrame, as_of: dt.date) -> DataFrame:
    """Each patient's age in completed years on ``as_of``."""
    return patients.select("patient_id", age_years("date_of_birth", as_of).alias("age"))


def dim_patient(patients: DataFrame, as_of: dt.date) -> DataFrame:
    """Patients with demographics copied as stored and the age group on the load date."""
    keyed = dense_keys(
        patients.select("patient_id", "mrn", "first_name", "last_name", "gender", "date_of_birth"),
        "patient_id",
        "patient_key",
    )
    return keyed.withColumn("age_group", age_group(age_years("date_of_birth", as_of)))
