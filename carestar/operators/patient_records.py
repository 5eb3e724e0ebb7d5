"""Each patient's whole history as one nested record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _in_order(value: Column, *keys: str) -> Column:
    """All values of a group by ``keys``, then by value, ascending with NULLs last."""
    flagged = [part for key in keys for part in (F.col(key).isNull().alias(f"{key}_missing"), F.col(key))]
    return F.transform(F.array_sort(F.collect_list(F.struct(*flagged, value.alias("value")))), lambda entry: entry["value"])


def _codes(links: DataFrame, codes: DataFrame, id_column: str, code: str, order: str, name: str) -> DataFrame:
    """Codes of each visit's links in order; links without a code are left out, repeated codes stay."""
    known = codes.where(F.col(code).isNotNull()).select(id_column, code)
    return links.join(known, id_column).groupBy("encounter_id").agg(_in_order(F.col(code), order).alias(name))


def patient_records(
    patients: DataFrame,
    encounters: DataFrame,
    encounter_diagnoses: DataFrame,
    diagnoses: DataFrame,
    encounter_procedures: DataFrame,
    procedure_codes: DataFrame,
    billing: DataFrame,
) -> DataFrame:
    """One row per patient with all visits, each with its codes and allowed amount.

    Visits are in order of their start and id, diagnosis codes of their
    sequence, procedure codes of their date; what has none comes last.  A
    patient without visits has an empty list.  Visits of unknown patients are
    left out.
    """
    no_codes = F.array().cast("array<string>")
    allowed = billing.groupBy("encounter_id").agg(F.sum("allowed_amount").cast("decimal(22,2)").alias("total_allowed_amount"))
    visits = (
        encounters.where("patient_id IS NOT NULL")
        .join(_codes(encounter_diagnoses, diagnoses, "diagnosis_id", "icd10_code", "diagnosis_sequence", "icd10_codes"), "encounter_id", "left")
        .join(_codes(encounter_procedures, procedure_codes, "procedure_id", "cpt_code", "procedure_date", "cpt_codes"), "encounter_id", "left")
        .join(allowed, "encounter_id", "left")
    )
    visit = F.struct(
        "encounter_id",
        "encounter_type",
        "encounter_date",
        "discharge_date",
        F.coalesce("icd10_codes", no_codes).alias("icd10_codes"),
        F.coalesce("cpt_codes", no_codes).alias("cpt_codes"),
        F.coalesce("total_allowed_amount", F.lit(0).cast("decimal(22,2)")).alias("total_allowed_amount"),
    )
    histories = visits.groupBy("patient_id").agg(_in_order(visit, "encounter_date", "encounter_id").alias("visits"))
    return patients.join(histories, "patient_id", "left").select(
        "patient_id", "mrn", "first_name", "last_name", "date_of_birth", "gender",
        F.coalesce("visits", F.array().cast(histories.schema["visits"].dataType)).alias("visits"),
    )
