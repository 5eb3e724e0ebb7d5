"""Daily incremental load of the stored warehouse.

For day D the job takes the encounters starting on D and the claims dated
D, extends the dimensions with members they introduce, and rebuilds the fact
and bridge rows of every encounter that gains a row: the new encounters and
the older encounters that receive a claim dated D.  Existing surrogate keys
keep their values; new keys continue densely after the current maximum.
Rerunning the same day recomputes the same rows with the same keys.

Only the affected encounters are recomputed; everything else in the fact
and bridges is copied.  The result equals, on natural keys, a full reload
over the source restricted to encounters starting on or before D and claims
dated on or before D or undated.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.keys import dense_keys
from ..session import run_concurrently
from . import dimensions as D
from . import facts as L

SURROGATE_KEYS = {
    "dim_patient": ("patient_id", "patient_key"),
    "dim_specialty": ("specialty_id", "specialty_key"),
    "dim_department": ("department_id", "department_key"),
    "dim_provider": ("provider_id", "provider_key"),
    "dim_diagnosis": ("diagnosis_id", "diagnosis_key"),
    "dim_procedure": ("procedure_id", "procedure_key"),
}


def restrict_to_day(source: Mapping[str, DataFrame], day: dt.date, include_day: bool) -> dict[str, DataFrame]:
    """Source as known before day D (``include_day`` False) or through day D (True).

    Encounters starting in range with their links; claims dated in range or
    undated; lookups, patients and providers whole.
    """
    d = F.lit(day)
    start = F.col("encounter_date").cast("date")
    enc = source["encounters"].where(start <= d if include_day else start < d)
    claim_ok = F.col("claim_date").isNull() | ((F.col("claim_date") <= d) if include_day else (F.col("claim_date") < d))
    ids = enc.select("encounter_id")
    out = dict(source)
    out["encounters"] = enc
    out["encounter_diagnoses"] = source["encounter_diagnoses"].join(ids, "encounter_id", "left_semi")
    out["encounter_procedures"] = source["encounter_procedures"].join(ids, "encounter_id", "left_semi")
    out["billing"] = source["billing"].where(claim_ok)
    return out


def extend_dimension(dim: DataFrame, members: DataFrame, natural_key: str, key: str) -> DataFrame:
    """Append members missing from ``dim`` with keys after its maximum, dense in natural-key order."""
    new = members.join(dim.select(natural_key), natural_key, "left_anti")
    top = dim.agg(F.coalesce(F.max(key), F.lit(0)).alias("_top"))
    numbered = (
        dense_keys(new, natural_key, "_k")
        .crossJoin(F.broadcast(top))
        .withColumn(key, (F.col("_top") + F.col("_k")).cast(dim.schema[key].dataType))
        .select(*dim.columns)
    )
    return dim.unionByName(numbered)


def extend_encounter_types(dim: DataFrame, encounters: DataFrame) -> DataFrame:
    """Append new encounter types after the current maximum key, in binary name order."""
    new = (
        D.dim_encounter_type(encounters)
        .select("type_name")
        .join(dim.select("type_name"), "type_name", "left_anti")
    )
    top = dim.agg(F.coalesce(F.max("encounter_type_key"), F.lit(0)).alias("_top"))
    numbered = new.crossJoin(F.broadcast(top)).select(
        (F.col("_top") + F.row_number().over(Window.orderBy("type_name"))).cast("smallint").alias("encounter_type_key"),
        "type_name",
    )
    return dim.unionByName(numbered)


def extend_dates(dim_date: DataFrame, source: Mapping[str, DataFrame]) -> DataFrame:
    """Calendar rows for every day between the old and new bounds; existing rows are kept."""
    bounds = D.date_bounds(source["encounters"], source["billing"], source["encounter_procedures"])
    old = dim_date.agg(F.min("calendar_date").alias("_lo"), F.max("calendar_date").alias("_hi"))
    merged = bounds.crossJoin(old).select(
        F.least("min_date", "_lo").alias("min_date"), F.greatest("max_date", "_hi").alias("max_date")
    )
    full = D.dim_date(merged)
    return dim_date.unionByName(full.join(dim_date.select("date_key"), "date_key", "left_anti"))


def affected_encounters(source: Mapping[str, DataFrame], day: dt.date) -> DataFrame:
    """Ids of the encounters that start on ``day`` or receive a claim dated ``day``."""
    encounters = source["encounters"]
    new = encounters.where(F.col("encounter_date").cast("date") == F.lit(day)).select("encounter_id")
    claimed = source["billing"].where(F.col("claim_date") == F.lit(day)).select("encounter_id").where("encounter_id IS NOT NULL")
    return new.unionByName(claimed.join(encounters.select("encounter_id"), "encounter_id", "left_semi")).distinct()


def apply_day(
    warehouse: Mapping[str, DataFrame], source: Mapping[str, DataFrame], day: dt.date, as_of: dt.date
) -> dict[str, DataFrame]:
    """The warehouse after day D, as new frames for every table that changes.

    ``source`` is the whole source; rows dated after D are ignored.  New
    patients get their age group on ``as_of``.  The dimensions and the day's
    keys are checkpointed: the tables after them use them many times, and their
    plans would grow with each use.
    """
    through = restrict_to_day(source, day, include_day=True)
    affected_ids = affected_encounters(through, day).checkpoint()

    members = {
        "dim_patient": D.dim_patient(through["patients"], as_of),
        "dim_specialty": D.dim_specialty(through["specialties"]),
        "dim_department": D.dim_department(through["departments"]),
        "dim_provider": D.dim_provider(through["providers"]),
        "dim_diagnosis": D.dim_diagnosis(through["diagnoses"]),
        "dim_procedure": D.dim_procedure(through["procedure_codes"]),
    }
    dims = {
        name: extend_dimension(warehouse[name], members[name].drop(key), nk, key)
        for name, (nk, key) in SURROGATE_KEYS.items()
    }
    dims["dim_encounter_type"] = extend_encounter_types(warehouse["dim_encounter_type"], through["encounters"])
    dims["dim_date"] = extend_dates(warehouse["dim_date"], through)
    dims = dict(zip(dims, run_concurrently([df.checkpoint for df in dims.values()])))

    fact = warehouse["fact_encounters"]
    affected_enc = through["encounters"].join(affected_ids, "encounter_id", "left_semi")
    kept = L._keyed_encounters(affected_enc, dims, "inner")
    old_keys = fact.select("encounter_id", "encounter_key")
    with_old = kept.join(old_keys, "encounter_id", "left").checkpoint()
    top = fact.agg(F.coalesce(F.max("encounter_key"), F.lit(0)).alias("_top"))
    fresh = (
        dense_keys(with_old.where(F.col("encounter_key").isNull()).drop("encounter_key"), "encounter_id", "_k")
        .crossJoin(F.broadcast(top))
        .withColumn("encounter_key", (F.col("_top") + F.col("_k")).cast("long"))
        .drop("_k", "_top")
    )
    keys = with_old.where(F.col("encounter_key").isNotNull()).unionByName(fresh).checkpoint()
    links_d = through["encounter_diagnoses"].join(affected_ids, "encounter_id", "left_semi")
    links_p = through["encounter_procedures"].join(affected_ids, "encounter_id", "left_semi")
    claims = through["billing"].join(affected_ids, "encounter_id", "left_semi")
    rebuilt = L.fact_encounters(affected_enc, dims, links_d, links_p, claims, keys)
    new_fact = fact.join(affected_ids, "encounter_id", "left_anti").unionByName(rebuilt)

    replaced_keys = fact.join(affected_ids, "encounter_id", "left_semi").select("encounter_key")
    new_bd = warehouse["bridge_encounter_diagnoses"].join(replaced_keys, "encounter_key", "left_anti").unionByName(
        L.bridge_diagnoses(links_d, keys, dims["dim_diagnosis"])
    )
    new_bp = warehouse["bridge_encounter_procedures"].join(replaced_keys, "encounter_key", "left_anti").unionByName(
        L.bridge_procedures(links_p, keys, dims["dim_procedure"])
    )
    return {
        **dims,
        "fact_encounters": new_fact,
        "bridge_encounter_diagnoses": new_bd,
        "bridge_encounter_procedures": new_bp,
    }


def fact_in_natural_keys(warehouse: Mapping[str, DataFrame], encounters: DataFrame) -> DataFrame:
    """The fact with surrogate keys replaced by natural ids and the visit times."""
    f = warehouse["fact_encounters"]
    return (
        f.join(warehouse["dim_patient"].select("patient_key", "patient_id"), "patient_key")
        .join(warehouse["dim_provider"].select("provider_key", "provider_id"), "provider_key")
        .join(warehouse["dim_specialty"].select("specialty_key", "specialty_id"), "specialty_key")
        .join(warehouse["dim_department"].select("department_key", "department_id"), "department_key")
        .join(F.broadcast(warehouse["dim_encounter_type"]), "encounter_type_key")
        .join(encounters.select("encounter_id", "encounter_date", "discharge_date"), "encounter_id")
        .select(
            "encounter_id",
            "patient_id",
            "provider_id",
            "specialty_id",
            "department_id",
            F.col("type_name").alias("encounter_type"),
            "encounter_date",
            "discharge_date",
            "diagnosis_count",
            "procedure_count",
            "claim_count",
            "total_claim_amount",
            "total_allowed_amount",
            "length_of_stay_days",
            "is_inpatient_flag",
        )
    )
