"""The encounter fact, its roll-up measures and the two bridges.

Child tables are rolled up to one row per encounter before they meet the
encounter rows, so the fact load never fans out.  The fact keeps only the
encounters whose patient, provider, specialty, department, type and start are
known; ``fact_dropped_encounters`` lists the rest with the reason, and
``unknown_member_fact`` keeps every encounter by pointing unknown references
at a member with key -1.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import date_key
from ..functions.keys import dense_keys

UNKNOWN_KEY = -1
#: Visits that a task joins with their links and claims at once, whatever the size of the tables.
VISITS_PER_TASK = 250_000


def diagnosis_counts(encounter_diagnoses: DataFrame) -> DataFrame:
    """Diagnosis link rows per encounter (not distinct diagnoses)."""
    return (
        encounter_diagnoses.where(F.col("encounter_id").isNotNull())
        .groupBy("encounter_id")
        .agg(F.count(F.lit(1)).alias("diagnosis_count"))
    )


def procedure_counts(encounter_procedures: DataFrame) -> DataFrame:
    """Procedure link rows per encounter."""
    return (
        encounter_procedures.where(F.col("encounter_id").isNotNull())
        .groupBy("encounter_id")
        .agg(F.count(F.lit(1)).alias("procedure_count"))
    )


def money_total(amount: str) -> F.Column:
    """Exact sum of the non-NULL amounts as DECIMAL(12,2), 0.00 when none.

    With ANSI mode a total of 10^10 or more fails the cast instead of wrapping.
    """
    return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(12,2)")


def billing_rollup(billing: DataFrame) -> DataFrame:
    """Claim count and claimed and allowed totals per encounter; every status counts."""
    return (
        billing.where(F.col("encounter_id").isNotNull())
        .groupBy("encounter_id")
        .agg(
            F.count(F.lit(1)).alias("claim_count"),
            money_total("claim_amount").alias("total_claim_amount"),
            money_total("allowed_amount").alias("total_allowed_amount"),
        )
    )


def length_of_stay(encounter_date: str = "encounter_date", discharge_date: str = "discharge_date") -> F.Column:
    """Midnights crossed between start and discharge, floored at 0; NULL for an open stay."""
    days = F.datediff(F.col(discharge_date).cast("date"), F.col(encounter_date).cast("date"))
    return F.when(F.col(discharge_date).isNotNull(), F.greatest(F.lit(0), F.coalesce(days, F.lit(0)))).cast("int")


def inpatient_flag(encounter_type: str = "encounter_type") -> F.Column:
    return F.col(encounter_type) == F.lit("Inpatient")


def stay_measures(encounters: DataFrame) -> DataFrame:
    return encounters.select(
        "encounter_id",
        length_of_stay().alias("length_of_stay_days"),
        inpatient_flag().alias("is_inpatient_flag"),
    )


def _keyed_encounters(encounters: DataFrame, dims: Mapping[str, DataFrame], how: str) -> DataFrame:
    """Encounters with the surrogate keys of their dimension rows.

    Specialties, departments and encounter types are few, so they are
    broadcast; for providers and patients the planner decides by size.  Start
    and discharge are kept as dates, which is all the fact needs of them.
    """
    provider = dims["dim_provider"].select(
        "provider_id", "provider_key", F.col("specialty_id").alias("_provider_specialty_id")
    )
    specialty = dims["dim_specialty"].select(F.col("specialty_id").alias("_provider_specialty_id"), "specialty_key")
    department = dims["dim_department"].select("department_id", "department_key")
    etype = dims["dim_encounter_type"].select(F.col("type_name").alias("encounter_type"), "encounter_type_key")
    patient = dims["dim_patient"].select("patient_id", "patient_key")
    e = encounters.select(
        "encounter_id",
        "patient_id",
        "provider_id",
        "encounter_type",
        F.col("encounter_date").cast("date").alias("encounter_date"),
        F.col("discharge_date").cast("date").alias("discharge_date"),
        "department_id",
    )
    if how == "inner":
        e = e.where(F.col("encounter_date").isNotNull())
    return (
        e.join(F.broadcast(department), "department_id", how)
        .join(F.broadcast(etype), "encounter_type", how)
        .join(provider, "provider_id", how)
        .join(F.broadcast(specialty), "_provider_specialty_id", how)
        .join(patient, "patient_id", how)
    )


def fact_keys(encounters: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """Loadable encounters with their dimension keys and a dense encounter_key.

    ``dims`` holds dim_patient, dim_provider, dim_specialty, dim_department
    and dim_encounter_type.  encounter_key is dense from 1 in encounter_id
    order over the kept rows, so dropped encounters leave no gaps.  The
    bridges need only this step, not the measures.  Rows are dealt out by
    encounter_id, on which links and claims join them.
    """
    kept = _keyed_encounters(encounters, dims, "inner")
    keys = dense_keys(kept, "encounter_id", "encounter_key", bounds_of=encounters.select("encounter_id"))
    return keys.repartition(max(8, encounters.count() // VISITS_PER_TASK + 1), "encounter_id")


def fact_encounters(
    encounters: DataFrame,
    dims: Mapping[str, DataFrame],
    encounter_diagnoses: DataFrame,
    encounter_procedures: DataFrame,
    billing: DataFrame,
    keys: DataFrame | None = None,
) -> DataFrame:
    """One row per loadable encounter with dimension keys and pre-aggregated measures.

    The three child tables are rolled up per encounter first and joined on
    encounter_id, so all three joins share one partitioning of the fact.
    """
    numbered = fact_keys(encounters, dims) if keys is None else keys
    measured = (
        numbered.join(diagnosis_counts(encounter_diagnoses), "encounter_id", "left")
        .join(procedure_counts(encounter_procedures), "encounter_id", "left")
        .join(billing_rollup(billing), "encounter_id", "left")
    )
    return measured.select(
        "encounter_key",
        "encounter_id",
        "patient_key",
        "provider_key",
        "specialty_key",
        "department_key",
        "encounter_type_key",
        date_key("encounter_date").alias("encounter_date_key"),
        date_key("discharge_date").alias("discharge_date_key"),
        F.coalesce("diagnosis_count", F.lit(0)).cast("int").alias("diagnosis_count"),
        F.coalesce("procedure_count", F.lit(0)).cast("int").alias("procedure_count"),
        F.coalesce("claim_count", F.lit(0)).cast("int").alias("claim_count"),
        F.coalesce("total_claim_amount", F.lit(0)).cast("decimal(12,2)").alias("total_claim_amount"),
        F.coalesce("total_allowed_amount", F.lit(0)).cast("decimal(12,2)").alias("total_allowed_amount"),
        length_of_stay().alias("length_of_stay_days"),
        inpatient_flag().alias("is_inpatient_flag"),
    )


def bridge_diagnoses(encounter_diagnoses: DataFrame, fact: DataFrame, dim_diagnosis: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Diagnosis links of fact encounters, with natural ids swapped for surrogate keys, and the fact's columns ``also``."""
    return (
        encounter_diagnoses.join(fact.select("encounter_id", "encounter_key", *also), "encounter_id")
        .join(dim_diagnosis.select("diagnosis_id", "diagnosis_key"), "diagnosis_id")
        .select("encounter_key", "diagnosis_key", "diagnosis_sequence", *also)
    )


def bridge_procedures(encounter_procedures: DataFrame, fact: DataFrame, dim_procedure: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Procedure links of fact encounters, with the procedure date key (NULL for no date) and the fact's columns ``also``."""
    return (
        encounter_procedures.join(fact.select("encounter_id", "encounter_key", *also), "encounter_id")
        .join(dim_procedure.select("procedure_id", "procedure_key"), "procedure_id")
        .select("encounter_key", "procedure_key", date_key("procedure_date").alias("procedure_date_key"), *also)
    )


def fact_dropped_encounters(
    encounters: DataFrame,
    patients: DataFrame,
    providers: DataFrame,
    specialties: DataFrame,
    departments: DataFrame,
) -> DataFrame:
    """Encounters the fact load leaves out, each with the first reason that applies."""
    pat = patients.select("patient_id", F.lit(True).alias("_has_patient")).dropDuplicates(["patient_id"])
    prov = providers.select(
        "provider_id", F.lit(True).alias("_has_provider"), F.col("specialty_id").alias("_spec")
    ).dropDuplicates(["provider_id"])
    spec = specialties.select(F.col("specialty_id").alias("_spec"), F.lit(True).alias("_has_specialty")).dropDuplicates(["_spec"])
    dept = departments.select("department_id", F.lit(True).alias("_has_department")).dropDuplicates(["department_id"])
    joined = (
        encounters.select("encounter_id", "patient_id", "provider_id", "department_id", "encounter_type", "encounter_date")
        .join(prov, "provider_id", "left")
        .join(spec, "_spec", "left")
        .join(dept, "department_id", "left")
        .join(pat, "patient_id", "left")
    )
    reason = (
        F.when(F.col("_has_patient").isNull(), "no_patient")
        .when(F.col("_has_provider").isNull(), "no_provider")
        .when(F.col("_has_specialty").isNull(), "no_specialty")
        .when(F.col("_has_department").isNull(), "no_department")
        .when(F.col("encounter_type").isNull(), "no_type")
        .when(F.col("encounter_date").isNull(), "no_start")
    )
    return joined.select("encounter_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def with_unique_pairs(bridge: DataFrame, key: str) -> DataFrame:
    """The bridge itself; raises ValueError when an encounter has one ``key`` twice."""
    repeated = bridge.groupBy("encounter_key", key).count().where("count > 1").limit(1).collect()
    if repeated:
        raise ValueError(f"repeated pair in the bridge, e.g. encounter_key {repeated[0][0]}, {key} {repeated[0][1]}")
    return bridge


def with_unknown_member(dim: DataFrame, key: str, fill: dict[str, object] | None = None) -> DataFrame:
    """Add the unknown member, key -1, that unmatched references point at."""
    fill = fill or {}
    row = [
        (F.lit(UNKNOWN_KEY) if f.name == key else F.lit(fill.get(f.name))).cast(f.dataType).alias(f.name)
        for f in dim.schema.fields
    ]
    unknown = dim.sparkSession.range(1).select(*row)
    return dim.unionByName(unknown)


def unknown_member_fact(encounters: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """Every encounter with its dimension keys; unknown or missing references get -1.

    Left joins keep every row.  Keys of matched members equal those of
    ``fact_encounters``, since both use the same dimensions.
    """
    keyed = _keyed_encounters(encounters, dims, "left")
    unknown = F.lit(UNKNOWN_KEY)
    return keyed.select(
        "encounter_id",
        F.coalesce("patient_key", unknown.cast("long")).alias("patient_key"),
        F.coalesce("provider_key", unknown.cast("long")).alias("provider_key"),
        F.when(F.col("provider_key").isNull(), unknown.cast("long"))
        .otherwise(F.coalesce("specialty_key", unknown.cast("long")))
        .alias("specialty_key"),
        F.coalesce("department_key", unknown.cast("long")).alias("department_key"),
        F.coalesce("encounter_type_key", unknown.cast("smallint")).alias("encounter_type_key"),
        F.coalesce(date_key("encounter_date"), unknown.cast("int")).alias("encounter_date_key"),
    )
