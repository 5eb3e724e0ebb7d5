"""Ready-to-run jobs: each takes a Spark session and the folder holding the tables.

Every job reads the source tables from ``location`` with their declared
types and returns a DataFrame; jobs that store tables also write them (into
the shared working folder of the session, see :mod:`carestar.session`).
Star-model reports read a stored warehouse, written on first use and kept while
the source files stay the same.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import approx as A
from ..operators import checks as C
from ..operators import claims as CL
from ..operators import compare as CMP
from ..operators import dimensions as D
from ..operators import episodes as E
from ..operators import facts as L
from ..operators import final_revenue as FR
from ..operators import history as H
from ..operators import incremental as INC
from ..operators import patient_records as REC
from ..operators import period_patients as PP
from ..operators import readmission as RA
from ..operators import readmission_risk as RISK
from ..operators import refresh as REF
from ..operators import reports as R
from ..operators import research as RES
from ..session import new_work_path
from ..sources import generate as G
from ..sources import warehouse as W
from ..sources.tables import check_source_schemas, read_source_tables, read_table
from ..sources.tables import source_scan as scan_tables
from .warehouse import DEFAULT_AS_OF, DIMENSION_TABLES, build_warehouse, stored_warehouse


def _src(spark: SparkSession, location: str) -> Mapping[str, DataFrame]:
    return read_source_tables(spark, location)


def _wh(spark: SparkSession, location: str, as_of: dt.date = DEFAULT_AS_OF) -> Mapping[str, DataFrame]:
    return stored_warehouse(spark, location, as_of)


# --- sources -----------------------------------------------------------------


def source_scan(spark: SparkSession, location: str) -> DataFrame:
    """Read the ten source tables with their declared types and count what was read."""
    return scan_tables(_src(spark, location))


# --- dimensions ----------------------------------------------------------------


def date_bounds(spark: SparkSession, location: str) -> DataFrame:
    """Earliest and latest calendar date among visits, discharges, claims and procedures."""
    s = _src(spark, location)
    return D.date_bounds(s["encounters"], s["billing"], s["encounter_procedures"])


def dim_date(spark: SparkSession, location: str) -> DataFrame:
    """Calendar dimension: one row per day between the data's first and last date."""
    return D.dim_date(date_bounds(spark, location))


def dim_encounter_type(spark: SparkSession, location: str) -> DataFrame:
    """Distinct encounter types, keyed in binary name order."""
    return D.dim_encounter_type(_src(spark, location)["encounters"])


def dim_claim_status(spark: SparkSession, location: str) -> DataFrame:
    """Distinct claim statuses, keyed in binary order."""
    return D.dim_claim_status(_src(spark, location)["billing"])


def dim_specialty(spark: SparkSession, location: str) -> DataFrame:
    """Specialty dimension with dense surrogate keys."""
    return D.dim_specialty(_src(spark, location)["specialties"])


def dim_department(spark: SparkSession, location: str) -> DataFrame:
    """Department dimension with dense surrogate keys."""
    return D.dim_department(_src(spark, location)["departments"])


def dim_provider(spark: SparkSession, location: str) -> DataFrame:
    """Provider dimension keeping natural specialty and department ids."""
    return D.dim_provider(_src(spark, location)["providers"])


def dim_diagnosis(spark: SparkSession, location: str) -> DataFrame:
    """Diagnosis-code dimension with dense surrogate keys."""
    return D.dim_diagnosis(_src(spark, location)["diagnoses"])


def dim_procedure(spark: SparkSession, location: str) -> DataFrame:
    """Procedure-code dimension with dense surrogate keys."""
    return D.dim_procedure(_src(spark, location)["procedure_codes"])


def dim_patient(spark: SparkSession, location: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Patient dimension with the age group on the load date."""
    return D.dim_patient(_src(spark, location)["patients"], as_of)


def patient_age(spark: SparkSession, location: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each patient's age in completed years on the given date."""
    return D.patient_age(_src(spark, location)["patients"], as_of)


# --- fact and bridges ------------------------------------------------------------


def diagnosis_counts(spark: SparkSession, location: str) -> DataFrame:
    """Diagnosis link rows per encounter (a stored fact measure)."""
    return L.diagnosis_counts(_src(spark, location)["encounter_diagnoses"])


def procedure_counts(spark: SparkSession, location: str) -> DataFrame:
    """Procedure link rows per encounter (a stored fact measure)."""
    return L.procedure_counts(_src(spark, location)["encounter_procedures"])


def billing_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Claim count and claimed and allowed totals per encounter."""
    return L.billing_rollup(_src(spark, location)["billing"])


def stay_measures(spark: SparkSession, location: str) -> DataFrame:
    """Length of stay in midnights crossed and the inpatient flag of every encounter."""
    return L.stay_measures(_src(spark, location)["encounters"])


def fact_encounters(spark: SparkSession, location: str) -> DataFrame:
    """Write the encounter fact and read it back."""
    return _wh(spark, location)["fact_encounters"]


def bridge_diagnoses(spark: SparkSession, location: str) -> DataFrame:
    """Write the diagnosis bridge and read it back; a repeated pair fails the load."""
    return L.with_unique_pairs(_wh(spark, location)["bridge_encounter_diagnoses"], "diagnosis_key")


def bridge_procedures(spark: SparkSession, location: str) -> DataFrame:
    """Write the procedure bridge and read it back; a repeated pair fails the load."""
    return L.with_unique_pairs(_wh(spark, location)["bridge_encounter_procedures"], "procedure_key")


def fact_dropped_encounters(spark: SparkSession, location: str) -> DataFrame:
    """Encounters the fact leaves out, with the first reason, so silent losses show."""
    s = _src(spark, location)
    return L.fact_dropped_encounters(s["encounters"], s["patients"], s["providers"], s["specialties"], s["departments"])


def unknown_member_fact(spark: SparkSession, location: str) -> DataFrame:
    """Write every encounter with dimension keys, and dimensions with a member -1 that unknown references point at."""
    folder = new_work_path(spark, "unknown_member")
    warehouse = _wh(spark, location)
    for name in DIMENSION_TABLES:
        L.with_unknown_member(warehouse[name], warehouse[name].columns[0]).write.parquet(f"{folder}/{name}")
    fact = L.unknown_member_fact(_src(spark, location)["encounters"], warehouse)
    fact.write.parquet(f"{folder}/fact_encounters")
    return spark.read.schema(fact.schema).parquet(f"{folder}/fact_encounters")


# --- reports on the source model -----------------------------------------------


def monthly_encounters_oltp(spark: SparkSession, location: str) -> DataFrame:
    """Monthly visits and distinct patients per specialty and type, from the source tables."""
    s = _src(spark, location)
    return R.monthly_encounters_oltp(s["encounters"], s["providers"], s["specialties"])


def top_pairs_oltp(spark: SparkSession, location: str) -> DataFrame:
    """The 20 most common diagnosis and procedure code pairs sharing an encounter, from the source tables."""
    s = _src(spark, location)
    return R.top_pairs_oltp(s["encounter_diagnoses"], s["diagnoses"], s["encounter_procedures"], s["procedure_codes"])


def readmission_flags_oltp(spark: SparkSession, location: str) -> DataFrame:
    """30-day readmission flag of each discharged inpatient stay, by timestamp."""
    return RA.readmission_flags_oltp(_src(spark, location)["encounters"])


def readmission_rate_oltp(spark: SparkSession, location: str) -> DataFrame:
    """30-day readmission rate per specialty, from the source tables."""
    s = _src(spark, location)
    return R.readmission_rate_oltp(RA.readmission_flags_oltp(s["encounters"]), s["providers"], s["specialties"])


def revenue_oltp(spark: SparkSession, location: str) -> DataFrame:
    """Allowed amount and claims per claim month and specialty, from the billing rows."""
    s = _src(spark, location)
    return R.revenue_oltp(s["billing"], s["encounters"], s["providers"], s["specialties"])


def revenue_by_claim_status(spark: SparkSession, location: str) -> DataFrame:
    """Claimed and allowed amounts per claim month and status as stored."""
    return R.revenue_by_claim_status(_src(spark, location)["billing"])


def encounters_per_month(spark: SparkSession, location: str) -> DataFrame:
    """Encounter counts of the first twelve months (spread check)."""
    return R.encounters_per_month(_src(spark, location)["encounters"])


# --- reports on the star model -------------------------------------------------


def monthly_encounters_star(spark: SparkSession, location: str) -> DataFrame:
    """Monthly visits and distinct patients per specialty and type, from the star schema."""
    w = _wh(spark, location)
    return R.monthly_encounters_star(w["fact_encounters"], w["dim_date"], w["dim_specialty"], w["dim_encounter_type"])


def top_pairs_star(spark: SparkSession, location: str) -> DataFrame:
    """The 20 most common code pairs, through the fact's two bridges."""
    w = _wh(spark, location)
    return R.top_pairs_star(
        w["bridge_encounter_diagnoses"], w["bridge_encounter_procedures"], w["dim_diagnosis"], w["dim_procedure"]
    )


def readmission_flags_star(spark: SparkSession, location: str) -> DataFrame:
    """30-day readmission flag of each discharged inpatient fact row, by calendar date."""
    return RA.readmission_flags_star(_wh(spark, location)["fact_encounters"])


def readmission_rate_star(spark: SparkSession, location: str) -> DataFrame:
    """30-day readmission rate per specialty, from the star schema."""
    w = _wh(spark, location)
    return R.readmission_rate_star(RA.readmission_flags_star(w["fact_encounters"]), w["dim_specialty"])


def revenue_star(spark: SparkSession, location: str) -> DataFrame:
    """Stored allowed totals and claims per encounter month and specialty."""
    w = _wh(spark, location)
    return R.revenue_star(w["fact_encounters"], w["dim_date"], w["dim_specialty"])


def monthly_encounters_by_department(spark: SparkSession, location: str) -> DataFrame:
    """Monthly visits and distinct patients per encounter department and type."""
    w = _wh(spark, location)
    return R.monthly_encounters_by_department(
        w["fact_encounters"], w["dim_date"], w["dim_department"], w["dim_encounter_type"]
    )


def length_of_stay_by_specialty(spark: SparkSession, location: str) -> DataFrame:
    """Discharged inpatient stays, bed days and mean stay per month and specialty."""
    w = _wh(spark, location)
    return R.length_of_stay_by_specialty(w["fact_encounters"], w["dim_date"], w["dim_specialty"])


def encounters_by_age_group(spark: SparkSession, location: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Visits and distinct patients per age group and encounter type."""
    w = _wh(spark, location, as_of)
    return R.encounters_by_age_group(w["fact_encounters"], w["dim_patient"], w["dim_encounter_type"])


def readmission_model_differences(spark: SparkSession, location: str) -> DataFrame:
    """Stays whose timestamp and calendar-date readmission flags differ."""
    s = _src(spark, location)
    w = build_warehouse(s)
    return RA.readmission_model_differences(
        RA.readmission_flags_oltp(s["encounters"]), RA.readmission_flags_star(w["fact_encounters"])
    )


def load_row_counts(spark: SparkSession, location: str) -> DataFrame:
    """Row counts of the fact and both bridges of a load."""
    w = _wh(spark, location)
    counts = [
        w[t].agg(F.count(F.lit(1)).alias(name))
        for t, name in (
            ("fact_encounters", "fact_rows"),
            ("bridge_encounter_diagnoses", "diag_bridge_rows"),
            ("bridge_encounter_procedures", "proc_bridge_rows"),
        )
    ]
    return counts[0].crossJoin(counts[1]).crossJoin(counts[2])


def feed(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one of the two change feeds with its declared schema."""
    return read_table(spark, location, name)


# --- integrity checks ------------------------------------------------------------


def check_unique(spark: SparkSession, location: str) -> DataFrame:
    """Repeated values of primary, unique and link keys."""
    return C.check_unique(_src(spark, location))


def check_not_null(spark: SparkSession, location: str) -> DataFrame:
    """NULL counts of the columns the warehouse requires."""
    return C.check_not_null(_src(spark, location))


def check_foreign_keys(spark: SparkSession, location: str) -> DataFrame:
    """Child rows whose foreign key matches no parent."""
    return C.check_foreign_keys(_src(spark, location))


def check_domains(spark: SparkSession, location: str) -> DataFrame:
    """Values breaking text lengths or the money range, per limited column."""
    return C.check_domains(_src(spark, location))


def load_preflight(spark: SparkSession, location: str) -> DataFrame:
    """Every condition that would make the load fail, counted, without loading."""
    return C.load_preflight(_src(spark, location))


def provider_update_rejects(spark: SparkSession, location: str) -> DataFrame:
    """Provider change images naming a specialty or department that does not exist."""
    s = _src(spark, location)
    return C.provider_update_rejects(feed(spark, location, "provider_updates"), s["specialties"], s["departments"])


# --- late claims and provider changes ----------------------------------------------


def current_claims(spark: SparkSession, location: str) -> DataFrame:
    """Current version of every claim after merging billing with the late claim feed."""
    return CL.current_claims(_src(spark, location)["billing"], feed(spark, location, "claim_feed"))


def orphan_claims(spark: SparkSession, location: str) -> DataFrame:
    """Quarantine current claims naming no known encounter; the held claims are written apart."""
    s = _src(spark, location)
    held = CL.orphan_claims(CL.current_claims(s["billing"], feed(spark, location, "claim_feed")), s["encounters"])
    return _stored(spark, held, "quarantined_claims")


def late_billing_upsert(spark: SparkSession, location: str, database: str | None = None) -> DataFrame:
    """Fold the claim feed into the stored fact's claim measures, then report every fact encounter's totals.

    Only months in which a total changes are written.
    """
    s, database = _src(spark, location), database or _new_database("claims")
    _reload(spark, s, database)
    W.upsert_late_claims(spark, database, s["billing"], feed(spark, location, "claim_feed"))
    return spark.table(f"`{database}`.`fact_encounters`").select(
        "encounter_id", "claim_count", "total_claim_amount", "total_allowed_amount"
    )


def scd1_provider_merge(spark: SparkSession, location: str) -> DataFrame:
    """Provider dimension with change images applied in place (type 1), written and read back."""
    s = _src(spark, location)
    merged = H.scd1_merge(D.dim_provider(s["providers"]), feed(spark, location, "provider_updates"))
    return _stored(spark, merged, "dim_provider_scd1")


def scd2_provider_history(spark: SparkSession, location: str) -> DataFrame:
    """Versioned provider dimension (type 2), written and read back."""
    s = _src(spark, location)
    history = H.scd2_history(s["providers"], feed(spark, location, "provider_updates"))
    return _stored(spark, history, "dim_provider_history")


# --- approximate reports -----------------------------------------------------------


def monthly_unique_patients_approx(spark: SparkSession, location: str) -> DataFrame:
    """Sketched distinct patients and exact visits per month and specialty."""
    s = _src(spark, location)
    return A.monthly_unique_patients_approx(s["encounters"], s["providers"], s["specialties"])


def length_of_stay_quantiles_approx(spark: SparkSession, location: str) -> DataFrame:
    """Approximate median and 90th percentile stay per specialty."""
    w = _wh(spark, location)
    return A.length_of_stay_quantiles_approx(w["fact_encounters"], w["dim_specialty"])


def top_pairs_approx(spark: SparkSession, location: str) -> DataFrame:
    """Approximate top 20 code pairs from a sketch of all pairs, with exact counts of the candidates."""
    s = _src(spark, location)
    return A.top_pairs_approx(s["encounter_diagnoses"], s["diagnoses"], s["encounter_procedures"], s["procedure_codes"])


# --- model comparison --------------------------------------------------------------


def model_comparison(spark: SparkSession, location: str) -> DataFrame:
    """Rows on which the source-model and star-model reports disagree, per report."""
    s = _src(spark, location)
    w = build_warehouse(s)
    fact = w["fact_encounters"]
    pairs = {
        "monthly_encounters": (
            R.monthly_encounters_oltp(s["encounters"], s["providers"], s["specialties"]),
            R.monthly_encounters_star(fact, w["dim_date"], w["dim_specialty"], w["dim_encounter_type"]).drop("year", "month"),
        ),
        "top_pairs": (
            R.top_pairs_oltp(s["encounter_diagnoses"], s["diagnoses"], s["encounter_procedures"], s["procedure_codes"]),
            R.top_pairs_star(
                w["bridge_encounter_diagnoses"], w["bridge_encounter_procedures"], w["dim_diagnosis"], w["dim_procedure"]
            ),
        ),
        "readmission_rate": (
            R.readmission_rate_oltp(RA.readmission_flags_oltp(s["encounters"]), s["providers"], s["specialties"]),
            R.readmission_rate_star(RA.readmission_flags_star(fact), w["dim_specialty"]),
        ),
        "revenue": (
            R.revenue_oltp(s["billing"], s["encounters"], s["providers"], s["specialties"]),
            R.revenue_star(fact, w["dim_date"], w["dim_specialty"]),
        ),
    }
    return CMP.model_comparison(pairs)


# --- stored warehouse ----------------------------------------------------------------


def _stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared working folder and read it back."""
    path = new_work_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _new_database(purpose: str) -> str:
    """A database of its own for each call, so that no later one replaces the tables that a result reads."""
    return f"carestar_{purpose}_{uuid.uuid4().hex[:12]}"


def _reload(spark: SparkSession, source: Mapping[str, DataFrame], database: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return W.full_reload(spark, source, database, as_of, location=new_work_path(spark, database))


def create_warehouse_schema(spark: SparkSession, location: str, database: str | None = None) -> DataFrame:
    """Check the source tables' declared schemas, then create the empty, commented warehouse tables."""
    check_source_schemas(spark, location)
    database = database or _new_database("schema")
    return W.create_warehouse_schema(spark, database, new_work_path(spark, database))


def full_reload(spark: SparkSession, location: str, database: str | None = None, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Validate the source, rebuild all eleven warehouse tables and refresh statistics."""
    return _reload(spark, _src(spark, location), database or _new_database("dw"), as_of)


def table_column_stats(spark: SparkSession, location: str, database: str | None = None) -> DataFrame:
    """Full reload, then exact per-column statistics of every warehouse table."""
    database = database or _new_database("stats")
    _reload(spark, _src(spark, location), database)
    return W.column_stats(W.read_warehouse(spark, database))


def table_layout_fact(spark: SparkSession, location: str) -> DataFrame:
    """Write the fact partitioned by encounter month and sorted by patient and date."""
    fact = _wh(spark, location)["fact_encounters"]
    return W.write_fact_layout(fact, new_work_path(spark, "fact_encounters_by_month"))


def cascade_delete_encounters(spark: SparkSession, location: str, database: str | None = None) -> DataFrame:
    """Full reload, then delete every Observation encounter with its bridge rows."""
    s, database = _src(spark, location), database or _new_database("delete")
    _reload(spark, s, database)
    observation = s["encounters"].where(F.col("encounter_type") == "Observation").select("encounter_id")
    return W.cascade_delete(spark, database, observation)


def last_visit_day(encounters: DataFrame) -> dt.date:
    """Calendar day of the latest visit start."""
    return encounters.agg(F.max(F.col("encounter_date").cast("date"))).first()[0]


def incremental_load(
    spark: SparkSession, location: str, day: dt.date | None = None, database: str | None = None
) -> DataFrame:
    """Load the warehouse as of the day before D, apply day D incrementally, and return the fact in natural keys.

    D defaults to the day of the latest visit.
    """
    s, database = _src(spark, location), database or _new_database("daily")
    day = day or last_visit_day(s["encounters"])
    prior = INC.restrict_to_day(s, day, include_day=False)
    W.ensure_tables(spark, database, new_work_path(spark, database))
    W.write_warehouse(build_warehouse(prior), database)
    W.load_day(spark, database, s, day, DEFAULT_AS_OF)
    final = W.read_warehouse(spark, database)
    return INC.fact_in_natural_keys(final, s["encounters"])


def refresh_warehouse(spark: SparkSession, location: str, database: str | None = None) -> DataFrame:
    """Take both change feeds into the warehouse, then report each visit's provider version, specialty and claims."""
    database = database or _new_database("refresh")
    updates, claims = (feed(spark, location, name) for name in ("provider_updates", "claim_feed"))
    REF.refresh_warehouse(spark, _src(spark, location), updates, claims, database, DEFAULT_AS_OF, new_work_path(spark, database))
    return REF.visit_providers_and_claims(spark, database)


# --- generated data ------------------------------------------------------------------


def generate_source_data(spark: SparkSession, location: str, seed: int = 42) -> DataFrame:
    """Generate the ten source tables as large as the visits at ``location``, write them, and scan them back.

    The size is the number of encounters found at ``location``, so the job
    grows with the data it is pointed at.
    """
    n = _src(spark, location)["encounters"].count()
    out = new_work_path(spark, "generated_source")
    G.write_tables(G.generate_source_data(spark, n, seed), out)
    return scan_tables(read_source_tables(spark, out))


# --- further reports ----------------------------------------------------------------


def provider_workload(spark: SparkSession, location: str) -> DataFrame:
    """Visits, distinct patients and bed days per provider and month, from the star schema."""
    w = _wh(spark, location)
    return R.provider_workload(w["fact_encounters"], w["dim_date"], w["dim_provider"], w["dim_specialty"])


def readmission_rate_by_age_group(spark: SparkSession, location: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """30-day readmission rate per patient age group on the load date, from the star schema."""
    w = _wh(spark, location, as_of)
    fact = w["fact_encounters"]
    return R.readmission_rate_by_age_group(RA.readmission_flags_star(fact), fact, w["dim_patient"])


def claim_denial_rate(spark: SparkSession, location: str) -> DataFrame:
    """Share of current claims (billing merged with the late feed) denied, per claim month and specialty."""
    s = _src(spark, location)
    claims = CL.current_claims(s["billing"], feed(spark, location, "claim_feed"))
    return R.claim_denial_rate(claims, s["encounters"], s["providers"], s["specialties"])


def department_occupancy(spark: SparkSession, location: str) -> DataFrame:
    """Inpatient beds occupied per department and night against capacity, from the star schema."""
    w = _wh(spark, location)
    return R.department_occupancy(w["fact_encounters"], w["dim_department"])


def procedure_lag(spark: SparkSession, location: str) -> DataFrame:
    """Dating of procedures against their visit, per procedure, from the source tables."""
    s = _src(spark, location)
    return R.procedure_lag(s["encounter_procedures"], s["encounters"], s["procedure_codes"])


def claim_lag(spark: SparkSession, location: str) -> DataFrame:
    """Days from visit to claim per claim month and specialty, over current claims (billing merged with the late feed)."""
    s = _src(spark, location)
    claims = CL.current_claims(s["billing"], feed(spark, location, "claim_feed"))
    return R.claim_lag(claims, s["encounters"], s["providers"], s["specialties"])


def readmission_rate_by_principal_diagnosis(spark: SparkSession, location: str) -> DataFrame:
    """30-day readmission rate per principal diagnosis code (lowest sequence, then lowest code), from the source tables."""
    s = _src(spark, location)
    return R.readmission_rate_by_principal_diagnosis(
        RA.readmission_flags_oltp(s["encounters"]), R.principal_diagnoses(s["encounter_diagnoses"], s["diagnoses"])
    )


def care_episodes(spark: SparkSession, location: str) -> DataFrame:
    """Episodes of care with their revenue, so that a transfer does not count as a readmission."""
    s = _src(spark, location)
    return E.care_episodes(s["encounters"], s["billing"])


def readmission_risk(spark: SparkSession, location: str, made_at: dt.datetime = dt.datetime(2024, 7, 1)) -> DataFrame:
    """Risk of a return within 30 days for each stay discharged from ``made_at`` on, by a model of earlier stays."""
    return RISK.readmission_risk(_src(spark, location)["encounters"], made_at, new_work_path(spark, "readmission_model"))


def research_extract(spark: SparkSession, location: str) -> DataFrame:
    """Visits with diagnosis groups for research, without identities or small groups of patients.

    References to patients are made with the secret in the setting
    ``spark.carestar.reference.secret``.  Without one, each run draws its own,
    and references of different runs cannot be linked.
    """
    s = _src(spark, location)
    secret = spark.conf.get("spark.carestar.reference.secret", None)
    return RES.research_extract(
        s["encounters"], s["patients"], s["encounter_diagnoses"], s["diagnoses"],
        secret.encode() if secret else os.urandom(32), keep=lambda name, df: _stored(spark, df, name),
    )


def estimate_final_revenue(spark: SparkSession, location: str, valued_on: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Final revenue per specialty and visit month, estimated from the claims known on a day."""
    s = _src(spark, location)
    return FR.estimate_final_revenue(s["billing"], feed(spark, location, "claim_feed"), s["encounters"], s["providers"], s["specialties"], valued_on)


def patient_records(spark: SparkSession, location: str) -> DataFrame:
    """Each patient's whole history of visits, codes and revenue as one nested record."""
    s = _src(spark, location)
    return REC.patient_records(
        s["patients"], s["encounters"], s["encounter_diagnoses"], s["diagnoses"], s["encounter_procedures"], s["procedure_codes"], s["billing"]
    )


def unique_patients_by_period(spark: SparkSession, location: str) -> DataFrame:
    """Store each month's patients, then count those of quarters and years from the stored months."""
    w, path = _wh(spark, location), new_work_path(spark, "month_patients")
    PP.store_months(PP.month_patients(w["fact_encounters"], w["dim_specialty"]), path)
    return PP.unique_patients_by_period(PP.read_months(spark, path))
