"""Bring a stored warehouse up to date with provider changes and late claims.

Each visit is linked to its provider as they were when the visit began.  The
warehouse keeps every claim version and provider image it has taken in, so a
feed may come in any order, in parts or again: only messages that are new mark
visits as changed, and only the months of changed visits are written.

What has been taken in is recorded last.  A run that stops halfway is repaired
by the next one, which finds the same changes and gives the same keys.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import date_key, month_start
from ..functions.keys import dense_keys
from ..sources.months import MONTH, in_months, months_of, replace_months
from ..sources.warehouse import create_database
from . import claims as C
from . import dimensions as D
from . import facts as L
from .asof import asof_join
from .history import ATTRIBUTES, resolved_images, scd2_versions
from .incremental import SURROGATE_KEYS, extend_dimension, extend_encounter_types

FACT, HISTORY, QUARANTINE = "fact_visits", "dim_provider_history", "quarantined_claims"
CLAIMS, IMAGES = "claim_versions", "provider_images"
MONEY = "decimal(22,2)"


class StoredTables:
    """The tables of one catalog database; those that were never written are empty."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark, self.database = spark, database

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def read(self, table: str, like: DataFrame) -> DataFrame:
        if self.spark.catalog.tableExists(f"{self.database}.{table}"):
            return self.spark.table(self.name(table))
        return self.spark.createDataFrame([], like.schema)

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Store ``df``, which may read the table itself, and return it as stored."""
        df.checkpoint().write.mode("overwrite").saveAsTable(self.name(table))
        return self.spark.table(self.name(table))

    def append(self, table: str, df: DataFrame) -> None:
        df.write.mode("append").saveAsTable(self.name(table))


def new_claim_versions(stored: DataFrame, billing: DataFrame, claim_feed: DataFrame) -> DataFrame:
    """Claim versions of both inputs that ``stored`` does not hold yet."""
    return C.claim_candidates(billing, claim_feed).distinct().exceptAll(stored)


def provider_history(stored: DataFrame, images: DataFrame) -> DataFrame:
    """Provider versions from all ``images``; versions that ``stored`` has keep their keys, others get the next ones."""
    base, later = images.where("changed_at IS NULL"), images.where("changed_at IS NOT NULL")
    versions = scd2_versions(base, later)
    same = F.col("provider_id").eqNullSafe(F.col("_id")) & F.col("valid_from").eqNullSafe(F.col("_from"))
    known = versions.join(stored.select(F.col("provider_id").alias("_id"), F.col("valid_from").alias("_from"), "version_key"), same, "left").drop("_id", "_from")
    last = stored.agg(F.coalesce(F.max("version_key"), F.lit(0)).alias("_last"))
    new = dense_keys(known.where("version_key IS NULL").drop("version_key"), "provider_id", "_key", order_extra=["valid_from"])
    numbered = new.crossJoin(F.broadcast(last)).withColumn("version_key", F.col("_last") + F.col("_key"))
    columns = ["version_key", "provider_id", *ATTRIBUTES, "valid_from", "valid_to", "is_current"]
    return known.where("version_key IS NOT NULL").select(columns).unionByName(numbered.select(columns))


def visit_facts(source: Mapping[str, DataFrame], visits: DataFrame, dims: Mapping[str, DataFrame], history: DataFrame, claims: DataFrame) -> DataFrame:
    """One row for each of ``visits``, with its provider's version at the time; unmatched references are key -1."""
    versions = history.select("provider_id", "valid_from", "version_key", "specialty_id")
    rows = asof_join(visits, versions, "provider_id", "encounter_date", "valid_from")
    rows = rows.withColumns({"_specialty": F.col("version.specialty_id"), "_version": F.col("version.version_key")})
    for dim, natural, column, key in (
        ("dim_specialty", "specialty_id", "_specialty", "specialty_key"),
        ("dim_department", "department_id", "department_id", "department_key"),
        ("dim_patient", "patient_id", "patient_id", "patient_key"),
        ("dim_encounter_type", "type_name", "encounter_type", "encounter_type_key"),
    ):
        rows = rows.join(dims[dim].where(F.col(key) != L.UNKNOWN_KEY).select(F.col(natural).alias("_natural"), key), F.col(column) == F.col("_natural"), "left").drop("_natural")
    totals = claims.where("encounter_id IS NOT NULL").groupBy("encounter_id").agg(
        F.count("*").cast("int").alias("claim_count"),
        F.sum("claim_amount").cast(MONEY).alias("total_claim_amount"),
        F.sum("allowed_amount").cast(MONEY).alias("total_allowed_amount"),
    )
    for counts in (totals, L.diagnosis_counts(source["encounter_diagnoses"]), L.procedure_counts(source["encounter_procedures"])):
        rows = rows.join(counts, "encounter_id", "left")
    or_unknown = lambda key, kind: F.coalesce(key, F.lit(L.UNKNOWN_KEY)).cast(kind)
    or_zero = lambda measure, kind="int": F.coalesce(measure, F.lit(0)).cast(kind).alias(measure)
    return rows.select(
        "encounter_id",
        or_unknown("patient_key", "long").alias("patient_key"),
        or_unknown("_version", "long").alias("provider_version_key"),
        or_unknown("specialty_key", "long").alias("specialty_key"),
        or_unknown("department_key", "long").alias("department_key"),
        or_unknown("encounter_type_key", "smallint").alias("encounter_type_key"),
        date_key("encounter_date").alias("encounter_date_key"),
        date_key("discharge_date").alias("discharge_date_key"),
        *map(or_zero, ("diagnosis_count", "procedure_count", "claim_count")),
        or_zero("total_claim_amount", MONEY),
        or_zero("total_allowed_amount", MONEY),
        L.length_of_stay().alias("length_of_stay_days"),
        L.inpatient_flag().alias("is_inpatient_flag"),
        MONTH,
    )


def refresh_warehouse(
    spark: SparkSession,
    source: Mapping[str, DataFrame],
    provider_updates: DataFrame,
    claim_feed: DataFrame,
    database: str,
    as_of: dt.date,
    location: str | None = None,
) -> DataFrame:
    """Take both feeds into the warehouse ``database``, which is created on the first run.

    Every row of ``source["encounters"]`` has one in the fact, whatever faults
    the source has.  Dimensions keep their keys, and new members get the next
    ones; each has an unknown member with key -1.  Claims of no known visit are
    held in a table of their own.  Returns the fact as stored.
    """
    create_database(spark, database, location)
    tables = StoredTables(spark, database)
    visits = source["encounters"].withColumn(MONTH, month_start("encounter_date"))

    candidates = C.claim_candidates(source["billing"], claim_feed)
    held_claims = tables.read(CLAIMS, candidates)
    new_claims = new_claim_versions(held_claims, source["billing"], claim_feed).checkpoint()
    base = source["providers"].select("provider_id", F.lit(None).cast("timestamp_ntz").alias("changed_at"), *ATTRIBUTES)
    images = base.unionByName(provider_updates.select(base.columns))
    held_images = tables.read(IMAGES, images)
    new_images = images.distinct().exceptAll(held_images).checkpoint()
    claims = C.latest_versions(held_claims.unionByName(new_claims))

    dims = {}
    for name, members in {
        "dim_patient": D.dim_patient(source["patients"], as_of),
        "dim_specialty": D.dim_specialty(source["specialties"]),
        "dim_department": D.dim_department(source["departments"]),
        "dim_encounter_type": D.dim_encounter_type(visits),
    }.items():
        natural, key = SURROGATE_KEYS.get(name, ("type_name", "encounter_type_key"))
        known = tables.read(name, members).where(F.col(key) != L.UNKNOWN_KEY)
        extended = extend_encounter_types(known, visits) if name == "dim_encounter_type" else extend_dimension(known, members.drop(key), natural, key)
        dims[name] = tables.replace(name, L.with_unknown_member(extended, key))
    all_images = held_images.unionByName(new_images)
    no_history = scd2_versions(base, provider_updates).withColumn("version_key", F.lit(0).cast("long"))
    known = tables.read(HISTORY, no_history).where(F.col("version_key") != L.UNKNOWN_KEY)
    history = tables.replace(HISTORY, L.with_unknown_member(provider_history(known, all_images), "version_key"))

    # Visits change with their provider, and with claims that come, change or move to another visit.
    moved = held_claims.join(new_claims.select("billing_id").distinct(), "billing_id", "left_semi")
    claimed = new_claims.select("encounter_id").union(moved.select("encounter_id")).distinct()
    changed = visits.join(claimed, "encounter_id", "left_semi").unionByName(visits.join(new_images.select("provider_id").distinct(), "provider_id", "left_semi"))
    first_run = not spark.catalog.tableExists(f"{database}.{FACT}")
    if not first_run:
        changed = changed.unionByName(visits.join(spark.table(tables.name(FACT)), "encounter_id", "left_anti"))
    months = months_of(visits if first_run else changed)
    fact = visit_facts(source, visits.where(in_months(months)), dims, history.where(F.col("version_key") != L.UNKNOWN_KEY), claims)
    if first_run:
        fact.limit(0).write.partitionBy(MONTH).saveAsTable(tables.name(FACT))
    if months:
        order = (MONTH, "patient_key", "encounter_date_key")
        replace_months(fact.checkpoint().repartitionByRange(*order).sortWithinPartitions(*order), months, tables.name(FACT))
    tables.replace(QUARANTINE, C.orphan_claims(claims, visits))
    for name in (*dims, HISTORY, QUARANTINE, FACT):
        spark.sql(f"ANALYZE TABLE {tables.name(name)} COMPUTE STATISTICS FOR ALL COLUMNS")
    tables.append(CLAIMS, new_claims)
    tables.append(IMAGES, new_images)
    return spark.table(tables.name(FACT))


def visit_providers_and_claims(spark: SparkSession, database: str) -> DataFrame:
    """Each visit's provider version, specialty (-1 if unknown) and claim totals, from the refreshed warehouse."""
    fact, history, specialties = (spark.table(f"`{database}`.`{name}`") for name in (FACT, HISTORY, "dim_specialty"))
    return (
        fact.join(history.select(F.col("version_key").alias("provider_version_key"), F.col("valid_from").alias("provider_valid_from")), "provider_version_key")
        .join(specialties.select("specialty_key", F.coalesce("specialty_id", F.lit(L.UNKNOWN_KEY)).alias("specialty_id")), "specialty_key")
        .select("encounter_id", "provider_valid_from", "specialty_id", "claim_count", "total_claim_amount", "total_allowed_amount")
    )
