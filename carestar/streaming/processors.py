"""Processors of the four streaming jobs.

Each processor is called by ``foreachBatch`` with a batch and its id, and
stores the batch's rows.  A revision recomputes only what the rows that came
since the last one can change (the month groups they touch, the stays of
their patients near their visit times, the providers they name, the
encounters their claims name), and writes the recomputed rows as its output.
The answer is the latest output per key, which makes the result independent
of how the stream is cut into batches and of restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import month_start
from ..functions.keys import dense_keys
from ..operators.claims import CLAIM_COLUMNS, claim_candidates, late_billing_totals, latest_versions
from ..operators.history import ATTRIBUTES, scd2_versions
from ..operators.readmission import readmission_flags_oltp
from ..operators.reports import with_provider_specialty
from ..sources.schemas import FEED_SCHEMAS, SOURCE_SCHEMAS
from .common import BatchStore, RevisedStream

MONTH_KEY = ["month_start", "specialty_name", "encounter_type"]


class MonthlyEncountersStream(RevisedStream):
    """Visit counts and exact distinct patients per (month, specialty, type) while visits arrive.

    A revision stores the (group, patient) pairs that its visits have, and
    marks those seen for the first time; the group's distinct-patient count
    grows by the number of such pairs.  Late visits simply update their old
    month.

    The stored pairs grow with the stream, so a revision reads only the months
    it touches: pairs are written sorted by month, and the scan filters on the
    months (a list bounded by the calendar), which parquet row-group
    statistics turn into skipped reads.
    """

    arrivals = T.StructType([SOURCE_SCHEMAS["encounters"][c] for c in ("patient_id", "provider_id", "encounter_type", "encounter_date")])

    def __init__(self, store: BatchStore, providers: DataFrame, specialties: DataFrame):
        super().__init__(store)
        self.providers = providers
        self.specialties = specialties

    def setup(self) -> None:
        super().setup()
        key_fields = [
            T.StructField("month_start", T.DateType()),
            T.StructField("specialty_name", T.StringType()),
            T.StructField("encounter_type", T.StringType()),
        ]
        self.store.init(
            "revised/pairs",
            T.StructType(
                key_fields
                + [T.StructField("patient_id", T.LongType()), T.StructField("rows", T.LongType()), T.StructField("is_new", T.BooleanType())]
            ),
        )
        self.store.init(
            "revised/deltas",
            T.StructType(key_fields + [T.StructField("rows", T.LongType()), T.StructField("new_patients", T.LongType())]),
        )

    def revise(self, new: DataFrame, arrived: DataFrame, revision: int) -> None:
        labelled = with_provider_specialty(new, self.providers, self.specialties).select(
            month_start("encounter_date").alias("month_start"), "specialty_name", "encounter_type", "patient_id"
        )
        months = [r.month_start for r in new.select(month_start("encounter_date").alias("month_start")).distinct().collect()]
        in_months = F.col("month_start").isin([m for m in months if m is not None])
        if None in months:
            in_months = in_months | F.col("month_start").isNull()
        stored = self.store.read("revised/pairs", before=revision).where(in_months & F.col("is_new"))
        pairs = (
            labelled.select("*", F.lit(1).alias("_r"), F.lit(False).alias("_seen"))
            .unionByName(stored.select(*MONTH_KEY, "patient_id", F.lit(0).alias("_r"), F.lit(True).alias("_seen")))
            .groupBy(*MONTH_KEY, "patient_id")
            .agg(F.sum("_r").alias("rows"), F.max("_seen").alias("_seen"))
            .where(F.col("rows") > 0)
            .select(*MONTH_KEY, "patient_id", "rows", (F.col("patient_id").isNotNull() & ~F.col("_seen")).alias("is_new"))
        )
        self.store.write("revised/pairs", pairs.sortWithinPartitions("month_start"), revision)
        deltas = (
            self.store.read("revised/pairs")
            .where(F.col("batch_id") == revision)
            .groupBy(*MONTH_KEY)
            .agg(F.sum("rows").alias("rows"), F.count_if("is_new").alias("new_patients"))
        )
        self.store.write("revised/deltas", deltas, revision)

    def result(self) -> DataFrame:
        self.revise_waiting()
        return (
            self.store.read("revised/deltas")
            .groupBy(*MONTH_KEY)
            .agg(
                F.sum("rows").cast("long").alias("total_encounters"),
                F.sum("new_patients").cast("long").alias("unique_patients"),
            )
            .where(F.col("total_encounters") > 0)
            .orderBy(*[F.col(c).asc_nulls_last() for c in MONTH_KEY])
        )


VISIT_COLUMNS = ["encounter_id", "patient_id", "provider_id", "encounter_type", "encounter_date", "discharge_date"]


class ReadmissionStream(RevisedStream):
    """30-day readmission flags revised as visits arrive, however late.

    New rows can change only the flags of their patients' stays
    discharged within 30 days before one of the new visits, and the flags of
    the new stays themselves.  A revision recomputes the flags of these
    patients' stays discharged from 30 days before the patient's earliest new
    row onward, from all rows seen so far.  Stays discharged earlier are read
    as possible returns only: the visits that decide their own flags may lie
    before the cutoff, so their stored flags stand.  Flags only ever use more
    visits in later revisions, so the latest flag per stay is the right one.
    """

    arrivals = T.StructType([SOURCE_SCHEMAS["encounters"][c] for c in VISIT_COLUMNS])

    def setup(self) -> None:
        super().setup()
        self.store.init(
            "revised/flags",
            T.StructType(
                [
                    T.StructField("encounter_id", T.LongType()),
                    T.StructField("patient_id", T.LongType()),
                    T.StructField("provider_id", T.LongType()),
                    T.StructField("discharge_date", T.TimestampNTZType()),
                    T.StructField("is_readmitted_30d", T.IntegerType()),
                ]
            ),
        )

    def revise(self, new: DataFrame, arrived: DataFrame, revision: int) -> None:
        earliest = (
            new.where(F.col("patient_id").isNotNull())
            .groupBy("patient_id")
            .agg(F.min(F.least("encounter_date", "discharge_date")).alias("_lo"))
        )
        cutoff = F.col("_lo") - F.make_dt_interval(F.lit(30))
        history = (
            arrived.join(earliest, "patient_id")
            .where((F.col("encounter_date") >= cutoff) | (F.col("discharge_date") >= cutoff))
            .select(*VISIT_COLUMNS)
        )
        recent = readmission_flags_oltp(history).join(earliest, "patient_id").where(F.col("discharge_date") >= cutoff).drop("_lo")
        flags = recent.unionByName(
            readmission_flags_oltp(new.where(F.col("patient_id").isNull()))
        )
        self.store.write("revised/flags", flags, revision)

    def result(self) -> DataFrame:
        self.revise_waiting()
        return self.store.latest("revised/flags", ["encounter_id"]).drop("batch_id")


class ProviderHistoryStream(RevisedStream):
    """Type-2 provider history rebuilt for the providers that new change images name."""

    arrivals = FEED_SCHEMAS["provider_updates"]

    def __init__(self, store: BatchStore, providers: DataFrame):
        super().__init__(store)
        self.providers = providers

    def setup(self) -> None:
        super().setup()
        version_fields = [SOURCE_SCHEMAS["providers"]["provider_id"]] + [SOURCE_SCHEMAS["providers"][a] for a in ATTRIBUTES]
        self.store.init(
            "revised/versions",
            T.StructType(
                version_fields
                + [
                    T.StructField("valid_from", T.TimestampNTZType()),
                    T.StructField("valid_to", T.TimestampNTZType()),
                    T.StructField("is_current", T.BooleanType()),
                ]
            ),
        )

    def revise(self, new: DataFrame, arrived: DataFrame, revision: int) -> None:
        named = new.select("provider_id").distinct()
        images = arrived.join(named, "provider_id", "left_semi")
        base = self.providers.join(named, "provider_id", "left_semi")
        self.store.write("revised/versions", scd2_versions(base, images), revision)

    def result(self) -> DataFrame:
        self.revise_waiting()
        updated = self.store.latest("revised/versions", ["provider_id"]).drop("batch_id")
        untouched = scd2_versions(
            self.providers.join(updated.select("provider_id").distinct(), "provider_id", "left_anti"),
            self.store.spark.createDataFrame([], FEED_SCHEMAS["provider_updates"]),
        )
        versions = updated.unionByName(untouched)
        keyed = dense_keys(
            versions.withColumn("_vk", F.col("provider_id")), "_vk", "version_key", order_extra=["valid_from"]
        )
        return keyed.select("version_key", "provider_id", *ATTRIBUTES, "valid_from", "valid_to", "is_current")


MEASURES = ("claim_count", "total_claim_amount", "total_allowed_amount")


class ClaimFeedStream(RevisedStream):
    """Claim totals of the stored fact kept current as late claim messages arrive.

    A revision finds the encounters that any version of the newly sent claims
    names, and recomputes those encounters' totals from the current
    versions of all their claims (billing rows plus every message so far).
    The stored fact is read with the latest recomputed totals per encounter.
    """

    arrivals = T.StructType([FEED_SCHEMAS["claim_feed"][c] for c in CLAIM_COLUMNS])

    def __init__(self, store: BatchStore, fact: DataFrame, billing: DataFrame):
        super().__init__(store)
        self.fact = fact
        self.billing = billing.select(*CLAIM_COLUMNS[:-1])

    def setup(self) -> None:
        super().setup()
        self.store.init(
            "revised/totals",
            T.StructType(
                [
                    T.StructField("encounter_id", T.LongType()),
                    T.StructField("claim_count", T.IntegerType()),
                    T.StructField("total_claim_amount", T.DecimalType(12, 2)),
                    T.StructField("total_allowed_amount", T.DecimalType(12, 2)),
                ]
            ),
        )

    def revise(self, new: DataFrame, arrived: DataFrame, revision: int) -> None:
        ids = new.select("billing_id").distinct()
        versions = claim_candidates(
            self.billing.join(ids, "billing_id", "left_semi"), arrived.join(ids, "billing_id", "left_semi")
        )
        touched = (
            versions.select("encounter_id")
            .where(F.col("encounter_id").isNotNull())
            .distinct()
            .join(self.fact.select("encounter_id"), "encounter_id", "left_semi")
        )
        claim_ids = (
            self.billing.select("billing_id", "encounter_id")
            .unionByName(arrived.select("billing_id", "encounter_id"))
            .join(touched, "encounter_id", "left_semi")
            .select("billing_id")
            .distinct()
        )
        current = latest_versions(
            claim_candidates(
                self.billing.join(claim_ids, "billing_id", "left_semi"), arrived.join(claim_ids, "billing_id", "left_semi")
            )
        ).join(touched, "encounter_id", "left_semi")
        totals = late_billing_totals(self.fact.join(touched, "encounter_id", "left_semi"), current)
        self.store.write("revised/totals", totals, revision)

    def current_fact(self) -> DataFrame:
        self.revise_waiting()
        latest = self.store.latest("revised/totals", ["encounter_id"]).drop("batch_id")
        renamed = latest.select("encounter_id", *[F.col(m).alias(f"_new_{m}") for m in MEASURES], F.lit(True).alias("_upd"))
        merged = self.fact.join(renamed, "encounter_id", "left")
        return merged.select(
            *[
                F.when(F.col("_upd"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in MEASURES else F.col(c)
                for c in self.fact.columns
            ]
        )
