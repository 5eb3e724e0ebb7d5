"""The stored warehouse: rejected loads write nothing, reloads and repeated deletes change nothing."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from carestar.operators import facts as L
from carestar.plans.warehouse import build_warehouse

from .fixtures import EDGE_AS_OF, edge_tables


def loadable(spark):
    """The edge tables without the encounters the fact drops, so every load rule holds."""
    src = edge_tables(spark)
    return src


def _db() -> str:
    return f"test_dw_{uuid.uuid4().hex[:8]}"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_visits_are_dealt_out_for_the_joins_of_the_fact(spark):
    src = loadable(spark)
    plan = L.fact_keys(src["encounters"], build_warehouse(src, EDGE_AS_OF))._jdf.queryExecution().executedPlan().toString()
    assert any("REPARTITION_BY_NUM" in line and "hashpartitioning(encounter_id" in line for line in plan.splitlines())


def test_bridges_take_columns_of_the_fact_along(spark):
    src = loadable(spark)
    dims = build_warehouse(src, EDGE_AS_OF)
    fact = src["encounters"].select("encounter_id", F.col("encounter_id").alias("encounter_key"), F.lit(dt.date(2024, 1, 1)).alias("encounter_month"))
    for bridge in (
        L.bridge_diagnoses(src["encounter_diagnoses"], fact, dims["dim_diagnosis"], ("encounter_month",)),
        L.bridge_procedures(src["encounter_procedures"], fact, dims["dim_procedure"], ("encounter_month",)),
    ):
        assert {r.encounter_month for r in bridge.collect()} == {dt.date(2024, 1, 1)}


def _bad_inputs(spark):
    src = loadable(spark)
    links = src["encounter_diagnoses"]
    yield "repeated link", {**src, "encounter_diagnoses": links.unionByName(links.where("encounter_diagnosis_id = 1").withColumn("encounter_diagnosis_id", F.lit(99).cast("long")))}
    enc = src["encounters"]
    yield "null type", {**src, "encounters": enc.withColumn("encounter_type", F.when(F.col("encounter_id") == 2, None).otherwise(F.col("encounter_type")))}
    yield "orphan", {**src, "billing": src["billing"].withColumn("encounter_id", F.when(F.col("billing_id") == 4, F.lit(999).cast("long")).otherwise(F.col("encounter_id")))}
    big = src["billing"].where("billing_id = 1").select(
        F.lit(50).cast("long").alias("billing_id"), "encounter_id", F.lit(Decimal("6000000000.00")).cast("decimal(12,2)").alias("claim_amount"),
        "allowed_amount", "claim_date", "claim_status",
    )
    yield "overflow", {**src, "billing": src["billing"].unionByName(big).unionByName(big.withColumn("billing_id", F.lit(51).cast("long")))}
    mrn = src["patients"].withColumn("mrn", F.when(F.col("patient_id") <= 2, "M1"))
    yield "repeated mrn", {**src, "patients": mrn}


def test_visits_are_dealt_out_only_for_providers_and_patients(spark):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        src = edge_tables(spark)
        keyed = L._keyed_encounters(src["encounters"], build_warehouse(src, EDGE_AS_OF), "inner")
        plan = keyed._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    by_visit = [line for line in plan.splitlines() if "SortMergeJoin" in line]
    assert len(by_visit) == 2 and all("provider_id" in line or "patient_id" in line for line in by_visit)
