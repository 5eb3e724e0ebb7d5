"""Approximate reports stay inside their stated error bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from carestar.functions.dates import month_start
from carestar.operators import approx as A
from carestar.operators import reports as R
from carestar.plans.warehouse import build_warehouse
from carestar.sources.tables import read_source_tables


def test_sketched_distinct_patients_within_five_percent(spark, medium_dir):
    s = read_source_tables(spark, medium_dir)
    approx = A.monthly_unique_patients_approx(s["encounters"], s["providers"], s["specialties"])
    exact = (
        R.with_provider_specialty(s["encounters"], s["providers"], s["specialties"])
        .groupBy(month_start("encounter_date").alias("month_start"), "specialty_name")
        .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("patient_id").alias("u"))
    )
    truth = {(r.month_start, r.specialty_name): (r.n, r.u) for r in exact.collect()}
    got = {(r.month_start, r.specialty_name): (r.total_encounters, r.approx_unique_patients) for r in approx.collect()}
    assert set(got) == set(truth)
    for key, (n, u) in truth.items():
        assert got[key][0] == n
        assert abs(got[key][1] - u) <= math.floor(0.05 * u), key
    # The same with a wide month: all visits of one specialty label in one group.
    wide = A.monthly_unique_patients_approx(s["encounters"].withColumn("encounter_date", F.lit("2024-01-01").cast("timestamp_ntz")), s["providers"], s["specialties"])
    wide_exact = dict(
        R.with_provider_specialty(s["encounters"], s["providers"], s["specialties"])
        .groupBy("specialty_name").agg(F.countDistinct("patient_id")).collect()
    )
    for r in wide.collect():
        u = wide_exact[r.specialty_name]
        assert abs(r.approx_unique_patients - u) <= math.ceil(0.05 * u)


def test_length_of_stay_quantiles_meet_rank_bounds(spark, medium_dir):
    w = build_warehouse(read_source_tables(spark, medium_dir))
    got = A.length_of_stay_quantiles_approx(w["fact_encounters"], w["dim_specialty"]).collect()
    stays = (
        w["fact_encounters"]
        .where(F.col("is_inpatient_flag") & F.col("length_of_stay_days").isNotNull())
        .join(w["dim_specialty"], "specialty_key")
        .groupBy("specialty_name")
        .agg(F.collect_list("length_of_stay_days").alias("v"))
    )
    values = {r.specialty_name: r.v for r in stays.collect()}
    for r in got:
        v = values[r.specialty_name]
        n = len(v)
        assert r.stays == n
        for q, x in ((0.5, r.p50_days), (0.9, r.p90_days)):
            assert x in v
            assert sum(1 for y in v if y < x) <= (q + 0.01) * n
            assert sum(1 for y in v if y <= x) >= (q - 0.01) * n


def test_sketched_top_pairs_keep_their_bounds_with_null_codes(spark, medium_dir):
    s = read_source_tables(spark, medium_dir)
    blank = F.when(F.col("diagnosis_id") % 7 > 0, F.col("icd10_code"))
    args = (s["encounter_diagnoses"], s["diagnoses"].withColumn("icd10_code", blank), s["encounter_procedures"], s["procedure_codes"])
    counts = {(r.icd10_code, r.cpt_code): r.encounter_count for r in R.top_pairs_oltp(*args, k=1000).collect()}
    n = args[0].select("encounter_id").intersect(args[2].select("encounter_id")).count()
    got = {(r.icd10_code, r.cpt_code): r.est_encounters for r in A.top_pairs_approx(*args).collect()}
    assert len(got) == 20 and any(icd is None for icd, _ in got)
    assert list(got.values()) == sorted(got.values(), reverse=True)
    assert all(abs(estimate - counts[pair]) <= 0.001 * n for pair, estimate in got.items())
    twentieth = sorted(counts.values(), reverse=True)[19]
    assert all(pair in got for pair, count in counts.items() if count > twentieth + 0.002 * n)
