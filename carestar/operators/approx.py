"""Approximate reports for data too large for exact distinct counts, quantiles or pair tables.

* Distinct patients use mergeable HyperLogLog sketches (``hll_sketch_agg``),
  which stay exact for small groups because the sketch keeps single
  coupons until it fills.
* Quantiles use Spark's Greenwald-Khanna summaries (``percentile_approx``),
  which return a value present in the data within a rank error of
  1 / accuracy.
* Top pairs come from a mergeable frequent-items sketch over every distinct
  pair of every encounter, so no table of all pairs is built or shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import month_start
from .reports import coded_diagnosis_links, coded_procedure_links, with_provider_specialty

HLL_LG_K = 14
QUANTILE_ACCURACY = 10_000
TRACKED_PAIRS = 200_000


def monthly_unique_patients_approx(
    encounters: DataFrame, providers: DataFrame, specialties: DataFrame, lg_k: int = HLL_LG_K
) -> DataFrame:
    """Exact visit counts and sketched distinct patients per month and specialty.

    A sketch of 2^14 registers has a relative standard error near 0.8%.
    """
    labelled = with_provider_specialty(encounters, providers, specialties)
    return labelled.groupBy(month_start("encounter_date").alias("month_start"), "specialty_name").agg(
        F.count(F.lit(1)).alias("total_encounters"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("patient_id", lg_k)), F.lit(0))
        .cast("long")
        .alias("approx_unique_patients"),
    )


def length_of_stay_quantiles_approx(
    fact: DataFrame, dim_specialty: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Median and 90th percentile length of discharged inpatient stays per specialty."""
    stays = fact.where(F.col("is_inpatient_flag") & F.col("length_of_stay_days").isNotNull()).join(
        dim_specialty.select("specialty_key", "specialty_name"), "specialty_key"
    )
    q = F.percentile_approx("length_of_stay_days", [0.5, 0.9], accuracy)
    return (
        stays.groupBy("specialty_name")
        .agg(F.count(F.lit(1)).alias("stays"), q.alias("_q"))
        .select(
            "specialty_name",
            "stays",
            F.col("_q")[0].cast("int").alias("p50_days"),
            F.col("_q")[1].cast("int").alias("p90_days"),
        )
    )


def top_pairs_approx(
    encounter_diagnoses: DataFrame,
    diagnoses: DataFrame,
    encounter_procedures: DataFrame,
    procedure_codes: DataFrame,
    k: int = 20,
    tracked: int = TRACKED_PAIRS,
) -> DataFrame:
    """Top k code pairs by encounters, from a sketch over all encounters' distinct pairs.

    A count is off by at most 3.5 / ``tracked`` of all pairs counted, which is
    under a thousandth of the encounters while these have fewer than fifty
    distinct pairs on average.  Pairs with a NULL code count like others.
    """
    d = coded_diagnosis_links(encounter_diagnoses, diagnoses).distinct()
    p = coded_procedure_links(encounter_procedures, procedure_codes).distinct()
    pairs = d.join(p, "encounter_id").select(F.to_json(F.struct("icd10_code", "cpt_code")).alias("pair"))
    found = pairs.agg(F.expr(f"approx_top_k(pair, {k}, {tracked})").alias("top")).select(F.inline("top"))
    codes = F.from_json("item", "icd10_code string, cpt_code string")
    return (
        found.select(codes.alias("codes"), F.col("count").alias("est_encounters"))
        .select("codes.icd10_code", "codes.cpt_code", "est_encounters")
        .orderBy(F.col("est_encounters").desc(), F.col("icd10_code").asc_nulls_last(), F.col("cpt_code").asc_nulls_last())
    )
