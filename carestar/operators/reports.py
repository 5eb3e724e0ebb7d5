"""The four reports on both models, and further reports on the star schema.

Source-model reports read the normalized tables; star-model reports read the
fact and its dimensions.  All group by label text exactly as stored, so ids
that share a label merge.  Distinct counts are exact; Spark plans them as a
two-level aggregation with map-side combining, so a frequent patient or
code does not land whole in one task.

No join is forced to broadcast: the planner does so where it measures a side
to be small, and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from ..functions.dates import key_to_date, month_start

TOP_PAIRS = 20


def with_provider_specialty(df: DataFrame, providers: DataFrame, specialties: DataFrame) -> DataFrame:
    """Rows with a provider_id, labelled with the provider's specialty_name; unknown ones are left out.

    The large side meets each lookup in turn: providers, then specialties.
    """
    return (
        df.join(providers.select("provider_id", F.col("specialty_id").alias("_spec")), "provider_id")
        .join(specialties.select(F.col("specialty_id").alias("_spec"), "specialty_name"), "_spec")
        .drop("_spec")
    )


def monthly_encounters_oltp(encounters: DataFrame, providers: DataFrame, specialties: DataFrame) -> DataFrame:
    """Visits and distinct patients per month, specialty of the provider, and encounter type."""
    labelled = with_provider_specialty(encounters, providers, specialties)
    return (
        labelled.groupBy(
            month_start("encounter_date").alias("month_start"), "specialty_name", "encounter_type"
        )
        .agg(F.count(F.lit(1)).alias("total_encounters"), F.countDistinct("patient_id").alias("unique_patients"))
        .orderBy(
            F.col("month_start").asc_nulls_last(),
            F.col("specialty_name").asc_nulls_last(),
            F.col("encounter_type").asc_nulls_last(),
        )
    )


def _with_encounter_month(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    dates = dim_date.select(F.col("date_key").alias("encounter_date_key"), "year", "month", "calendar_date")
    return fact.join(dates, "encounter_date_key").withColumn(
        "month_start", F.trunc("calendar_date", "month")
    )


def monthly_encounters_star(
    fact: DataFrame, dim_date: DataFrame, dim_specialty: DataFrame, dim_encounter_type: DataFrame
) -> DataFrame:
    """Visits and distinct patients per month, specialty and type, from the fact."""
    joined = (
        _with_encounter_month(fact, dim_date)
        .join(dim_specialty.select("specialty_key", "specialty_name"), "specialty_key")
        .join(dim_encounter_type, "encounter_type_key")
    )
    return (
        joined.groupBy("year", "month", "month_start", "specialty_name", F.col("type_name").alias("encounter_type"))
        .agg(F.count(F.lit(1)).alias("total_encounters"), F.countDistinct("patient_key").alias("unique_patients"))
        .orderBy("month_start", "specialty_name", "encounter_type")
    )


def _pair_counts(diag: DataFrame, proc: DataFrame, enc: str) -> DataFrame:
    """(icd10_code, cpt_code, pair_rows, encounter_count) from per-encounter coded links.

    Each side is first reduced to one row per (encounter, code) with its link
    count, so the join emits one row per distinct code pair of an encounter,
    and pair_rows is the sum of the products of the link counts.
    """
    d = diag.groupBy(enc, "icd10_code").agg(F.count(F.lit(1)).alias("_nd"))
    p = proc.groupBy(enc, "cpt_code").agg(F.count(F.lit(1)).alias("_np"))
    return (
        d.join(p, enc)
        .groupBy("icd10_code", "cpt_code")
        .agg(F.sum(F.col("_nd") * F.col("_np")).alias("pair_rows"), F.count(F.lit(1)).alias("encounter_count"))
    )


def _top(pairs: DataFrame, k: int) -> DataFrame:
    return pairs.orderBy(
        F.col("encounter_count").desc(),
        F.col("pair_rows").desc(),
        F.col("icd10_code").asc_nulls_last(),
        F.col("cpt_code").asc_nulls_last(),
    ).limit(k)


def coded_diagnosis_links(encounter_diagnoses: DataFrame, diagnoses: DataFrame) -> DataFrame:
    return encounter_diagnoses.where(F.col("encounter_id").isNotNull()).join(
        diagnoses.select("diagnosis_id", "icd10_code"), "diagnosis_id"
    ).select("encounter_id", "icd10_code")


def coded_procedure_links(encounter_procedures: DataFrame, procedure_codes: DataFrame) -> DataFrame:
    return encounter_procedures.where(F.col("encounter_id").isNotNull()).join(
        procedure_codes.select("procedure_id", "cpt_code"), "procedure_id"
    ).select("encounter_id", "cpt_code")


def top_pairs_oltp(
    encounter_diagnoses: DataFrame,
    diagnoses: DataFrame,
    encounter_procedures: DataFrame,
    procedure_codes: DataFrame,
    k: int = TOP_PAIRS,
) -> DataFrame:
    """The k most common (diagnosis code, procedure code) pairs sharing an encounter."""
    pairs = _pair_counts(
        coded_diagnosis_links(encounter_diagnoses, diagnoses),
        coded_procedure_links(encounter_procedures, procedure_codes),
        "encounter_id",
    )
    return _top(pairs, k).select("icd10_code", "cpt_code", "pair_rows", "encounter_count")


def top_pairs_star(
    bridge_diagnoses: DataFrame,
    bridge_procedures: DataFrame,
    dim_diagnosis: DataFrame,
    dim_procedure: DataFrame,
    k: int = TOP_PAIRS,
) -> DataFrame:
    """Top pairs through both bridges.

    Every bridge row belongs to a fact encounter by construction, so the
    fact itself need not be joined.
    """
    d = bridge_diagnoses.join(dim_diagnosis.select("diagnosis_key", "icd10_code"), "diagnosis_key")
    p = bridge_procedures.join(dim_procedure.select("procedure_key", "cpt_code"), "procedure_key")
    pairs = _pair_counts(d.select("encounter_key", "icd10_code"), p.select("encounter_key", "cpt_code"), "encounter_key")
    return _top(pairs, k).select("icd10_code", "cpt_code", "pair_rows", "encounter_count")


def readmission_rate(flags: DataFrame) -> DataFrame:
    """Stays, readmissions and the exact rate per specialty_name of (specialty_name, is_readmitted_30d) rows.

    The percentage is computed in integer hundredths and rounded half away
    from zero, so 23 of 160 gives 14.38.
    """
    grouped = flags.groupBy("specialty_name").agg(
        F.count(F.lit(1)).alias("inpatient_discharges"), F.sum("is_readmitted_30d").cast("long").alias("readmissions_30d")
    )
    n = F.col("inpatient_discharges")
    r = F.col("readmissions_30d")
    hundredths = F.call_function("div", r * 20000 + n, n * 2)
    rate = (hundredths.cast("decimal(20,0)") / F.lit(100)).cast("decimal(5,2)")
    return grouped.withColumn("readmission_rate_pct", rate).orderBy(
        F.col("readmission_rate_pct").desc(), F.col("inpatient_discharges").desc()
    )


def readmission_rate_oltp(flags: DataFrame, providers: DataFrame, specialties: DataFrame) -> DataFrame:
    labelled = with_provider_specialty(flags, providers, specialties)
    return readmission_rate(labelled.select("specialty_name", "is_readmitted_30d"))


def readmission_rate_star(flags: DataFrame, dim_specialty: DataFrame) -> DataFrame:
    labelled = flags.join(dim_specialty.select("specialty_key", "specialty_name"), "specialty_key")
    return readmission_rate(labelled.select("specialty_name", "is_readmitted_30d"))


def revenue_oltp(billing: DataFrame, encounters: DataFrame, providers: DataFrame, specialties: DataFrame) -> DataFrame:
    """Allowed amount and claim count per claim month and specialty; every status counts."""
    enc_spec = with_provider_specialty(encounters.select("encounter_id", "provider_id"), providers, specialties)
    joined = billing.select("encounter_id", "claim_date", "allowed_amount").join(enc_spec, "encounter_id")
    return (
        joined.groupBy(month_start("claim_date").alias("month_start"), "specialty_name")
        .agg(F.sum("allowed_amount").alias("total_allowed_amount"), F.count(F.lit(1)).alias("total_claims"))
        .orderBy(F.col("month_start").asc_nulls_last(), F.col("total_allowed_amount").desc_nulls_first())
    )


def revenue_star(fact: DataFrame, dim_date: DataFrame, dim_specialty: DataFrame) -> DataFrame:
    """Stored allowed totals and claim counts per encounter month and specialty."""
    joined = _with_encounter_month(fact, dim_date).join(
        dim_specialty.select("specialty_key", "specialty_name"), "specialty_key"
    )
    return (
        joined.groupBy("month_start", "specialty_name")
        .agg(
            F.sum("total_allowed_amount").cast("decimal(22,2)").alias("total_allowed_amount"),
            F.sum("claim_count").cast("long").alias("total_claims"),
        )
        .orderBy(F.col("month_start").asc(), F.col("total_allowed_amount").desc())
    )


def revenue_by_claim_status(billing: DataFrame) -> DataFrame:
    """Claimed and allowed amounts per claim month and status as stored."""
    return billing.groupBy(month_start("claim_date").alias("month_start"), "claim_status").agg(
        F.count(F.lit(1)).alias("total_claims"),
        F.sum("claim_amount").alias("total_claim_amount"),
        F.sum("allowed_amount").alias("total_allowed_amount"),
    )


def monthly_encounters_by_department(
    fact: DataFrame, dim_date: DataFrame, dim_department: DataFrame, dim_encounter_type: DataFrame
) -> DataFrame:
    """Visits and distinct patients per month, the encounter's own department, and type."""
    joined = (
        _with_encounter_month(fact, dim_date)
        .join(dim_department.select("department_key", "department_name"), "department_key")
        .join(dim_encounter_type, "encounter_type_key")
    )
    return joined.groupBy("month_start", "department_name", F.col("type_name").alias("encounter_type")).agg(
        F.count(F.lit(1)).alias("total_encounters"), F.countDistinct("patient_key").alias("unique_patients")
    )


def _discharged_stays(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("is_inpatient_flag") & F.col("length_of_stay_days").isNotNull())


def length_of_stay_by_specialty(fact: DataFrame, dim_date: DataFrame, dim_specialty: DataFrame) -> DataFrame:
    """Discharged inpatient stays, bed days and mean stay per encounter month and specialty."""
    joined = _with_encounter_month(_discharged_stays(fact), dim_date).join(
        dim_specialty.select("specialty_key", "specialty_name"), "specialty_key"
    )
    return (
        joined.groupBy("month_start", "specialty_name")
        .agg(F.count(F.lit(1)).alias("stays"), F.sum("length_of_stay_days").cast("long").alias("total_days"))
        .withColumn("avg_days", F.col("total_days").cast("double") / F.col("stays"))
    )


def encounters_by_age_group(fact: DataFrame, dim_patient: DataFrame, dim_encounter_type: DataFrame) -> DataFrame:
    """Visits and distinct patients per age group on the load date and encounter type."""
    joined = fact.join(dim_patient.select("patient_key", "age_group"), "patient_key").join(
        dim_encounter_type, "encounter_type_key"
    )
    return joined.groupBy("age_group", F.col("type_name").alias("encounter_type")).agg(
        F.count(F.lit(1)).alias("total_encounters"), F.countDistinct("patient_key").alias("unique_patients")
    )


def encounters_per_month(encounters: DataFrame, k: int = 12) -> DataFrame:
    """Encounter counts of the first k months (a NULL start is one group, sorted last)."""
    return (
        encounters.groupBy(month_start("encounter_date").alias("month_start"))
        .agg(F.count(F.lit(1)).alias("encounters"))
        .orderBy(F.col("month_start").asc_nulls_last())
        .limit(k)
    )


def provider_workload(fact: DataFrame, dim_date: DataFrame, dim_provider: DataFrame, dim_specialty: DataFrame) -> DataFrame:
    """Visits, distinct patients and inpatient bed days per provider and encounter month.

    Bed days sum the length of discharged inpatient stays; open stays add
    nothing.  The provider dimension grows with the data and is joined
    without a hint.
    """
    bed_days = F.when(F.col("is_inpatient_flag"), F.col("length_of_stay_days"))
    joined = (
        _with_encounter_month(fact, dim_date)
        .join(dim_provider.select("provider_key", "provider_id"), "provider_key")
        .join(dim_specialty.select("specialty_key", "specialty_name"), "specialty_key")
    )
    return joined.groupBy("month_start", "provider_id", "specialty_name").agg(
        F.count(F.lit(1)).alias("total_encounters"),
        F.countDistinct("patient_key").alias("unique_patients"),
        F.coalesce(F.sum(bed_days), F.lit(0)).cast("long").alias("bed_days"),
    )


def readmission_rate_by_age_group(flags: DataFrame, fact: DataFrame, dim_patient: DataFrame) -> DataFrame:
    """30-day readmission rate (calendar-date rule) per age group of the stay's patient."""
    labelled = (
        flags.join(fact.select("encounter_key", "patient_key"), "encounter_key")
        .join(dim_patient.select("patient_key", "age_group"), "patient_key")
        .select(F.col("age_group").alias("specialty_name"), "is_readmitted_30d")
    )
    return readmission_rate(labelled).withColumnRenamed("specialty_name", "age_group")


def claim_denial_rate(claims: DataFrame, encounters: DataFrame, providers: DataFrame, specialties: DataFrame) -> DataFrame:
    """Share of current claims denied, per claim month and specialty of the encounter's provider.

    A claim counts as denied when its status, trimmed and upper-cased, is
    DENIED (the feed spells statuses loosely); only this report normalises
    the text.  Claims without a known encounter, provider or specialty are
    left out.
    """
    enc_spec = with_provider_specialty(encounters.select("encounter_id", "provider_id"), providers, specialties)
    joined = claims.select("encounter_id", "claim_date", "claim_status").join(enc_spec, "encounter_id")
    denied = F.upper(F.trim(F.col("claim_status"))) == "DENIED"
    grouped = joined.groupBy(month_start("claim_date").alias("month_start"), "specialty_name").agg(
        F.count(F.lit(1)).alias("claims"), F.count_if(denied).cast("long").alias("denied_claims")
    )
    n, r = F.col("claims"), F.col("denied_claims")
    hundredths = F.call_function("div", r * 20000 + n, n * 2)
    return grouped.withColumn("denial_rate_pct", (hundredths.cast("decimal(20,0)") / F.lit(100)).cast("decimal(5,2)"))


def department_occupancy(fact: DataFrame, dim_department: DataFrame) -> DataFrame:
    """Midnight census of inpatient beds per department and day, against the department's capacity.

    A discharged inpatient stay occupies a bed on each night from its start
    date up to the day before its discharge date, so a department's beds
    summed over its days equal the bed days of its stays.  Open stays and
    stays discharged on or before their start day occupy no night.

    Instead of expanding every stay into its nights, each stay contributes
    +1 on its start date and -1 on its discharge date; the deltas are summed
    per department and date (map-side combined, so a busy department costs
    one partial row per task and date), and a running sum over each
    department's dates gives the census.  Only that aggregate, bounded by
    departments times calendar days, is windowed and expanded into one row
    per day, from a department's first admission to the night before its
    last discharge, including empty nights in between.  over_capacity is
    NULL where the capacity is unknown.
    """
    stays = fact.where(
        F.col("is_inpatient_flag") & F.col("discharge_date_key").isNotNull() & (F.col("length_of_stay_days") > 0)
    )
    deltas = stays.select(
        "department_key",
        F.explode(
            F.array(
                F.struct(key_to_date("encounter_date_key").alias("day"), F.lit(1).alias("delta")),
                F.struct(key_to_date("discharge_date_key").alias("day"), F.lit(-1).alias("delta")),
            )
        ).alias("d"),
    ).select("department_key", "d.day", "d.delta")
    per_day = deltas.groupBy("department_key", "day").agg(F.sum("delta").alias("delta"))
    by_dept = Window.partitionBy("department_key").orderBy("day")
    census = per_day.select(
        "department_key",
        "day",
        F.sum("delta").over(by_dept.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("occupied_beds"),
        F.lead("day").over(by_dept).alias("next_day"),
    ).where(F.col("next_day").isNotNull())
    days = census.select(
        "department_key",
        F.explode(F.sequence(F.col("day"), F.date_sub(F.col("next_day"), 1))).alias("census_date"),
        F.col("occupied_beds").cast("long").alias("occupied_beds"),
    )
    depts = dim_department.select("department_key", "department_id", "department_name", "capacity")
    return days.join(depts, "department_key").select(
        "department_id",
        "department_name",
        "census_date",
        "occupied_beds",
        "capacity",
        (F.col("occupied_beds") > F.col("capacity")).alias("over_capacity"),
    )


def procedure_lag(encounter_procedures: DataFrame, encounters: DataFrame, procedure_codes: DataFrame) -> DataFrame:
    """How procedures are dated against their visit, per procedure: a data-quality report.

    For each procedure id (with its code) on a known encounter: the rows,
    those whose lag cannot be known (no procedure date or no visit start),
    those dated before the visit's start day, those dated after its
    discharge day, and the least, greatest and mean lag in days from the
    visit's start day.  Procedure rows naming no known encounter are left
    out (the orphan checks report them).  The join of procedure rows to
    visits shuffles both on encounter_id, which no visit can skew.
    """
    visits = encounters.select(
        "encounter_id",
        F.col("encounter_date").cast("date").alias("_start"),
        F.col("discharge_date").cast("date").alias("_end"),
    )
    rows = encounter_procedures.select("encounter_id", "procedure_id", "procedure_date").join(visits, "encounter_id")
    lag = F.datediff(F.col("procedure_date"), F.col("_start"))
    grouped = rows.groupBy("procedure_id").agg(
        F.count(F.lit(1)).alias("procedures"),
        F.count_if(lag.isNull()).cast("long").alias("undated"),
        F.count_if(lag < 0).cast("long").alias("before_visit"),
        F.count_if(F.col("procedure_date") > F.col("_end")).cast("long").alias("after_discharge"),
        F.min(lag).alias("min_lag_days"),
        F.max(lag).alias("max_lag_days"),
        F.avg(lag).alias("mean_lag_days"),
    )
    codes = procedure_codes.select("procedure_id", "cpt_code").distinct()
    return grouped.join(codes, "procedure_id", "left").select(
        "procedure_id",
        "cpt_code",
        "procedures",
        "undated",
        "before_visit",
        "after_discharge",
        "min_lag_days",
        "max_lag_days",
        "mean_lag_days",
    )


def claim_lag(claims: DataFrame, encounters: DataFrame, providers: DataFrame, specialties: DataFrame, late_days: int = 30) -> DataFrame:
    """How long after the visit claims are filed, per claim month and specialty of the encounter's provider.

    The lag is the number of days from the visit's start day to the claim
    date; a claim is late when the lag exceeds ``late_days``.  Claims whose
    lag cannot be known (no claim date or no visit start) count in
    ``claims`` but not in ``dated_claims``.  The late share is in integer
    hundredths of a percent of the dated claims, rounded half up, and NULL
    when none is dated.  Claims without a known encounter, provider or
    specialty are left out.  Every figure is a sum or count, so a busy
    month or specialty is combined map-side before the shuffle.
    """
    visits = encounters.select("encounter_id", "provider_id", F.col("encounter_date").cast("date").alias("_start"))
    enc_spec = with_provider_specialty(visits, providers, specialties)
    joined = claims.select("encounter_id", "claim_date").join(enc_spec, "encounter_id")
    lag = F.datediff(F.col("claim_date"), F.col("_start"))
    grouped = joined.groupBy(month_start("claim_date").alias("month_start"), "specialty_name").agg(
        F.count(F.lit(1)).alias("claims"),
        F.count(lag).alias("dated_claims"),
        F.count_if(lag > late_days).cast("long").alias("late_claims"),
        F.avg(lag).alias("mean_lag_days"),
        F.max(lag).alias("max_lag_days"),
    )
    n, r = F.col("dated_claims"), F.col("late_claims")
    hundredths = F.call_function("div", r * 20000 + n, n * 2)
    share = F.when(n > 0, (hundredths.cast("decimal(20,0)") / F.lit(100)).cast("decimal(5,2)"))
    return grouped.select(
        "month_start",
        "specialty_name",
        "claims",
        "dated_claims",
        "late_claims",
        share.alias("late_share_pct"),
        "mean_lag_days",
        "max_lag_days",
    )


def principal_diagnoses(encounter_diagnoses: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """(encounter_id, icd10_code) of each encounter's principal diagnosis.

    The principal diagnosis is the coded diagnosis with the lowest
    sequence number; when several share that number (sequences repeat in
    the source), the lowest code wins.  Links without a sequence or without
    a code are not candidates.  The choice is a ``min`` over (sequence,
    code) per encounter, combined map-side.
    """
    coded = (
        encounter_diagnoses.where(F.col("encounter_id").isNotNull() & F.col("diagnosis_sequence").isNotNull())
        .join(diagnoses.select("diagnosis_id", "icd10_code").where(F.col("icd10_code").isNotNull()), "diagnosis_id")
    )
    return coded.groupBy("encounter_id").agg(F.min(F.struct("diagnosis_sequence", "icd10_code")).alias("_p")).select(
        "encounter_id", F.col("_p.icd10_code").alias("icd10_code")
    )


def readmission_rate_by_principal_diagnosis(flags: DataFrame, principal: DataFrame) -> DataFrame:
    """30-day readmission rate (timestamp rule) per principal diagnosis code of the stay.

    Every flagged stay counts; stays without a principal diagnosis are
    reported under a NULL code instead of being dropped.
    """
    labelled = flags.select("encounter_id", "is_readmitted_30d").join(principal, "encounter_id", "left")
    return readmission_rate(
        labelled.select(F.col("icd10_code").alias("specialty_name"), "is_readmitted_30d")
    ).withColumnRenamed("specialty_name", "icd10_code")
