"""30-day readmission flags, by timestamp (source model) and by calendar date (star model).

A discharged inpatient stay is readmitted when its patient starts any visit
(of any type, the stay itself included) after the discharge and no later
than 30 days after it.  That holds exactly when the patient's next visit
start after the discharge lies within 30 days, so the job looks for the next
start instead of pairing stays with visits.

A patient may hold a large share of all visits, so no step groups all of one
patient's visits in a task:

* Visits are summarised per (patient, hour) as the earliest start in that
  hour.  The next start in a *later* hour comes from a running minimum over
  that summary, per patient, in descending hour order.  A patient's summary
  has at most one row per hour of the calendar span, however many visits
  the patient has.
* The next start in the *same* hour as the discharge comes from a running
  minimum over the (patient, hour) group of visits and discharges, again in
  descending time order.

Running minima over "unbounded preceding" frames are computed incrementally,
so both windows are linear in their group size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import key_to_date

WINDOW_DAYS = 30


def _hour_bucket(ts: F.Column) -> F.Column:
    """Hours since 1970-01-01 of a timestamp without zone; monotone in time."""
    return F.datediff(ts.cast("date"), F.lit("1970-01-01").cast("date")).cast("long") * 24 + F.hour(ts)


def next_visit_after(stays: DataFrame, visits: DataFrame) -> DataFrame:
    """For each stay the earliest visit start of its patient after its discharge.

    ``stays`` has patient_id and discharge_date (neither NULL) plus any
    columns to carry; ``visits`` has (patient_id, encounter_date), neither
    NULL.  Returns the stay rows with ``next_start`` (NULL when there is
    none).  Four shuffles: the (patient, hour) events, the hour summary, its
    per-patient running minimum, and the join of the two on (patient, hour).
    """
    carried = [c for c in stays.columns if c not in ("patient_id", "discharge_date")]
    s = stays.select(
        "patient_id",
        _hour_bucket(F.col("discharge_date")).alias("_b"),
        F.col("discharge_date").alias("_t"),
        F.lit(0).alias("_kind"),
        F.col("discharge_date"),
        *carried,
    )
    v = visits.select(
        "patient_id",
        _hour_bucket(F.col("encounter_date")).alias("_b"),
        F.col("encounter_date").alias("_t"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast("timestamp_ntz").alias("discharge_date"),
        *[F.lit(None).cast(stays.schema[c].dataType).alias(c) for c in carried],
    )

    # Earliest visit start in each (patient, hour), and the earliest one in
    # any later hour of the same patient.
    hours = (
        v.select("patient_id", "_b", F.col("_t").alias("_first"))
        .unionByName(s.select("patient_id", "_b", F.lit(None).cast("timestamp_ntz").alias("_first")))
        .groupBy("patient_id", "_b")
        .agg(F.min("_first").alias("_first"))
    )
    later = Window.partitionBy("patient_id").orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    next_later = hours.select("patient_id", "_b", F.min("_first").over(later).alias("_next_later"))

    # Earliest visit start later within the discharge's own hour.  Discharges
    # sort before visits at equal times, so a visit at the discharge instant
    # does not count.
    same = (
        Window.partitionBy("patient_id", "_b")
        .orderBy(F.col("_t").desc(), F.col("_kind").asc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_same = (
        s.unionByName(v)
        .withColumn("_next_same", F.min(F.when(F.col("_kind") == 1, F.col("_t"))).over(same))
        .where(F.col("_kind") == 0)
    )
    return with_same.join(next_later, ["patient_id", "_b"], "left").select(
        *stays.columns, F.coalesce("_next_same", "_next_later").alias("next_start")
    )


def readmission_flags_oltp(encounters: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Flag each discharged inpatient stay whose patient starts a visit within ``days`` days after discharge.

    Full timestamps: a return later on the discharge day counts, and exactly
    ``days`` x 24 hours after discharge is still inside.  Stays without a
    patient are never readmitted.
    """
    stays = encounters.where(
        (F.col("encounter_type") == "Inpatient") & F.col("discharge_date").isNotNull()
    ).select("encounter_id", "patient_id", "provider_id", "discharge_date")
    visits = encounters.where(F.col("patient_id").isNotNull() & F.col("encounter_date").isNotNull()).select(
        "patient_id", "encounter_date"
    )
    found = next_visit_after(stays.where(F.col("patient_id").isNotNull()), visits)
    limit = F.col("discharge_date") + F.make_dt_interval(F.lit(days))
    flag = F.when(F.col("next_start").isNotNull() & (F.col("next_start") <= limit), 1).otherwise(0)
    known = found.select("encounter_id", "patient_id", "provider_id", "discharge_date", flag.alias("is_readmitted_30d"))
    unknown = stays.where(F.col("patient_id").isNull()).withColumn("is_readmitted_30d", F.lit(0))
    return known.unionByName(unknown).withColumn("is_readmitted_30d", F.col("is_readmitted_30d").cast("int"))


def next_date_after(stays: DataFrame, visits: DataFrame) -> DataFrame:
    """For stays (stay_id, patient_key, discharge_day) the earliest visit day strictly after the discharge day.

    ``visits`` has (patient_key, visit_day).  A patient's running minimum runs
    over at most one row per calendar day.
    """
    days = (
        visits.select("patient_key", F.col("visit_day").alias("_day"), F.col("visit_day").alias("_first"))
        .unionByName(stays.select("patient_key", F.col("discharge_day").alias("_day"), F.lit(None).cast("date").alias("_first")))
        .groupBy("patient_key", "_day")
        .agg(F.min("_first").alias("_first"))
    )
    later = Window.partitionBy("patient_key").orderBy(F.col("_day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    nxt = days.select(
        "patient_key", F.col("_day").alias("discharge_day"), F.min("_first").over(later).alias("next_day")
    )
    return stays.join(nxt, ["patient_key", "discharge_day"], "left")


def readmission_flags_star(fact: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Flag each discharged inpatient fact row by calendar dates.

    With d the discharge date, a visit of the same patient on a date e with
    d < e <= d + ``days`` counts: never a return on the discharge day, always
    one on day ``days``.
    """
    stays = fact.where(F.col("is_inpatient_flag") & F.col("discharge_date_key").isNotNull()).select(
        "encounter_key",
        "encounter_id",
        "specialty_key",
        "patient_key",
        key_to_date("discharge_date_key").alias("discharge_day"),
    )
    visits = fact.select("patient_key", key_to_date("encounter_date_key").alias("visit_day"))
    found = next_date_after(stays, visits)
    flag = F.when(
        F.col("next_day").isNotNull() & (F.col("next_day") <= F.date_add("discharge_day", days)), 1
    ).otherwise(0)
    return found.select("encounter_key", "encounter_id", "specialty_key", flag.cast("int").alias("is_readmitted_30d"))


def readmission_model_differences(flags_oltp: DataFrame, flags_star: DataFrame) -> DataFrame:
    """Stays in both flag sets whose timestamp flag and calendar-date flag differ."""
    a = flags_oltp.select("encounter_id", F.col("is_readmitted_30d").alias("flag_timestamp"))
    b = flags_star.select("encounter_id", F.col("is_readmitted_30d").alias("flag_date"))
    return a.join(b, "encounter_id").where(F.col("flag_timestamp") != F.col("flag_date"))
