"""Join visits that follow each other closely into episodes of care."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def care_episodes(encounters: DataFrame, billing: DataFrame, gap_hours: int = 24, return_days: int = 30) -> DataFrame:
    """One row per patient and episode, with its span, visits, inpatient stays, revenue and whether the patient came back.

    A visit continues the running episode when it starts at most ``gap_hours``
    after the latest end so far.  Visits without a patient or a start are left
    out; a missing or early discharge counts as the start.

    Visits that start in one hour always share an episode, so they are summed up
    first.  The windows then hold a row per patient and hour at most, however
    many visits a patient has.
    """
    start, end = F.col("encounter_date"), F.greatest("encounter_date", "discharge_date")
    paid = billing.groupBy("encounter_id").agg(F.sum("allowed_amount").alias("paid"))
    hours = (
        encounters.where("patient_id IS NOT NULL AND encounter_date IS NOT NULL")
        .join(paid, "encounter_id", "left")
        .groupBy("patient_id", F.date_trunc("hour", start).alias("hour"))
        .agg(
            F.min(start).alias("start"), F.max(end).alias("end"), F.count("*").alias("visits"), F.sum("paid").alias("paid"),
            F.count_if((F.col("encounter_type") == "Inpatient") & F.col("discharge_date").isNotNull()).alias("stays"),
        )
    )
    by_hour = Window.partitionBy("patient_id").orderBy("hour")
    before = F.max("end").over(by_hour.rowsBetween(Window.unboundedPreceding, -1))
    opens = (before.isNull() | (F.col("start") > before + F.make_dt_interval(hours=F.lit(gap_hours)))).cast("int")
    episodes = (
        hours.withColumn("opens", opens)
        .withColumn("episode", F.sum("opens").over(by_hour))
        .groupBy("patient_id", "episode")
        .agg(F.min("start").alias("episode_start"), F.max("end").alias("episode_end"), F.sum("visits").alias("visits"), F.sum("stays").alias("inpatient_stays"), F.coalesce(F.sum("paid"), F.lit(0)).cast("decimal(22,2)").alias("total_allowed_amount"))
    )
    following = F.lead("episode_start").over(Window.partitionBy("patient_id").orderBy("episode"))
    back = F.coalesce(following <= F.col("episode_end") + F.make_dt_interval(days=F.lit(return_days)), F.lit(False)).cast("int")
    return episodes.withColumn("is_readmitted_30d", F.when(F.col("inpatient_stays") > 0, back)).drop("episode")
