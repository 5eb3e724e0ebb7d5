"""The risk that a discharged inpatient returns within 30 days, learned from earlier stays.

A stay is described by what is known when it ends: how long it took and how
often its patient came before, lately and ever.  A logistic regression is fitted
to stays whose 30 days were over when the model was made.  It is stored, and
scores any later discharge.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import new_work_path
from .readmission import WINDOW_DAYS, readmission_flags_oltp

#: Days before a discharge in which earlier visits are counted; None counts all.
LOOK_BACK: tuple[int | None, ...] = (14, 30, 90, 365, None)
FEATURES = ("stay", "backwards", *(f"visits_{days or 'ever'}" for days in LOOK_BACK))


def _day(moment: Column | str) -> Column:
    return F.datediff(F.col(moment).cast("date"), F.lit(dt.date(1970, 1, 1)))


def described_stays(encounters: DataFrame) -> DataFrame:
    """Discharged inpatient stays with FEATURES and their outcome, ``readmitted``.

    Visits are counted from a summary with one row per patient and day, so the
    windows hold no more rows of a frequent patient than the calendar has days.
    Counts leave out the stay itself and whatever begins on its last day or
    later.  Stays without a patient or a start have no earlier visits.
    """
    starts = encounters.select("encounter_id", _day("encounter_date").alias("began"))
    flags = readmission_flags_oltp(encounters).select("encounter_id", "patient_id", "discharge_date", F.col("is_readmitted_30d").alias("readmitted"))
    stays = flags.join(starts, "encounter_id").withColumn("day", _day("discharge_date"))
    visits = encounters.where("patient_id IS NOT NULL AND encounter_date IS NOT NULL").select("patient_id", _day("encounter_date").alias("day"), F.lit(1).alias("n"))
    days = visits.unionByName(stays.where("patient_id IS NOT NULL").select("patient_id", "day", F.lit(0).alias("n"))).groupBy("patient_id", "day").agg(F.sum("n").alias("n"))
    by_day = Window.partitionBy("patient_id").orderBy("day")
    before = {f"visits_{back or 'ever'}": F.sum("n").over(by_day.rangeBetween(-back if back else Window.unboundedPreceding, -1)) for back in LOOK_BACK}
    counted = days.select("patient_id", "day", *(count.alias(name) for name, count in before.items()))
    stay = F.coalesce(F.col("day") - F.col("began"), F.lit(0))
    itself = lambda back: (stay >= 1) & (stay <= back if back else F.lit(True))
    others = [F.log1p(F.greatest(F.lit(0), F.coalesce(f"visits_{back or 'ever'}", F.lit(0)) - itself(back).cast("int"))).alias(f"visits_{back or 'ever'}") for back in LOOK_BACK]
    return stays.join(counted, ["patient_id", "day"], "left").select(
        "encounter_id", "discharge_date", "readmitted", F.log1p(F.greatest(F.lit(0), stay)).alias("stay"), (stay < 0).cast("int").alias("backwards"), *others
    )


def learn_risk(stays: DataFrame, made_at: dt.datetime) -> PipelineModel:
    """A model of ``readmitted`` from the stays whose outcome was known at ``made_at``.

    Two made-up stays with little weight, one with a return and one without,
    keep it defined where there are no stays to learn from or all ended alike.
    """
    known = stays.where(F.col("discharge_date") <= F.lit(made_at - dt.timedelta(days=WINDOW_DAYS)).cast("timestamp_ntz"))
    columns = [F.col(name).cast("double") for name in ("readmitted", *FEATURES)]
    prior = stays.sparkSession.range(2).select(F.col("id").cast("double").alias("readmitted"), *(F.lit(0.0).alias(name) for name in FEATURES), F.lit(0.5).alias("weight"))
    rows = known.select(*columns, F.lit(1.0).alias("weight")).unionByName(prior)
    fit = LogisticRegression(labelCol="readmitted", weightCol="weight", regParam=0.001, probabilityCol="chances")
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), fit]).fit(rows)


def score_risk(model: PipelineModel, stays: DataFrame) -> DataFrame:
    """(encounter_id, risk) of ``stays``, from 0 to 1."""
    return model.transform(stays).select("encounter_id", vector_to_array("chances")[1].alias("risk"))


def readmission_risk(encounters: DataFrame, made_at: dt.datetime, model_path: str) -> DataFrame:
    """Learn a model as of ``made_at``, store it at ``model_path``, and score every later discharge with it.

    The described stays are stored first, since fitting reads them several times and scoring once more.
    """
    described, stays_path = described_stays(encounters), new_work_path(encounters.sparkSession, "described-stays")
    described.write.parquet(stays_path)
    stays = encounters.sparkSession.read.schema(described.schema).parquet(stays_path)
    learn_risk(stays, made_at).write().save(model_path)
    later = stays.where(F.col("discharge_date") >= F.lit(made_at).cast("timestamp_ntz"))
    return score_risk(PipelineModel.load(model_path), later)
