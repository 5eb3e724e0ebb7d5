"""Readmission risks rank stays, are calibrated, and use nothing that came after the discharge."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from carestar.operators.readmission import readmission_flags_oltp
from carestar.operators.readmission_risk import described_stays, readmission_risk, score_risk
from carestar.sources.tables import read_table

from .fixtures import edge_tables

MADE_AT = dt.datetime(2024, 7, 1)


def test_ranking_error_and_no_look_ahead(spark, scratch, data_root):
    encounters = read_table(spark, os.path.join(data_root, "sf0.1"), "encounters").cache()
    flags = readmission_flags_oltp(encounters).where(F.col("discharge_date") >= F.lit(MADE_AT).cast("timestamp_ntz"))
    risks = readmission_risk(encounters, MADE_AT, f"{scratch}/model").cache()
    assert risks.count() == flags.count() and risks.where("risk BETWEEN 0 AND 1").count() == risks.count()

    judged = risks.join(flags.where("discharge_date < '2024-12-01'"), "encounter_id").select("risk", "is_readmitted_30d").toPandas()
    returned, stayed = (judged.risk[judged.is_readmitted_30d == outcome].to_numpy() for outcome in (1, 0))
    above = (returned[:, None] > stayed).mean() + (returned[:, None] == stayed).mean() / 2
    learned = readmission_flags_oltp(encounters).where(F.col("discharge_date") <= F.lit(MADE_AT - dt.timedelta(days=30)).cast("timestamp_ntz"))
    rate = learned.agg(F.avg("is_readmitted_30d")).first()[0]
    error = lambda guess: np.mean((guess - judged.is_readmitted_30d) ** 2)
    assert above >= 0.57 and error(judged.risk) < error(rate)

    for stay in flags.orderBy(F.xxhash64("encounter_id")).limit(2).collect():
        past = encounters.where((F.col("encounter_date") <= F.lit(stay.discharge_date).cast("timestamp_ntz")) | F.col("encounter_date").isNull() | (F.col("encounter_id") == stay.encounter_id))
        again = readmission_risk(past, MADE_AT, f"{scratch}/model-{stay.encounter_id}")
        now, then = (df.where(F.col("encounter_id") == stay.encounter_id).first().risk for df in (risks, again))
        assert abs(now - then) <= 0.01


def test_few_stays_and_a_stored_model(spark, scratch):
    encounters = edge_tables(spark)["encounters"]
    stays = described_stays(encounters)
    assert {r.encounter_id: (round(np.expm1(r.stay)), round(np.expm1(r.visits_ever))) for r in stays.collect()} == {1: (3, 0), 3: (4, 0), 5: (3, 0)}
    for made_at in (dt.datetime(2020, 1, 1), dt.datetime(2024, 3, 10)):  # nothing to learn from; all is learned from
        path = f"{scratch}/{made_at:%Y}"
        assert readmission_risk(encounters, made_at, path).count() == (3 if made_at.year == 2020 else 0)
        assert score_risk(PipelineModel.load(path), stays).where("risk BETWEEN 0 AND 1").count() == 3
    assert readmission_risk(encounters.limit(0), MADE_AT, f"{scratch}/empty").count() == 0


def test_stays_are_described_once_for_fitting_and_scoring(spark, scratch):
    risks = readmission_risk(edge_tables(spark)["encounters"], MADE_AT, f"{scratch}/model")
    plan = risks._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "Exchange" not in plan
    assert all("described-stays" in file for file in risks.inputFiles()) and risks.inputFiles()
