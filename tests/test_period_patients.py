"""Distinct patients of quarters and years come exactly from the patients stored for each month."""

from __future__ import annotations

import datetime as dt
import glob
import os
import random

from carestar.operators import period_patients as P

SPECIALTIES = [(1, "Cardiology"), (2, "Surgery"), (3, None), (4, "Cardiology")]


def _frames(spark, rows):
    fact = spark.createDataFrame(rows, "encounter_date_key int, specialty_key bigint, patient_key bigint")
    return fact, spark.createDataFrame(SPECIALTIES, "specialty_key bigint, specialty_name string")


def _expected(rows):
    names, groups = dict(SPECIALTIES), {}
    for key, specialty, patient in rows:
        year, month = key // 10000, key // 100 % 100
        for period, start in (("quarter", dt.date(year, (month - 1) // 3 * 3 + 1, 1)), ("year", dt.date(year, 1, 1))):
            for label in ((False, names[specialty]), (True, None)):
                groups.setdefault((period, start, *label), []).append(patient)
    return {key: (len(patients), len(set(patients))) for key, patients in groups.items()}


def _answer(spark, path):
    return {tuple(row)[:4]: tuple(row)[4:] for row in P.unique_patients_by_period(P.read_months(spark, path)).collect()}


def _files(path, month):
    return {(file, os.stat(file).st_mtime_ns) for file in glob.glob(f"{path}/{P.MONTH}={month}/*.parquet")}


def test_periods_match_a_plain_count_and_other_months_keep_their_files(spark, scratch):
    draw, path = random.Random(5), f"{scratch}/months"
    # Keys on both sides of the bitmaps' bounds, and patients who return in other months and specialties.
    patients = [1, 2, 32767, 32768, 32769, 65536, 65537, 3_000_000_000]
    rows = [(draw.choice([20231231, 20240101, 20240229, 20240401]), draw.randint(1, 4), draw.choice(patients)) for _ in range(60)]
    P.store_months(P.month_patients(*_frames(spark, rows)), path)
    assert _answer(spark, path) == _expected(rows)

    before = _files(path, "2024-01-01")
    april = [(20240402, 1, 7), (20240403, 4, 7)]
    P.store_months(P.month_patients(*_frames(spark, april)), path)
    assert before and _files(path, "2024-01-01") == before
    assert _answer(spark, path) == _expected([row for row in rows if row[0] < 20240401] + april)


def test_no_visits_give_no_periods(spark, scratch):
    P.store_months(P.month_patients(*_frames(spark, [])), f"{scratch}/months")
    assert _answer(spark, f"{scratch}/months") == {}


def test_visits_are_dealt_out_instead_of_bitmaps(spark):
    plan = P.month_patients(*_frames(spark, [(20240101, 1, 1)]))._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "hashpartitioning(" in line and "bucket" in line]
    assert dealt and all("REPARTITION_BY_COL" in line for line in dealt)
