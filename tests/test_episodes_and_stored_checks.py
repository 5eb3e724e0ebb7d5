"""Care episodes against a plain loop, and faults put into a stored warehouse."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from carestar.operators.episodes import care_episodes
from carestar.operators.facts import with_unknown_member
from carestar.operators.warehouse_checks import check_warehouse
from carestar.plans.warehouse import stored_warehouse
from carestar.sources.generate import generate_source_data


def test_episodes_follow_the_rule(spark):
    tables = generate_source_data(spark, 2500, seed=3)
    paid, visits = defaultdict(Decimal), defaultdict(list)
    for r in tables["billing"].collect():
        paid[r.encounter_id] += r.allowed_amount or 0
    for r in tables["encounters"].collect():
        visits[r.patient_id].append((r.encounter_date, max(r.encounter_date, r.discharge_date or r.encounter_date), r))
    expected = []
    for patient, own in visits.items():
        runs: list[list] = []
        for start, end, r in sorted(own, key=lambda v: v[0]):
            if not runs or start > runs[-1][1] + dt.timedelta(hours=24):
                runs.append([start, end, 0, 0, Decimal(0)])
            runs[-1][1:] = [max(runs[-1][1], end), runs[-1][2] + 1, runs[-1][3] + (r.encounter_type == "Inpatient" and r.discharge_date is not None), runs[-1][4] + paid[r.encounter_id]]
        for run, following in zip(runs, [*runs[1:], None]):
            back = int(following is not None and following[0] <= run[1] + dt.timedelta(days=30))
            expected.append((patient, *run, back if run[3] else None))
    assert sorted(map(tuple, care_episodes(tables["encounters"], tables["billing"]).collect()), key=str) == sorted(expected, key=str)


def test_each_fault_of_a_stored_warehouse_is_found(spark, small_dir):
    tables = dict(stored_warehouse(spark, small_dir))
    assert check_warehouse(tables).count() == 0
    tables["dim_patient"] = tables["dim_patient"].where("patient_key > 1").withColumn("patient_id", F.when(F.col("patient_key") > 2, F.col("patient_id")))
    tables["dim_department"] = tables["dim_department"].union(tables["dim_department"].where("department_key = 3"))
    visits = tables["fact_encounters"].where("patient_key = 1").count()
    found = {(r.table_name, r.rule, r.column_names): r.violations for r in check_warehouse(tables).collect()}
    expected = {("dim_patient", "required", "patient_id"): 1, ("dim_department", "unique", "department_key"): 2, ("dim_department", "unique", "department_id"): 2}
    assert found == expected | ({("fact_encounters", "parent", "patient_key"): visits} if visits else {})


def test_unknown_member_is_added_once(spark):
    dim = spark.createDataFrame([(1, 10, "a")], "ward_key long, ward_id long, name string")
    assert sorted(map(tuple, with_unknown_member(dim, "ward_key").collect())) == [(-1, None, None), (1, 10, "a")]
