"""The reports and the load on hand-built rows whose answers are worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from carestar.operators import readmission as RA
from carestar.operators import reports as R
from carestar.plans.warehouse import build_warehouse

from .fixtures import EDGE_AS_OF, edge_tables

JAN, FEB = dt.date(2024, 1, 1), dt.date(2024, 2, 1)


@pytest.fixture(scope="module")
def src(spark):
    return edge_tables(spark)


@pytest.fixture(scope="module")
def wh(src):
    return build_warehouse(src, EDGE_AS_OF)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_dim_date_spans_all_dates(wh):
    d = wh["dim_date"].orderBy("date_key").collect()
    assert len(d) == 44
    assert d[0].calendar_date == dt.date(2023, 12, 31) and d[-1].calendar_date == dt.date(2024, 2, 12)
    assert (d[0].day_of_week, d[0].week_of_year, d[0].is_weekend, d[0].year, d[0].month_name) == (7, 52, True, 2023, "Dec")


def test_encounter_types_in_name_order(wh):
    assert sorted(rows(wh["dim_encounter_type"])) == [(1, "ER"), (2, "Inpatient"), (3, "Outpatient")]


def test_age_groups_on_load_date(wh):
    got = {r.patient_id: r.age_group for r in wh["dim_patient"].collect()}
    assert got == {1: "0-17", 2: "18-34", 3: "65+", 4: "Unknown", 5: "35-49", 6: "50-64"}


def test_fact_keeps_loadable_encounters_with_stays(wh):
    fact = wh["fact_encounters"].orderBy("encounter_id").collect()
    assert [r.encounter_id for r in fact] == [1, 2, 3, 4, 5, 6, 7]
    assert [r.encounter_key for r in fact] == [1, 2, 3, 4, 5, 6, 7]
    assert [r.length_of_stay_days for r in fact] == [3, 1, 4, 0, 3, 0, None]
    assert (fact[0].claim_count, fact[0].total_allowed_amount, fact[2].total_allowed_amount) == (2, Decimal("900.00"), Decimal("0.00"))


def test_bridges(wh):
    assert wh["bridge_encounter_diagnoses"].count() == 4
    bp = rows(wh["bridge_encounter_procedures"])
    assert len(bp) == 3 and sum(1 for r in bp if r[2] is None) == 1


def test_monthly_encounters_both_models(src, wh):
    oltp = rows(R.monthly_encounters_oltp(src["encounters"], src["providers"], src["specialties"]))
    assert oltp == [
        (JAN, "Cardiology", "Inpatient", 3, 3),
        (JAN, "Surgery", "ER", 1, 1),
        (JAN, "Surgery", "Inpatient", 1, 1),
        (FEB, "Cardiology", "Outpatient", 2, 2),
        (FEB, "Surgery", "Outpatient", 1, 1),
    ]
    star = rows(R.monthly_encounters_star(wh["fact_encounters"], wh["dim_date"], wh["dim_specialty"], wh["dim_encounter_type"]))
    assert [r[2:] for r in star] == [
        (JAN, "Cardiology", "Inpatient", 3, 3),
        (JAN, "Surgery", "ER", 1, 1),
        (JAN, "Surgery", "Inpatient", 1, 1),
        (FEB, "Cardiology", "Outpatient", 1, 1),
        (FEB, "Surgery", "Outpatient", 1, 1),
    ]


def test_top_pairs_both_models(src, wh):
    oltp = rows(R.top_pairs_oltp(src["encounter_diagnoses"], src["diagnoses"], src["encounter_procedures"], src["procedure_codes"]))
    assert oltp == [("I10", "P1", 3, 2), ("E11", "P1", 1, 1), ("E11", "P2", 1, 1), ("I10", "P2", 1, 1)]
    star = rows(
        R.top_pairs_star(
            wh["bridge_encounter_diagnoses"], wh["bridge_encounter_procedures"], wh["dim_diagnosis"], wh["dim_procedure"]
        )
    )
    assert star == [("I10", "P1", 3, 2), ("E11", "P1", 1, 1), ("I10", "P2", 1, 1)]


def test_readmission_rates_differ_by_rule(src, wh):
    oltp = rows(R.readmission_rate_oltp(RA.readmission_flags_oltp(src["encounters"]), src["providers"], src["specialties"]))
    assert oltp == [("Cardiology", 2, 2, Decimal("100.00")), ("Surgery", 1, 0, Decimal("0.00"))]
    star = rows(R.readmission_rate_star(RA.readmission_flags_star(wh["fact_encounters"]), wh["dim_specialty"]))
    assert star == [("Surgery", 1, 1, Decimal("100.00")), ("Cardiology", 2, 1, Decimal("50.00"))]


def test_revenue_by_claim_month_and_by_encounter_month(src, wh):
    oltp = rows(R.revenue_oltp(src["billing"], src["encounters"], src["providers"], src["specialties"]))
    assert oltp == [(JAN, "Surgery", None, 1), (JAN, "Cardiology", Decimal("100.00"), 1), (FEB, "Cardiology", Decimal("860.00"), 2)]
    star = rows(R.revenue_star(wh["fact_encounters"], wh["dim_date"], wh["dim_specialty"]))
    assert star[:2] == [(JAN, "Cardiology", Decimal("900.00"), 2), (JAN, "Surgery", Decimal("0.00"), 1)]
    assert sorted(star[2:]) == [(FEB, "Cardiology", Decimal("0.00"), 0), (FEB, "Surgery", Decimal("0.00"), 0)]


def test_rate_rounds_half_up_in_decimal(spark):
    flags = spark.createDataFrame([("X", 1 if i < 23 else 0) for i in range(160)], "specialty_name string, is_readmitted_30d int")
    assert rows(R.readmission_rate(flags)) == [("X", 160, 23, Decimal("14.38"))]


def test_empty_sources_give_empty_warehouse_and_reports(spark, src):
    empty = {name: df.limit(0) for name, df in src.items()}
    wh = build_warehouse(empty, EDGE_AS_OF)
    assert all(wh[name].count() == 0 for name in wh)
    assert R.monthly_encounters_oltp(empty["encounters"], empty["providers"], empty["specialties"]).count() == 0
