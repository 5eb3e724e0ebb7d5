"""Bed census, procedure dating, claim lag and principal-diagnosis readmissions, against counts on hand-built rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

from carestar.operators import reports as R

D = dt.date


def _key(d: dt.date | None) -> int | None:
    return None if d is None else d.year * 10000 + d.month * 100 + d.day


def _stay(dept, start, end, inpatient=True):
    los = None if end is None else max(0, (end - start).days)
    return (dept, _key(start), _key(end), los, inpatient)


FACT_COLS = "department_key long, encounter_date_key int, discharge_date_key int, length_of_stay_days int, is_inpatient_flag boolean"
DEPT_COLS = "department_key long, department_id long, department_name string, capacity int"


def test_census_counts_each_night_of_each_discharged_stay(spark):
    stays = [
        _stay(1, D(2024, 2, 27), D(2024, 3, 2)),  # crosses 29 February
        _stay(1, D(2024, 2, 28), D(2024, 2, 29)),
        _stay(1, D(2024, 2, 28), D(2024, 2, 29)),  # repeated stay
        _stay(1, D(2024, 3, 5), D(2024, 3, 6)),  # leaves empty nights 2-4 March
        _stay(1, D(2024, 3, 1), D(2024, 3, 1)),  # same-day stay: no night
        _stay(1, D(2024, 3, 3), D(2024, 3, 1)),  # discharge before start: no night
        _stay(1, D(2024, 2, 1), None),  # open stay: no night
        _stay(1, D(2024, 2, 1), D(2024, 2, 20), inpatient=False),  # not inpatient
        _stay(2, D(2023, 12, 31), D(2024, 1, 2)),
        _stay(3, D(2024, 1, 1), None),  # department with no discharged stay
    ]
    depts = [(1, 10, "Ward A", 2), (2, 20, "Ward B", None), (3, 30, "Ward C", 5)]
    fact = spark.createDataFrame(stays, FACT_COLS)
    dim = spark.createDataFrame(depts, DEPT_COLS)
    got = sorted(tuple(r) for r in R.department_occupancy(fact, dim).collect())

    nights: Counter = Counter()
    span: dict[int, list[dt.date]] = {}
    for dept, s, e, los, inp in stays:
        if not inp or e is None or los == 0:
            continue
        start = dt.datetime.strptime(str(s), "%Y%m%d").date()
        end = dt.datetime.strptime(str(e), "%Y%m%d").date()
        for i in range((end - start).days):
            nights[(dept, start + dt.timedelta(days=i))] += 1
        lo, hi = span.get(dept, [start, end])
        span[dept] = [min(lo, start), max(hi, end)]
    info = {k: (i, n, c) for k, i, n, c in depts}
    expected = []
    for dept, (lo, hi) in span.items():
        for i in range((hi - lo).days):
            day = lo + dt.timedelta(days=i)
            i_, name, cap = info[dept]
            n = nights[(dept, day)]
            expected.append((i_, name, day, n, cap, None if cap is None else n > cap))
    assert got == sorted(expected)
    assert sum(r[3] for r in got if r[0] == 10) == 4 + 1 + 1 + 1
    assert any(r[3] == 0 for r in got)  # empty nights between stays are kept
    assert [r for r in got if r[0] == 10 and r[5]] == [(10, "Ward A", D(2024, 2, 28), 3, 2, True)]


def test_procedure_lag_counts_undated_early_and_late_rows(spark):
    # Made-up visits and procedures for the test.
    encounters = spark.createDataFrame(
        [
            (1, dt.datetime(2024, 3, 1, 23, 0), dt.datetime(2024, 3, 4, 8, 0)),
            (2, dt.datetime(2024, 3, 10, 9, 0), None),
            (3, None, dt.datetime(2024, 3, 12, 9, 0)),
            (4, dt.datetime(2024, 5, 1, 9, 0), dt.datetime(2024, 5, 1, 10, 0)),
        ],
        "encounter_id long, encounter_date timestamp, discharge_date timestamp",
    )
    procs = spark.createDataFrame(
        [
            (1, 100, D(2024, 3, 1)),  # lag 0
            (1, 100, D(2024, 3, 3)),  # lag 2
            (1, 100, D(2024, 2, 28)),  # before the visit: lag -2
            (1, 100, D(2024, 3, 6)),  # after discharge: lag 5
            (2, 100, None),  # undated
            (3, 100, D(2024, 3, 11)),  # visit without a start: undated
            (4, 200, D(2024, 5, 1)),
            (9, 200, D(2024, 5, 1)),  # no such visit: left out
            (4, None, D(2024, 5, 2)),  # unknown procedure, after discharge
            (4, 300, D(2024, 5, 1)),  # procedure missing from the codes
        ],
        "encounter_id long, procedure_id long, procedure_date date",
    )
    codes = spark.createDataFrame(
        [(100, "10000"), (200, "20000"), (200, "20000")], "procedure_id long, cpt_code string"
    )
    got = {r.procedure_id: tuple(r)[1:] for r in R.procedure_lag(procs, encounters, codes).collect()}
    assert got == {
        100: ("10000", 6, 2, 1, 1, -2, 5, 1.25),
        200: ("20000", 1, 0, 0, 0, 0, 0, 0.0),
        300: (None, 1, 0, 0, 0, 0, 0, 0.0),
        None: (None, 1, 0, 0, 1, 1, 1, 1.0),
    }


def test_claim_lag_counts_late_claims_per_month_and_specialty(spark):
    # Made-up visits, providers and claims for the test.
    encounters = spark.createDataFrame(
        [
            (1, 10, dt.datetime(2024, 1, 1, 23, 0)),
            (2, 10, None),
            (3, 20, dt.datetime(2024, 1, 5, 8, 0)),
            (4, 99, dt.datetime(2024, 1, 5, 8, 0)),  # provider not on file
        ],
        "encounter_id long, provider_id long, encounter_date timestamp",
    )
    providers = spark.createDataFrame([(10, 1), (20, 1)], "provider_id long, specialty_id long")
    specialties = spark.createDataFrame([(1, "Cardiology")], "specialty_id long, specialty_name string")
    claims = spark.createDataFrame(
        [
            (1, D(2024, 1, 31)),  # lag 30: on time
            (1, D(2024, 2, 1)),  # lag 31: late
            (3, D(2024, 2, 20)),  # lag 46: late
            (3, D(2024, 2, 4)),  # lag 30: on time
            (3, D(2024, 2, 5)),  # lag 31: late
            (2, D(2024, 2, 10)),  # visit without a start: undated
            (1, None),  # no claim date
            (4, D(2024, 2, 1)),  # unknown provider: left out
            (7, D(2024, 2, 1)),  # unknown encounter: left out
        ],
        "encounter_id long, claim_date date",
    )
    got = {r.month_start: tuple(r)[1:] for r in R.claim_lag(claims, encounters, providers, specialties).collect()}
    assert got == {
        D(2024, 1, 1): ("Cardiology", 1, 1, 0, Decimal("0.00"), 30.0, 30),
        D(2024, 2, 1): ("Cardiology", 5, 4, 3, Decimal("75.00"), (31 + 46 + 30 + 31) / 4, 46),
        None: ("Cardiology", 1, 0, 0, None, None, None),
    }


def test_principal_diagnosis_takes_lowest_sequence_then_lowest_code(spark):
    # Made-up diagnosis links for the test.
    links = spark.createDataFrame(
        [
            (1, 10, 2),
            (1, 11, 1),
            (2, 12, 1),
            (2, 10, 1),  # repeated sequence: the lower code wins
            (3, 10, None),  # no sequence: not a candidate
            (4, 13, 1),  # code is NULL: not a candidate
            (4, 11, 3),
            (None, 10, 1),  # no encounter
        ],
        "encounter_id long, diagnosis_id long, diagnosis_sequence int",
    )
    codes = spark.createDataFrame(
        [(10, "I10"), (11, "E11.9"), (12, "J18.9"), (13, None)], "diagnosis_id long, icd10_code string"
    )
    principal = R.principal_diagnoses(links, codes)
    assert sorted(tuple(r) for r in principal.collect()) == [(1, "E11.9"), (2, "I10"), (4, "E11.9")]
    flags = spark.createDataFrame([(1, 1), (2, 0), (3, 1), (4, 0), (5, 1)], "encounter_id long, is_readmitted_30d int")
    rates = {r.icd10_code: tuple(r)[1:] for r in R.readmission_rate_by_principal_diagnosis(flags, principal).collect()}
    assert rates == {
        "E11.9": (2, 1, Decimal("50.00")),
        "I10": (1, 0, Decimal("0.00")),
        None: (2, 2, Decimal("100.00")),
    }
