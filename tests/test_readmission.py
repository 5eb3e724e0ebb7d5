"""Readmission flags against a brute-force definition, on rows with a very frequent patient and odd timings."""

from __future__ import annotations

import datetime as dt
import random

from carestar.operators.readmission import readmission_flags_oltp, readmission_flags_star
from carestar.sources.schemas import SOURCE_SCHEMAS

BASE = dt.datetime(2024, 1, 1)


def _visits(seed: int = 7) -> list[tuple]:
    """Made-up encounters: patient 1 holds about a third of all rows; times collide on purpose."""
    rng = random.Random(seed)
    rows = []
    for i in range(1, 1201):
        patient = 1 if rng.random() < 0.33 else rng.choice([None, 2, 3, 4, 5, 6, 7, 8, 9, 10])
        start = BASE + dt.timedelta(hours=rng.randrange(0, 24 * 120), minutes=rng.choice([0, 0, 30]))
        kind = rng.choice(["Inpatient", "Inpatient", "Outpatient", "ER", None, "inpatient"])
        pick = rng.random()
        if pick < 0.1:
            discharge = None
        elif pick < 0.15:
            discharge = start - dt.timedelta(hours=5)
        else:
            discharge = start + dt.timedelta(hours=rng.randrange(0, 24 * 12))
        if rng.random() < 0.03:
            start = None
        rows.append((i, patient, 1, kind, start, discharge, 1))
    # A return exactly 30 days after a discharge, one a microsecond later, and one at the discharge instant.
    d = BASE + dt.timedelta(days=200)
    rows += [
        (5001, 42, 1, "Inpatient", d - dt.timedelta(days=2), d, 1),
        (5002, 42, 1, "ER", d + dt.timedelta(days=30), d + dt.timedelta(days=30, hours=1), 1),
        (5003, 43, 1, "Inpatient", d - dt.timedelta(days=2), d, 1),
        (5004, 43, 1, "ER", d + dt.timedelta(days=30, microseconds=1), None, 1),
        (5005, 44, 1, "Inpatient", d - dt.timedelta(days=2), d, 1),
        (5006, 44, 1, "ER", d, None, 1),
    ]
    return rows


def _brute_oltp(rows: list[tuple]) -> dict[int, int]:
    out = {}
    for eid, pid, _, kind, _, disch, _ in rows:
        if kind != "Inpatient" or disch is None:
            continue
        hit = pid is not None and any(
            p == pid and s is not None and disch < s <= disch + dt.timedelta(days=30) for _, p, _, _, s, _, _ in rows
        )
        out[eid] = int(hit)
    return out


def test_timestamp_rule_matches_brute_force(spark):
    rows = _visits()
    enc = spark.createDataFrame(rows, SOURCE_SCHEMAS["encounters"]).repartition(7)
    got = {r.encounter_id: r.is_readmitted_30d for r in readmission_flags_oltp(enc).collect()}
    expected = _brute_oltp(rows)
    assert got == expected
    assert (got[5001], got[5003], got[5005]) == (1, 0, 0)


def test_calendar_rule_matches_brute_force(spark):
    rng = random.Random(3)
    fact_rows = []
    for k in range(1, 901):
        patient = 1 if rng.random() < 0.33 else rng.randrange(2, 12)
        e = dt.date(2024, 1, 1) + dt.timedelta(days=rng.randrange(0, 150))
        inpatient = rng.random() < 0.5
        d = None if rng.random() < 0.1 else e + dt.timedelta(days=rng.randrange(-1, 10))
        key = lambda x: None if x is None else x.year * 10000 + x.month * 100 + x.day
        fact_rows.append((k, 1000 + k, 1, patient, key(e), key(d), inpatient))
    schema = "encounter_key long, encounter_id long, specialty_key long, patient_key long, encounter_date_key int, discharge_date_key int, is_inpatient_flag boolean"
    fact = spark.createDataFrame(fact_rows, schema).repartition(5)
    got = {r.encounter_key: r.is_readmitted_30d for r in readmission_flags_star(fact).collect()}

    def to_date(k):
        return dt.date(k // 10000, k // 100 % 100, k % 100)

    expected = {}
    for k, _, _, p, ek, dk, inp in fact_rows:
        if not inp or dk is None:
            continue
        d = to_date(dk)
        expected[k] = int(any(pp == p and d < to_date(e2) <= d + dt.timedelta(days=30) for _, _, _, pp, e2, _, _ in fact_rows))
    assert got == expected
