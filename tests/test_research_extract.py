"""The research extract against a plain version, with groups just under and at the least size."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import random
from collections import defaultdict

from carestar.operators.research import research_extract

from .fixtures import _table

SECRET = b"made up for this test"


def band(born: dt.date | None, day: dt.date) -> str:
    if born is None:
        return "Unknown"
    age = day.year - born.year - ((day.month, day.day) < (born.month, born.day))
    return next(name for least, name in [(65, "65+"), (50, "50-64"), (35, "35-49"), (18, "18-34"), (-200, "0-17")] if age >= least)


def plain_extract(tables: dict[str, list[dict]]) -> list[tuple]:
    people = {p["patient_id"]: p for p in tables["patients"]}
    codes = {d["diagnosis_id"]: d["icd10_code"] for d in tables["diagnoses"]}
    linked, holders, sharers, rows = defaultdict(set), defaultdict(set), defaultdict(set), []
    for link in tables["encounter_diagnoses"]:
        if codes.get(link["diagnosis_id"]):
            linked[link["encounter_id"]].add(codes[link["diagnosis_id"]][:3])
    for visit in tables["encounters"]:
        if visit["patient_id"] in people and visit["encounter_date"]:
            person, day = people[visit["patient_id"]], visit["encounter_date"].date()
            traits = (day.year, band(person["date_of_birth"], day), person["gender"] and person["gender"].upper(), visit["encounter_type"])
            sharers[traits].add(visit["patient_id"])
            for group in linked[visit["encounter_id"]]:
                holders[group].add(visit["patient_id"])
            rows.append((visit["patient_id"], traits, linked[visit["encounter_id"]]))
    reference = lambda patient: hmac.new(SECRET, str(patient).encode(), hashlib.sha256).hexdigest()
    return [(reference(p), *traits, sorted(g for g in groups if len(holders[g]) >= 11)) for p, traits, groups in rows if len(sharers[traits]) >= 11]


def test_extract_equals_a_plain_version(spark):
    rng = random.Random(1)
    tables = {
        "patients": [{"patient_id": i, "gender": rng.choice(["F", "f", "M", None]), "date_of_birth": rng.choice([None, dt.date(1950, 2, 28), dt.date(1988, 7, 2)])} for i in range(150)],
        "diagnoses": [{"diagnosis_id": i, "icd10_code": None if i == 3 else f"{'ABC'[i % 3]}{i // 6:02}.{i % 6}"} for i in range(90)],
        "encounters": [
            {
                "encounter_id": i,
                "patient_id": None if i % 97 == 0 else rng.randrange(160),
                "encounter_type": rng.choice(["ER", "Outpatient", None]),
                "encounter_date": None if i % 89 == 0 else dt.datetime(rng.choice([2023, 2024]), rng.randint(1, 12), 3, 23, 30),
            }
            for i in range(700)
        ],
        "encounter_diagnoses": [{"encounter_diagnosis_id": i, "encounter_id": rng.randrange(720), "diagnosis_id": min(rng.randrange(95), rng.randrange(95))} for i in range(900)],
    }
    tables["encounters"] += tables["encounters"][:40]  # repeated rows stay
    frames = {name: _table(spark, name, rows) for name, rows in tables.items()}
    extract = research_extract(frames["encounters"], frames["patients"], frames["encounter_diagnoses"], frames["diagnoses"], SECRET)
    got, expected = (sorted(map(tuple, rows), key=str) for rows in (extract.collect(), plain_extract(tables)))
    assert got == expected and 100 < len(got) < 700 and any(row[-1] for row in got)
    assert "5C" * 20 not in extract._jdf.queryExecution().toString().upper()  # the key's padding, and so the key, is not printed


def test_extract_of_empty_tables(spark):
    frames = [_table(spark, name, []) for name in ("encounters", "patients", "encounter_diagnoses", "diagnoses")]
    assert research_extract(*frames, SECRET).count() == 0
