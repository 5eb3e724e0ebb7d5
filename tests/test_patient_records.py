"""Patient records hold every visit in order, with its codes and allowed amount."""

from __future__ import annotations

from decimal import Decimal

from carestar.operators.patient_records import patient_records
from carestar.sources.tables import read_source_tables

from .fixtures import T, _table, edge_tables

TABLES = ("patients", "encounters", "encounter_diagnoses", "diagnoses", "encounter_procedures", "procedure_codes", "billing")


def _last(value):
    """Sort key that puts None last."""
    return (value is None, value if value is not None else 0)


def _text(value):
    return value.encode()


def _expected(rows):
    """Records put together one patient at a time."""
    icd = {row.diagnosis_id: row.icd10_code for row in rows["diagnoses"]}
    cpt = {row.procedure_id: row.cpt_code for row in rows["procedure_codes"]}
    records = []
    for patient in rows["patients"]:
        visits = []
        for visit in sorted((v for v in rows["encounters"] if v.patient_id == patient.patient_id), key=lambda v: (_last(v.encounter_date), v.encounter_id)):
            mine = lambda name: [row for row in rows[name] if row.encounter_id == visit.encounter_id]
            diagnoses = sorted((_last(row.diagnosis_sequence), _text(icd[row.diagnosis_id])) for row in mine("encounter_diagnoses") if icd.get(row.diagnosis_id))
            procedures = sorted(((row.procedure_date is None, str(row.procedure_date)), _text(cpt[row.procedure_id])) for row in mine("encounter_procedures") if cpt.get(row.procedure_id))
            visits.append(
                (
                    visit.encounter_id, visit.encounter_type, visit.encounter_date, visit.discharge_date,
                    [code.decode() for _, code in diagnoses], [code.decode() for _, code in procedures],
                    sum((row.allowed_amount for row in mine("billing") if row.allowed_amount is not None), Decimal("0.00")),
                )
            )
        records.append((patient.patient_id, patient.mrn, patient.first_name, patient.last_name, patient.date_of_birth, patient.gender, visits))
    return sorted(records, key=lambda record: record[0])


def _check(tables):
    got = patient_records(*(tables[name] for name in TABLES)).collect()
    got = sorted(((*row[:6], [tuple(visit) for visit in row.visits]) for row in got), key=lambda record: record[0])
    assert got == _expected({name: tables[name].collect() for name in TABLES})
    return got


def test_visits_without_a_start_patient_or_codes(spark):
    tables = edge_tables(spark)
    odd = [{"encounter_id": 10, "patient_id": 1}, {"encounter_id": 11, "encounter_date": T(2024, 1, 1)}, {"encounter_id": 12, "patient_id": 99}]
    tables["encounters"] = tables["encounters"].union(_table(spark, "encounters", odd))
    tables["patients"] = tables["patients"].union(_table(spark, "patients", [{"patient_id": 7}]))
    records = {record[0]: record[6] for record in _check(tables)}
    assert [visit[0] for visit in records[1]] == [1, 2, 10]
    assert records[1][0][4] == ["I10", "I10", "E11"]
    assert records[7] == []


def test_records_of_the_small_tables(spark, small_dir):
    tables = dict(read_source_tables(spark, small_dir))
    tables["patients"] = tables["patients"].orderBy("patient_id").limit(40)
    _check(tables)
