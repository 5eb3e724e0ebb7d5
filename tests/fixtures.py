"""Hand-built source tables with the edge cases of the reports (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from carestar.sources.schemas import SOURCE_SCHEMAS

D = dt.date
T = dt.datetime


def _table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = SOURCE_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def edge_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """Nine encounters: a same-day return (2), a return one hour past 30 days (4), one at exactly
    30 days (6, which also ends before it starts), an open stay (7), and two encounters the fact
    drops (8: provider without specialty, 9: no department)."""
    patients = [
        {"patient_id": 1, "date_of_birth": D(2004, 2, 29)},
        {"patient_id": 2, "date_of_birth": D(2004, 2, 28)},
        {"patient_id": 3, "date_of_birth": D(1957, 2, 28)},
        {"patient_id": 4},
        {"patient_id": 5, "date_of_birth": D(1972, 3, 1)},
        {"patient_id": 6, "date_of_birth": D(1972, 2, 28)},
    ]
    enc = [
        (1, 1, 1, "Inpatient", T(2024, 1, 28, 10), T(2024, 1, 31, 9), 1),
        (2, 1, 2, "ER", T(2024, 1, 31, 20), T(2024, 2, 1, 1), 1),
        (3, 2, 2, "Inpatient", T(2024, 1, 1, 8), T(2024, 1, 5, 8), 1),
        (4, 2, 2, "Outpatient", T(2024, 2, 4, 9), T(2024, 2, 4, 10), 1),
        (5, 3, 1, "Inpatient", T(2024, 1, 2, 8), T(2024, 1, 5, 8), 1),
        (6, 3, 1, "Outpatient", T(2024, 2, 4, 8), T(2024, 2, 3, 8), 1),
        (7, 4, 1, "Inpatient", T(2024, 1, 10, 8), None, 1),
        (8, 5, 3, "Outpatient", T(2024, 1, 15, 8), T(2024, 1, 15, 9), 1),
        (9, 6, 1, "Outpatient", T(2024, 2, 10, 8), T(2024, 2, 10, 9), None),
    ]
    cols = ["encounter_id", "patient_id", "provider_id", "encounter_type", "encounter_date", "discharge_date", "department_id"]
    return {
        "patients": _table(spark, "patients", patients),
        "specialties": _table(
            spark, "specialties", [{"specialty_id": 1, "specialty_name": "Cardiology"}, {"specialty_id": 2, "specialty_name": "Surgery"}]
        ),
        "departments": _table(spark, "departments", [{"department_id": 1, "department_name": "Main"}]),
        "providers": _table(
            spark, "providers", [{"provider_id": 1, "specialty_id": 1}, {"provider_id": 2, "specialty_id": 2}, {"provider_id": 3}]
        ),
        "encounters": _table(spark, "encounters", [dict(zip(cols, r)) for r in enc]),
        "diagnoses": _table(
            spark,
            "diagnoses",
            [{"diagnosis_id": 1, "icd10_code": "I10"}, {"diagnosis_id": 2, "icd10_code": "I10"}, {"diagnosis_id": 3, "icd10_code": "E11"}],
        ),
        "procedure_codes": _table(
            spark, "procedure_codes", [{"procedure_id": 1, "cpt_code": "P1"}, {"procedure_id": 2, "cpt_code": "P2"}]
        ),
        "encounter_diagnoses": _table(
            spark,
            "encounter_diagnoses",
            [
                {"encounter_diagnosis_id": i, "encounter_id": e, "diagnosis_id": d, "diagnosis_sequence": s}
                for i, e, d, s in [(1, 1, 1, 1), (2, 1, 2, 2), (3, 1, 3, 3), (4, 3, 1, 1), (5, 9, 3, 1)]
            ],
        ),
        "encounter_procedures": _table(
            spark,
            "encounter_procedures",
            [
                {"encounter_procedure_id": i, "encounter_id": e, "procedure_id": p, "procedure_date": d}
                for i, e, p, d in [(1, 1, 1, D(2024, 1, 29)), (2, 3, 1, None), (3, 3, 2, D(2023, 12, 31)), (4, 9, 2, D(2024, 2, 10))]
            ],
        ),
        "billing": _table(
            spark,
            "billing",
            [
                {"billing_id": b, "encounter_id": e, "claim_amount": c, "allowed_amount": a, "claim_date": d, "claim_status": s}
                for b, e, c, a, d, s in [
                    (1, 1, Decimal("1000.00"), Decimal("800.00"), D(2024, 2, 5), "Paid"),
                    (2, 1, Decimal("200.00"), Decimal("100.00"), D(2024, 1, 31), "Denied"),
                    (3, 3, Decimal("500.00"), None, D(2024, 1, 6), "Pending"),
                    (4, 9, Decimal("80.00"), Decimal("60.00"), D(2024, 2, 12), "Paid"),
                ]
            ],
        ),
    }


EDGE_AS_OF = D(2022, 2, 28)
