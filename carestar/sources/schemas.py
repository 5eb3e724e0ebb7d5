"""Declared schemas of the source, feed and warehouse tables.

Every table is described as data: its Spark schema, its key, the text-length
and money limits the loader enforces, and its foreign keys.  Readers use the
schemas to read with declared types instead of inferring them, and the checks
use the limits and keys to find rows the load would reject.
"""

from __future__ import annotations

from pyspark.sql import types as T

ID = T.LongType()
MONEY = T.DecimalType(12, 2)
TEXT = T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "patients": _schema(
        ("patient_id", ID),
        ("first_name", TEXT),
        ("last_name", TEXT),
        ("date_of_birth", T.DateType()),
        ("gender", TEXT),
        ("mrn", TEXT),
    ),
    "specialties": _schema(
        ("specialty_id", ID),
        ("specialty_name", TEXT),
        ("specialty_code", TEXT),
    ),
    "departments": _schema(
        ("department_id", ID),
        ("department_name", TEXT),
        ("floor", T.IntegerType()),
        ("capacity", T.IntegerType()),
    ),
    "providers": _schema(
        ("provider_id", ID),
        ("first_name", TEXT),
        ("last_name", TEXT),
        ("credential", TEXT),
        ("specialty_id", ID),
        ("department_id", ID),
    ),
    "encounters": _schema(
        ("encounter_id", ID),
        ("patient_id", ID),
        ("provider_id", ID),
        ("encounter_type", TEXT),
        ("encounter_date", T.TimestampNTZType()),
        ("discharge_date", T.TimestampNTZType()),
        ("department_id", ID),
    ),
    "diagnoses": _schema(
        ("diagnosis_id", ID),
        ("icd10_code", TEXT),
        ("icd10_description", TEXT),
    ),
    "encounter_diagnoses": _schema(
        ("encounter_diagnosis_id", ID),
        ("encounter_id", ID),
        ("diagnosis_id", ID),
        ("diagnosis_sequence", T.IntegerType()),
    ),
    "procedure_codes": _schema(
        ("procedure_id", ID),
        ("cpt_code", TEXT),
        ("cpt_description", TEXT),
    ),
    "encounter_procedures": _schema(
        ("encounter_procedure_id", ID),
        ("encounter_id", ID),
        ("procedure_id", ID),
        ("procedure_date", T.DateType()),
    ),
    "billing": _schema(
        ("billing_id", ID),
        ("encounter_id", ID),
        ("claim_amount", MONEY),
        ("allowed_amount", MONEY),
        ("claim_date", T.DateType()),
        ("claim_status", TEXT),
    ),
}

SOURCE_TABLES: tuple[str, ...] = tuple(SOURCE_SCHEMAS)

FEED_SCHEMAS: dict[str, T.StructType] = {
    "claim_feed": T.StructType(
        list(SOURCE_SCHEMAS["billing"].fields)
        + [T.StructField("received_at", T.TimestampNTZType(), True)]
    ),
    "provider_updates": T.StructType(
        list(SOURCE_SCHEMAS["providers"].fields)
        + [T.StructField("changed_at", T.TimestampNTZType(), True)]
    ),
}

# Maximum text length, in characters, of each limited source column.
TEXT_LIMITS: dict[str, dict[str, int]] = {
    "patients": {"first_name": 100, "last_name": 100, "gender": 1, "mrn": 20},
    "specialties": {"specialty_name": 100, "specialty_code": 10},
    "departments": {"department_name": 100},
    "providers": {"first_name": 100, "last_name": 100, "credential": 20},
    "encounters": {"encounter_type": 50},
    "diagnoses": {"icd10_code": 10, "icd10_description": 200},
    "procedure_codes": {"cpt_code": 10, "cpt_description": 200},
    "billing": {"claim_status": 50},
}

# Money columns and the exclusive bound of their absolute value (NUMERIC(12,2)).
MONEY_LIMITS: dict[str, tuple[str, ...]] = {"billing": ("claim_amount", "allowed_amount")}
MONEY_BOUND = 10**10

# Columns the warehouse requires to be filled, besides every primary key.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "encounters": ("encounter_type",),
    "specialties": ("specialty_name",),
    "departments": ("department_name",),
    "diagnoses": ("icd10_code",),
    "procedure_codes": ("cpt_code",),
}

# (child table, child column, parent table, parent column)
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("providers", "specialty_id", "specialties", "specialty_id"),
    ("providers", "department_id", "departments", "department_id"),
    ("encounters", "patient_id", "patients", "patient_id"),
    ("encounters", "provider_id", "providers", "provider_id"),
    ("encounters", "department_id", "departments", "department_id"),
    ("encounter_diagnoses", "encounter_id", "encounters", "encounter_id"),
    ("encounter_diagnoses", "diagnosis_id", "diagnoses", "diagnosis_id"),
    ("encounter_procedures", "encounter_id", "encounters", "encounter_id"),
    ("encounter_procedures", "procedure_id", "procedure_codes", "procedure_id"),
    ("billing", "encounter_id", "encounters", "encounter_id"),
)

# Unique keys besides the primary key: (table, columns).  Rows with a NULL in
# any key column are not compared.
UNIQUE_KEYS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("patients", ("mrn",)),
    ("encounter_diagnoses", ("encounter_id", "diagnosis_id")),
    ("encounter_procedures", ("encounter_id", "procedure_id")),
)


def primary_key(table: str) -> str:
    """The first column of a source table is its primary key."""
    schema = SOURCE_SCHEMAS.get(table) or FEED_SCHEMAS[table]
    return schema.fields[0].name


WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "dim_date": _schema(
        ("date_key", T.IntegerType()),
        ("calendar_date", T.DateType()),
        ("year", T.ShortType()),
        ("quarter", T.ShortType()),
        ("month", T.ShortType()),
        ("month_name", TEXT),
        ("day_of_month", T.ShortType()),
        ("day_of_week", T.ShortType()),
        ("week_of_year", T.ShortType()),
        ("is_weekend", T.BooleanType()),
    ),
    "dim_patient": _schema(
        ("patient_key", ID),
        ("patient_id", ID),
        ("mrn", TEXT),
        ("first_name", TEXT),
        ("last_name", TEXT),
        ("gender", TEXT),
        ("date_of_birth", T.DateType()),
        ("age_group", TEXT),
    ),
    "dim_specialty": _schema(
        ("specialty_key", ID),
        ("specialty_id", ID),
        ("specialty_name", TEXT),
        ("specialty_code", TEXT),
    ),
    "dim_department": _schema(
        ("department_key", ID),
        ("department_id", ID),
        ("department_name", TEXT),
        ("floor", T.IntegerType()),
        ("capacity", T.IntegerType()),
    ),
    "dim_provider": _schema(
        ("provider_key", ID),
        ("provider_id", ID),
        ("first_name", TEXT),
        ("last_name", TEXT),
        ("credential", TEXT),
        ("specialty_id", ID),
        ("department_id", ID),
    ),
    "dim_encounter_type": _schema(
        ("encounter_type_key", T.ShortType()),
        ("type_name", TEXT),
    ),
    "dim_diagnosis": _schema(
        ("diagnosis_key", ID),
        ("diagnosis_id", ID),
        ("icd10_code", TEXT),
        ("icd10_description", TEXT),
    ),
    "dim_procedure": _schema(
        ("procedure_key", ID),
        ("procedure_id", ID),
        ("cpt_code", TEXT),
        ("cpt_description", TEXT),
    ),
    "fact_encounters": _schema(
        ("encounter_key", ID),
        ("encounter_id", ID),
        ("patient_key", ID),
        ("provider_key", ID),
        ("specialty_key", ID),
        ("department_key", ID),
        ("encounter_type_key", T.ShortType()),
        ("encounter_date_key", T.IntegerType()),
        ("discharge_date_key", T.IntegerType()),
        ("diagnosis_count", T.IntegerType()),
        ("procedure_count", T.IntegerType()),
        ("claim_count", T.IntegerType()),
        ("total_claim_amount", MONEY),
        ("total_allowed_amount", MONEY),
        ("length_of_stay_days", T.IntegerType()),
        ("is_inpatient_flag", T.BooleanType()),
    ),
    "bridge_encounter_diagnoses": _schema(
        ("encounter_key", ID),
        ("diagnosis_key", ID),
        ("diagnosis_sequence", T.IntegerType()),
    ),
    "bridge_encounter_procedures": _schema(
        ("encounter_key", ID),
        ("procedure_key", ID),
        ("procedure_date_key", T.IntegerType()),
    ),
}

WAREHOUSE_TABLES: tuple[str, ...] = tuple(WAREHOUSE_SCHEMAS)

# Tables stored bucketed on a key, so joins and groupings on it need no shuffle.
# Both bridges are bucketed alike on encounter_key, which no encounter can skew.
WAREHOUSE_BUCKETS: dict[str, str] = {
    "bridge_encounter_diagnoses": "encounter_key",
    "bridge_encounter_procedures": "encounter_key",
}

# Tables stored by the month of the encounter, so that a change writes the months it touches and no others.
WAREHOUSE_BY_MONTH = ("fact_encounters", "bridge_encounter_diagnoses", "bridge_encounter_procedures")

# One-line descriptions stored as table comments in the catalog.
WAREHOUSE_COMMENTS: dict[str, str] = {
    "dim_date": "One row per calendar day with precomputed date parts; plays the encounter, discharge and procedure date roles.",
    "dim_patient": "Patients with demographics and the age group on the load date.",
    "dim_specialty": "Provider specialties.",
    "dim_department": "Hospital departments with floor and capacity.",
    "dim_provider": "Providers, keeping their natural specialty and department ids as lineage.",
    "dim_encounter_type": "Distinct encounter types, numbered in name order.",
    "dim_diagnosis": "ICD-10 diagnosis codes.",
    "dim_procedure": "CPT procedure codes.",
    "fact_encounters": "One row per loadable encounter with dimension keys and pre-aggregated diagnosis, procedure and billing measures.",
    "bridge_encounter_diagnoses": "Many-to-many link of fact encounters to diagnoses, with the diagnosis sequence.",
    "bridge_encounter_procedures": "Many-to-many link of fact encounters to procedures, with the procedure date key.",
}
