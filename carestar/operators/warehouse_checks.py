"""Find what stopped or repeated loads leave in a stored warehouse.

A plain set of Parquet tables enforces nothing, so repeated keys, missing
values and references without a target have to be looked for.  Rows are counted
per key before any join, so a key that very many rows share costs one row.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.schemas import WAREHOUSE_SCHEMAS

UNIQUE = {
    "dim_date": ["date_key", "calendar_date"],
    "dim_patient": ["patient_key", "patient_id", "mrn"],
    "dim_specialty": ["specialty_key", "specialty_id"],
    "dim_department": ["department_key", "department_id"],
    "dim_provider": ["provider_key", "provider_id"],
    "dim_encounter_type": ["encounter_type_key", "type_name"],
    "dim_diagnosis": ["diagnosis_key", "diagnosis_id"],
    "dim_procedure": ["procedure_key", "procedure_id"],
    "fact_encounters": ["encounter_key", "encounter_id"],
    "bridge_encounter_diagnoses": ["encounter_key,diagnosis_key"],
    "bridge_encounter_procedures": ["encounter_key,procedure_key"],
}
#: Columns that must be filled besides the unique ones.
ALSO_REQUIRED = {"dim_specialty": ["specialty_name"], "dim_department": ["department_name"], "dim_diagnosis": ["icd10_code"], "dim_procedure": ["cpt_code"]}
OPTIONAL = {"mrn", "discharge_date_key", "length_of_stay_days"}
PARENTS = {
    "patient_key": "dim_patient",
    "provider_key": "dim_provider",
    "specialty_key": "dim_specialty",
    "department_key": "dim_department",
    "encounter_type_key": "dim_encounter_type",
    "diagnosis_key": "dim_diagnosis",
    "procedure_key": "dim_procedure",
    "encounter_key": "fact_encounters",
}


def required_columns(table: str) -> list[str]:
    """Columns of a table that may not be NULL: every one of the calendar and the fact, keys and labels elsewhere."""
    if table in ("dim_date", "fact_encounters"):
        return [c for c in WAREHOUSE_SCHEMAS[table].fieldNames() if c not in OPTIONAL]
    unique = [c for key in UNIQUE[table] for c in key.split(",")]
    return [c for c in unique + ALSO_REQUIRED.get(table, []) if c not in OPTIONAL]


def references(table: str) -> list[tuple[str, str, str]]:
    """(column, parent table, parent column) for every key that points at another table."""
    if not table.startswith(("fact_", "bridge_")):
        return []
    found = [(c, "dim_date", "date_key") if c.endswith("date_key") else (c, PARENTS.get(c), c) for c in WAREHOUSE_SCHEMAS[table].fieldNames()]
    return [r for r in found if r[1] and r[1] != table]


def check_warehouse(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, rule, column_names, violations) for every broken rule of the stored tables.

    Rules are ``unique`` (all rows of a repeated key count; keys with a NULL
    are not compared), ``required`` (NULLs) and ``parent`` (keys missing from
    the table they point at).  The tables are only read.
    """

    def result(df: DataFrame, table: str, rule: str, columns: str) -> DataFrame:
        return df.agg(F.sum("count").alias("violations")).select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.lit(columns).alias("column_names"), "violations")

    parts = []
    for table in UNIQUE:
        rows = tables[table]
        for key in UNIQUE[table]:
            parts.append(result(rows.dropna(subset=key.split(",")).groupBy(*key.split(",")).count().where("count > 1"), table, "unique", key))
        for column, parent, target in references(table):
            known = tables[parent].select(F.col(target).alias("known")).distinct()
            parts.append(result(rows.groupBy(column).count().where(F.col(column).isNotNull()).join(known, F.col(column) == F.col("known"), "left_anti"), table, "parent", column))
        nulls = rows.agg(*(F.count_if(F.col(c).isNull()).alias(c) for c in required_columns(table)))
        cells = F.inline(F.array(*(F.struct(F.lit(c).alias("column_names"), F.col(c).alias("violations")) for c in required_columns(table))))
        parts.append(nulls.select(F.lit(table).alias("table_name"), F.lit("required").alias("rule"), cells))
    return reduce(DataFrame.unionByName, parts).where("violations > 0")
