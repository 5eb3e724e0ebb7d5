"""Visits for research use: no names, source ids or exact dates, and no small groups of patients."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import age_group, age_years

TRAITS = ("encounter_year", "age_group", "gender", "encounter_type")
BLOCK = 64


def keyed_reference(value: Column, keys: DataFrame) -> Column:
    """HMAC-SHA256 of a value's text in hexadecimal digits, under the key of :func:`reference_keys`."""
    key = lambda name: keys.select(name).scalar()
    inner = F.sha2(F.concat(key("inner"), F.encode(value.cast("string"), "UTF-8")), 256)
    return F.sha2(F.concat(key("outer"), F.unhex(inner)), 256)


def reference_keys(like: DataFrame, secret: bytes) -> DataFrame:
    """The two padded keys of an HMAC in one row: as a table, they do not show in printed plans."""
    key = (hashlib.sha256(secret).digest() if len(secret) > BLOCK else secret).ljust(BLOCK, b"\0")
    pads = tuple(bytearray(byte ^ pad for byte in key) for pad in (0x36, 0x5C))
    return like.sparkSession.createDataFrame([pads], "inner binary, outer binary")


def research_extract(
    encounters: DataFrame,
    patients: DataFrame,
    encounter_diagnoses: DataFrame,
    diagnoses: DataFrame,
    secret: bytes,
    least_patients: int = 11,
    keep: Callable[[str, DataFrame], DataFrame] = lambda name, df: df,
) -> DataFrame:
    """One row per visit of a known patient with a start, unless too few patients share its traits.

    Traits are the start's year, the age group on that day, the gender in upper
    case and the visit type.  A visit is withheld when fewer than
    ``least_patients`` patients have its combination of them, and a diagnosis
    group (the first three characters of a code) is left out of all visits when
    fewer have it.  ``patient_ref`` is the same for all visits of a patient and
    for all extracts made with one ``secret``.

    ``keep`` may store a step that is read several times and return it as read back.
    """
    people = patients.groupBy("patient_id").agg(F.max(F.struct("date_of_birth", "gender")).alias("person"))
    day = F.col("encounter_date").cast("date")
    visits = keep(
        "research-visits",
        encounters.where("encounter_date IS NOT NULL")
        .join(people, "patient_id")
        .select(
            "encounter_id",
            "patient_id",
            F.year(day).alias("encounter_year"),
            age_group(age_years("person.date_of_birth", day)).alias("age_group"),
            F.upper("person.gender").alias("gender"),
            "encounter_type",
        ),
    )
    enough = F.count_distinct("patient_id") >= least_patients

    codes = diagnoses.where("icd10_code IS NOT NULL").select("diagnosis_id", F.substring("icd10_code", 1, 3).alias("code_group"))
    coded = keep(
        "research-codes",
        encounter_diagnoses.join(codes, "diagnosis_id")
        .join(visits.groupBy("encounter_id").agg(F.collect_set("patient_id").alias("patients")), "encounter_id")
        .select("encounter_id", "code_group", F.explode("patients").alias("patient_id")),
    )
    common = coded.groupBy("code_group").agg(enough.alias("enough")).where("enough").select("code_group")
    groups = coded.join(common, "code_group", "left_semi").groupBy("encounter_id").agg(F.array_sort(F.collect_set("code_group")).alias("diagnosis_groups"))

    shared = visits.groupBy(*TRAITS).agg(enough.alias("enough")).where("enough").select(*(F.col(t).alias(f"shared_{t}") for t in TRAITS))
    same = [F.col(t).eqNullSafe(F.col(f"shared_{t}")) for t in TRAITS]
    return (
        visits.join(shared, same, "left_semi")
        .join(groups, "encounter_id", "left")
        .select(
            keyed_reference(F.col("patient_id"), reference_keys(encounters, secret)).alias("patient_ref"),
            *TRAITS,
            F.coalesce("diagnosis_groups", F.array().cast("array<string>")).alias("diagnosis_groups"),
        )
    )
