"""Invented source tables of any size, for trials and load tests.

The number of visits sets the size.  People grow with it and the four lookup
tables do not.  Visits, links and claims are drawn for each row from a hash of
its id, the seed and the name of the draw, so the same call gives the same rows
on any cluster.  Some patients come very often, every fifth visit follows soon
on the one before it, and visits carry several links and claims or none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import SOURCE_SCHEMAS

BODY_PARTS = ("Heart", "Lung", "Kidney", "Brain", "Bone", "Skin", "Eye", "Ear", "Blood", "Liver", "Stomach", "Joint")
FIELDS = ("Medicine", "Surgery", "Imaging")
WINGS = ("North", "East", "South", "West")
GIVEN_NAMES = ("Anouk", "Bela", "Chiara", "Dov", "Elif", "Farid", "Greta", "Hana", "Ines", "Jiro", "Kofi", "Lena", "Malik")
FAMILY_NAMES = ("Arslan", "Brandt", "Costa", "Dubois", "Eze", "Ferrari", "Gruber", "Haddad", "Ito", "Jensen", "Kowalski")
CREDENTIALS = {"MD": 0.6, "NP": 0.2, "PA": 0.15, "DO": 0.05}
#: Share of visits and mean length in hours of each type.
VISIT_TYPES = {"Outpatient": (0.62, 1), "Inpatient": (0.2, 90), "ER": (0.15, 5), "Observation": (0.03, 20)}
CLAIM_STATUSES = {"Paid": 0.7, "Pending": 0.12, "Denied": 0.1, "Adjusted": 0.08}
DIAGNOSES, PROCEDURES = 2400, 1500
FIRST_DAY, DAYS = "2022-01-01", 1080
RETURN_EVERY = 5


class Draws:
    """Repeatable random columns that depend on a seed, a name and the row's id."""

    def __init__(self, seed: int, key: Column):
        self.seed, self.key = seed, key

    def share(self, name: str, *more: Column) -> Column:
        """A number in (0, 1)."""
        hashed = F.xxhash64(F.lit(self.seed), F.lit(name), self.key, *more)
        return (F.shiftrightunsigned(hashed, 12) + 0.5) / float(2**52)

    def whole(self, name: str, end: Column | int, *more: Column, bias: float = 1.0) -> Column:
        """A whole number from 0 up to ``end``; a higher bias favours low ones."""
        return F.floor(F.pow(self.share(name, *more), F.lit(bias)) * end).cast("long")

    def pick(self, name: str, weights: dict[str, float], *more: Column) -> Column:
        """One of the keys, by weight."""
        drawn, total, choice = self.share(name, *more), 0.0, None
        for value, weight in weights.items():
            total += weight
            choice = F.when(drawn < total, value) if choice is None else choice.when(drawn < total, value)
        return choice.otherwise(next(iter(weights)))

    def word(self, name: str, words: tuple[str, ...]) -> Column:
        return F.element_at(F.array(*map(F.lit, words)), (self.whole(name, len(words)) + 1).cast("int"))


def _table(rows: DataFrame, name: str, **columns: Column | str) -> DataFrame:
    """``rows`` with exactly the declared columns and types of the table."""
    return rows.select(*((F.col(c) if isinstance(c := columns[f.name], str) else c).cast(f.dataType).alias(f.name) for f in SOURCE_SCHEMAS[name].fields))


def lookups(spark: SparkSession) -> dict[str, DataFrame]:
    """Specialties, departments, diagnoses and procedure codes, as many at every size."""
    named = lambda names: spark.createDataFrame(list(enumerate(names, start=1)), "id long, name string")
    codes = lambda count: spark.range(1, count + 1)
    coded = F.concat(F.char(65 + F.col("id") % 26), F.lpad((F.col("id") % 100).cast("string"), 2, "0"), F.lit("."), (F.col("id") / 260).cast("int"))
    return {
        "specialties": _table(named(f"{part} {field}" for field in FIELDS for part in BODY_PARTS), "specialties", specialty_id="id", specialty_name="name", specialty_code=F.concat(F.upper(F.substring("name", 1, 3)), "id")),
        "departments": _table(named(f"{wing} {field}" for wing in WINGS for field in FIELDS), "departments", department_id="id", department_name="name", floor=F.col("id") % 5, capacity=12 + 3 * F.col("id")),
        "diagnoses": _table(codes(DIAGNOSES), "diagnoses", diagnosis_id="id", icd10_code=coded, icd10_description=F.concat(F.lit("Condition "), "id")),
        "procedure_codes": _table(codes(PROCEDURES), "procedure_codes", procedure_id="id", cpt_code=(F.col("id") * 59 + 10_000).cast("string"), cpt_description=F.concat(F.lit("Treatment "), "id")),
    }


def people(spark: SparkSession, visits: int, seed: int) -> dict[str, DataFrame]:
    """A patient for about three visits and a provider for about two hundred."""
    d = Draws(seed, F.col("id"))
    names = {"first_name": d.word("given", GIVEN_NAMES), "last_name": d.word("family", FAMILY_NAMES)}
    born = F.date_sub(F.lit(FIRST_DAY).cast("date"), d.whole("age", 95 * 365, bias=0.8).cast("int"))
    return {
        "patients": _table(spark.range(1, visits // 3 + 2), "patients", patient_id="id", **names, date_of_birth=born, gender=d.pick("gender", {"F": 0.51, "M": 0.47, "X": 0.02}), mrn=F.concat(F.lit("H"), "id")),
        "providers": _table(spark.range(1, visits // 200 + 2), "providers", provider_id="id", **names, credential=d.pick("credential", CREDENTIALS), specialty_id=d.whole("specialty", len(BODY_PARTS) * len(FIELDS)) + 1, department_id=d.whole("department", len(WINGS) * len(FIELDS)) + 1),
    }


def encounters(spark: SparkSession, visits: int, seed: int) -> DataFrame:
    """Visits; every RETURN_EVERY-th is the patient of the visit before, back within a few weeks of its end."""
    own, returns = F.col("id"), F.col("id") % RETURN_EVERY == 0
    d, first = Draws(seed, own), Draws(seed, own - returns.cast("long"))
    kinds = {name: share for name, (share, _) in VISIT_TYPES.items()}

    def seconds(draws: Draws) -> Column:
        kind, mean = draws.pick("type", kinds), F.lit(1)
        for name, (_, hours) in VISIT_TYPES.items():
            mean = F.when(kind == name, hours).otherwise(mean)
        return F.ceil(-F.log(draws.share("length")) * mean * 3600)

    later = F.when(returns, seconds(first) + first.whole("gap", 40 * 86400)).otherwise(0)
    start = F.unix_timestamp(F.lit(FIRST_DAY).cast("date").cast("timestamp")) + first.whole("start", DAYS * 86400) + later
    moment = lambda second: F.timestamp_seconds(second).cast("timestamp_ntz")
    return _table(
        spark.range(1, visits + 1), "encounters", encounter_id="id",
        patient_id=first.whole("patient", visits // 3 + 1, bias=1.5) + 1, provider_id=d.whole("provider", visits // 200 + 1) + 1, department_id=d.whole("department", len(WINGS) * len(FIELDS)) + 1,
        encounter_type=d.pick("type", kinds), encounter_date=moment(start), discharge_date=F.when(d.share("open") > 0.01, moment(start + seconds(d))),
    )


def links_and_claims(visits: DataFrame, seed: int) -> dict[str, DataFrame]:
    """Up to four diagnoses, three procedures and two claims per visit; no code twice in one visit."""
    d, number = Draws(seed, F.col("encounter_id")), F.col("number")
    day = F.col("encounter_date").cast("date")
    stay = F.datediff(F.coalesce("discharge_date", "encounter_date"), "encounter_date") + 1

    def rows(name: str, most: int) -> DataFrame:
        return visits.withColumn("number", F.explode(F.slice(F.array(*map(F.lit, range(most))), F.lit(1), d.whole(name, most + 1).cast("int")))).withColumn("id", F.col("encounter_id") * most + number)

    #: Numbers of one visit lie a fixed stride apart, less than a full turn in all.
    code = lambda name, count, most: (d.whole(name, count, bias=3) + number * (1 + d.whole(f"{name} stride", count // most - 1))) % count + 1
    charged = F.exp(4 + 5 * d.share("charge", number))
    return {
        "encounter_diagnoses": _table(rows("diagnoses", 4), "encounter_diagnoses", encounter_diagnosis_id="id", encounter_id="encounter_id", diagnosis_id=code("diagnosis", DIAGNOSES, 4), diagnosis_sequence=number + 1),
        "encounter_procedures": _table(rows("procedures", 3), "encounter_procedures", encounter_procedure_id="id", encounter_id="encounter_id", procedure_id=code("procedure", PROCEDURES, 3), procedure_date=F.date_add(day, d.whole("procedure day", stay, number).cast("int"))),
        "billing": _table(rows("claims", 2), "billing", billing_id="id", encounter_id="encounter_id", claim_amount=charged, allowed_amount=charged * (0.3 + 0.7 * d.share("allowed", number)), claim_date=F.date_add(day, (stay + d.whole("claim lag", 60, number, bias=2)).cast("int")), claim_status=d.pick("status", CLAIM_STATUSES, number)),
    }


def generate_source_data(spark: SparkSession, visits: int, seed: int = 42) -> dict[str, DataFrame]:
    """The ten source tables for so many visits, the same ones for the same seed."""
    made = encounters(spark, visits, seed)
    return {**lookups(spark), **people(spark, visits, seed), "encounters": made, **links_and_claims(made, seed)}


def write_tables(tables: dict[str, DataFrame], location: str) -> None:
    """Write each table as ``<location>/<name>.parquet``, replacing earlier contents."""
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(f"{location.rstrip('/')}/{name}.parquet")
