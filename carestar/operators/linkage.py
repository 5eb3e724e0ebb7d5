"""Find the known patient behind a registration made elsewhere, despite slips in its entries.

A registration and a patient are compared only if they agree in two of three
entries: a name and the birth date, or both names with birth dates close to each
other.  Names count in either order.  That takes equi-joins on hashes, and no
two records meet that share only a common name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Birth dates of people with the same names may be this many days apart.
DAYS_APART = 62


def _entries(people: DataFrame, id_column: str, side: str) -> DataFrame:
    """Id, upper-case names and birth date of people with all three."""
    return people.select(
        F.col(id_column).alias(f"{side}_id"),
        F.upper(F.trim("first_name")).alias(f"{side}_first"),
        F.upper(F.trim("last_name")).alias(f"{side}_last"),
        F.col("date_of_birth").alias(f"{side}_born"),
        F.upper("gender").alias(f"{side}_gender"),
    ).dropna(subset=[f"{side}_first", f"{side}_last", f"{side}_born"])


def _with_meeting_keys(people: DataFrame, side: str, spans: tuple[int, ...]) -> DataFrame:
    """One row per key under which a person can meet others; ``spans`` shifts the birth date's span of days."""
    first, last, born = (F.col(f"{side}_{part}") for part in ("first", "last", "born"))
    span = F.floor(F.unix_date(born) / DAYS_APART)
    names = (F.least(first, last), F.greatest(first, last))
    keys = [F.xxhash64(name, born) for name in (first, last)] + [F.xxhash64(*names, span + shift) for shift in spans]
    return people.withColumn("meeting_key", F.explode(F.array_distinct(F.array(*keys))))


def _slips(a: Column, b: Column) -> Column:
    """Letters changed between two names, or NULL if more than two or a third of the longer name are."""
    changed = F.levenshtein(a, b, 2)
    return F.when((changed >= 0) & (3 * changed < F.greatest(F.length(a), F.length(b))), changed)


def link_registrations(registrations: DataFrame, patients: DataFrame) -> DataFrame:
    """One row per registration with the known patient judged to be the same person, or NULL.

    ``registrations`` has ``registration_id`` and, like ``patients``, first and
    last name, birth date and gender.  People match if their birth dates are
    equal and their names are, but for a few letters or their order, or if their
    names are equal and their birth dates at most DAYS_APART days apart.  The
    patient with the fewest differences is taken; where two patients have equally
    few, or an entry is missing, there is no link.  Ids and row order play no part.
    """
    theirs = _with_meeting_keys(_entries(registrations, "registration_id", "new"), "new", (0,))
    ours = _with_meeting_keys(_entries(patients, "patient_id", "known"), "known", (-1, 0, 1))
    straight = _slips(F.col("new_first"), F.col("known_first")) + _slips(F.col("new_last"), F.col("known_last"))
    crossed = _slips(F.col("new_first"), F.col("known_last")) + _slips(F.col("new_last"), F.col("known_first"))
    days = F.abs(F.date_diff("new_born", "known_born"))
    other_gender = F.coalesce((F.col("new_gender") != F.col("known_gender")).cast("int"), F.lit(0))
    matches = (
        theirs.join(ours, "meeting_key")
        .withColumn("slips", F.least(straight, crossed))
        .where((F.col("slips") == 0) & (days <= DAYS_APART) | F.col("slips").isNotNull() & (days == 0))
        .withColumn("differences", F.struct(F.col("slips") + (days > 0).cast("int"), other_gender, days))
    )
    links = (
        matches.groupBy("new_id", "differences")
        .agg(F.min("known_id").alias("patient_id"), F.max("known_id").alias("another"))
        .groupBy(F.col("new_id").alias("registration_id"))
        .agg(F.min_by(F.struct("patient_id", "another"), "differences").alias("best"))
        .where("best.patient_id = best.another")
        .select("registration_id", "best.patient_id")
    )
    return registrations.select("registration_id").join(links, "registration_id", "left")
