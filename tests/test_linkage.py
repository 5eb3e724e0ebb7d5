"""Registrations are linked to the known patient despite slips, and never by guesswork."""

from __future__ import annotations

import datetime as dt

from carestar.operators.linkage import link_registrations

BORN = dt.date(1960, 12, 20)
# Made-up people.
KNOWN = [
    (1, "Marta", "Kowalski", BORN, "F"),
    (2, "Jonas", "Lindqvist", dt.date(1971, 5, 3), "M"),
    (3, "Ana", "Li", dt.date(1980, 1, 1), "F"),
    (4, "Ana", "Wu", dt.date(1980, 1, 1), "F"),
    (5, "Twin", "Samename", dt.date(1990, 2, 2), "F"),
    (6, "Twin", "Samename", dt.date(1990, 2, 2), "M"),
    (7, "Double", "Entry", dt.date(1991, 2, 2), None),
    (8, "Double", "Entry", dt.date(1991, 2, 2), None),
    (9, None, "Nameless", dt.date(1950, 1, 1), "M"),
    (2, "Jonas", "Lindqvist", dt.date(1971, 5, 3), "M"),
]
CASES = [
    ("MARTA", "KOWALSKI", BORN, "F", 1),
    ("MARTA", "KOALSKI", BORN, "F", 1),
    ("KOWALSKI", "MARTA", BORN, "F", 1),
    ("MARTA", "KOWALSKI", BORN + dt.timedelta(31), "F", 1),
    ("MARTA", "KOWALSKI", BORN + dt.timedelta(63), "F", None),
    ("MARTA", "KOALSKI", BORN + dt.timedelta(31), "F", None),
    ("JONAS", "LINDQVIST", dt.date(1971, 5, 3), None, 2),
    ("ANA", "LI", dt.date(1980, 1, 1), "F", 3),
    ("ANA", "XU", dt.date(1980, 1, 1), "F", None),
    ("TWIN", "SAMENAME", dt.date(1990, 2, 2), "M", 6),
    ("DOUBLE", "ENTRY", dt.date(1991, 2, 2), "M", None),
    (None, "NAMELESS", dt.date(1950, 1, 1), "M", None),
    ("", "", None, None, None),
]


def test_slips_are_forgiven_and_doubts_are_not(spark):
    columns = "first_name string, last_name string, date_of_birth date, gender string"
    known = spark.createDataFrame(KNOWN, f"patient_id bigint, {columns}")
    rows = [(number, *case[:4]) for number, case in enumerate(CASES)]
    expected = {number: case[4] for number, case in enumerate(CASES)}
    for order in (rows, rows[::-1]):
        links = link_registrations(spark.createDataFrame(order, f"registration_id bigint, {columns}"), known).collect()
        assert len(links) == len(CASES) and dict(map(tuple, links)) == expected
    assert link_registrations(spark.createDataFrame([], f"registration_id bigint, {columns}"), known).count() == 0
