"""Calendar column expressions shared by the dimensions, fact and reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def month_start(value: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a DATE (NULL stays NULL)."""
    return F.trunc(_col(value).cast("date"), "month")


def yyyymmdd(value: Column | str) -> Column:
    """year * 10000 + month * 100 + day of a date or timestamp, as INT."""
    d = _col(value).cast("date")
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_key(value: Column | str) -> Column:
    """Key of the date dimension: the YYYYMMDD integer of the calendar date."""
    return yyyymmdd(value)


def key_to_date(key: Column | str) -> Column:
    """Calendar date of a YYYYMMDD date key."""
    k = _col(key).cast("int")
    return F.make_date(F.floor(k / 10000).cast("int"), (F.floor(k / 100) % 100).cast("int"), (k % 100).cast("int"))


def age_years(date_of_birth: Column | str, as_of: Column | str | dt.date) -> Column:
    """Age in completed years on ``as_of``.

    Computed from YYYYMMDD integers, so a birth on 29 February reaches a new
    year on 1 March; the division truncates toward zero.  NULL for a NULL
    birth date, negative once the birth lies a whole year after ``as_of``.
    """
    as_of_col = F.lit(as_of) if isinstance(as_of, dt.date) else _col(as_of)
    diff = (yyyymmdd(as_of_col) - yyyymmdd(date_of_birth)).cast("long")
    return _div(diff, 10000).cast("int")


def _div(numerator: Column, divisor: int) -> Column:
    """Integral division truncating toward zero, like SQL ``div``."""
    return F.call_function("div", numerator, F.lit(divisor).cast("long"))


def age_group(age: Column) -> Column:
    """Age band of the patient dimension; 'Unknown' when the age is NULL."""
    return (
        F.when(age.isNull(), "Unknown")
        .when(age < 18, "0-17")
        .when(age < 35, "18-34")
        .when(age < 50, "35-49")
        .when(age < 65, "50-64")
        .otherwise("65+")
    )
