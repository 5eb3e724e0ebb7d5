"""Estimate what recent months will earn once their late claims are in."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import month_start
from .claims import current_claims


def months_from(earlier: Column, later: Column) -> Column:
    """Calendar months between two dates, whatever their days."""
    return 12 * (F.year(later) - F.year(earlier)) + F.month(later) - F.month(earlier)


def claim_growth(claims: DataFrame) -> DataFrame:
    """(months, growth): how the revenue of a visit month grows in its n-th month, from rows of (age, lag, allowed_amount).

    Only visit months old enough to have seen that month count.  Claims are
    summed by age and lag first, so what is left grows with the months alone.
    """
    cells = claims.groupBy("age", "lag").agg(F.sum("allowed_amount").alias("amount"))
    grown = cells.where("age > 0").withColumn("months", F.explode(F.sequence(F.lit(1), F.col("age"))))
    total = lambda counts: F.coalesce(F.sum(F.when(counts, F.col("amount"))), F.lit(0)).cast("double")
    sums = grown.groupBy("months").agg(total(F.col("lag") <= F.col("months")).alias("after"), total(F.col("lag") < F.col("months")).alias("before"))
    return sums.select("months", F.when(F.col("before") > 0, F.try_divide("after", "before")).otherwise(1.0).alias("growth"))


def estimate_final_revenue(billing: DataFrame, claim_feed: DataFrame, encounters: DataFrame, providers: DataFrame, specialties: DataFrame, valued_on: dt.date) -> DataFrame:
    """Known and estimated final revenue per visit month and specialty, from what was known at the end of ``valued_on``.

    Each visit month is taken to grow in its coming months as older ones did.
    Claims without a date, a started visit or a specialty are left out.
    """
    end = F.lit(valued_on)
    known = current_claims(billing, claim_feed.where(F.col("received_at").cast("date") <= end)).where(F.col("claim_date") <= end)
    visits = encounters.where(F.col("encounter_date").cast("date") <= end).select("encounter_id", "provider_id", month_start("encounter_date").alias("month_start"))
    specialty = providers.join(specialties, "specialty_id").select("provider_id", "specialty_name")
    claims = (
        known.join(visits, "encounter_id")
        .join(specialty, "provider_id")
        .groupBy("month_start", "specialty_name", F.greatest(months_from(F.col("month_start"), F.col("claim_date")), F.lit(0)).alias("lag"))
        .agg(F.coalesce(F.sum("allowed_amount"), F.lit(0)).alias("allowed_amount"))
        .withColumn("age", months_from(F.col("month_start"), end))
    )
    growths = claim_growth(claims).agg(F.array_sort(F.collect_list(F.struct("months", "growth")))).scalar()  # one a month
    coming = F.aggregate(F.filter("growths", lambda g: g["months"] > F.col("age")), F.lit(1.0), lambda product, g: product * g["growth"])
    return (
        claims.groupBy("month_start", "specialty_name", "age")
        .agg(F.sum("allowed_amount").cast("decimal(22,2)").alias("known_amount"))
        .withColumn("growths", growths)
        .select("month_start", "specialty_name", "known_amount", (F.col("known_amount").cast("double") * coming).alias("estimated_amount"))
    )
