"""Every job with reference SQL returns what the SQL returns, on the small table set."""

from __future__ import annotations

import pytest

from carestar.plans import jobs
from carestar.plans.reference_sql import REFERENCE_SQL
from carestar.streaming import jobs as stream_jobs
from carestar.testing.compare import diff, duckdb_tables, spark_rows, sql_rows

ORDERED = {"monthly_encounters_oltp", "monthly_encounters_star", "encounters_per_month"}


def _job(name: str):
    return getattr(jobs, name, None) or getattr(stream_jobs, name)


@pytest.fixture(scope="module")
def duck(small_dir):
    return duckdb_tables(small_dir)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, small_dir, duck, name):
    expected = sql_rows(duck, REFERENCE_SQL[name])
    got = spark_rows(_job(name)(spark, small_dir))
    assert diff(got, expected, ordered=name in ORDERED) == ""


@pytest.mark.parametrize("name", ["top_pairs_oltp", "readmission_rate_oltp", "revenue_oltp", "readmission_rate_star"])
def test_ordered_reports_keep_their_order(spark, small_dir, duck, name):
    expected = sql_rows(duck, REFERENCE_SQL[name])
    got = spark_rows(_job(name)(spark, small_dir))
    assert diff(got, expected, ordered=name != "revenue_oltp") == ""
