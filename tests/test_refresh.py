"""Refreshing the warehouse: visits meet their provider as they were, feeds may come in any way, quiet months stay."""

from __future__ import annotations

import datetime as dt
import os
import random
import uuid

import duckdb
import pytest
from pyspark.sql import functions as F

from carestar.operators.asof import asof_join
from carestar.operators.refresh import FACT, refresh_warehouse, visit_providers_and_claims
from carestar.sources.tables import read_source_tables, read_table

AS_OF = dt.date(2025, 1, 1)


def test_asof_join_equals_a_search_by_hand(spark):
    rng = random.Random(1)
    moment = lambda: dt.datetime(2024, 1, 1) + dt.timedelta(hours=rng.randint(0, 99))
    versions = {(k, rng.choice([None, moment(), moment()])): i for i, k in enumerate([rng.randint(0, 9) for _ in range(60)])}
    rows = [(i, rng.choice([0, 0, 0, *range(12), None]), rng.choice([None, *(moment() for _ in range(9))])) for i in range(400)]
    got = asof_join(
        spark.createDataFrame(rows, "id long, k long, at timestamp_ntz"), spark.createDataFrame([(*key, i) for key, i in versions.items()], "k long, since timestamp_ntz, n long"), "k", "at", "since"
    ).collect()
    began = lambda since: since or dt.datetime.min
    for r in got:
        fits = [(began(since), i) for (k, since), i in versions.items() if k == r.k and r.at is not None and began(since) <= r.at]
        assert (r.version and r.version.n) == (max(fits)[1] if fits else None)
    assert sorted(r.id for r in got) == list(range(400))


def feeds(spark, folder):
    return read_source_tables(spark, folder), read_table(spark, folder, "provider_updates"), read_table(spark, folder, "claim_feed")


def refreshed(spark, scratch, source, parts):
    database = f"refreshed_{uuid.uuid4().hex[:8]}"
    for updates, claims in parts:
        refresh_warehouse(spark, source, updates, claims, database, AS_OF, f"{scratch}/{database}")
    return database, sorted(map(tuple, visit_providers_and_claims(spark, database).collect()))


PLAIN = """
WITH images AS (
  SELECT provider_id, NULL::TIMESTAMP AS changed_at, first_name, last_name, credential, specialty_id, department_id FROM providers
  UNION ALL
  SELECT provider_id, changed_at, first_name, last_name, credential, specialty_id, department_id FROM provider_updates
  QUALIFY row_number() OVER (PARTITION BY provider_id, changed_at ORDER BY first_name DESC NULLS LAST, last_name DESC NULLS LAST,
    credential DESC NULLS LAST, specialty_id DESC NULLS LAST, department_id DESC NULLS LAST) = 1),
versions AS (
  SELECT * FROM images
  WINDOW w AS (PARTITION BY provider_id ORDER BY changed_at NULLS FIRST)
  QUALIFY row_number() OVER w = 1 OR (first_name, last_name, credential, specialty_id, department_id)
    IS DISTINCT FROM lag((first_name, last_name, credential, specialty_id, department_id)) OVER w),
claims AS (
  SELECT * FROM (SELECT *, NULL::TIMESTAMP AS received_at FROM billing UNION ALL BY NAME SELECT * FROM claim_feed)
  QUALIFY row_number() OVER (PARTITION BY billing_id ORDER BY received_at DESC NULLS LAST, claim_date DESC NULLS LAST, claim_amount DESC NULLS LAST,
    allowed_amount DESC NULLS LAST, claim_status DESC NULLS LAST, encounter_id DESC NULLS LAST) = 1),
visits AS (
  SELECT encounter_id, v.changed_at, s.specialty_id
  FROM encounters e LEFT JOIN versions v ON v.provider_id = e.provider_id AND e.encounter_date IS NOT NULL AND coalesce(v.changed_at, '0001-01-01') <= e.encounter_date
  LEFT JOIN specialties s ON s.specialty_id = v.specialty_id
  QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY v.changed_at DESC NULLS LAST) = 1),
totals AS (SELECT encounter_id, count(*) AS n, sum(claim_amount) AS claimed, sum(allowed_amount) AS allowed FROM claims GROUP BY 1)
SELECT encounter_id, changed_at, coalesce(specialty_id, -1), coalesce(n, 0), coalesce(claimed, 0), coalesce(allowed, 0)
FROM visits LEFT JOIN totals USING (encounter_id)
"""


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_feeds_in_any_order_and_parts_give_the_same_warehouse(spark, scratch, data_root, folder):
    location = os.path.join(data_root, folder)
    if not os.path.isdir(location):
        pytest.skip("no such tables")
    source, updates, claims = feeds(spark, location)
    con = duckdb.connect()
    for name in (*source, "provider_updates", "claim_feed"):
        con.sql(f"CREATE VIEW {name} AS FROM '{location}/{name}.parquet'")
    order = lambda row: row[0]
    expected = sorted(con.sql(PLAIN).fetchall(), key=order)
    _, whole = refreshed(spark, scratch, source, [(updates, claims)])
    assert sorted(whole, key=order) == expected
    late, early = F.xxhash64("*") % 2 == 0, F.xxhash64("*") % 2 != 0
    _, parted = refreshed(spark, scratch, source, [(updates.where(late), claims.where(early)), (updates, claims.where(late).orderBy(F.rand(1)))])
    assert sorted(parted, key=order) == expected


def month_files(spark, database):
    return {f: os.stat(f.removeprefix("file:")).st_mtime_ns for f in spark.table(f"{database}.{FACT}").inputFiles()}


def test_quiet_months_keep_their_files_and_keys_last(spark, scratch, small_dir):
    source, updates, claims = feeds(spark, small_dir)
    database, _ = refreshed(spark, scratch, source, [(updates, claims)])
    before, keys = month_files(spark, database), dict(spark.table(f"{database}.dim_patient").select("patient_id", "patient_key").collect())
    refresh_warehouse(spark, source, updates, claims, database, AS_OF)
    assert month_files(spark, database) == before  # replayed feeds write no month
    visit = source["encounters"].where("encounter_date >= '2023-05-01'").orderBy("encounter_date").first()
    new = claims.limit(1).withColumns({"billing_id": F.lit(-5).cast("long"), "encounter_id": F.lit(visit.encounter_id).cast("long"), "claim_amount": F.lit(7).cast("decimal(12,2)")})
    had = visit_providers_and_claims(spark, database).where(F.col("encounter_id") == visit.encounter_id).first()
    refresh_warehouse(spark, source, updates.limit(0), new, database, AS_OF)
    after = month_files(spark, database)
    changed = {f.split(f"{FACT}/")[1].split("/")[0] for f, _ in set(before.items()) ^ set(after.items())}
    assert changed == {f"encounter_month={visit.encounter_date:%Y-%m}-01"}
    has = visit_providers_and_claims(spark, database).where(F.col("encounter_id") == visit.encounter_id).first()
    assert (has.claim_count, has.total_claim_amount) == (had.claim_count + 1, had.total_claim_amount + 7)
    assert dict(spark.table(f"{database}.dim_patient").select("patient_id", "patient_key").collect()) == keys
