"""Claim versions, provider history and integrity checks on small hand-built rows (values made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from carestar.operators import history as H
from carestar.sources.schemas import FEED_SCHEMAS, SOURCE_SCHEMAS

T0 = dt.datetime(2024, 3, 1)


def _billing(spark, rows):
    return spark.createDataFrame(rows, SOURCE_SCHEMAS["billing"])


def _feed(spark, rows):
    return spark.createDataFrame(rows, FEED_SCHEMAS["claim_feed"])


def _images(spark, rows):
    return spark.createDataFrame(rows, FEED_SCHEMAS["provider_updates"])


def test_type1_and_type2_provider_changes(spark):
    providers = spark.createDataFrame([(1, "Ann", "Lee", "MD", 1, 1), (2, "Bo", "Kim", "NP", 1, 1)], SOURCE_SCHEMAS["providers"])
    t1, t2, t3 = T0, T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=2)
    images = _images(
        spark,
        [
            (1, "Ann", "Lee", "MD", 1, 1, t1),  # unchanged
            (1, "Ann", "Lee", "DO", 1, 1, t2),  # changes credential
            (1, "Ann", "Lee", "DO", 1, 1, t2),  # exact replay
            (1, "Ann", "Lee", "DO", None, 1, t3),  # NULL overwrites
            (3, "Cy", "Ng", "PA", 9990, 2, t1),  # provider only in the updates
        ],
    )
    dim = spark.createDataFrame([(1, 1, "Ann", "Lee", "MD", 1, 1), (2, 2, "Bo", "Kim", "NP", 1, 1)], "provider_key long, provider_id long, first_name string, last_name string, credential string, specialty_id long, department_id long")
    merged = {r.provider_id: tuple(r) for r in H.scd1_merge(dim, images).collect()}
    assert merged == {
        1: (1, 1, "Ann", "Lee", "DO", None, 1),
        2: (2, 2, "Bo", "Kim", "NP", 1, 1),
        3: (3, 3, "Cy", "Ng", "PA", 9990, 2),
    }
    again = {r.provider_id: tuple(r) for r in H.scd1_merge(H.scd1_merge(dim, images), images).collect()}
    assert again == merged
    hist = sorted(
        ((r.provider_id, r.valid_from, r.valid_to, r.credential, r.specialty_id, r.is_current) for r in H.scd2_history(providers, images).collect()),
        key=lambda v: (v[0], v[1] is not None, v[1] or T0),
    )
    assert hist == [
        (1, None, t2, "MD", 1, False),
        (1, t2, t3, "DO", 1, False),
        (1, t3, None, "DO", None, True),
        (2, None, None, "NP", 1, True),
        (3, t1, None, "PA", 9990, True),
    ]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
