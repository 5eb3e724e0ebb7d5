"""Changes to the stored warehouse write the months they touch and leave the files of all others."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from carestar.plans import jobs


def changed(before, after):
    return {month for (_, month, _), _ in set(before.items()) ^ set(after.items())}


def test_results_outlive_later_loads(spark, small_dir):
    upserted = jobs.late_billing_upsert(spark, small_dir)
    rows = sorted(map(tuple, upserted.collect()))
    jobs.cascade_delete_encounters(spark, small_dir).collect()
    assert sorted(map(tuple, upserted.collect())) == rows
