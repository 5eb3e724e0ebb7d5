"""Reads fail when any file of a table disagrees with the declared columns."""

from __future__ import annotations

import os

import pytest

from carestar.sources.tables import read_table


def test_mistyped_file_and_replaced_table_fail(spark, small_dir, scratch):
    path = os.path.join(scratch, "billing.parquet")
    good = spark.read.parquet(os.path.join(small_dir, "billing.parquet"))
    good.coalesce(1).write.parquet(path)
    assert read_table(spark, scratch, "billing").count() == good.count()
    good.withColumn("claim_status", good.billing_id).coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(Exception, match="claim_status|disagree"):
        read_table(spark, scratch, "billing")
    good.drop("allowed_amount").coalesce(1).write.mode("overwrite").parquet(path)
    with pytest.raises(ValueError, match="allowed_amount"):
        read_table(spark, scratch, "billing")
