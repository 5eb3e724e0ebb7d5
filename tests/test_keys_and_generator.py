"""Dense keys and generated tables do not depend on the partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from carestar.functions.keys import dense_keys
from carestar.operators.readmission import readmission_flags_oltp
from carestar.sources.generate import generate_source_data


def test_dense_keys_are_dense_ordered_and_layout_free(spark):
    ids = [7, 3, 10**12, -5, 42, 43, 44, 99_999_999, 1]
    for parts in (1, 3, 7):
        df = spark.createDataFrame([(i, f"v{i}") for i in ids], "id long, v string").repartition(parts)
        got = sorted((r.k, r.id) for r in dense_keys(df, "id", "k", buckets=4).collect())
        assert got == list(enumerate(sorted(ids), start=1))


def test_dense_keys_of_empty_input(spark):
    df = spark.createDataFrame([], "id long")
    assert dense_keys(df, "id", "k").count() == 0


def test_generated_tables_repeat_for_a_seed_on_any_layout(spark):
    a = generate_source_data(spark, 500, seed=7)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    b = generate_source_data(spark, 500, seed=7)
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    for name in a:
        assert sorted(a[name].collect(), key=str) == sorted(b[name].repartition(5).collect(), key=str), name
    c = generate_source_data(spark, 500, seed=8)
    assert sorted(a["billing"].collect()) != sorted(c["billing"].collect())


def test_generated_lookups_keep_their_size_and_code_lengths(spark):
    small, large = generate_source_data(spark, 100), generate_source_data(spark, 10**9)
    for name in ("specialties", "departments", "diagnoses", "procedure_codes"):
        assert sorted(small[name].collect()) == sorted(large[name].collect())
    assert large["diagnoses"].agg(F.max(F.length("icd10_code"))).first()[0] <= 10
