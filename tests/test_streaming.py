"""Streaming jobs give the batch answer however the stream is cut, and resume without repeating work."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Window
from pyspark.sql import functions as F
from carestar.operators import history as H
from carestar.operators import readmission as RA
from carestar.operators import reports as R
from carestar.sources.tables import read_source_tables, read_table
from carestar.streaming import jobs as S
from carestar.testing.compare import diff, normalise


def _rows(df):
    return df.columns, normalise([tuple(r) for r in df.collect()])


def _landing(spark, small_dir, scratch, name, parts, first_only=None, order_col=None):
    """Copy the source tables to ``scratch``; write ``name`` as several files in a folder (the first files only, if asked)."""
    src = read_source_tables(spark, small_dir)
    for t in src:
        if t != name:
            src[t].write.parquet(os.path.join(scratch, f"{t}.parquet"))
    table = read_table(spark, small_dir, name) if name not in src else src[name]
    col = order_col or table.columns[0]
    return table.withColumn("_part", F.ntile(parts).over(Window.orderBy(col)))


def _write_chunks(chunks, folder, which):
    for p in which:
        chunks.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def test_monthly_stream_resumes_and_matches_batch(spark, small_dir, scratch):
    chunks = _landing(spark, small_dir, scratch, "encounters", 4)
    folder = os.path.join(scratch, "encounters.parquet")
    state = os.path.join(scratch, "state")
    _write_chunks(chunks, folder, [3, 1])
    S.monthly_encounters_streaming(spark, scratch, state=state).collect()
    _write_chunks(chunks, folder, [4, 2])
    got = S.monthly_encounters_streaming(spark, scratch, state=state)
    src = read_source_tables(spark, small_dir)
    expected = R.monthly_encounters_oltp(src["encounters"], src["providers"], src["specialties"])
    assert diff(_rows(got), _rows(expected)) == ""
    again = S.monthly_encounters_streaming(spark, scratch, state=state)
    assert diff(_rows(again), _rows(expected)) == ""


def test_readmission_stream_revises_flags_for_late_visits(spark, small_dir, scratch):
    chunks = _landing(spark, small_dir, scratch, "encounters", 5, order_col="encounter_date")
    folder = os.path.join(scratch, "encounters.parquet")
    state = os.path.join(scratch, "state")
    _write_chunks(chunks, folder, [5, 2])
    S.readmission_flags_streaming(spark, scratch, state=state).collect()
    _write_chunks(chunks, folder, [1, 4, 3])
    got = S.readmission_flags_streaming(spark, scratch, state=state)
    expected = RA.readmission_flags_oltp(read_source_tables(spark, small_dir)["encounters"])
    assert diff(_rows(got), _rows(expected)) == ""


def test_provider_stream_matches_type2_history(spark, small_dir, scratch):
    chunks = _landing(spark, small_dir, scratch, "provider_updates", 3, order_col="changed_at")
    folder = os.path.join(scratch, "provider_updates.parquet")
    state = os.path.join(scratch, "state")
    _write_chunks(chunks, folder, [2, 3])
    S.provider_dimension_stream(spark, scratch, state=state).collect()
    _write_chunks(chunks, folder, [1, 2])
    got = S.provider_dimension_stream(spark, scratch, state=state)
    expected = H.scd2_history(read_source_tables(spark, small_dir)["providers"], read_table(spark, small_dir, "provider_updates"))
    assert diff(_rows(got.drop("version_key")), _rows(expected.drop("version_key"))) == ""
    assert got.select("version_key").distinct().count() == got.count()


def test_half_written_fact_is_written_anew(spark, small_dir, scratch):
    whole = S.claim_feed_stream_upsert(spark, small_dir, state=os.path.join(scratch, "whole"))
    part = os.path.join(scratch, "stopped")
    spark.read.parquet(os.path.join(scratch, "whole", "fact_encounters")).limit(100).write.parquet(os.path.join(part, "fact_encounters"))
    assert diff(_rows(S.claim_feed_stream_upsert(spark, small_dir, state=part)), _rows(whole)) == ""
    stored = spark.read.parquet(os.path.join(part, "fact_current"))
    assert diff(_rows(stored.select(*whole.columns)), _rows(whole)) == ""


def test_history_is_read_in_doubling_steps(spark, small_dir, scratch):
    chunks = _landing(spark, small_dir, scratch, "encounters", 9)
    state = os.path.join(scratch, "state")
    _write_chunks(chunks, os.path.join(scratch, "encounters.parquet"), range(1, 10))
    got = S.monthly_encounters_streaming(spark, scratch, state=state)
    src = read_source_tables(spark, small_dir)
    assert diff(_rows(got), _rows(R.monthly_encounters_oltp(src["encounters"], src["providers"], src["specialties"]))) == ""
    revised = spark.read.parquet(os.path.join(state, "revisions")).orderBy("through").collect()
    assert [r.through for r in revised] == [0, 1, 3, 7, 8]


def test_stopped_revision_is_replaced(spark, small_dir, scratch):
    chunks = _landing(spark, small_dir, scratch, "encounters", 4)
    folder, state = os.path.join(scratch, "encounters.parquet"), os.path.join(scratch, "state")
    _write_chunks(chunks, folder, [1, 2])
    S.monthly_encounters_streaming(spark, scratch, state=state).collect()
    pairs = os.path.join(state, "revised", "pairs")
    # A revision that was stopped after writing its pairs, made up for the test: outputs without a record.
    spark.read.parquet(pairs).drop("batch_id").write.parquet(os.path.join(pairs, "batch_id=2"))
    _write_chunks(chunks, folder, [3, 4])
    got = S.monthly_encounters_streaming(spark, scratch, state=state)
    src = read_source_tables(spark, small_dir)
    assert diff(_rows(got), _rows(R.monthly_encounters_oltp(src["encounters"], src["providers"], src["specialties"]))) == ""


def test_flags_are_revised_in_doubling_steps(spark, small_dir, scratch):
    chunks = _landing(spark, small_dir, scratch, "encounters", 7, order_col="encounter_date")
    state = os.path.join(scratch, "state")
    _write_chunks(chunks, os.path.join(scratch, "encounters.parquet"), [7, 2, 5, 1, 6, 4, 3])
    got = S.readmission_flags_streaming(spark, scratch, state=state)
    assert diff(_rows(got), _rows(RA.readmission_flags_oltp(read_source_tables(spark, small_dir)["encounters"]))) == ""
    assert sorted(r.through for r in spark.read.parquet(os.path.join(state, "revisions")).collect()) == [0, 1, 3, 6]


def test_many_small_files_share_batches(spark, small_dir, scratch):
    chunks = _landing(spark, small_dir, scratch, "encounters", 40)
    state = os.path.join(scratch, "state")
    chunks.repartitionByRange(40, "_part").drop("_part").write.parquet(os.path.join(scratch, "encounters.parquet"))
    got = S.monthly_encounters_streaming(spark, scratch, state=state)
    src = read_source_tables(spark, small_dir)
    assert diff(_rows(got), _rows(R.monthly_encounters_oltp(src["encounters"], src["providers"], src["specialties"]))) == ""
    batches = spark.read.parquet(os.path.join(state, "arrivals")).select("batch_id").distinct().count()
    assert 1 < batches <= 16


def test_flags_of_many_small_files_take_few_batches(spark, small_dir, scratch):
    chunks = _landing(spark, small_dir, scratch, "encounters", 40, order_col="encounter_date")
    state = os.path.join(scratch, "state")
    chunks.repartitionByRange(40, "_part").drop("_part").write.parquet(os.path.join(scratch, "encounters.parquet"))
    got = S.readmission_flags_streaming(spark, scratch, state=state)
    assert diff(_rows(got), _rows(RA.readmission_flags_oltp(read_source_tables(spark, small_dir)["encounters"]))) == ""
    batches = spark.read.parquet(os.path.join(state, "arrivals")).select("batch_id").distinct().count()
    assert 1 < batches <= 16
