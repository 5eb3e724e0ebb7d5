"""Streaming jobs: each reads a table as a stream, processes all of it, and returns the maintained result.

Each job keeps its progress and per-batch outputs in a state folder (by
default a new one below the session's shared working folder).  Passing the
same ``state`` again resumes from the saved progress: batches already done
are not repeated and the result is unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.warehouse import stored_warehouse
from ..session import new_work_path
from ..sources.tables import read_source_tables
from .common import BatchStore, run_available, stream_table
from .processors import ClaimFeedStream, MonthlyEncountersStream, ProviderHistoryStream, ReadmissionStream


def _store(spark: SparkSession, state: str | None, name: str) -> BatchStore:
    return BatchStore(spark, state or new_work_path(spark, name))


def monthly_encounters_streaming(
    spark: SparkSession, location: str, state: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Monthly visits and distinct patients per specialty and type, maintained while visits stream in."""
    s = read_source_tables(spark, location)
    store = _store(spark, state, "monthly_encounters_stream")
    proc = MonthlyEncountersStream(store, s["providers"], s["specialties"])
    proc.setup()
    run_available(stream_table(spark, location, "encounters", max_files_per_trigger), proc, store.path("_arrivals_progress"))
    return proc.result()


def readmission_flags_streaming(
    spark: SparkSession, location: str, state: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """30-day readmission flags revised continuously as visits, including late ones, arrive."""
    store = _store(spark, state, "readmission_stream")
    proc = ReadmissionStream(store)
    proc.setup()
    run_available(stream_table(spark, location, "encounters", max_files_per_trigger), proc, store.path("_arrivals_progress"))
    return proc.result()


def provider_dimension_stream(
    spark: SparkSession, location: str, state: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Versioned provider dimension maintained from a stream of provider change images."""
    s = read_source_tables(spark, location)
    store = _store(spark, state, "provider_history_stream")
    proc = ProviderHistoryStream(store, s["providers"])
    proc.setup()
    run_available(stream_table(spark, location, "provider_updates", max_files_per_trigger), proc, store.path("_arrivals_progress"))
    dimension = proc.result()
    dimension.write.mode("overwrite").parquet(store.path("dim_provider"))
    return spark.read.schema(dimension.schema).parquet(store.path("dim_provider"))


def claim_feed_stream_upsert(
    spark: SparkSession, location: str, state: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Claim totals of the stored fact kept current from the streamed claim feed.

    The fact of a full load is stored once in the state folder.  The stream
    maintains its claim measures, and each run ends by writing the fact with
    the current ones to ``fact_current``.
    """
    s = read_source_tables(spark, location)
    store = _store(spark, state, "claim_feed_stream")
    fact_path = store.path("fact_encounters")
    store.once("fact_stored", lambda: stored_warehouse(spark, location)["fact_encounters"].write.mode("overwrite").parquet(fact_path))
    proc = ClaimFeedStream(store, spark.read.parquet(fact_path), s["billing"])
    proc.setup()
    run_available(stream_table(spark, location, "claim_feed", max_files_per_trigger), proc, store.path("_arrivals_progress"))
    current_path = store.path("fact_current")
    proc.current_fact().write.mode("overwrite").parquet(current_path)
    return spark.read.parquet(current_path).select(
        "encounter_id", F.col("claim_count").cast("int"), "total_claim_amount", "total_allowed_amount"
    )
