"""Spark session settings and the shared working folder for materialised steps."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(master: str | None = None, app_name: str = "carestar", **conf: str) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs are written for.

    Timestamps are without zone and the session zone is pinned to UTC, so
    calendar dates do not move with the machine's zone.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    This is the folder the cluster names in ``spark.checkpoint.dir``.
    Streaming progress, per-batch outputs and materialised intermediate steps
    live below it, so they survive the loss of any executor.  A session in one
    local process may leave it unset and gets a new temporary folder; on a
    cluster that would lose data, so there it is an error.
    """
    location = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not location:
        master = spark.sparkContext.master
        if not (master == "local" or master.startswith("local[")):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
        location = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(location)
    return location.rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared working folder, unique to this run."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def run_concurrently(tasks: list, max_workers: int = 4) -> list:
    """Run independent Spark actions from driver threads so small jobs share the cluster.

    Each task is a function without arguments.  Results come back in task
    order; the first failure is raised after all tasks have finished.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [pool.submit(task) for task in tasks]
        return [f.result() for f in futures]
