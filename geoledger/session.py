"""Where jobs write their states, derived from the Spark session.

Jobs that write new table states or cut lineage put their files under the
shared folder named by ``spark.checkpoint.dir``. On a cluster that setting names
a shared file system. Only a local-mode session without the setting gets a fresh
scratch folder, so tests and single-machine runs work unconfigured.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local runs only."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    local = tempfile.mkdtemp(prefix="geoledger-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/{job}/run-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame that several branches of a job read.

    The rows are written once to the shared checkpoint folder, so later steps
    neither recompute nor re-parse them, and a lost executor does not reach
    back past this point.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def at_once(action: Callable, items: list) -> list:
    """Run a Spark action for each item at the same time, so that small jobs share the cluster."""
    with ThreadPoolExecutor(max(1, len(items))) as pool:
        return list(pool.map(action, items))
