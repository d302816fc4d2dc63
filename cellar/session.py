"""Session helpers: where to cut lineage and where scratch tables live.

On a cluster the library never picks a machine-local folder. It reads the
shared folder the cluster names in ``spark.checkpoint.dir`` (or the one set
on the SparkContext) and fails clearly when none is configured. Only a
``local[...]`` session without a setting gets a temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


class NoCheckpointDir(RuntimeError):
    pass


def checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        # A single-machine session has no shared folder to name; its own
        # temporary folder is reachable by every (local) executor.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cellar-checkpoints-"))
        return sc.getCheckpointDir()
    raise NoCheckpointDir(
        "set spark.checkpoint.dir to a folder every executor can reach; "
        "it holds materialised intermediate results and scratch warehouses")


def materialize(df: DataFrame) -> DataFrame:
    """Evaluate ``df`` once into Parquet under the shared checkpoint folder and read it back.

    Used where a plan must not be re-evaluated with different results, such as
    sampled range boundaries behind key numbering. The copy survives executor
    loss, unlike a local checkpoint, and is written in one columnar pass
    (``Dataset.checkpoint`` would compute the plan twice and serialise rows
    one by one).
    """
    spark = df.sparkSession
    path = scratch_path(spark, "materialized")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder name under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/cellar-{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def unsorted_partitions(spark: SparkSession, at_once: int = 64):
    """Writes started inside keep files of up to ``at_once`` partitions open in a task.

    Otherwise each task sorts its rows by partition first, and large ones spill all they read.
    """
    key = "spark.sql.maxConcurrentOutputFileWriters"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(at_once))
    try:
        yield
    finally:
        spark.conf.set(key, previous)
