"""Session settings the jobs rely on, and lineage cutting through the checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings every job needs: UTC times and adaptive execution (shuffle sizing, skew splits).  Feeds take about ten times
# their file size in memory; without that factor Spark broadcasts tables through the driver that are too large for it.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.sources.fileCompressionFactor": "10.0",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC and adaptive execution; safe to call repeatedly."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint folder) when the
    session names one.  Only a local session without one gets a fresh private
    folder, since a machine-local path is not visible to remote executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running fleet jobs on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="convoy-ckpt-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Reliable checkpoints live in the shared checkpoint folder, so a lost
    executor does not force recomputation of the whole upstream plan.
    """
    checkpoint_dir(df.sparkSession)
    # Persist first: writing a reliable checkpoint otherwise computes the plan a second time.
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
