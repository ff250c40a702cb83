"""Session settings and the shared work folder.

Jobs work in UTC and write their tables under the cluster's shared checkpoint
folder (``spark.checkpoint.dir``), so a lost executor never takes a layer with it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings every job relies on.

    UTC keeps day buckets stable; AQE re-plans joins from runtime sizes and splits
    skewed shuffle partitions; microsecond Parquet timestamps let date filters
    skip row groups.
    """
    conf = spark.conf
    conf.set("spark.sql.session.timeZone", "UTC")
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    On a local master with no folder configured, a fresh temporary folder is
    created and recorded in the session; on a cluster the setting is required.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder all executors share")
        path = tempfile.mkdtemp(prefix="engagelake-")
        spark.conf.set(CHECKPOINT_CONF, path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(path, "rdd"))
    return path


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, under the shared folder."""
    return os.path.join(shared_folder(spark), "engagelake", job, uuid.uuid4().hex[:12])
