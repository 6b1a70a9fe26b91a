"""Session settings and the shared working folder of a job.

Jobs that write tables or keep streaming checkpoints place them under the
folder the cluster names in ``spark.checkpoint.dir``: that folder is shared by
all executors, so a lost executor or a restarted driver finds its state there.
Each run takes a fresh sub-folder, so runs never clear each other's files.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession

# Settings a job relies on: UTC for every time truncation, adaptive execution
# to coalesce small shuffles and split skewed join partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the session options the jobs expect (time zone, AQE, dynamic overwrite)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster, read from the session.

    Raises when neither ``spark.checkpoint.dir`` nor a SparkContext checkpoint
    folder is set: a machine-local fallback would lose state with its executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        found = spark.sparkContext.getCheckpointDir()
        if found:
            root = posixpath.dirname(found.rstrip("/"))
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder shared by all executors"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/logsluice/{job}/{uuid.uuid4().hex}"
