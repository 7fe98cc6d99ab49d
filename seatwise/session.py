"""Session settings and the shared work folder.

Jobs that write tables (reports, incremental tables, stream state) write
under one root folder.  On a cluster that root must be shared storage, so it
is taken from the session: ``spark.seatwise.output.dir`` when set, else a
folder inside ``spark.checkpoint.dir``.  Only a local-mode session without
either setting gets a fresh private folder, which is safe because a local
session runs on one machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "spark.seatwise.output.dir"
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Settings the report relies on; applied by ``configure``.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on (AQE, dynamic overwrite)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, setting a private one only in local mode."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster"
            )
        configured = tempfile.mkdtemp(prefix="seatwise-checkpoint-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Root folder for tables written by jobs."""
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    base = spark.conf.get(CHECKPOINT_DIR_KEY, None) or ensure_checkpoint_dir(spark)
    return base.rstrip("/") + "/seatwise-output"


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the output root for one run of a job."""
    return f"{output_root(spark)}/{purpose}/{uuid.uuid4().hex}"
