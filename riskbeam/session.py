"""Session settings shared by every job.

All times in the data are UTC, so jobs pin the session time zone. Jobs that
write intermediate tables put them under the cluster's shared checkpoint
folder (``spark.checkpoint.dir``), never under a machine-local path.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; dates and hours are UTC in every job."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by the session.

    On a cluster this must be set (for example to a distributed file system
    path) so that every executor and a restarted driver see the same files.
    Only a local-mode session without the setting gets a fresh folder of its
    own, which is then recorded in the session.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        configured = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder shared by the cluster before running jobs that write tables"
        )
    configured = tempfile.mkdtemp(prefix="riskbeam-")
    spark.conf.set(CHECKPOINT_CONF, configured)
    spark.sparkContext.setCheckpointDir(configured)
    return configured


def job_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of one job under the shared checkpoint folder."""
    run = run_id or uuid.uuid4().hex[:12]
    return os.path.join(shared_dir(spark), "riskbeam", job, run)


def materialize(spark: SparkSession, frame):
    """Cut a frame's lineage by checkpointing it to the shared folder.

    Used before iterative or repeated use (model fits, several reports over
    one Gold table), so a lost executor recomputes from the checkpoint rather
    than from the raw feed.
    """
    shared_dir(spark)
    return frame.checkpoint(eager=True)
