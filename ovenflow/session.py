"""Session-level helpers: the shared work folder and run-scoped output paths.

Jobs that write tables (feature tables, quarantine tables, saved models,
stream sinks and checkpoints) place them under the folder the cluster names
in ``spark.checkpoint.dir``.  On a cluster that folder is shared storage, so
any executor can read what another wrote and a job can be resumed after an
executor is lost.  Only a local session without the setting gets a fresh
temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_dir(spark: SparkSession) -> str:
    """Return the shared work folder, registering it as the checkpoint folder.

    The folder comes from ``spark.checkpoint.dir``.  When that is unset and the
    session runs in local mode, a new temporary folder is created and found again
    by later calls; on a cluster an unset value is an error, because a
    machine-local folder is invisible to the other executors.
    """
    sc = spark.sparkContext
    base = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a shared folder; jobs write tables and checkpoints there"
            )
        if sc.getCheckpointDir() is not None:  # set by an earlier call
            return os.path.dirname(os.path.dirname(sc.getCheckpointDir().rstrip("/")))
        base = tempfile.mkdtemp(prefix="ovenflow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(base, "rdd-checkpoints"))
    return base


def run_path(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared work folder."""
    return os.path.join(work_dir(spark), "runs", f"{job}-{uuid.uuid4().hex[:12]}")
