"""Session helpers: where jobs may write intermediate and output tables.

Jobs that need a durable folder (checkpoints, materialized tables) use the
shared folder the cluster names in ``spark.checkpoint.dir``. Only a local
session may leave it unset; a private folder is then created and registered as
the checkpoint folder.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up if a local session has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="moneytrail-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def job_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """A stable folder for one job's tables over one input folder.

    Re-running the job over the same input writes to the same folder, so a
    rerun replaces its earlier tables instead of piling up copies.
    """
    tag = hashlib.md5(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/moneytrail/{job}/{tag}"


def unique_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job (streams that must start from nothing)."""
    import uuid

    return f"{checkpoint_root(spark)}/moneytrail/{job}/{uuid.uuid4().hex}"
