"""Session helpers: a configured local session for tools and tests, and the
shared work folder that jobs write their outputs and checkpoints to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Session settings every job relies on. Timestamps are UTC instants and
#: adaptive execution re-plans joins, partition counts and skewed partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}

#: Session setting naming a shared folder for this library's outputs.
WORK_DIR_CONF = "spark.quire.workDir"


def build_session(master: str = "local[8]", app_name: str = "quire",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster.

    It is read from ``spark.checkpoint.dir`` or the context's checkpoint dir.
    Only a local session without one gets a fresh folder of its own; on a
    cluster a missing setting is an error, since a machine-local folder would
    not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and _is_local(spark):
        configured = tempfile.mkdtemp(prefix="quire-ckpt-")
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession) -> str:
    """Root folder for job outputs (stores, exports, stream checkpoints).

    ``spark.quire.workDir`` wins; otherwise a ``quire-work`` folder beside the
    checkpoint folder is used.
    """
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = checkpoint_dir(spark)
    return base.rstrip("/") + "/quire-work"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique sub-folder of the work folder for one run of a job."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
