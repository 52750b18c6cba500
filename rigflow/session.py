"""Session settings and the shared work folder for jobs that write.

Jobs that write tables (CSV exports, quarantine tables, streaming sinks and their
checkpoints) write under the folder named by ``spark.checkpoint.dir``. On a cluster
that folder must be shared storage, so it is read from the session and never
invented. Only a local-mode session without the setting gets a fresh temporary
folder, which is what tests and single-machine runs need.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a rigflow job expects; none of them changes results, only the plan.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "rigflow",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or get a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or a directory set through
    ``SparkContext.setCheckpointDir``). A local session without one gets a fresh
    temporary folder; a cluster session without one is an error, because a
    machine-local folder would lose data when an executor goes away.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a shared folder (HDFS, S3, ...) before running "
            "jobs that write tables or checkpoints.")
    folder = tempfile.mkdtemp(prefix="rigflow-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of ``job`` under the shared folder."""
    base = shared_dir(spark)
    return f"{base}/rigflow/{job}/{uuid.uuid4().hex}"


def table_path(data_dir: str, name: str) -> str:
    """Path of a Parquet table called ``name`` inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")
