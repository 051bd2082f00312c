"""Session settings and the shared work folder.

Every job runs with the session time zone pinned to UTC, because the date
filters compare calendar days of UTC timestamps.  Outputs that must outlive a
task (staging tables, daily batches, stream checkpoints, saved models) go under
the shared folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "notesift", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare_session(spark)
    return spark


def prepare_session(spark: SparkSession) -> None:
    """Pin the runtime settings the jobs depend on (safe to call repeatedly)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach.
    Only a local-mode session without the setting gets a fresh folder of its
    own, so that tests and laptops work without configuration.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="notesift-")
        spark.sparkContext.setCheckpointDir(local)
        return local
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job's outputs over the given inputs.

    The folder name depends on the input paths, so rerunning the job over the
    same inputs reuses (and replaces) its outputs, while different inputs never
    share a staging table, a batch folder or a stream checkpoint.
    """
    digest = hashlib.sha1("\n".join(os.path.abspath(p) if "://" not in p else p
                                    for p in inputs).encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/notesift/{job}/{digest}"
