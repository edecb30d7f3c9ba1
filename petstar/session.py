"""Session settings the job relies on, and where a run keeps its tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

JOB_CONF = {
    # Calendar dates of arrival times are UTC dates.
    "spark.sql.session.timeZone": "UTC",
    # Runtime re-planning: broadcast small join sides by measured size,
    # coalesce small shuffle partitions, split skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app: str = "petstar", master: str | None = None, extra: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**JOB_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


class NoSharedFolder(RuntimeError):
    pass


def shared_folder(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir`` (as set on
    the session or its context)."""
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            spark.sparkContext.setCheckpointDir(folder)
            folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise NoSharedFolder("set spark.checkpoint.dir to a folder shared by the cluster")
    return folder


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's tables under the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/petstar-runs/{label}-{uuid.uuid4().hex[:12]}"
