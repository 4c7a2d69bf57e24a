"""Spark session settings and the shared working folder.

The jobs are plain DataFrame plans; these settings only let Spark adapt them
at run time: adaptive query execution coalesces small shuffle partitions,
turns a join into a broadcast join when a side proves small at run time, and
splits skewed shuffle partitions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job benefits from, whatever the cluster size.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Dates are calendar dates; a fixed zone keeps timestamps out of it.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Checkpoint files are removed once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    app_name: str = "pluvia",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or get) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir``; a job that needs to cut lineage or
    stage a table writes below it, so every executor can read it back.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the shared folder for one run's files."""
    return f"{shared_dir(spark)}/pluvia-{label}-{uuid.uuid4().hex[:12]}"


def checkpoint_reliably(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    For a result that several later plans read: they read the checkpoint
    instead of recomputing it, and a lost executor costs no recomputation
    from the source.  Uses the session's ``spark.checkpoint.dir``.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark))
    return df.checkpoint(eager=True)
