"""Session settings and the shared storage folder.

Jobs that store tables or cut lineage need a folder every executor can
reach.  On a cluster that is the folder named by ``spark.checkpoint.dir``;
it is read from the session and only filled in when a local session has
none (tests, laptops).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "trendhouse") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    UTC is the only time zone the data model knows; adaptive execution
    coalesces shuffle partitions and splits skewed join partitions.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    prepare_session(spark)
    return spark


def prepare_session(spark: SparkSession) -> None:
    """Pin the settings every job assumes on an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for stored tables and checkpoints.

    Reads ``spark.checkpoint.dir``.  Only a local-mode session without one
    gets a private temporary folder (registered as the checkpoint folder, so
    later ``checkpoint()`` calls work too); on a cluster the setting is
    required, because executors cannot see a folder on the driver machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder on storage shared by all executors")
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[app] = tempfile.mkdtemp(prefix="trendhouse-")
        spark.sparkContext.setCheckpointDir(os.path.join(_LOCAL_FALLBACK[app], "checkpoints"))
    return _LOCAL_FALLBACK[app]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_root(spark) + "/checkpoints")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared root for one job run."""
    return f"{shared_root(spark)}/trendhouse-runs/{label}-{uuid.uuid4().hex[:12]}"
