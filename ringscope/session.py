"""Session construction and the shared working folder.

Every job that cuts lineage or publishes a table writes below the folder named
by ``spark.checkpoint.dir``. On a cluster that setting must point at shared
storage; it is read from the session and never replaced. Only a local-mode
session without the setting gets a fresh private folder, so that tests and
single-machine runs work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the library's plans are tuned for. Adaptive execution coalesces the
# small shuffle partitions of the report queries and splits skewed join
# partitions (the national hub warehouse, a bank account shared by many
# sellers) at run time.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Iterative graph jobs write one checkpoint per step; let Spark delete
    # the files of steps that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def create_session(master: str | None = None, app_name: str = "ringscope",
                   conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the library's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, making sure checkpoint() can use it.

    The folder comes from ``spark.checkpoint.dir`` or an already configured
    SparkContext checkpoint directory. A local-mode session with neither gets
    a new private folder; any other session without one is an error, because a
    machine-local folder is not visible to executors on other hosts.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "(HDFS, S3, ...) visible to every executor")
        configured = tempfile.mkdtemp(prefix="ringscope-")
    sc.setCheckpointDir(configured)
    # setCheckpointDir adds a per-application subfolder; use what Spark made.
    return (sc.getCheckpointDir() or configured).rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared checkpoint root, unique to this call."""
    base = checkpoint_root(spark)
    return "/".join([base, "ringscope", *parts, uuid.uuid4().hex[:12]])


def warehouse_dir(spark: SparkSession) -> str:
    """Root of the tables the library publishes.

    ``spark.ringscope.warehouse`` names it explicitly; otherwise it is a
    fixed folder under the shared checkpoint root, so that successive jobs of
    one application replace each other's versions.
    """
    configured = spark.conf.get("spark.ringscope.warehouse", None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark) + "/ringscope-tables"
