"""Session helpers: building a session and finding the shared folder for intermediate data."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution for skew and partition sizing,
# UTC as the session zone, and no web UI.
DEFAULT_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "titlecat",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the package's defaults plus `conf`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate tables: the session's checkpoint directory.

    On a cluster this must be set (`spark.checkpoint.dir`) to a shared file system.
    Only a local-mode session without one gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder of the cluster"
        )
    root = tempfile.mkdtemp(prefix="titlecat-")
    sc.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared root for one run of one job."""
    return os.path.join(shared_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def landed(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back, so that its readers don't redo it."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
