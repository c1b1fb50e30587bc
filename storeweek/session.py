"""Session settings and the shared scratch location for written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, ANSI casts, adaptive execution
# with skew-join splitting and partition coalescing, and joins that leave rows in
# place which already lie together by a part of the join's key.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings the jobs depend on (idempotent)."""
    for k, v in SESSION_CONF.items():
        spark.conf.set(k, v)
    return spark


def build_session(master: str | None = None, app_name: str = "storeweek") -> SparkSession:
    """A session for command-line runs; on a cluster ``master`` stays unset."""
    b = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        b = b.master(master)
    for k, v in SESSION_CONF.items():
        b = b.config(k, v)
    return b.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session that
    has none gets a fresh folder of its own, so a cluster job never writes to
    a machine-local path.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running warehouse jobs")
    root = tempfile.mkdtemp(prefix="storeweek-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the scratch root for one job run."""
    return f"{scratch_root(spark)}/storeweek-{name}-{uuid.uuid4().hex[:12]}"
