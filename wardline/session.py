"""Session construction and the storage locations a job writes to.

Stored tables go under the session's warehouse directory and lineage cuts and
stream progress go under ``spark.checkpoint.dir``; both are read from the
session so that on a cluster they point at shared storage.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI casts fail loudly on malformed numbers,
# timestamps are read as stored, and adaptive execution re-plans joins and
# shuffle partition counts from runtime statistics (including skew splits).
BASE_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "wardline", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**BASE_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, or one beside the stored tables if unset."""
    path = spark.conf.get("spark.checkpoint.dir", None) or join_path(warehouse_dir(spark), "_checkpoints")
    spark.sparkContext.setCheckpointDir(path)
    return path


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder for stored tables: the session's warehouse directory."""
    return spark.conf.get("spark.sql.warehouse.dir")


def join_path(root: str, *parts: str) -> str:
    """Join path parts onto a root that may be a URI such as ``file:/x`` or ``s3a://b/x``."""
    return "/".join([root.rstrip("/")] + [p.strip("/") for p in parts])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on whichever file system ``path`` names."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)
