"""Reading source tables and storing results.

Sources are Parquet tables in one folder, one ``<name>.parquet`` each.
Stored tables are Parquet folders under a warehouse root, registered in the
session catalog so SQL users can query them by name.
"""

from __future__ import annotations

import hashlib
import re
import time
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from wardline.session import join_path, path_exists, warehouse_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``<folder>/<name>.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a model by name without storing rows (a session-scoped view)."""
    df.createOrReplaceTempView(name)
    return df


def source_key(source: str) -> str:
    """Stable short name for a source location, so that each source keeps its own state."""
    return hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]


def files_version(df: DataFrame) -> str:
    """Short name of the files that ``df`` reads, which changes when one is added, replaced or removed."""
    jvm, conf = df.sparkSession._jvm, df.sparkSession._jsc.hadoopConfiguration()
    found = []
    for name in sorted(df.inputFiles()):
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(name))
        status = path.getFileSystem(conf).getFileStatus(path)
        found.append(f"{name} {status.getLen()} {status.getModificationTime()}")
    return source_key("\n".join(found))


def register_table(spark: SparkSession, table: str, location: str) -> None:
    """Let SQL read the Parquet folder ``location`` as ``table``, a ``database.name``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {table.partition('.')[0]}")
    schema = spark.read.parquet(location).schema
    if spark.catalog.tableExists(table) and spark.table(table).schema != schema:
        spark.sql(f"DROP TABLE {table}")  # an external table: its files stay
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING parquet LOCATION '{location}'")
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
    spark.catalog.refreshTable(table)


OPEN_FILES = 8


@contextmanager
def open_files(spark: SparkSession, files: int = OPEN_FILES) -> Iterator[None]:
    """Let each task write up to ``files`` partitions of a table at once, so that it needn't sort its rows by partition."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, files)
    try:
        yield
    finally:
        spark.conf.set(name, before)


SPLIT_BYTES = 8 * 2**20
SHUFFLE_PARTITIONS = 1000


@contextmanager
def small_splits(spark: SparkSession, size: int = SPLIT_BYTES) -> Iterator[None]:
    """Let each task read about ``size`` bytes of files, or half as much after a shuffle, unless the session sets sizes of its own.

    Stored stays and shuffled ids take more than ten times their size in memory.  Use
    this where tasks sort or group all they read, so that their memory doesn't grow with
    the files, and where such tasks will read what is written.  Shuffles start with many
    partitions, as Spark merges small ones but doesn't split large ones.
    """
    partitions = max(SHUFFLE_PARTITIONS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    small = {
        "spark.sql.files.maxPartitionBytes": ("134217728b", size),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": ("67108864b", size // 2),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": (None, partitions),
    }
    before = {name: spark.conf.get(name, None) for name in small}
    changed = [name for name, (usual, _) in small.items() if before[name] in (None, usual)]
    for name in changed:
        spark.conf.set(name, small[name][1])
    try:
        yield
    finally:
        for name in changed:
            if before[name] is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, before[name])


class Warehouse:
    """Stored tables under ``<root>/<database>/<name>``, one folder for each version.

    ``root`` defaults to the session's warehouse directory, which on a cluster is
    shared storage.  A version counts once its write has finished, and readers take
    the newest.  Earlier versions stay, so results that still read them keep working
    and a write that fails changes nothing.  Remove old versions by age when no job
    can be reading them.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, database: str = "analytics"):
        self.spark = spark
        self.root = root or warehouse_dir(spark)
        self.database = database

    def path(self, name: str) -> str:
        return join_path(self.root, self.database, name)

    def replace(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Store ``df`` as the new version of table ``name`` and return that version."""
        version = self._new_version(name)
        writer = df.write.format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        with open_files(self.spark):
            writer.save(version)
        return self._publish(version, name)

    def replace_model(self, model: PipelineModel, name: str) -> None:
        """Store a fitted pipeline as the new version of model ``name``."""
        version = self._new_version(name)
        model.save(version)
        done = self.spark._jvm.org.apache.hadoop.fs.Path(join_path(version, "_SUCCESS"))
        done.getFileSystem(self.spark._jsc.hadoopConfiguration()).create(done).close()

    def model(self, name: str) -> PipelineModel | None:
        """The newest complete version of model ``name``, if there is one."""
        version = self._newest(name)
        return PipelineModel.load(version) if version else None

    def write_batch(self, df: DataFrame, name: str, batch_id: int, partition_by: list[str] | None = None) -> None:
        """Store one micro-batch in its own folder of a table that grows; a replay writes the same folder."""
        df.write.mode("overwrite").parquet(join_path(self.path(name), f"batch={batch_id}"), partitionBy=partition_by)

    def batches(self, name: str) -> list[int]:
        """Ids of the micro-batches stored by ``write_batch``."""
        if not path_exists(self.spark, self.path(name)):
            return []
        found = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name))
        found = found.getFileSystem(self.spark._jsc.hadoopConfiguration()).listStatus(found)
        return sorted(int(x.getPath().getName().removeprefix("batch=")) for x in found if x.getPath().getName().startswith("batch="))

    def exists(self, name: str) -> bool:
        """True when a complete version of table ``name`` is stored."""
        return self._newest(name) is not None

    def table(self, name: str) -> DataFrame:
        """Read the newest complete version and publish it under ``<database>_<name>`` for SQL users."""
        return self._publish(self.location(name), name)

    def location(self, name: str) -> str:
        """Folder of the newest complete version."""
        version = self._newest(name)
        if version is None:
            raise LookupError(f"no complete version of table {name} under {self.path(name)}")
        return version

    def register(self, name: str) -> None:
        """Let SQL read the newest version as ``<database>.<name>``, in every session that shares the catalog."""
        register_table(self.spark, f"{self.database}.{name}", self.location(name))

    def _new_version(self, name: str) -> str:
        return join_path(self.path(name), f"version-{time.time_ns():020d}-{uuid4().hex[:8]}")

    def _newest(self, name: str) -> str | None:
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name))
        files = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not files.exists(folder):
            return None
        versions = sorted(str(x.getPath().getName()) for x in files.listStatus(folder) if x.isDirectory())
        done = lambda version: files.exists(self.spark._jvm.org.apache.hadoop.fs.Path(join_path(self.path(name), version, "_SUCCESS")))
        return next((join_path(self.path(name), v) for v in reversed(versions) if v.startswith("version-") and done(v)), None)

    def _publish(self, version: str, name: str) -> DataFrame:
        df = self.spark.read.parquet(version)
        df.createOrReplaceTempView(re.sub(r"\W", "_", f"{self.database}_{name}"))
        return df
