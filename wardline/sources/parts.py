"""A stored table cut by ranges of its id, of which a merge rewrites only the parts that it touches.

Ids grow with time, so what arrives together mostly falls into the newest parts.  A part
spans a fixed range of ids, chosen at the first merge so that it holds about
``rows_per_part`` rows.  Each merge writes the touched parts to a new folder and then
lists the current folder of every part in a small table of its own.  That list counts
once it is complete, so a merge that fails changes nothing, and readers see all of a
merge or none.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.session import join_path
from wardline.sources.tables import Warehouse

ROWS_PER_PART = 1_000_000
ROWS_PER_TASK = 250_000


def _listed(warehouse: Warehouse, name: str) -> tuple[dict[int, str], int | None]:
    """The folder of each part, and the ids that a part spans."""
    if not warehouse.exists(f"{name}/parts"):
        return {}, None
    rows = warehouse.table(f"{name}/parts").collect()
    return {r.part: r.folder for r in rows}, max((r.span for r in rows), default=None)


def read_parts(warehouse: Warehouse, name: str) -> DataFrame:
    """The whole table as its last merge left it."""
    folders, _ = _listed(warehouse, name)
    if not folders:
        raise LookupError(f"no part of table {name} is stored under {warehouse.path(name)}")
    return warehouse.spark.read.parquet(*folders.values())


def merge_parts(warehouse: Warehouse, incoming: DataFrame, name: str, key: str, resolve: Callable[[DataFrame], DataFrame],
                rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """Merge ``incoming`` into table ``name`` and return the whole table.

    ``resolve`` leaves one row for each ``key``, a whole number, of the stored and incoming
    rows of a part.  Rows without a key are left out.  If nothing was ever stored and
    nothing comes in, the result is empty.
    """
    spark, columns = warehouse.spark, incoming.columns
    incoming = incoming.where(F.col(key).isNotNull())
    folders, span = _listed(warehouse, name)
    if span is None:
        low, high, rows = incoming.agg(F.min(key), F.max(key), F.count("*")).first()
        span = max(1, (high - low + 1) * rows_per_part // rows) if rows else 1
    part = F.floor((F.col(key) - F.pmod(F.col(key), F.lit(span))) / F.lit(span)).alias("part")
    arrived = {r.part: r.rows for r in incoming.groupBy(part).agg(F.count("*").alias("rows")).collect()}
    touched = list(arrived)
    if not touched:
        return read_parts(warehouse, name) if folders else incoming.limit(0)
    stored = [folders[p] for p in touched if p in folders]
    if stored:
        incoming = spark.read.parquet(*stored).select(columns).unionByName(incoming)
    # Ranges of equal size, so that a part with more rows than others is written by more tasks.
    tasks = 1 + (sum(arrived.values()) + len(stored) * rows_per_part) // ROWS_PER_TASK
    merged = resolve(incoming).withColumn("part", part).repartitionByRange(tasks, key)
    warehouse.replace(merged, f"{name}/rows", partition_by=["part"])
    place = warehouse.location(f"{name}/rows")
    folders |= {p: join_path(place, f"part={p}") for p in touched}
    listed = spark.createDataFrame([(p, folder, span) for p, folder in folders.items()], "part long, folder string, span long")
    warehouse.replace(listed.coalesce(1), f"{name}/parts")
    return spark.read.parquet(*folders.values())
