"""Running totals and look-backs within groups of any size."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.session import checkpoint_dir


def _running(rows: DataFrame, group: str, order: list[str], value: str, gather: Callable[[str], Column], join: Callable[[str, str], Column]) -> DataFrame:
    """Add ``before``: ``value`` gathered over the rows ahead in the same group.

    Rows are range-partitioned by group and order, so a group with a third of all
    rows spreads over a third of the partitions.  What each partition gathers for each
    group is small; running over those gives every partition its start, and rows are
    then gathered within partitions only.  Rows that tie on ``order`` are taken one
    after the other.
    """
    checkpoint_dir(rows.sparkSession)
    # The checkpoint fixes which rows each range holds; drawing the ranges again could move them.
    ranged = rows.repartitionByRange(group, *order).withColumn("range_id", F.spark_partition_id()).checkpoint()
    parts = ranged.groupBy(group, "range_id").agg(gather(value).alias("range_value"))
    ahead = Window.partitionBy(group).orderBy("range_id").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(F.col(group).alias("range_group"), F.col("range_id").alias("range_of"), gather("range_value").over(ahead).alias("range_start"))
    inside = Window.partitionBy(group, "range_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = ranged.withColumn("within", gather(value).over(inside))
    placed = placed.join(starts, placed[group].eqNullSafe(starts.range_group) & (placed.range_id == starts.range_of))
    return placed.withColumn("before", join("range_start", "within")).drop("range_id", "range_group", "range_of", "range_start", "within")


def running_totals(rows: DataFrame, group: str, order: list[str], value: str) -> DataFrame:
    """Add ``before``: the sum of ``value`` over the rows ahead in the same group, 0 for the first."""
    return _running(rows, group, order, value, F.sum, lambda start, within: F.coalesce(start, F.lit(0)) + F.coalesce(within, F.lit(0)))


def largest_ahead(rows: DataFrame, group: str, order: list[str], value: str) -> DataFrame:
    """Add ``before``: the largest ``value`` of the rows ahead in the same group, null if there is none."""
    return _running(rows, group, order, value, F.max, F.greatest)
