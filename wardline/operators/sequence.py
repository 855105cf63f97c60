"""Skew-safe ordering of each entity's events.

Running counts and "previous event" lookups per entity are usually written as
a window partitioned by the entity.  When one entity (a placeholder patient
number, say) carries a large share of all rows, that window puts all of them
into one task.  Here the order key is cut into blocks that hold about equally
many events, wherever the keys lie: windows run per
(entity, block), per-block totals are carried across blocks by a second,
much smaller window per entity, and the two are joined on (entity, block).
No task ever holds more than one block of one entity.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_TARGET_BLOCKS = 4096


def block_bounds(events: DataFrame, order_col: str, target_blocks: int = DEFAULT_TARGET_BLOCKS) -> list[float]:
    """Order keys that cut the events into about ``target_blocks`` blocks of equal size."""
    shares = [k / target_blocks for k in range(1, target_blocks)]
    if not shares:
        return []
    key = F.col(order_col).cast("double")
    return sorted(set(events.agg(F.percentile_approx(key, shares, 10 * target_blocks)).first()[0] or []))


def in_blocks(events: DataFrame, order_col: str, bounds: list[float]) -> DataFrame:
    """Add ``_block``, which never decreases as the order key grows."""
    if not bounds:
        return events.withColumn("_block", F.lit(0.0))
    splits = [float("-inf"), *bounds, float("inf")]
    return Bucketizer(splits=splits, inputCol=order_col, outputCol="_block").transform(events)


def previous_events(events: DataFrame, entity: str, order_col: str, weight: str, value: str,
                    bounds: list[float]) -> DataFrame:
    """For distinct ``(entity, order_col)`` events with a ``weight`` and a ``value``:

    ``prior_weight`` = total weight of the entity's events with a smaller key;
    ``previous_key`` = the entity's largest smaller key (NULL if none);
    ``previous_value`` = ``value`` at that key.
    """
    blocked = in_blocks(events, order_col, bounds)
    in_block = Window.partitionBy(entity, "_block").orderBy(order_col)
    local = blocked.select(
        entity, "_block", order_col, value,
        F.coalesce(F.sum(weight).over(in_block.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).cast("long").alias("_local_prior"),
        F.lag(order_col).over(in_block).alias("_local_prev"),
        F.lag(value).over(in_block).alias("_local_prev_value"),
    )
    blocks = blocked.groupBy(entity, "_block").agg(
        F.sum(weight).alias("_block_weight"),
        F.max(F.struct(F.col(order_col).alias("k"), F.col(value).alias("v"))).alias("_block_last"))
    across = Window.partitionBy(entity).orderBy("_block")
    offsets = blocks.select(
        entity, "_block",
        F.coalesce(F.sum("_block_weight").over(across.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).cast("long").alias("_offset"),
        F.lag("_block_last").over(across).alias("_prev_block_last"),
    )
    joined = local.join(offsets, [entity, "_block"])
    has_local = F.col("_local_prev").isNotNull()
    return joined.select(
        entity, order_col,
        (F.col("_offset") + F.col("_local_prior")).alias("prior_weight"),
        F.when(has_local, F.col("_local_prev")).otherwise(F.col("_prev_block_last.k")).alias("previous_key"),
        F.when(has_local, F.col("_local_prev_value")).otherwise(F.col("_prev_block_last.v")).alias("previous_value"),
    )
