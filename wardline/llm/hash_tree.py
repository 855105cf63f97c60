"""Assign documents to shards by a hierarchical weighted hash tree.

Shards hang in racks and racks in regions.  From the top, each level draws one
number per child from a hash of the key and the child's name, scales it by the
child's weight, and descends into the smallest.  A child wins in proportion to its
weight, and the draws of the others do not depend on it.  So when a weight
changes, keys move only into or out of that subtree.

Only built-in expressions are used; a key is placed without looking at any other.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.ranges import running_totals
from wardline.sources.tables import read_table


class Shard(NamedTuple):
    region: str
    rack: str
    shard: int
    weight: float = 1.0


BASE_SHARDS, RACK_SHARDS, REGION_RACKS = 24, 4, 3


def shard_tree(count: int) -> list[Shard]:
    """The tree of ``count`` equal shards.

    The first 24 stand in regions of three racks with four shards each.  Every
    later shard opens a region of its own, so it takes keys only into itself.
    """
    tree = []
    for shard in range(count):
        rack = shard // RACK_SHARDS
        own = shard >= BASE_SHARDS
        tree.append(Shard(f"single-{shard}" if own else f"region-{rack // REGION_RACKS}", f"rack-{shard}" if own else f"rack-{rack}", shard))
    return tree


def _draw(key: Column, name: str, weight: float) -> Column:
    """An exponential draw with rate ``weight``: the smallest of several wins in proportion to its weight."""
    uniform = (F.pmod(F.xxhash64(key, F.lit(name)), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))
    return -F.log(uniform) / F.lit(weight)


def _descend(key: Column, tree: list[Shard], level: int, path: str) -> Column:
    """The shard under ``path`` that the key's draws lead to."""
    children: dict[str, list[Shard]] = {}
    for leaf in tree:
        children.setdefault(str(leaf[level]), []).append(leaf)
    below = {name: F.lit(leaves[0].shard) if level == 2 else _descend(key, leaves, level + 1, f"{path}/{name}") for name, leaves in children.items()}
    if len(below) == 1:
        return next(iter(below.values()))
    draws = [F.struct(_draw(key, f"{path}/{name}", sum(x.weight for x in leaves)).alias("draw"), F.lit(k).alias("child")) for k, (name, leaves) in enumerate(children.items())]
    winner = F.array_min(F.array(*draws)).child
    return F.element_at(F.array(*below.values()), winner + 1)


def choose_shard(key: Column, tree: list[Shard]) -> Column:
    """The shard of a key; a null key is a key like any other."""
    return _descend(key, [x for x in tree if x.weight > 0], 0, "")


def shard_documents(docs: DataFrame, tree: list[Shard]) -> DataFrame:
    """Add ``shard`` to all columns of ``docs`` (doc_id, ...) without moving any row.

    The doc_id and the tree alone decide the shard, so rows that repeat a doc_id
    share one.  A column of ``docs`` named shard is replaced.
    """
    return docs.withColumn("shard", choose_shard(F.col("doc_id"), tree))


def number_slots(placed: DataFrame) -> DataFrame:
    """Add ``slot`` to ``placed`` (doc_id, shard, ...): each shard's rows numbered from 0 without gaps.

    Slots follow a hash of doc_id, so reading a shard by slot reads it shuffled.
    Rows that repeat a doc_id get slots of their own.  All columns are moved, so
    pass ids and facts, not texts.  Columns named slot, place or one are replaced.
    """
    rows = placed.drop("slot").withColumns({"place": F.xxhash64("doc_id", F.lit("slot")), "one": F.lit(1).cast("long")})
    return running_totals(rows, "shard", ["place", "doc_id"], "one").withColumnRenamed("before", "slot").drop("place", "one")


def shard_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document over 24 shards, and its shard once there is one more."""
    docs = read_table(spark, folder, "documents")
    text = F.coalesce("text", F.lit(""))
    facts = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = number_slots(shard_documents(facts, shard_tree(BASE_SHARDS)))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", choose_shard(F.col("doc_id"), shard_tree(BASE_SHARDS + 1)).alias("grown_shard"))
