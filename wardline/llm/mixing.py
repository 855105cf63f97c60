"""Mix sources to target weights by exact word budgets.

Each source gets a budget of words from its weight.  Its documents are put in the
order of a hash of their id, which is a random but repeatable order, and a
distributed running sum of their sizes says where the budget ends.  A budget larger
than the source reads it whole several times and ends within the last reading.

Only built-in expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.ranges import running_totals
from wardline.session import checkpoint_dir
from wardline.sources.tables import read_table

WEIGHTS = (5, 2, 1)
MOST_READINGS = 3


def count_words(text: str) -> Column:
    """Number of runs of characters other than ASCII whitespace; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def weigh_in_turn(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Give the sources, in code point order with null last, the weights in turn: source, weight."""
    keys = sources.select("source").distinct().select("source", F.col("source").isNull().alias("unnamed"), F.lit(1).alias("one"), F.lit(0).alias("all"))
    ranked = running_totals(keys, "all", ["unnamed", "source"], "one")
    turns = F.array(*(F.lit(float(w)) for w in weights))
    return ranked.select("source", F.element_at(turns, (F.col("before") % len(weights) + 1).cast("int")).alias("weight"))


def source_budgets(sizes: DataFrame, weights: DataFrame, most_readings: int = MOST_READINGS) -> DataFrame:
    """Share the words of all sources (source, source_size) by weight: adds weight and target.

    No target passes ``most_readings`` times its source.  What such a source cannot
    take is shared again among the others by weight, until none is above.  Only the
    share of one unit of weight returns to the driver in each turn.
    """
    limit = F.lit(most_readings) * F.col("source_size")
    rows = sizes.join(weights.withColumnRenamed("source", "weighed"), F.col("source").eqNullSafe(F.col("weighed"))).drop("weighed").checkpoint()
    unit, capped = 0.0, -1
    while True:
        above = limit <= F.col("weight") * unit
        total = rows.agg(
            F.sum("source_size").alias("words"), F.sum(above.cast("int")).alias("capped"),
            F.sum(F.when(above, limit)).alias("taken"), F.sum(F.when(~above, F.col("weight"))).alias("weight")).first()
        if total.capped == capped or not total.weight:
            return rows.withColumn("target", F.least(limit.cast("double"), F.col("weight") * unit))
        unit, capped = (total.words - (total.taken or 0)) / total.weight, total.capped


def mix_documents(docs: DataFrame, weights: DataFrame | None = None, most_readings: int = MOST_READINGS) -> DataFrame:
    """How often and how far the mix reads each row of ``docs`` (doc_id, source, size in words).

    Returns doc_id, source, size, source_size, target (of its source), readings (how
    often the document is started) and taken (words read, repeats counted).  Taken
    words add up to each source's target, rounded to whole words.  Null sources form
    one source.  Rows without words are read as often as their neighbours.  Rows that
    repeat a doc_id count as documents of their own.  ``weights`` has source and
    weight; without it, sources weigh 5, 2 and 1 in turn.  An empty table gives an
    empty result.
    """
    checkpoint_dir(docs.sparkSession)
    rows = docs.select("doc_id", "source", "size", F.xxhash64("doc_id", F.lit("mix")).alias("place")).checkpoint()
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    budgets = source_budgets(sizes, weights if weights is not None else weigh_in_turn(sizes), most_readings)
    budgets = budgets.select(F.col("source").alias("budget_of"), "source_size", "target", F.round("target").cast("long").alias("words"))
    placed = running_totals(rows, "source", ["place", "doc_id", "size"], "size")
    placed = placed.join(budgets, F.col("source").eqNullSafe(F.col("budget_of")))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("words") / F.greatest("source_size", F.lit(1)))).otherwise(1).cast("long")
    left = F.col("words") - whole * F.col("source_size") - F.col("before")
    return placed.select(
        "doc_id", "source", "size", "source_size", "target",
        (whole + (left > 0).cast("long")).alias("readings"),
        (whole * F.col("size") + F.greatest(F.lit(0), F.least(left, "size"))).alias("taken"))


def mix_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", count_words("text").alias("size"))
    return mix_documents(docs).select("doc_id", "size", "source_size", "target", "taken", "readings", "source")
