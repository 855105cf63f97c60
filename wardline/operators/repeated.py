"""Tell rows whose key occurs once, or not in another table, from rows whose key may occur again.

Most keys of a delivered table occur once, and such rows need no comparison with others.
Only keys are counted, so whole rows are moved between tasks just where a key may repeat.
Repeated keys are remembered as bits of a table of fixed size.  A key that shares its bit
with a repeated one counts as repeated too, so callers must treat it like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_BITS = 19  # 2**19 words of 64 bits


def split_repeated(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """(rows whose ``key`` is NULL or occurs once, all other rows); a few of the others may occur once, too."""
    repeated = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > 1)
    return _split(rows, repeated, key)


def without_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` is not among those of ``keys``.  Only the few that may be among them are moved to find out."""
    clear, doubtful = _split(rows, keys.where(F.col(key).isNotNull()), key)
    return clear.unionByName(doubtful.join(keys.select(key), key, "left_anti"))


def _split(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """(rows that share no bit with ``keys``, all other rows)."""
    place = F.xxhash64(key)
    word, bit = F.shiftrightunsigned(place, 64 - WORD_BITS), place.bitwiseAND(F.lit(63)).cast("int")
    bits = keys.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits"))
    marked = rows.withColumn("_word", word).join(F.broadcast(bits), "_word", "left")
    among = F.col(key).isNotNull() & (F.coalesce(F.getbit("_bits", bit), F.lit(0)) == 1)
    return marked.where(~among).select(rows.columns), marked.where(among).select(rows.columns)
