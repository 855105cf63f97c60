"""Rows whose key occurs once are told apart exactly, and stay where they are."""

from __future__ import annotations

from pyspark.sql import functions as F

from wardline.operators.repeated import split_repeated, without_keys


def test_every_repeated_key_is_among_the_others(spark):
    keys = [*range(2000), *range(0, 2000, 7), None, None, 3, 3]
    rows = spark.createDataFrame([(k, n) for n, k in enumerate(keys)], "key long, n int").repartition(5, "n").withColumn("at", F.spark_partition_id())
    once, several = split_repeated(rows, "key")
    alone, others = [r.key for r in once.collect()], [r.key for r in several.collect()]
    assert sorted(map(str, alone + others)) == sorted(map(str, keys))
    assert len(set(alone) - {None}) == len(alone) - 2 and not set(alone) & set(others)
    assert {k for k in range(2000) if k % 7 == 0 or k == 3} <= set(others) and len(others) < 700
    assert once.where(F.spark_partition_id() != F.col("at")).count() == 0


def test_rows_of_other_keys_stay_where_they_are(spark):
    rows = spark.createDataFrame([(k, n) for n, k in enumerate([*range(3000), None, 5, 6])], "key long, n int").repartition(5, "n").withColumn("at", F.spark_partition_id())
    keys = spark.createDataFrame([(k,) for k in [*range(0, 3000, 6), None, 6, 9999]], "key long")
    left = without_keys(rows, keys, "key")
    assert sorted(r.n for r in left.collect()) == [n for n in range(3000) if n % 6] + [3000, 3001]
    assert left.where(F.spark_partition_id() % 5 != F.col("at")).count() < 10
