"""Declarative data-quality checks evaluated as Spark aggregations.

A check passes when it finds nothing.  ``unique`` finds each non-NULL value
occurring on more than one row; ``not_null`` finds NULL rows;
``accepted_values`` finds each non-NULL value outside a list (NULL passes).
All not-null and accepted-value checks of one relation run in a single scan:
each row emits only its offending cells, which are counted with partial
aggregation.  Each unique check is one aggregation on its column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNIQUE, NOT_NULL, ACCEPTED = "unique", "not_null", "accepted_values"

FAILURE_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("column_name", T.StringType(), False),
    T.StructField("check_name", T.StringType(), False),
    T.StructField("value", T.StringType(), True),
    T.StructField("n", T.LongType(), False),
])


@dataclass(frozen=True)
class Check:
    table_name: str
    column_name: str
    check_name: str
    accepted: tuple = ()


def _as_text(c):
    return c.cast("string")


def offending_values(df: DataFrame, checks: list[Check]) -> DataFrame:
    """``(table_name, column_name, check_name, value, n)`` for every failing value of ``checks`` on ``df``.

    Not-null failures give one row with a NULL value and the NULL row count.
    """
    parts = []
    scan_checks = [c for c in checks if c.check_name in (NOT_NULL, ACCEPTED)]
    if scan_checks:
        cells, conds = [], []
        for ch in scan_checks:
            col = F.col(ch.column_name)
            if ch.check_name == NOT_NULL:
                cond, value = col.isNull(), F.lit(None).cast("string")
            else:
                cond, value = col.isNotNull() & ~col.isin(*ch.accepted), _as_text(col)
            conds.append(cond)
            cells.append(F.when(cond, F.struct(
                F.lit(ch.table_name).alias("table_name"), F.lit(ch.column_name).alias("column_name"),
                F.lit(ch.check_name).alias("check_name"), value.alias("value"))))
        # Rows that pass every check (nearly all) are dropped by a generated-code filter before
        # any offending cell is materialized.
        any_failure = conds[0]
        for c in conds[1:]:
            any_failure = any_failure | c
        found = (df.where(any_failure)
                 .select(F.explode(F.array_compact(F.array(*cells))).alias("f")).select("f.*"))
        parts.append(found.groupBy("table_name", "column_name", "check_name", "value")
                     .agg(F.count(F.lit(1)).alias("n")))
    for ch in checks:
        if ch.check_name != UNIQUE:
            continue
        col = F.col(ch.column_name)
        dupes = (df.where(col.isNotNull()).groupBy(col.alias("_v")).agg(F.count(F.lit(1)).alias("n"))
                 .where(F.col("n") > 1))
        parts.append(dupes.select(
            F.lit(ch.table_name).alias("table_name"), F.lit(ch.column_name).alias("column_name"),
            F.lit(ch.check_name).alias("check_name"), _as_text(F.col("_v")).alias("value"), "n"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_list(spark: SparkSession, checks: list[Check]) -> DataFrame:
    """The declared checks as a small local relation."""
    return spark.createDataFrame([(c.table_name, c.column_name, c.check_name) for c in checks],
                                 "table_name string, column_name string, check_name string")


def summarize(checks_df: DataFrame, failures: DataFrame) -> DataFrame:
    """One row per declared check: failures (distinct values, or NULL rows for not_null) and passed."""
    counted = failures.groupBy("table_name", "column_name", "check_name").agg(
        F.when(F.first("check_name") == NOT_NULL, F.sum("n")).otherwise(F.count(F.lit(1))).alias("failures"))
    joined = checks_df.join(counted, ["table_name", "column_name", "check_name"], "left")
    failures_col = F.coalesce(F.col("failures"), F.lit(0)).cast("long")
    return joined.select("table_name", "column_name", "check_name",
                         failures_col.alias("failures"), (failures_col == 0).alias("passed"))
