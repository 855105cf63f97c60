"""Readmission-rate rollups.

Every rollup aggregates with partial (map-side) aggregation, so a hot group
value costs one combined row per task before the shuffle, and rates are
computed from the final exact sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.flags import rate_pct

READMIT = "readmitted_30d_flag"


def with_rate(df: DataFrame, num: str = "readmissions_30d", den: str = "encounters",
              name: str = "readmission_rate_30d_pct") -> DataFrame:
    """Add ``name`` = 100 x num / den rounded half-up to 2 places (NULL when den is 0)."""
    return df.withColumn(name, rate_pct(F.col(num), F.col(den)))


def readmission_rates(df: DataFrame, keys: list, flag_col: str = READMIT) -> DataFrame:
    """``keys, encounters, readmissions_30d, readmission_rate_30d_pct`` per distinct key (NULL is a value)."""
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("encounters"),
        F.sum(flag_col).cast("long").alias("readmissions_30d"),
    )
    return with_rate(agg)


def conditional_rates(df: DataFrame, members: dict, name_cols,
                      flag_col: str = READMIT) -> DataFrame:
    """Rates for overlapping groups in one pass over ``df``.

    ``members`` maps a group name (a string, or a tuple matching the list
    ``name_cols``) to a per-row membership predicate.  One
    aggregation computes every group's count and readmissions as conditional
    sums, and only the one-row result is reshaped into one row per group, so
    rows are never multiplied by the number of groups.
    """
    names = list(members)
    sums = []
    for i, n in enumerate(names):
        member = F.coalesce(members[n], F.lit(False))
        sums.append(F.count_if(member).alias(f"n{i}"))
        sums.append(F.count_if(member & (F.col(flag_col) == 1)).alias(f"r{i}"))
    wide = df.agg(*sums)
    cols = [name_cols] if isinstance(name_cols, str) else list(name_cols)

    def labels(n):
        values = (n,) if isinstance(n, str) else tuple(n)
        return [F.lit(v).alias(c) for c, v in zip(cols, values)]

    long = wide.select(F.inline(F.array(*[
        F.struct(*labels(n), F.col(f"n{i}").alias("encounters"), F.col(f"r{i}").alias("readmissions_30d"))
        for i, n in enumerate(names)])))
    return with_rate(long)
