"""Loading and profiling delivered extracts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.functions.nulls import NULL_TOKENS, is_missing
from wardline.plans import sqltext as _q
from wardline.plans.staging import extract
from wardline.sources.csv_lines import load_encounter_csv
from wardline.sources.schema import EXTRACT_COLUMNS
from wardline.sources.tables import Warehouse, read_table


def missing_cell(df: DataFrame, name: str, tokens=NULL_TOKENS):
    """True when a cell is NULL or, in a text column, exactly a null token."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, T.StringType):
        return is_missing(c, tokens)
    return c.isNull()


def extract_load_profile(raw: DataFrame, tokens=NULL_TOKENS) -> DataFrame:
    """One row: rows, columns and missing cells over the whole extract (one scan)."""
    per_column = [F.count_if(missing_cell(raw, n, tokens)) for n in raw.columns]
    total = reduce(lambda a, b: a + b, per_column)
    return raw.agg(F.count(F.lit(1)).alias("rows"), total.cast("long").alias("missing_cells")).select(
        "rows", F.lit(len(raw.columns)).cast("int").alias("columns"), "missing_cells")


def extract_load_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return extract_load_profile(extract(spark, folder))


def load_encounter_csv_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the pending extract files into ``raw.raw_encounters`` and return the per-file profile."""
    lines = read_table(spark, folder, "extract_csv_lines")
    return load_encounter_csv(lines, Warehouse(spark, database="raw"))


# Reference SQL: the extract profile.
EXTRACT_LOAD_PROFILE_SQL = "select count(*) as rows, 51 as columns, cast(" + " + ".join(
    f"count(*) filter (where {_q.missing(n)})" if n in _q.TEXT_ATTRIBUTES else f"count(*) filter (where {n} is null)"
    for n in EXTRACT_COLUMNS) + " as bigint) as missing_cells from encounter_extract"
