"""Approximate profiles: distinct counts, quantiles and frequent codes.

Sketches (Apache DataSketches HLL for distinct counts, Greenwald-Khanna
summaries for quantiles) are merged by partial aggregation, so each task
sends one small sketch per group through the shuffle whatever the group's
size.  An HLL sketch is a single binary aggregation buffer, so dozens of
them fit in one aggregation without inflating generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.plans import sqltext as _q
from wardline.plans.intermediate import INT_ICD9_GROUPED_SQL
from wardline.plans.loads import missing_cell
from wardline.plans.marts import FCT_ENCOUNTER_SQL, fact_from_folder
from wardline.plans.staging import STG_DIAGNOSES_SQL, extract, stg_diagnoses, stg_encounters
from wardline.sources.schema import EXTRACT_COLUMNS

# log2 of the HLL sketch size: 2^14 buckets give a relative standard error
# near 0.8%, well inside a 5% error bound.
HLL_LG_K = 14
# Quantile sketch accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def approx_distinct(col, lg_k: int = HLL_LG_K):
    """Estimated number of distinct non-NULL values of ``col`` (an HLL sketch per group)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def approx_distinct_patients_by_category(fct: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct known patients per primary category."""
    return fct.groupBy("primary_diagnosis_category").agg(
        approx_distinct(F.col("patient_id"), lg_k).alias("approx_patients"))


def approx_distinct_patients_by_category_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_patients_by_category(fact_from_folder(spark, folder))


def approx_length_of_stay_quantiles(fct: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of stay length per primary category."""
    q = F.percentile_approx("length_of_stay_days", [0.5, 0.9], accuracy)
    return (fct.groupBy("primary_diagnosis_category").agg(q.alias("_q"))
            .select("primary_diagnosis_category", F.col("_q")[0].cast("int").alias("los_p50"),
                    F.col("_q")[1].cast("int").alias("los_p90")))


def approx_length_of_stay_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_length_of_stay_quantiles(fact_from_folder(spark, folder))


def frequent_diagnosis_codes(diagnoses: DataFrame, share: float = 0.0045) -> DataFrame:
    """Codes on more than ``share`` of all diagnosis rows, with their row counts.

    The code domain is small next to the rows, so exact counts cost one
    partially aggregated pass; the total comes from the counts themselves as
    a scalar subquery.
    """
    counts = diagnoses.groupBy("icd9_code").agg(F.count(F.lit(1)).alias("approx_rows"))
    total = counts.agg(F.sum("approx_rows"))
    return counts.where(F.col("approx_rows") > total.scalar() * F.lit(share))


def approx_frequent_diagnosis_codes_job(spark: SparkSession, folder: str) -> DataFrame:
    return frequent_diagnosis_codes(stg_diagnoses(stg_encounters(extract(spark, folder))))


_SKETCHABLE = ("int", "bigint", "string", "binary")


def approx_column_profile(raw: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per extract column: exact missing cells and estimated distinct present values, in one scan."""
    types = dict(raw.dtypes)
    aggs = []
    for i, name in enumerate(raw.columns):
        missing = missing_cell(raw, name)
        present = F.when(~missing, F.col(name))
        if types[name] not in _SKETCHABLE:
            present = present.cast("string")
        aggs.append(F.count_if(missing).alias(f"m{i}"))
        aggs.append(approx_distinct(present, lg_k).alias(f"d{i}"))
    wide = raw.agg(*aggs)
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("column_name"), F.col(f"m{i}").alias("missing"), F.col(f"d{i}").alias("approx_distinct"))
        for i, n in enumerate(raw.columns)])))


def approx_column_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_column_profile(extract(spark, folder))


# Reference SQL (exact counts; the estimates must lie within the stated error of these).
APPROX_DISTINCT_PATIENTS_BY_CATEGORY_SQL = f"""
with fct as ({FCT_ENCOUNTER_SQL})
select primary_diagnosis_category, count(distinct patient_id) as approx_patients from fct group by 1
"""

APPROX_LENGTH_OF_STAY_QUANTILES_SQL = f"""
with fct as ({FCT_ENCOUNTER_SQL})
select primary_diagnosis_category,
  cast(quantile_disc(length_of_stay_days, 0.5) as integer) as los_p50,
  cast(quantile_disc(length_of_stay_days, 0.9) as integer) as los_p90
from fct group by 1
"""

APPROX_FREQUENT_DIAGNOSIS_CODES_SQL = f"""
with g as ({STG_DIAGNOSES_SQL}),
c as (select icd9_code, count(*) as approx_rows from g group by 1)
select * from c where approx_rows > 0.0045 * (select sum(approx_rows) from c)
"""

APPROX_COLUMN_PROFILE_SQL = "\nunion all\n".join(
    (f"select '{n}' as column_name, count(*) filter (where {_q.missing(n)}) as missing, "
     f"count(distinct case when not {_q.missing(n)} then {n} end) as approx_distinct from encounter_extract")
    if n in _q.TEXT_ATTRIBUTES else
    (f"select '{n}' as column_name, count(*) filter (where {n} is null) as missing, "
     f"count(distinct {n}) as approx_distinct from encounter_extract")
    for n in EXTRACT_COLUMNS)
