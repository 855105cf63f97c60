"""Intermediate models: age features and classified diagnoses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.clinical import age_group, age_midpoint, icd9_category, icd9_code_type, icd9_integer
from wardline.plans.staging import STG_DIAGNOSES_SQL, STG_ENCOUNTERS_SQL, extract, stg_diagnoses, stg_encounters
from wardline.plans import sqltext as _q


def int_age_numeric(stg: DataFrame) -> DataFrame:
    """Numeric midpoint and broad group of each stay's age bracket."""
    bracket = F.col("age_bracket")
    return stg.select("encounter_id", "age_bracket",
                      age_midpoint(bracket).alias("age_midpoint"), age_group(bracket).alias("age_group"))


def int_icd9_grouped(diagnoses: DataFrame) -> DataFrame:
    """Diagnosis rows with code type, numeric root and clinical category.

    A code that is neither V/E nor digits before its first dot stops the job.
    """
    code = F.col("icd9_code")
    return (diagnoses
            .select("*", icd9_code_type(code).alias("code_type"), icd9_integer(code).alias("icd9_integer"))
            .withColumn("diagnosis_category", icd9_category(F.col("icd9_integer"))))


def int_age_numeric_job(spark: SparkSession, folder: str) -> DataFrame:
    return int_age_numeric(stg_encounters(extract(spark, folder)))


def int_icd9_grouped_job(spark: SparkSession, folder: str) -> DataFrame:
    return int_icd9_grouped(stg_diagnoses(stg_encounters(extract(spark, folder))))


# Reference SQL: the intermediate models over the source tables.

INT_AGE_NUMERIC_SQL = f"""
with stg as ({STG_ENCOUNTERS_SQL})
select encounter_id, age_bracket, {_q.age_midpoint('age_bracket')} as age_midpoint,
  {_q.age_group('age_bracket')} as age_group
from stg
"""

INT_ICD9_GROUPED_SQL = f"""
with d as ({STG_DIAGNOSES_SQL}),
typed as (select *, {_q.code_type('icd9_code')} as code_type, {_q.code_root('icd9_code')} as icd9_integer from d)
select *, {_q.category('icd9_integer')} as diagnosis_category from typed
"""
