"""Marts: the encounter fact and its patient and diagnosis-category rollups.

The fact is one projection of the staged stays: age features and the primary
diagnosis category are computed in place instead of joining the stays to two
views derived from themselves, so the fact needs no shuffle and a repeated id
stays one row per input row.  Both dimensions aggregate the fact with partial
(map-side) aggregation, which also absorbs hot keys such as a placeholder
patient number that carries a large share of all stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.clinical import (
    age_group,
    age_midpoint,
    category_catalog,
    icd9_category,
    icd9_integer,
    patient_segment,
)
from wardline.functions.flags import flag, mean2, rate_pct
from wardline.plans import sqltext as _q
from wardline.plans.staging import STG_ENCOUNTERS_SQL, extract, stg_encounters
from wardline.sources.tables import Warehouse, small_splits

# Risk thresholds of the fact: more than 2 prior-year visits, a stay longer
# than 7 days, 8 or more recorded diagnoses.
HIGH_UTILIZER_MIN_EXCLUSIVE = 2
LONG_STAY_MIN_EXCLUSIVE = 7
COMPLEX_CASE_MIN = 8

DEMOGRAPHICS = ("race", "gender", "age_bracket", "age_midpoint", "age_group", "weight_bracket")


def fct_encounter(stg: DataFrame,
                  high_utilizer_above: int = HIGH_UTILIZER_MIN_EXCLUSIVE,
                  long_stay_above: int = LONG_STAY_MIN_EXCLUSIVE,
                  complex_case_from: int = COMPLEX_CASE_MIN, carry: tuple = ()) -> DataFrame:
    """Encounter fact: one row per staged stay with age features, primary category and risk flags.

    Columns named in ``carry`` pass through unchanged after the standard ones.
    """
    c = F.col
    total_prior = (c("num_outpatient_prior_year") + c("num_emergency_prior_year")
                   + c("num_inpatient_prior_year"))
    primary = c("diagnosis_1_icd9")
    # The code root is computed once in its own projection: the category rules test it
    # in many branches, and a shared column keeps it from being re-derived per branch.
    stg = stg.withColumn("_primary_root", icd9_integer(primary))
    return stg.select(
        "encounter_id", "patient_id", "race", "gender", "age_bracket",
        age_midpoint(c("age_bracket")).alias("age_midpoint"),
        age_group(c("age_bracket")).alias("age_group"),
        "weight_bracket", "admission_type_id", "discharge_disposition_id", "admission_source_id",
        "length_of_stay_days", "payer_code", "medical_specialty", "num_lab_procedures",
        "num_procedures", "num_medications", "num_outpatient_prior_year", "num_emergency_prior_year",
        "num_inpatient_prior_year", "num_diagnoses",
        total_prior.alias("total_prior_year_encounters"),
        primary.alias("primary_diagnosis_icd9"),
        icd9_category(c("_primary_root")).alias("primary_diagnosis_category"),
        "max_glucose_serum", "a1c_result",
        flag(c("a1c_result").isNotNull()).alias("a1c_tested_flag"),
        "medication_changed_flag", "on_diabetes_medication_flag",
        flag(total_prior > high_utilizer_above).alias("high_utilizer_flag"),
        flag(c("length_of_stay_days") > long_stay_above).alias("long_stay_flag"),
        flag(c("num_diagnoses") >= complex_case_from).alias("complex_case_flag"),
        "readmitted_30d_flag", "readmitted_any_flag", "readmitted_raw",
        *carry,
    )


def latest_order():
    """Ordering key for "the latest stay": highest ``encounter_id``, then the
    demographic values themselves (NULL lowest), so that repeated ids with
    differing rows resolve the same way on every run."""
    return F.struct(
        F.col("encounter_id"),
        *[F.coalesce(F.col(d), F.lit(-1) if d == "age_midpoint" else F.lit("")).alias(d) for d in DEMOGRAPHICS])


def dim_patient(fct: DataFrame) -> DataFrame:
    """One row per patient (NULL is one group): lifetime volume, rates, latest demographics, segment.

    Demographics come from the stay with the highest ``encounter_id``, NULLs
    included, via ``max_by`` inside the same aggregation, so the rollup is a
    single shuffle with partial aggregation rather than a window that would
    gather a hot patient's stays into one task.
    """
    c = F.col
    stats = fct.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("total_encounters"),
        F.sum("readmitted_30d_flag").alias("total_readmissions_30d"),
        F.sum("readmitted_any_flag").alias("total_readmissions_any"),
        F.sum("a1c_tested_flag").alias("_a1c"),
        F.sum("medication_changed_flag").alias("_changed"),
        F.sum("length_of_stay_days").alias("_los_sum"), F.count("length_of_stay_days").alias("_los_n"),
        F.sum("num_medications").alias("_med_sum"), F.count("num_medications").alias("_med_n"),
        F.sum("num_lab_procedures").alias("_lab_sum"), F.count("num_lab_procedures").alias("_lab_n"),
        F.max("num_inpatient_prior_year").alias("max_inpatient_prior_year"),
        F.max("high_utilizer_flag").alias("ever_high_utilizer_flag"),
        F.max("long_stay_flag").alias("ever_long_stay_flag"),
        F.max("complex_case_flag").alias("ever_complex_case_flag"),
        F.max_by(F.struct(*DEMOGRAPHICS), latest_order()).alias("_latest"),
    )
    known = c("patient_id").isNotNull()
    return stats.select(
        "patient_id",
        *[F.when(known, c(f"_latest.{d}")).alias(d) for d in DEMOGRAPHICS],
        "total_encounters", "total_readmissions_30d", "total_readmissions_any",
        rate_pct(c("total_readmissions_30d"), c("total_encounters")).alias("readmission_rate_30d_pct"),
        rate_pct(c("total_readmissions_any"), c("total_encounters")).alias("readmission_rate_any_pct"),
        mean2(c("_los_sum"), c("_los_n")).alias("avg_length_of_stay_days"),
        mean2(c("_med_sum"), c("_med_n")).alias("avg_num_medications"),
        mean2(c("_lab_sum"), c("_lab_n")).alias("avg_num_lab_procedures"),
        "max_inpatient_prior_year",
        rate_pct(c("_a1c"), c("total_encounters")).alias("a1c_testing_rate_pct"),
        rate_pct(c("_changed"), c("total_encounters")).alias("med_change_rate_pct"),
        "ever_high_utilizer_flag", "ever_long_stay_flag", "ever_complex_case_flag",
        patient_segment(c("total_encounters")).alias("patient_encounter_segment"),
    )


def store_fact(stg: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Store the encounter fact of ``stg`` in small files, as later tasks group all the stays of a file."""
    with small_splits(warehouse.spark):
        return warehouse.replace(fct_encounter(stg), "fct_encounter")


def store_patients(fct: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Store the patient dimension of ``fct``, whose tasks group all the stays that they read."""
    with small_splits(warehouse.spark):
        return warehouse.replace(dim_patient(fct), "dim_patient")


def category_stats(fct: DataFrame) -> DataFrame:
    """Stays, 30-day readmissions and stay length per primary category (at most nine rows)."""
    return fct.groupBy(F.col("primary_diagnosis_category").alias("category_name")).agg(
        F.count(F.lit(1)).alias("total_encounters"),
        F.sum("readmitted_30d_flag").alias("total_readmissions_30d"),
        F.sum("length_of_stay_days").alias("_los_sum"),
        F.count("length_of_stay_days").alias("_los_n"),
    )


def dim_diagnosis_category(fct: DataFrame) -> DataFrame:
    """Readmission statistics for all nine categories, empty ones included, by display order.

    The fact is aggregated first; the at-most-nine-row result is broadcast to
    the nine-row catalog, so no large relation is joined.
    """
    c = F.col
    catalog = category_catalog(fct.sparkSession)
    stats = category_stats(fct)
    return (catalog.join(F.broadcast(stats), "category_name", "left")
            .select(
                "category_name", "icd9_range", "clinical_description", "display_order",
                F.coalesce(c("total_encounters"), F.lit(0).cast("long")).alias("total_encounters"),
                "total_readmissions_30d",
                rate_pct(c("total_readmissions_30d"), c("total_encounters")).alias("readmission_rate_30d_pct"),
                mean2(c("_los_sum"), c("_los_n")).alias("avg_length_of_stay_days"))
            .orderBy("display_order"))


def fact_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The encounter fact over every extract row (lazy, not stored)."""
    return fct_encounter(stg_encounters(extract(spark, folder)))


def fct_encounter_job(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Build and store the encounter fact, replacing earlier contents."""
    warehouse = warehouse or Warehouse(spark)
    return warehouse.replace(fact_from_folder(spark, folder), "fct_encounter")


def dim_patient_job(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Build and store the patient dimension."""
    warehouse = warehouse or Warehouse(spark)
    return store_patients(fact_from_folder(spark, folder), warehouse)


def dim_diagnosis_category_job(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Build and store the diagnosis-category dimension; the reader reapplies the display order."""
    warehouse = warehouse or Warehouse(spark)
    stored = warehouse.replace(dim_diagnosis_category(fact_from_folder(spark, folder)), "dim_diagnosis_category")
    return stored.orderBy("display_order")


# Reference SQL: the marts over the source tables.
FCT_ENCOUNTER_SQL = f"""
with stg as ({STG_ENCOUNTERS_SQL})
select encounter_id, patient_id, race, gender, age_bracket,
  {_q.age_midpoint('age_bracket')} as age_midpoint, {_q.age_group('age_bracket')} as age_group,
  weight_bracket, admission_type_id, discharge_disposition_id, admission_source_id,
  length_of_stay_days, payer_code, medical_specialty, num_lab_procedures, num_procedures,
  num_medications, num_outpatient_prior_year, num_emergency_prior_year, num_inpatient_prior_year,
  num_diagnoses,
  num_outpatient_prior_year + num_emergency_prior_year + num_inpatient_prior_year as total_prior_year_encounters,
  diagnosis_1_icd9 as primary_diagnosis_icd9,
  {_q.category(_q.code_root('diagnosis_1_icd9'))} as primary_diagnosis_category,
  max_glucose_serum, a1c_result,
  case when a1c_result is not null then 1 else 0 end as a1c_tested_flag,
  medication_changed_flag, on_diabetes_medication_flag,
  case when num_outpatient_prior_year + num_emergency_prior_year + num_inpatient_prior_year > 2
       then 1 else 0 end as high_utilizer_flag,
  case when length_of_stay_days > 7 then 1 else 0 end as long_stay_flag,
  case when num_diagnoses >= 8 then 1 else 0 end as complex_case_flag,
  readmitted_30d_flag, readmitted_any_flag, readmitted_raw
from stg
"""

DIM_PATIENT_SQL = f"""
with fct as ({FCT_ENCOUNTER_SQL}),
agg as (
  select patient_id, count(*) as n,
    cast(sum(readmitted_30d_flag) as bigint) as r30, cast(sum(readmitted_any_flag) as bigint) as rany,
    cast(sum(a1c_tested_flag) as bigint) as a1c, cast(sum(medication_changed_flag) as bigint) as chg,
    cast(sum(length_of_stay_days) as bigint) as los_s, count(length_of_stay_days) as los_n,
    cast(sum(num_medications) as bigint) as med_s, count(num_medications) as med_n,
    cast(sum(num_lab_procedures) as bigint) as lab_s, count(num_lab_procedures) as lab_n,
    max(num_inpatient_prior_year) as max_inpatient_prior_year,
    max(high_utilizer_flag) as ever_high_utilizer_flag, max(long_stay_flag) as ever_long_stay_flag,
    max(complex_case_flag) as ever_complex_case_flag,
    arg_max({{'race': race, 'gender': gender, 'age_bracket': age_bracket, 'age_midpoint': age_midpoint,
              'age_group': age_group, 'weight_bracket': weight_bracket}},
            {{'e': encounter_id, 'r': coalesce(race, ''), 'g': coalesce(gender, ''),
              'b': coalesce(age_bracket, ''), 'm': coalesce(age_midpoint, -1),
              'a': coalesce(age_group, ''), 'w': coalesce(weight_bracket, '')}}) as latest
  from fct group by patient_id)
select patient_id,
  case when patient_id is not null then latest.race end as race,
  case when patient_id is not null then latest.gender end as gender,
  case when patient_id is not null then latest.age_bracket end as age_bracket,
  case when patient_id is not null then latest.age_midpoint end as age_midpoint,
  case when patient_id is not null then latest.age_group end as age_group,
  case when patient_id is not null then latest.weight_bracket end as weight_bracket,
  n as total_encounters, r30 as total_readmissions_30d, rany as total_readmissions_any,
  {_q.rate('r30', 'n')} as readmission_rate_30d_pct, {_q.rate('rany', 'n')} as readmission_rate_any_pct,
  {_q.rate('los_s', 'los_n', 1)} as avg_length_of_stay_days,
  {_q.rate('med_s', 'med_n', 1)} as avg_num_medications,
  {_q.rate('lab_s', 'lab_n', 1)} as avg_num_lab_procedures,
  max_inpatient_prior_year,
  {_q.rate('a1c', 'n')} as a1c_testing_rate_pct, {_q.rate('chg', 'n')} as med_change_rate_pct,
  ever_high_utilizer_flag, ever_long_stay_flag, ever_complex_case_flag,
  {_q.segment('n')} as patient_encounter_segment
from agg
"""

DIM_DIAGNOSIS_CATEGORY_SQL = f"""
with fct as ({FCT_ENCOUNTER_SQL}),
stats as (
  select primary_diagnosis_category as category_name, count(*) as n,
    cast(sum(readmitted_30d_flag) as bigint) as r30,
    cast(sum(length_of_stay_days) as bigint) as los_s, count(length_of_stay_days) as los_n
  from fct group by 1)
select c.category_name, c.icd9_range, c.clinical_description, cast(c.display_order as integer) as display_order,
  coalesce(s.n, 0) as total_encounters, s.r30 as total_readmissions_30d,
  {_q.rate('s.r30', 's.n')} as readmission_rate_30d_pct,
  {_q.rate('s.los_s', 's.los_n', 1)} as avg_length_of_stay_days
from {_q.catalog_values()} left join stats s on c.category_name = s.category_name
order by c.display_order
"""
