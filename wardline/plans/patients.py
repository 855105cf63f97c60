"""Patient histories: stay sequences, first and last stays, conflicting demographics.

All per-patient work is either an aggregation with partial aggregation or
the blocked sequencing of ``wardline.operators.sequence``, so a placeholder
patient number holding a large share of all stays never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators.sequence import DEFAULT_TARGET_BLOCKS, block_bounds, previous_events
from wardline.plans.marts import FCT_ENCOUNTER_SQL, fact_from_folder


def patient_encounter_sequence(fct: DataFrame, target_blocks: int = DEFAULT_TARGET_BLOCKS) -> DataFrame:
    """Each stay of a known patient with its earlier stays, previous stay and that stay's outcome."""
    rows = fct.where(F.col("patient_id").isNotNull()).select("patient_id", "encounter_id", "readmitted_30d_flag")
    events = rows.groupBy("patient_id", "encounter_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("readmitted_30d_flag").alias("r"))
    bounds = block_bounds(events, "encounter_id", target_blocks)
    seq = previous_events(events, "patient_id", "encounter_id", "n", "r", bounds)
    return rows.join(seq, ["patient_id", "encounter_id"]).select(
        "encounter_id", "patient_id",
        F.col("prior_weight").alias("prior_encounters"),
        F.col("previous_key").alias("previous_encounter_id"),
        F.col("previous_value").cast("int").alias("previous_readmitted_30d_flag"))


def patient_encounter_sequence_job(spark: SparkSession, folder: str) -> DataFrame:
    return patient_encounter_sequence(fact_from_folder(spark, folder))


def patient_first_last_encounter(fct: DataFrame) -> DataFrame:
    """First and last stay, row and distinct-stay counts, and the last stay's 30-day outcome."""
    return (fct.where(F.col("patient_id").isNotNull())
            .groupBy("patient_id")
            .agg(F.min("encounter_id").alias("first_encounter_id"),
                 F.max("encounter_id").alias("last_encounter_id"),
                 F.count(F.lit(1)).alias("encounter_rows"),
                 F.countDistinct("encounter_id").alias("distinct_encounters"),
                 F.max(F.struct("encounter_id", "readmitted_30d_flag")).alias("_last"))
            .select("patient_id", "first_encounter_id", "last_encounter_id", "encounter_rows",
                    "distinct_encounters", F.col("_last.readmitted_30d_flag").alias("last_readmitted_30d_flag")))


def patient_first_last_encounter_job(spark: SparkSession, folder: str) -> DataFrame:
    return patient_first_last_encounter(fact_from_folder(spark, folder))


def patient_demographic_conflicts(fct: DataFrame) -> DataFrame:
    """Patients whose stays record more than one race or more than one gender (exact text)."""
    agg = (fct.where(F.col("patient_id").isNotNull())
           .groupBy("patient_id")
           .agg(F.array_sort(F.collect_set("race")).alias("race_values"),
                F.array_sort(F.collect_set("gender")).alias("gender_values"),
                F.count(F.lit(1)).alias("stays")))
    return agg.where((F.size("race_values") > 1) | (F.size("gender_values") > 1))


def patient_demographic_conflicts_job(spark: SparkSession, folder: str) -> DataFrame:
    return patient_demographic_conflicts(fact_from_folder(spark, folder))


# Reference SQL: patient histories.
PATIENT_ENCOUNTER_SEQUENCE_SQL = f"""
with fct as ({FCT_ENCOUNTER_SQL}),
rows as (select patient_id, encounter_id, readmitted_30d_flag from fct where patient_id is not null),
ev as (select patient_id, encounter_id, count(*) as n, max(readmitted_30d_flag) as r from rows group by 1, 2),
seq as (select patient_id, encounter_id,
          coalesce(sum(n) over (partition by patient_id order by encounter_id
                                rows between unbounded preceding and 1 preceding), 0) as prior_encounters,
          lag(encounter_id) over (partition by patient_id order by encounter_id) as previous_encounter_id,
          lag(r) over (partition by patient_id order by encounter_id) as previous_readmitted_30d_flag
        from ev)
select rows.encounter_id, rows.patient_id, cast(prior_encounters as bigint) as prior_encounters,
  previous_encounter_id, cast(previous_readmitted_30d_flag as integer) as previous_readmitted_30d_flag
from rows join seq using (patient_id, encounter_id)
"""

PATIENT_FIRST_LAST_ENCOUNTER_SQL = f"""
with fct as ({FCT_ENCOUNTER_SQL})
select patient_id, min(encounter_id) as first_encounter_id, max(encounter_id) as last_encounter_id,
  count(*) as encounter_rows, count(distinct encounter_id) as distinct_encounters,
  max(readmitted_30d_flag) filter (where encounter_id = (select max(encounter_id) from fct f2
                                                         where f2.patient_id = fct.patient_id)) as last_readmitted_30d_flag
from fct where patient_id is not null group by patient_id
"""

PATIENT_DEMOGRAPHIC_CONFLICTS_SQL = f"""
with fct as ({FCT_ENCOUNTER_SQL}),
agg as (select patient_id,
          list_sort(list_distinct(coalesce(list(race) filter (where race is not null), []))) as race_values,
          list_sort(list_distinct(coalesce(list(gender) filter (where gender is not null), []))) as gender_values,
          count(*) as stays
        from fct where patient_id is not null group by 1)
select * from agg where len(race_values) > 1 or len(gender_values) > 1
"""
