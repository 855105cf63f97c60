"""Staging models: cleaned and typed stays, long-form diagnoses and medications.

All three are narrow projections of the raw extract with no shuffle; the
unpivots run as one scan and an ``Expand`` rather than a union per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.clinical import DRUG_COLUMNS, medication_name
from wardline.functions.flags import flag
from wardline.functions.nulls import NULL_TOKENS, clean_text_columns, null_if_token
from wardline.sources.tables import read_table
from wardline.plans import sqltext as _q

# Raw name -> standard name for renamed stay attributes; other kept columns keep their names.
RENAMES = {
    "patient_nbr": "patient_id",
    "age": "age_bracket",
    "weight": "weight_bracket",
    "time_in_hospital": "length_of_stay_days",
    "number_outpatient": "num_outpatient_prior_year",
    "number_emergency": "num_emergency_prior_year",
    "number_inpatient": "num_inpatient_prior_year",
    "number_diagnoses": "num_diagnoses",
    "diag_1": "diagnosis_1_icd9",
    "diag_2": "diagnosis_2_icd9",
    "diag_3": "diagnosis_3_icd9",
    "max_glu_serum": "max_glucose_serum",
    "a1cresult": "a1c_result",
}

# Kept raw attributes in output order (flags follow).
KEPT = (
    "encounter_id", "patient_nbr", "race", "gender", "age", "weight", "admission_type_id",
    "discharge_disposition_id", "admission_source_id", "time_in_hospital", "payer_code",
    "medical_specialty", "num_lab_procedures", "num_procedures", "num_medications",
    "number_outpatient", "number_emergency", "number_inpatient", "number_diagnoses",
    "diag_1", "diag_2", "diag_3", "max_glu_serum", "a1cresult",
)
_LONG_KEYS = ("encounter_id", "patient_nbr")

DIAGNOSIS_COLUMNS = ("diagnosis_1_icd9", "diagnosis_2_icd9", "diagnosis_3_icd9")


def extract(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered encounter extract: 50 attributes plus ``delivery_id``."""
    return read_table(spark, folder, "encounter_extract")


def raw_encounters(raw: DataFrame, tokens=NULL_TOKENS) -> DataFrame:
    """The extract with null tokens read as NULL in every text column."""
    return clean_text_columns(raw, tokens)


def stg_encounters(raw: DataFrame, tokens=NULL_TOKENS, carry: tuple = ()) -> DataFrame:
    """Cleaned, typed and renamed stays with outcome and medication flags.

    One row per raw row with a non-NULL ``encounter_id``; repeats are kept.
    Flags match exactly and are never NULL.  Columns named in ``carry`` pass
    through unchanged after the standard ones.
    """
    def kept(name: str):
        dtype = dict(raw.dtypes)[name]
        c = F.col(name)
        if dtype == "string":
            c = null_if_token(c, tokens)
        elif name in _LONG_KEYS:
            c = c.cast("long")
        else:
            c = c.cast("int")
        return c.alias(RENAMES.get(name, name))

    readmitted = F.col("readmitted")
    return raw.where(F.col("encounter_id").isNotNull()).select(
        *[kept(n) for n in KEPT],
        flag(F.col("change") == "Ch").alias("medication_changed_flag"),
        flag(F.col("diabetesmed") == "Yes").alias("on_diabetes_medication_flag"),
        flag(readmitted == "<30").alias("readmitted_30d_flag"),
        flag(readmitted.isin("<30", ">30")).alias("readmitted_any_flag"),
        null_if_token(readmitted, tokens).alias("readmitted_raw"),
        *carry,
    )


def stg_diagnoses(stg: DataFrame) -> DataFrame:
    """One row per recorded diagnosis position; missing codes leave gaps, never renumbered."""
    positions = stg.select("encounter_id", *[F.col(c).alias(str(i + 1)) for i, c in enumerate(DIAGNOSIS_COLUMNS)])
    long = positions.unpivot(["encounter_id"], [str(i + 1) for i in range(len(DIAGNOSIS_COLUMNS))],
                             "diagnosis_position", "icd9_code")
    position = F.col("diagnosis_position").cast("int")
    return long.where(F.col("icd9_code").isNotNull()).select(
        "encounter_id",
        position.alias("diagnosis_position"),
        "icd9_code",
        flag(position == 1).alias("is_primary_diagnosis_flag"),
    )


def medication_status(raw: DataFrame, tokens=NULL_TOKENS, keys=("encounter_id",)) -> DataFrame:
    """``keys`` plus one row per drug column: ``(medication_name, dose_status)``, NULLs kept."""
    names = [medication_name(d) for d in DRUG_COLUMNS]
    wide = raw.select(*keys, *[null_if_token(F.col(d), tokens).alias(n) for d, n in zip(DRUG_COLUMNS, names)])
    return wide.unpivot(list(keys), names, "medication_name", "dose_status")


def medication_flags(status: DataFrame) -> DataFrame:
    """Add the dose flags: on medication unless 'No' (NULL counts as on), changed, direction."""
    dose = F.col("dose_status")
    return status.select(
        "*",
        F.when(dose == "No", F.lit(0)).otherwise(F.lit(1)).alias("on_medication_flag"),
        flag(dose.isin("Up", "Down")).alias("dose_changed_flag"),
        F.when(dose == "Up", F.lit(1)).when(dose == "Down", F.lit(-1)).otherwise(F.lit(0)).alias("dose_direction"),
    )


def stg_medications(raw: DataFrame, tokens=NULL_TOKENS) -> DataFrame:
    """Exactly 23 rows per raw row (NULL ids and repeats included), one per drug."""
    return medication_flags(medication_status(raw, tokens))


def stg_encounters_job(spark: SparkSession, folder: str) -> DataFrame:
    return stg_encounters(extract(spark, folder))


def stg_diagnoses_job(spark: SparkSession, folder: str) -> DataFrame:
    return stg_diagnoses(stg_encounters(extract(spark, folder)))


def stg_medications_job(spark: SparkSession, folder: str) -> DataFrame:
    return stg_medications(extract(spark, folder))


# Reference SQL: the staging models over the source tables.

STG_ENCOUNTERS_SQL = f"""
select encounter_id, patient_nbr as patient_id,
  {_q.clean('race')} as race, {_q.clean('gender')} as gender,
  {_q.clean('age')} as age_bracket, {_q.clean('weight')} as weight_bracket,
  admission_type_id, discharge_disposition_id, admission_source_id,
  time_in_hospital as length_of_stay_days,
  {_q.clean('payer_code')} as payer_code, {_q.clean('medical_specialty')} as medical_specialty,
  num_lab_procedures, num_procedures, num_medications,
  number_outpatient as num_outpatient_prior_year, number_emergency as num_emergency_prior_year,
  number_inpatient as num_inpatient_prior_year, number_diagnoses as num_diagnoses,
  {_q.clean('diag_1')} as diagnosis_1_icd9, {_q.clean('diag_2')} as diagnosis_2_icd9,
  {_q.clean('diag_3')} as diagnosis_3_icd9,
  {_q.clean('max_glu_serum')} as max_glucose_serum, {_q.clean('a1cresult')} as a1c_result,
  case when change = 'Ch' then 1 else 0 end as medication_changed_flag,
  case when diabetesmed = 'Yes' then 1 else 0 end as on_diabetes_medication_flag,
  case when readmitted = '<30' then 1 else 0 end as readmitted_30d_flag,
  case when readmitted in ('<30', '>30') then 1 else 0 end as readmitted_any_flag,
  {_q.clean('readmitted')} as readmitted_raw
from encounter_extract
where encounter_id is not null
"""

STG_DIAGNOSES_SQL = f"""
with stg as ({STG_ENCOUNTERS_SQL})
select encounter_id, 1 as diagnosis_position, diagnosis_1_icd9 as icd9_code, 1 as is_primary_diagnosis_flag
from stg where diagnosis_1_icd9 is not null
union all
select encounter_id, 2, diagnosis_2_icd9, 0 from stg where diagnosis_2_icd9 is not null
union all
select encounter_id, 3, diagnosis_3_icd9, 0 from stg where diagnosis_3_icd9 is not null
"""

STG_MEDICATIONS_SQL = "\nunion all\n".join(
    f"""select encounter_id, '{d.replace('_', '-')}' as medication_name, {_q.clean(d)} as dose_status,
  case when {_q.clean(d)} = 'No' then 0 else 1 end as on_medication_flag,
  case when {_q.clean(d)} in ('Up', 'Down') then 1 else 0 end as dose_changed_flag,
  case when {_q.clean(d)} = 'Up' then 1 when {_q.clean(d)} = 'Down' then -1 else 0 end as dose_direction
from encounter_extract"""
    for d in DRUG_COLUMNS)
