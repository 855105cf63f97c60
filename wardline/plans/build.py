"""Rebuild every warehouse model from the raw extract, in dependency order.

Staging and intermediate models are published as session views (no rows are
stored); the fact is stored, and both dimensions are computed from the stored
fact so the extract is transformed once.  Every store replaces the previous
contents and every model is deterministic, so a second run, or a run after a
stop partway, leaves the same tables as a clean run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.plans.intermediate import INT_AGE_NUMERIC_SQL, INT_ICD9_GROUPED_SQL, int_age_numeric, int_icd9_grouped
from wardline.plans.marts import (
    DIM_DIAGNOSIS_CATEGORY_SQL,
    DIM_PATIENT_SQL,
    FCT_ENCOUNTER_SQL,
    dim_diagnosis_category,
    store_fact,
    store_patients,
)
from wardline.plans.staging import (
    STG_DIAGNOSES_SQL,
    STG_ENCOUNTERS_SQL,
    STG_MEDICATIONS_SQL,
    extract,
    stg_diagnoses,
    stg_encounters,
    stg_medications,
)
from wardline.functions.clinical import is_malformed_icd9
from wardline.sources.tables import Warehouse, publish_view

MARTS = ("fct_encounter", "dim_patient", "dim_diagnosis_category")
MODEL_ORDER = ("stg_encounters", "stg_diagnoses", "stg_medications", "int_age_numeric", "int_icd9_grouped", *MARTS)


def refuse_malformed_codes(diagnoses: DataFrame) -> None:
    """Stop before anything is stored if a code at any position cannot be classified."""
    found = diagnoses.where(is_malformed_icd9(F.col("icd9_code"))).select("icd9_code").distinct().limit(10).collect()
    if found:
        raise ValueError("malformed diagnosis codes, such as " + ", ".join(sorted(r.icd9_code for r in found)))


def build_all_models(raw: DataFrame, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Publish the five views, store the three marts and register them in the catalog; return every model by name."""
    stg = publish_view(stg_encounters(raw), "stg_encounters")
    diagnoses = publish_view(stg_diagnoses(stg), "stg_diagnoses")
    medications = publish_view(stg_medications(raw), "stg_medications")
    refuse_malformed_codes(diagnoses)
    ages = publish_view(int_age_numeric(stg), "int_age_numeric")
    grouped = publish_view(int_icd9_grouped(diagnoses), "int_icd9_grouped")
    fct = store_fact(stg, warehouse)
    patients = store_patients(fct, warehouse)
    categories = warehouse.replace(dim_diagnosis_category(fct), "dim_diagnosis_category")
    for name in MARTS:
        warehouse.register(name)
    return {"stg_encounters": stg, "stg_diagnoses": diagnoses, "stg_medications": medications,
            "int_age_numeric": ages, "int_icd9_grouped": grouped, "fct_encounter": fct,
            "dim_patient": patients, "dim_diagnosis_category": categories}


def model_row_counts(models: dict[str, DataFrame]) -> DataFrame:
    """``(model_name, rows)`` for every model, computed as one job of row-count aggregates."""
    counts = [models[name].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("model_name"), "rows")
              for name in MODEL_ORDER]
    return reduce(DataFrame.unionByName, counts)


def build_all_models_job(spark: SparkSession, folder: str) -> DataFrame:
    return model_row_counts(build_all_models(extract(spark, folder), Warehouse(spark)))


# Reference SQL: row counts of every model.
BUILD_ALL_MODELS_SQL = "\nunion all\n".join(
    f"select '{name}' as model_name, count(*) as rows from ({sql}) m" for name, sql in (
        ("stg_encounters", STG_ENCOUNTERS_SQL), ("stg_diagnoses", STG_DIAGNOSES_SQL),
        ("stg_medications", STG_MEDICATIONS_SQL), ("int_age_numeric", INT_AGE_NUMERIC_SQL),
        ("int_icd9_grouped", INT_ICD9_GROUPED_SQL), ("fct_encounter", FCT_ENCOUNTER_SQL),
        ("dim_patient", DIM_PATIENT_SQL), ("dim_diagnosis_category", DIM_DIAGNOSIS_CATEGORY_SQL)))
