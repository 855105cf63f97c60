"""The eight warehouse models agree with their reference SQL on the test tables."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same, duck
from wardline.plans import intermediate, marts, staging

MODELS = [
    ("stg_encounters", staging.stg_encounters_job, staging.STG_ENCOUNTERS_SQL),
    ("stg_diagnoses", staging.stg_diagnoses_job, staging.STG_DIAGNOSES_SQL),
    ("stg_medications", staging.stg_medications_job, staging.STG_MEDICATIONS_SQL),
    ("int_age_numeric", intermediate.int_age_numeric_job, intermediate.INT_AGE_NUMERIC_SQL),
    ("int_icd9_grouped", intermediate.int_icd9_grouped_job, intermediate.INT_ICD9_GROUPED_SQL),
    ("fct_encounter", marts.fct_encounter_job, marts.FCT_ENCOUNTER_SQL),
    ("dim_patient", marts.dim_patient_job, marts.DIM_PATIENT_SQL),
    ("dim_diagnosis_category", marts.dim_diagnosis_category_job, marts.DIM_DIAGNOSIS_CATEGORY_SQL),
]


@pytest.mark.parametrize("name,job,sql", MODELS, ids=[m[0] for m in MODELS])
def test_model_matches_reference_sql(spark, medium, name, job, sql):
    assert_same(job(spark, medium), duck(medium), sql)


@pytest.mark.parametrize("name,job,sql", MODELS, ids=[m[0] for m in MODELS])
def test_model_on_odd_rows(spark, odd, name, job, sql):
    assert_same(job(spark, odd), duck(odd), sql)


def test_fact_keeps_one_row_per_staged_row(spark, medium):
    raw = staging.extract(spark, medium)
    stg = staging.stg_encounters(raw)
    assert marts.fct_encounter(stg).count() == stg.count()
    assert staging.stg_medications(raw).count() == 23 * raw.count()


def test_category_dimension_has_nine_rows_in_display_order(spark, small):
    rows = marts.dim_diagnosis_category_job(spark, small).collect()
    assert [r.display_order for r in rows] == list(range(1, 10))
    fact_rows = marts.fact_from_folder(spark, small).count()
    assert sum(r.total_encounters for r in rows) == fact_rows


def test_fact_plan_has_no_shuffle(spark, small):
    plan = marts.fact_from_folder(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
