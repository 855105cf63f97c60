"""Readmission analyses agree with their reference SQL."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same, duck
from wardline.plans import reports as r

REPORTS = [
    ("readmission_by_age_group", r.readmission_by_age_group_job, r.READMISSION_BY_AGE_GROUP_SQL),
    ("readmission_by_race_gender", r.readmission_by_race_gender_job, r.READMISSION_BY_RACE_GENDER_SQL),
    ("readmission_by_specialty", r.readmission_by_specialty_job, r.READMISSION_BY_SPECIALTY_SQL),
    ("readmission_by_payer", r.readmission_by_payer_job, r.READMISSION_BY_PAYER_SQL),
    ("readmission_by_length_of_stay", r.readmission_by_length_of_stay_job, r.READMISSION_BY_LENGTH_OF_STAY_SQL),
    ("readmission_by_prior_inpatient", r.readmission_by_prior_inpatient_job, r.READMISSION_BY_PRIOR_INPATIENT_SQL),
    ("readmission_by_a1c_and_change", r.readmission_by_a1c_and_change_job, r.READMISSION_BY_A1C_AND_CHANGE_SQL),
    ("readmission_by_glucose_serum", r.readmission_by_glucose_serum_job, r.READMISSION_BY_GLUCOSE_SERUM_SQL),
    ("risk_flag_combinations", r.risk_flag_combinations_job, r.RISK_FLAG_COMBINATIONS_SQL),
    ("readmission_by_patient_segment", r.readmission_by_patient_segment_job, r.READMISSION_BY_PATIENT_SEGMENT_SQL),
    ("readmission_by_any_category", r.readmission_by_any_category_job, r.READMISSION_BY_ANY_CATEGORY_SQL),
    ("comorbidity_category_pairs", r.comorbidity_category_pairs_job, r.COMORBIDITY_CATEGORY_PAIRS_SQL),
    ("diabetes_position_rates", r.diabetes_position_rates_job, r.DIABETES_POSITION_RATES_SQL),
    ("top_primary_icd9_codes", r.top_primary_icd9_codes_job, r.TOP_PRIMARY_ICD9_CODES_SQL),
    ("icd9_code_dictionary", r.icd9_code_dictionary_job, r.ICD9_CODE_DICTIONARY_SQL),
    ("malformed_icd9_codes", r.malformed_icd9_codes_job, r.MALFORMED_ICD9_CODES_SQL),
    ("readmission_cube_category_age_gender", r.readmission_cube_category_age_gender_job,
     r.READMISSION_CUBE_CATEGORY_AGE_GENDER_SQL),
    ("readmission_pivot_category_by_age", r.readmission_pivot_category_by_age_job,
     r.READMISSION_PIVOT_CATEGORY_BY_AGE_SQL),
    ("age_sex_standardized_category_rates", r.age_sex_standardized_category_rates_job,
     r.AGE_SEX_STANDARDIZED_CATEGORY_RATES_SQL),
    ("readmission_by_medication", r.readmission_by_medication_job, r.READMISSION_BY_MEDICATION_SQL),
    ("readmission_by_dose_change", r.readmission_by_dose_change_job, r.READMISSION_BY_DOSE_CHANGE_SQL),
    ("medication_burden_per_encounter", r.medication_burden_per_encounter_job,
     r.MEDICATION_BURDEN_PER_ENCOUNTER_SQL),
    ("medication_status_counts", r.medication_status_counts_job, r.MEDICATION_STATUS_COUNTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", REPORTS, ids=[x[0] for x in REPORTS])
def test_report_matches_reference_sql(spark, odd, name, job, sql):
    assert_same(job(spark, odd), duck(odd), sql)


def test_medication_status_counts_sum_to_rows(spark, small):
    from wardline.plans.staging import extract
    raw = extract(spark, small)
    n = raw.count()
    for row in r.medication_status_counts(raw).collect():
        assert sum(row[1:]) == n
