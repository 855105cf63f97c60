"""Scalar column expressions and clinical reference data."""

from wardline.functions.nulls import NULL_TOKENS, is_missing, null_if_token, clean_text_columns
from wardline.functions.flags import flag, exact_ratio, rate_pct, mean2
from wardline.functions.clinical import (
    AGE_BRACKETS,
    AGE_GROUPS,
    CATEGORY_CATALOG,
    CATEGORY_NAMES,
    DRUG_COLUMNS,
    PATIENT_SEGMENTS,
    age_group,
    age_midpoint,
    category_catalog,
    icd9_category,
    icd9_code_type,
    icd9_integer,
    is_malformed_icd9,
    medication_name,
    patient_segment,
)

__all__ = [
    "NULL_TOKENS", "is_missing", "null_if_token", "clean_text_columns",
    "flag", "exact_ratio", "rate_pct", "mean2",
    "AGE_BRACKETS", "AGE_GROUPS", "CATEGORY_CATALOG", "CATEGORY_NAMES", "DRUG_COLUMNS",
    "PATIENT_SEGMENTS", "age_group", "age_midpoint", "category_catalog", "icd9_category",
    "icd9_code_type", "icd9_integer", "is_malformed_icd9", "medication_name", "patient_segment",
]
