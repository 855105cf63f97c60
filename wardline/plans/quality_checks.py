"""The warehouse's 61 declared data tests, run as Spark aggregations.

Checks cover the raw extract (with null tokens applied), the three staging
models, the classified diagnoses and the three marts.  Each relation is
scanned once for its not-null and accepted-value checks, plus one
aggregation per unique check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.clinical import AGE_GROUPS, CATEGORY_NAMES, PATIENT_SEGMENTS
from wardline.operators.quality import ACCEPTED, NOT_NULL, UNIQUE, Check, check_list, offending_values, summarize
from wardline.plans import sqltext as _q
from wardline.plans.build import MARTS, build_all_models
from wardline.plans.intermediate import INT_ICD9_GROUPED_SQL, int_icd9_grouped
from wardline.plans.marts import (
    DIM_DIAGNOSIS_CATEGORY_SQL,
    DIM_PATIENT_SQL,
    FCT_ENCOUNTER_SQL,
    dim_diagnosis_category,
    dim_patient,
    fct_encounter,
)
from wardline.sources.tables import Warehouse, files_version, small_splits
from wardline.plans.staging import (
    STG_DIAGNOSES_SQL,
    STG_ENCOUNTERS_SQL,
    STG_MEDICATIONS_SQL,
    extract,
    raw_encounters,
    stg_diagnoses,
    stg_encounters,
    stg_medications,
)

_FLAG = (0, 1)
SEGMENTS = tuple(s[0] for s in PATIENT_SEGMENTS)


def _checks(table, unique=(), not_null=(), accepted=()):
    out = [Check(table, c, UNIQUE) for c in unique]
    out += [Check(table, c, NOT_NULL) for c in not_null]
    out += [Check(table, c, ACCEPTED, tuple(v)) for c, v in accepted]
    return out


RAW_AND_STAGING_CHECKS = (
    _checks("raw", unique=["encounter_id"], not_null=["encounter_id", "patient_nbr", "readmitted"],
            accepted=[("readmitted", ("<30", ">30", "NO"))])
    + _checks("stg_encounters", unique=["encounter_id"],
              not_null=["encounter_id", "patient_id", "length_of_stay_days", "readmitted_30d_flag",
                        "readmitted_any_flag"],
              accepted=[("gender", ("Male", "Female", "Unknown/Invalid")),
                        ("readmitted_30d_flag", _FLAG), ("readmitted_any_flag", _FLAG),
                        ("medication_changed_flag", _FLAG), ("on_diabetes_medication_flag", _FLAG)])
    + _checks("stg_diagnoses", not_null=["encounter_id", "diagnosis_position", "icd9_code"],
              accepted=[("diagnosis_position", (1, 2, 3)), ("is_primary_diagnosis_flag", _FLAG)])
    + _checks("stg_medications", not_null=["encounter_id", "medication_name", "dose_status"],
              accepted=[("dose_status", ("No", "Steady", "Up", "Down")), ("on_medication_flag", _FLAG),
                        ("dose_changed_flag", _FLAG), ("dose_direction", (-1, 0, 1))])
)

MART_CHECKS = (
    _checks("int_icd9_grouped", not_null=["encounter_id", "diagnosis_position", "icd9_code", "diagnosis_category"],
            accepted=[("diagnosis_position", (1, 2, 3)), ("diagnosis_category", CATEGORY_NAMES),
                      ("code_type", ("N", "V", "E"))])
    + _checks("fct_encounter", unique=["encounter_id"],
              not_null=["encounter_id", "patient_id", "primary_diagnosis_category", "readmitted_30d_flag"],
              accepted=[("primary_diagnosis_category", CATEGORY_NAMES), ("age_group", AGE_GROUPS),
                        ("readmitted_30d_flag", _FLAG), ("a1c_tested_flag", _FLAG), ("high_utilizer_flag", _FLAG),
                        ("long_stay_flag", _FLAG), ("complex_case_flag", _FLAG)])
    + _checks("dim_patient", unique=["patient_id"],
              not_null=["patient_id", "total_encounters", "patient_encounter_segment"],
              accepted=[("patient_encounter_segment", SEGMENTS), ("ever_high_utilizer_flag", _FLAG),
                        ("ever_long_stay_flag", _FLAG), ("ever_complex_case_flag", _FLAG)])
    + _checks("dim_diagnosis_category", unique=["category_name", "display_order"],
              not_null=["category_name", "display_order", "total_encounters"],
              accepted=[("category_name", CATEGORY_NAMES)])
)

ALL_CHECKS = RAW_AND_STAGING_CHECKS + MART_CHECKS


def relations(raw: DataFrame, fct: DataFrame | None = None) -> dict[str, DataFrame]:
    """Every checked relation, derived from the raw extract (or from a stored fact for the dimensions)."""
    stg = stg_encounters(raw)
    fct = fct if fct is not None else fct_encounter(stg)
    return {
        "raw": raw_encounters(raw),
        "stg_encounters": stg,
        "stg_diagnoses": stg_diagnoses(stg),
        "stg_medications": stg_medications(raw),
        "int_icd9_grouped": int_icd9_grouped(stg_diagnoses(stg)),
        "fct_encounter": fct,
        "dim_patient": dim_patient(fct),
        "dim_diagnosis_category": dim_diagnosis_category(fct),
    }


def check_failures(rels: dict[str, DataFrame], checks) -> DataFrame:
    """Offending values of ``checks`` over the named relations."""
    by_table: dict[str, list[Check]] = {}
    for ch in checks:
        by_table.setdefault(ch.table_name, []).append(ch)
    parts = [offending_values(rels[t], chs) for t, chs in by_table.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_tests(spark: SparkSession, rels: dict[str, DataFrame], checks) -> DataFrame:
    """One row per check: ``table_name, column_name, check_name, failures, passed``."""
    return summarize(check_list(spark, list(checks)), check_failures(rels, checks))


def marts_store(spark: SparkSession, folder: str) -> Warehouse:
    """Where marts and test results are kept for the present version of the extract's files in ``folder``."""
    return Warehouse(spark, database=f"marts_{files_version(extract(spark, folder))}")


def built_relations(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Every checked relation of the extract in ``folder``, with the marts read from storage.

    Marts are stored under the version of the extract's files, and built only if that
    version has none yet.  So several reports on one extract share a build, and a
    changed extract never meets older marts.
    """
    raw, store = extract(spark, folder), marts_store(spark, folder)
    if not all(store.exists(name) for name in MARTS):
        build_all_models(raw, store)
    marts = {name: store.table(name) for name in MARTS}
    return relations(raw, marts["fct_encounter"]) | marts


def store_results(store: Warehouse, results: DataFrame, name: str) -> DataFrame:
    """Run data tests and store their ``results``.  Tests of unique ids group all the rows that a task reads."""
    with small_splits(store.spark):
        return store.replace(results, name)


def data_tests_raw_and_staging_job(spark: SparkSession, folder: str) -> DataFrame:
    report = run_tests(spark, relations(extract(spark, folder)), RAW_AND_STAGING_CHECKS)
    return store_results(marts_store(spark, folder), report, "raw_and_staging_report")


def data_tests_marts_job(spark: SparkSession, folder: str) -> DataFrame:
    report = run_tests(spark, built_relations(spark, folder), MART_CHECKS)
    return store_results(marts_store(spark, folder), report, "marts_report")


def data_quality_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """All 61 checks in one report, which is stored beside the marts."""
    report = run_tests(spark, built_relations(spark, folder), ALL_CHECKS)
    return store_results(marts_store(spark, folder), report, "test_report")


def data_test_failures_job(spark: SparkSession, folder: str) -> DataFrame:
    """Offending values behind every failing check (not-null: one NULL-valued row with the count), stored beside the marts."""
    failures = check_failures(built_relations(spark, folder), ALL_CHECKS).where(F.col("n") > 0)
    return store_results(marts_store(spark, folder), failures, "test_failures")


# Reference SQL: the same checks over the reference SQL of each relation.
_RAW_SQL = "select " + ", ".join(
    f"{_q.clean(n)} as {n}" if n in _q.TEXT_ATTRIBUTES else n
    for n in ("encounter_id", "patient_nbr", "readmitted")) + " from encounter_extract"

_RELATION_SQL = {
    "raw": _RAW_SQL,
    "stg_encounters": STG_ENCOUNTERS_SQL,
    "stg_diagnoses": STG_DIAGNOSES_SQL,
    "stg_medications": STG_MEDICATIONS_SQL,
    "int_icd9_grouped": INT_ICD9_GROUPED_SQL,
    "fct_encounter": FCT_ENCOUNTER_SQL,
    "dim_patient": DIM_PATIENT_SQL,
    "dim_diagnosis_category": DIM_DIAGNOSIS_CATEGORY_SQL,
}


def _lit(v):
    return f"'{v}'" if isinstance(v, str) else str(v)


def _failure_sql(ch: Check) -> str:
    rel = f"({_RELATION_SQL[ch.table_name]})"
    head = f"select '{ch.table_name}' as table_name, '{ch.column_name}' as column_name, '{ch.check_name}' as check_name"
    c = ch.column_name
    if ch.check_name == UNIQUE:
        return (f"{head}, cast({c} as varchar) as value, count(*) as n from {rel} t "
                f"where {c} is not null group by {c} having count(*) > 1")
    if ch.check_name == NOT_NULL:
        return f"{head}, cast(null as varchar) as value, count(*) as n from {rel} t where {c} is null having count(*) > 0"
    values = ", ".join(_lit(v) for v in ch.accepted)
    return (f"{head}, cast({c} as varchar) as value, count(*) as n from {rel} t "
            f"where {c} is not null and {c} not in ({values}) group by {c}")


def _report_sql(checks) -> str:
    failures = "\nunion all\n".join(_failure_sql(ch) for ch in checks)
    declared = ", ".join(f"('{c.table_name}', '{c.column_name}', '{c.check_name}')" for c in checks)
    return f"""
with f as ({failures}),
counted as (select table_name, column_name, check_name,
              case when any_value(check_name) = 'not_null' then sum(n) else count(*) end as failures
            from f group by 1, 2, 3)
select d.table_name, d.column_name, d.check_name, cast(coalesce(c.failures, 0) as bigint) as failures,
  coalesce(c.failures, 0) = 0 as passed
from (values {declared}) as d(table_name, column_name, check_name)
left join counted c using (table_name, column_name, check_name)
"""


DATA_TESTS_RAW_AND_STAGING_SQL = _report_sql(RAW_AND_STAGING_CHECKS)
DATA_TESTS_MARTS_SQL = _report_sql(MART_CHECKS)
DATA_QUALITY_REPORT_SQL = _report_sql(ALL_CHECKS)
DATA_TEST_FAILURES_SQL = "\nunion all\n".join(_failure_sql(ch) for ch in ALL_CHECKS)
