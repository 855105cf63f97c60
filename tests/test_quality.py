"""Declared data tests: counts agree with reference SQL, and planted faults are found."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from wardline.plans import quality_checks as qc
from wardline.plans.staging import extract

CASES = [
    ("data_tests_raw_and_staging", qc.data_tests_raw_and_staging_job, qc.DATA_TESTS_RAW_AND_STAGING_SQL),
    ("data_tests_marts", qc.data_tests_marts_job, qc.DATA_TESTS_MARTS_SQL),
    ("data_test_failures", qc.data_test_failures_job, qc.DATA_TEST_FAILURES_SQL),
    ("data_quality_report", qc.data_quality_report_job, qc.DATA_QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, odd, name, job, sql):
    assert_same(job(spark, odd), duck(odd), sql)


def test_reports_share_marts_until_the_extract_changes(spark, small, tmp_path):
    path, rows = str(tmp_path / "encounter_extract.parquet"), extract(spark, small)
    rows.limit(50).write.parquet(path)
    first, again = (qc.built_relations(spark, str(tmp_path))["fct_encounter"] for _ in range(2))
    assert first.inputFiles() == again.inputFiles()
    rows.limit(1).withColumn("encounter_id", F.lit(-1).cast("long")).write.mode("append").parquet(path)
    assert qc.built_relations(spark, str(tmp_path))["fct_encounter"].count() == first.count() + 1


def test_sixty_one_checks():
    assert len(qc.ALL_CHECKS) == 61


def test_planted_faults_are_reported(spark, small):
    raw = extract(spark, small)
    # Plant one duplicated id, one NULL patient and one unaccepted outcome.
    first = raw.limit(1)
    dirty = (raw.unionByName(first)
             .unionByName(first.withColumn("encounter_id", F.lit(-1).cast("long"))
                          .withColumn("patient_nbr", F.lit(None).cast("long"))
                          .withColumn("readmitted", F.lit("MAYBE"))))
    report = {(r.table_name, r.column_name, r.check_name): r.failures
              for r in qc.run_tests(spark, qc.relations(dirty), qc.RAW_AND_STAGING_CHECKS).collect()}
    clean = {(r.table_name, r.column_name, r.check_name): r.failures
             for r in qc.run_tests(spark, qc.relations(raw), qc.RAW_AND_STAGING_CHECKS).collect()}
    assert report[("raw", "encounter_id", "unique")] == clean[("raw", "encounter_id", "unique")] + 1
    assert report[("raw", "patient_nbr", "not_null")] == clean[("raw", "patient_nbr", "not_null")] + 1
    assert report[("raw", "readmitted", "accepted_values")] == clean[("raw", "readmitted", "accepted_values")] + 1


def test_nulls_pass_unique_and_accepted_checks(spark):
    from wardline.operators.quality import ACCEPTED, NOT_NULL, UNIQUE, Check, check_list, offending_values, summarize
    df = spark.createDataFrame([(None,), (None,), ("a",)], "x string")
    checks = [Check("t", "x", UNIQUE), Check("t", "x", NOT_NULL), Check("t", "x", ACCEPTED, ("a",))]
    got = {r.check_name: r.failures for r in summarize(check_list(spark, checks), offending_values(df, checks)).collect()}
    assert got == {"unique": 0, "not_null": 2, "accepted_values": 0}
