"""Jobs that group all rows a task reads read little at a time, however large the files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wardline.plans import build, marts, quality_checks
from wardline.sources.tables import SPLIT_BYTES, Warehouse, small_splits

NAME = "spark.sql.files.maxPartitionBytes"


def test_a_size_set_for_the_session_is_kept(spark):
    usual = spark.conf.get(NAME)
    with small_splits(spark):
        assert spark.conf.get(NAME) == str(SPLIT_BYTES)
    assert spark.conf.get(NAME) == usual
    spark.conf.set(NAME, "1m")
    try:
        with small_splits(spark):
            assert spark.conf.get(NAME) == "1m"
    finally:
        spark.conf.set(NAME, usual)


@pytest.mark.parametrize("job", [marts.dim_patient_job, quality_checks.data_test_failures_job, quality_checks.data_quality_report_job])
def test_rows_are_grouped_in_small_splits(spark, small, monkeypatch, job):
    sizes = {}
    replace = Warehouse.replace
    monkeypatch.setattr(Warehouse, "replace", lambda self, df, name, *more: sizes.update({name: spark.conf.get(NAME)}) or replace(self, df, name, *more))
    assert job(spark, small).count() > 0
    assert sizes[{"dim_patient_job": "dim_patient", "data_test_failures_job": "test_failures", "data_quality_report_job": "test_report"}[job.__name__]] == str(SPLIT_BYTES)


@pytest.mark.parametrize("job,name", [(build.build_all_models_job, "fct_encounter"), (quality_checks.data_tests_raw_and_staging_job, "raw_and_staging_report"),
                                      (quality_checks.data_tests_marts_job, "marts_report")])
def test_stays_and_reports_are_stored_in_small_splits(spark, small, monkeypatch, job, name):
    sizes = {}
    replace = Warehouse.replace
    monkeypatch.setattr(Warehouse, "replace", lambda self, df, name, *more: sizes.update({name: spark.conf.get(NAME)}) or replace(self, df, name, *more))
    assert job(spark, small).count() > 0
    assert sizes[name] == str(SPLIT_BYTES)


def test_tasks_stay_small_after_a_shuffle(spark, tmp_path):
    rows, path = 3_000_000, str(tmp_path / "counted")
    with small_splits(spark, 2 * 2**20):
        spark.range(rows).groupBy(F.xxhash64("id").alias("hash")).count().write.parquet(path)
    counted = spark.read.parquet(path).groupBy(F.input_file_name()).count().agg(F.sum("count"), F.max("count")).first()
    assert counted[0] == rows
    assert counted[1] < rows / 12
    assert spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None) is None
