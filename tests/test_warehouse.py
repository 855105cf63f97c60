"""Stored tables can be replaced while results of earlier versions are still in use."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from wardline.plans.build import build_all_models, refuse_malformed_codes
from wardline.plans.clusters import lloyd
from wardline.plans.deliveries import merge_extract_deliveries_job
from wardline.plans.staging import extract
from wardline.sources.tables import Warehouse


def test_earlier_result_stays_readable(spark, scratch):
    warehouse = Warehouse(spark, root=f"{scratch}/versions")
    assert not warehouse.exists("numbers")
    first = warehouse.replace(spark.range(3), "numbers")
    second = warehouse.replace(spark.range(5), "numbers")
    assert (first.count(), second.count(), warehouse.table("numbers").count()) == (3, 5, 5)


def test_failed_write_changes_nothing(spark, scratch):
    warehouse = Warehouse(spark, root=f"{scratch}/failures")
    warehouse.replace(spark.range(3), "numbers")
    with pytest.raises(Exception):
        warehouse.replace(spark.range(5).select(F.raise_error(F.lit("stop")).alias("id")), "numbers")
    os.makedirs(f"{scratch}/failures/analytics/numbers/version-9")  # a write that never finished
    assert warehouse.table("numbers").count() == 3


def test_each_source_has_its_own_state(spark, small, odd):
    counts = [merge_extract_deliveries_job(spark, folder).count() for folder in (small, odd, small)]
    wanted = [extract(spark, folder).select("encounter_id").dropna().distinct().count() for folder in (small, odd, small)]
    assert counts == wanted


def test_malformed_code_stops_the_build(spark, small, scratch):
    warehouse = Warehouse(spark, root=f"{scratch}/malformed")
    raw = extract(spark, small).withColumn("diag_2", F.lit("4O8"))  # a letter O, made up for the test
    with pytest.raises(ValueError, match="4O8"):
        build_all_models(raw, warehouse)
    assert not warehouse.exists("fct_encounter")
    refuse_malformed_codes(spark.createDataFrame([("428",), ("V57",), (None,)], "icd9_code string"))


def test_clusters_settle_from_poor_centroids(spark):
    points = spark.createDataFrame([(float(x), float(y)) for x, y in ((0, 0), (0, 1), (9, 9), (9, 8), (20, 0), (21, 0))], "x double, y double")
    found = lloyd(points, [(0, 0), (0, 0.4), (0, 0.9)], features=("x", "y"))
    assert sorted(map(tuple, found)) == [(0.0, 0.5), (9.0, 8.5), (20.5, 0.0)]
    with pytest.raises(ValueError):
        lloyd(points.limit(2), [(0, 0), (1, 1), (2, 2)], features=("x", "y"))
