"""Fitted effects against the conditions that only the best fit meets."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardline.operators.effects import count_cells, fit_effects
from wardline.plans import adjusted_odds as a
from wardline.plans import deliveries as d
from wardline.plans.staging import extract


def test_slope_is_zero_at_the_fit(spark):
    rng = np.random.default_rng(5)
    rows = [(["x", "y", None][rng.integers(3)], int(rng.integers(4)), int(rng.random() < 0.3)) for _ in range(400)]
    penalties = {"kind": 0.5, "size": 12.5}
    model = fit_effects(count_cells(spark.createDataFrame(rows, "kind string, size int, flag int"), ["kind", "size"], "flag"), penalties)
    kind, size, intercept = model.of("kind"), model.of("size"), model.weights[0]
    over = [(k, str(s), 1 / (1 + math.exp(-(intercept + kind[k] + size[str(s)]))) - flag) for k, s, flag in rows]
    assert sum(r[2] for r in over) == pytest.approx(0, abs=1e-6)
    for at, (effects, penalty) in enumerate([(kind, 0.5), (size, 12.5)]):
        for value, effect in effects.items():
            assert sum(r[2] for r in over if r[at] == value) + 2 * penalty * effect == pytest.approx(0, abs=1e-6)


def test_hospital_ratios(spark, small):
    rows = a.hospital_excess_readmission_ratio_job(spark, small).collect()
    assert sum(r.predicted_readmissions for r in rows) == pytest.approx(sum(r.readmissions_30d for r in rows))
    for r in rows:
        low, high = sorted((1, r.readmissions_30d / r.expected_readmissions))
        assert low - 1e-9 <= r.excess_ratio <= high + 1e-9


def test_driver_ratios(spark, small):
    rows = a.readmission_risk_drivers_job(spark, small).collect()
    stays = {f: sum(r.encounters for r in rows if r.factor == f) for f in a.DRIVERS}
    assert len(set(stays.values())) == 1
    for factor in a.DRIVERS:
        assert math.prod(r.odds_ratio for r in rows if r.factor == factor) == pytest.approx(1)


def test_stays_are_the_current_versions(spark, odd):
    columns = ["encounter_id", a.FLAG, *sorted({*a.PATIENT_MIX, *a.DRIVERS})]
    merged = d.current_fact(d.latest_versions(d.delivered_rows(extract(spark, odd), d.deliveries_table(spark, odd)))).select(columns)
    found = a._current_stays(spark, odd).select(columns)
    assert found.count() and found.exceptAll(merged).count() == merged.exceptAll(found).count() == 0


def test_without_two_outcomes_there_are_no_ratios(spark, small):
    stays = a._current_stays(spark, small).withColumn(a.FLAG, F.lit(0)).limit(50)
    assert all(r.excess_ratio is None and r.encounters for r in a.hospital_excess_readmission_ratio(stays).collect())
    assert all(r.odds_ratio is None for r in a.readmission_risk_drivers(stays).collect())
    assert a.readmission_risk_drivers(stays.where("false")).count() == 0
