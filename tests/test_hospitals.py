"""Transfers, alarms and period figures of hospitals, against plain loops and exact counts."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.oracle import duck
from wardline.plans import hospitals
from wardline.sources.tables import Warehouse, read_table


def test_without_transfers_all_weigh_the_same(spark, small):
    register = read_table(spark, small, "stay_register").withColumn("patient_nbr", F.col("encounter_id"))
    found = hospitals.hospital_transfer_ranking(register).collect()
    assert all(math.isclose(r.importance, 1 / len(found)) for r in found)
    assert hospitals.hospital_transfer_ranking(register.limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_alarms_equal_a_loop_over_weeks(spark, scale):
    found = sorted(hospitals.hospital_readmission_alarms_job(spark, data_dir(scale)).collect(), key=lambda r: (r.site_code, r.week_start))
    rate = sum(r.readmissions_30d for r in found) / sum(r.discharges for r in found)
    site, excess, run = None, 0.0, 0
    for r in found:
        if r.site_code != site:
            site, excess, run = r.site_code, 0.0, 0
        excess = excess + r.readmissions_30d - rate * r.discharges
        run += r.discharges
        if excess < 1e-9:
            excess, run = 0.0, 0
        assert r.week_start.weekday() == 0 and math.isclose(r.running_excess, excess, abs_tol=1e-9) and r.run_discharges == run
        assert r.alarm == (excess > 3 * math.sqrt(run * rate * (1 - rate)))


def test_period_figures_come_from_stored_days(spark, medium, tmp_path):
    register = read_table(spark, medium, "stay_register")
    warehouse = Warehouse(spark, root=str(tmp_path))
    early = register.where("admitted_on < '2004-03-15'")
    hospitals.update_daily_admissions(early, warehouse)
    # A late entry changes one early day; all later days are new.
    daily = hospitals.update_daily_admissions(register, warehouse)
    assert warehouse.batches(hospitals.DAILY_TABLE) == [0, 1]
    assert hospitals.update_daily_admissions(register, warehouse).count() == daily.count()
    assert warehouse.batches(hospitals.DAILY_TABLE) == [0, 1]
    assert spark.read.parquet(warehouse.path(hospitals.DAILY_TABLE)).where("batch = 1 and admitted_on < '2004-03-15'").isEmpty()
    want = {tuple(r[:3]): r[3:] for r in duck(medium).execute("""
        with p as (select *, unnest(['month', 'quarter', 'year']) as kind from stay_register)
        select site_code, kind, cast(date_trunc(kind, admitted_on) as date) as start, count(*), count(distinct patient_nbr) from p
        group by grouping sets ((site_code, kind, start), (kind, start))""").fetchall()}
    found = hospitals.hospital_period_figures(daily).collect()
    assert len(found) == len(want)
    for r in found:
        admissions, patients = want[r.site_code, r.period_kind, r.period_start]
        assert r.admissions == admissions and abs(r.patients - patients) <= max(1, 0.05 * patients)
