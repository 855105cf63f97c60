"""Patient histories against reference SQL; sketches within their error bounds of exact answers."""

from __future__ import annotations

import math

import pytest

from tests.oracle import assert_same, duck, rows_of_sql
from wardline.operators.sequence import block_bounds, in_blocks
from wardline.plans import patients as p
from wardline.plans import profiles as pr
from wardline.plans.marts import fact_from_folder


@pytest.mark.parametrize("blocks", [1, 7, 4096])
def test_encounter_sequence_any_block_count(spark, odd, blocks):
    df = p.patient_encounter_sequence(fact_from_folder(spark, odd), target_blocks=blocks)
    assert_same(df, duck(odd), p.PATIENT_ENCOUNTER_SEQUENCE_SQL)


CASES = [
    ("patient_first_last_encounter", p.patient_first_last_encounter_job, p.PATIENT_FIRST_LAST_ENCOUNTER_SQL),
    ("patient_demographic_conflicts", p.patient_demographic_conflicts_job, p.PATIENT_DEMOGRAPHIC_CONFLICTS_SQL),
    ("approx_frequent_diagnosis_codes", pr.approx_frequent_diagnosis_codes_job, pr.APPROX_FREQUENT_DIAGNOSIS_CODES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, odd, name, job, sql):
    assert_same(job(spark, odd), duck(odd), sql)


def test_distinct_patients_within_five_percent(spark, odd):
    got = {r[0]: r[1] for r in pr.approx_distinct_patients_by_category_job(spark, odd).collect()}
    exact = {r[0]: r[1] for r in rows_of_sql(duck(odd), pr.APPROX_DISTINCT_PATIENTS_BY_CATEGORY_SQL)}
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_column_profile_missing_exact_distinct_close(spark, odd):
    got = {r[0]: (r[1], r[2]) for r in pr.approx_column_profile_job(spark, odd).collect()}
    exact = {r[0]: (r[1], r[2]) for r in rows_of_sql(duck(odd), pr.APPROX_COLUMN_PROFILE_SQL)}
    assert len(got) == 51 and got.keys() == exact.keys()
    for k, (m, dcount) in exact.items():
        assert got[k][0] == m
        assert abs(got[k][1] - dcount) <= 0.05 * dcount


def test_stay_quantiles_within_rank_error(spark, odd):
    fct = fact_from_folder(spark, odd)
    got = {r[0]: (r[1], r[2]) for r in pr.approx_length_of_stay_quantiles(fct).collect()}
    values = {}
    for r in fct.select("primary_diagnosis_category", "length_of_stay_days").collect():
        if r[1] is not None:
            values.setdefault(r[0], []).append(r[1])
    for cat, vs in values.items():
        vs.sort()
        n = len(vs)
        for q, v in zip((0.5, 0.9), got[cat]):
            target = math.ceil(q * n)
            lo = sum(1 for x in vs if x < v) + 1
            hi = sum(1 for x in vs if x <= v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (cat, q, v)
    assert values.keys() == {category for category, (median, _) in got.items() if median is not None}


def test_one_outlier_id_leaves_blocks_even(spark):
    stays = spark.range(10_000).selectExpr("0L as patient_id", "id as encounter_id").union(spark.createDataFrame([(1, 2**60)], "patient_id long, encounter_id long"))
    blocks = in_blocks(stays, "encounter_id", block_bounds(stays, "encounter_id", 100)).groupBy("_block").count()
    assert blocks.count() >= 90 and blocks.agg({"count": "max"}).first()[0] <= 250
