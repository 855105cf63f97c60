"""Matching by propensity score, against a search of all pairs, and the balance it gives."""

from __future__ import annotations

import numpy as np
import pytest

from wardline.plans.marts import fact_from_folder
from wardline.plans.medication_effect import TRAITS, medication_change_effect_job, nearest_matches
from wardline.sources.tables import Warehouse, source_key


@pytest.mark.parametrize("blocks", [1, 40])
def test_matches_equal_a_search_of_all_pairs(spark, blocks):
    random = np.random.default_rng(4)
    scores = np.round(random.beta(2, 5, 600), 3)
    rows = [(k, int(random.random() < s), float(s)) for k, s in enumerate(scores)]
    rows += [(1000, 1, 0.999), (1001, 1, 1e-9)]
    table = spark.createDataFrame(rows, "encounter_id long, medication_changed_flag int, propensity_score double")
    found = {r.propensity_score: r.matched_encounter_id for r in nearest_matches(table, blocks=blocks).collect()}
    score_of = {k: s for k, _, s in rows}
    unchanged = np.array([s for _, changed, s in rows if not changed])
    for _, changed, s in rows:
        nearest = np.abs(unchanged - s).min()
        if found[s] is None:
            assert nearest > 0.01
        else:
            assert abs(abs(score_of[found[s]] - s) - nearest) < 1e-12 and not rows[found[s]][1]
    assert nearest_matches(table.limit(0)).count() == 0


def test_matched_stays_have_alike_traits(spark, medium):
    found = medication_change_effect_job(spark, medium).toPandas()
    assert found.encounter_id.is_unique and found[found.medication_changed_flag == 0].matched_encounter_id.isna().all()
    assert abs(found.propensity_score.mean() - found.medication_changed_flag.mean()) < 0.01
    stored = Warehouse(spark, database=f"analytics/{source_key(medium)}").table("medication_effect").collect()
    assert {r.trait for r in stored} == {"readmitted_30d_flag", *TRAITS}
    changed = found[found.medication_changed_flag == 1]
    assert changed.matched_encounter_id.notna().mean() > 0.95
    assert all(abs(r.difference) <= 0.03 for r in stored if r.trait in TRAITS)
