"""Frequent sets of conditions against a direct count of every subset."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest

from wardline.plans import conditions
from wardline.plans.deliveries import deliveries_table, delivered_rows, latest_versions
from wardline.plans.staging import extract


@pytest.mark.parametrize("percent", [1, 7])
def test_equals_a_count_of_all_subsets(spark, small, percent):
    stays = conditions.stay_items(latest_versions(delivered_rows(extract(spark, small), deliveries_table(spark, small))))
    rows = stays.collect()
    total, back, everywhere = len(rows), 0, Counter()
    readmitted = Counter()
    for r in rows:
        subsets = ["+".join(x) for k in range(1, len(r["items"]) + 1) for x in combinations(sorted(r["items"]), k)]
        everywhere.update(subsets)
        if r.readmitted_30d_flag:
            back += 1
            readmitted.update(subsets)
    want = {items: (items.count("+") + 1, everywhere[items], n) for items, n in readmitted.items() if 100 * n >= percent * back}
    found = conditions.conditions_preceding_readmission(stays, percent).collect()
    assert {r["items"]: (r["size"], r.stays, r.readmissions_30d) for r in found} == want
    assert all(abs(r.lift - (r.readmissions_30d / r.stays) / (back / total)) < 1e-9 for r in found)
    assert conditions.conditions_preceding_readmission(stays.where("readmitted_30d_flag = 0")).count() == 0


def test_sets_are_searched_among_readmitted_stays_only(spark, monkeypatch):
    searched = []
    search = conditions.frequent_sets
    monkeypatch.setattr(conditions, "frequent_sets", lambda stays, least: searched.append(stays.count()) or search(stays, least))
    rows = [(k % 4 == 0, ["250", "insulin"] if k % 3 else ["250", None, "x+y"]) for k in range(40)]
    stays = spark.createDataFrame(rows, "back boolean, items array<string>").selectExpr("int(back) as readmitted_30d_flag", "filter(items, x -> x is not null) as items")
    found = conditions.conditions_preceding_readmission(stays.repartition(7), 50).collect()
    assert searched == [10]
    assert {(r["items"], r["size"], r.stays, r.readmissions_30d) for r in found} == {("250", 1, 40, 10), ("insulin", 1, 26, 6), ("250+insulin", 2, 26, 6)}
