"""Delivery versions, the current-state table, reconciliation and triage."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from wardline.plans import deliveries as d
from wardline.sources.tables import Warehouse

CASES = [
    ("merge_extract_deliveries", d.merge_extract_deliveries_job, d.MERGE_EXTRACT_DELIVERIES_SQL),
    ("fct_encounter_current", d.fct_encounter_current_job, d.FCT_ENCOUNTER_CURRENT_SQL),
    ("site_readmission_rates", d.site_readmission_rates_job, d.SITE_READMISSION_RATES_SQL),
    ("readmission_trend_by_year", d.readmission_trend_by_year_job, d.READMISSION_TREND_BY_YEAR_SQL),
    ("outcome_revisions_by_site", d.outcome_revisions_by_site_job, d.OUTCOME_REVISIONS_BY_SITE_SQL),
    ("delivery_reconciliation", d.delivery_reconciliation_job, d.DELIVERY_RECONCILIATION_SQL),
    ("quarantine_invalid_encounters", d.quarantine_invalid_encounters_job, d.QUARANTINE_INVALID_ENCOUNTERS_SQL),
    ("duplicate_encounter_report", d.duplicate_encounter_report_job, d.DUPLICATE_ENCOUNTER_REPORT_SQL),
    ("encounter_history", d.snapshot_encounter_history_job, d.SNAPSHOT_ENCOUNTER_HISTORY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, odd, name, job, sql):
    assert_same(job(spark, odd), duck(odd), sql)


def test_merge_is_order_independent_and_idempotent(spark, odd, scratch):
    raw = d.extract(spark, odd)
    deliveries = d.deliveries_table(spark, odd)
    rows = d.delivered_rows(raw, deliveries)
    wh = Warehouse(spark, root=f"{scratch}/merge-order", database="raw")
    # Newest deliveries first, then the older ones, then everything again.
    cut = rows.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    d.merge_into_current(wh, rows.where(F.col("received_at") > cut))
    d.merge_into_current(wh, rows.where(F.col("received_at") <= cut))
    once = sorted(map(str, d.current_table(wh).select("encounter_id", "delivery_id", "readmitted").collect()))
    d.merge_into_current(wh, rows)
    twice = sorted(map(str, d.current_table(wh).select("encounter_id", "delivery_id", "readmitted").collect()))
    full = sorted(map(str, d.latest_versions(rows).select("encounter_id", "delivery_id", "readmitted").collect()))
    assert once == full and twice == full


def test_version_changes_brute_force(spark, odd):
    raw = d.extract(spark, odd)
    deliveries = d.deliveries_table(spark, odd)
    got = {(r.encounter_id, r.from_delivery_id, r.to_delivery_id): r.changed_columns
           for r in d.encounter_version_changes(raw, deliveries).collect()}
    received = {r.delivery_id: r.received_at for r in deliveries.collect()}
    from wardline.sources.schema import ATTRIBUTE_NAMES, EXTRACT_COLUMNS
    versions = {}
    for r in raw.where(F.col("encounter_id").isNotNull()).dropDuplicates().collect():
        versions.setdefault(r.encounter_id, []).append(r)
    want = {}
    for eid, vs in versions.items():
        vs.sort(key=lambda r: (received[r.delivery_id], r.delivery_id))
        if len({r.delivery_id for r in vs}) < len(vs):
            continue  # two versions in one delivery have no defined order
        for a, b in zip(vs, vs[1:]):
            changed = [c for c in ATTRIBUTE_NAMES if a[c] != b[c]]
            if changed:
                want[(eid, a.delivery_id, b.delivery_id)] = changed
    for k, v in want.items():
        assert got[k] == v
    assert len(EXTRACT_COLUMNS) == 51


def test_version_changes_match_reference_sql(spark, odd):
    assert_same(d.encounter_version_changes_job(spark, odd), duck(odd), d.ENCOUNTER_VERSION_CHANGES_SQL)
