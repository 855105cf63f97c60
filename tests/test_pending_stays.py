"""Pending stays: which are scored, by what they are trained, and their ranks within each hospital."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from wardline.plans import pending_stays as pending
from wardline.plans.marts import fact_from_folder
from wardline.sources.schema import ENCOUNTER_ATTRIBUTES
from wardline.sources.tables import Warehouse, read_table


def test_ranks_equal_a_count_of_higher_scores(spark):
    rows = [("a", 0.5), ("a", 0.5), ("a", 0.50001), ("a", 0.9), ("a", 1.0), ("a", 0.0), (None, 0.2), (None, 0.3), (None, 0.3), ("b", 0.1)]
    scores = spark.createDataFrame([(k, s, r) for k, (s, r) in enumerate(rows)], "encounter_id long, site_code string, risk_score double")
    expected = {k: 1 + sum(s == site and r > score for s, r in rows) for k, (site, score) in enumerate(rows)}
    for bands in (1, 3, 4096):
        assert {r.encounter_id: r.site_rank for r in pending.rank_within_sites(scores, bands).collect()} == expected


def test_latest_listed_version_is_pending(spark):
    day = datetime.datetime(2008, 1, 1)
    deliveries = spark.createDataFrame(
        [(1, "old", "S001", day, day), (2, "new", "S002", day + datetime.timedelta(1), day)],
        "delivery_id long, file_name string, site_code string, received_at timestamp, period_start timestamp")
    versions = [("old", 7, 1), ("new", 7, 2), ("unlisted", 7, 3), ("unlisted", 8, 4), ("new", None, 5)]
    rows = spark.createDataFrame(versions, "file_name string, encounter_id long, time_in_hospital int")
    rows = rows.select("file_name", *[F.col(c) if c in rows.columns else F.lit(None).cast(t).alias(c) for c, t in ENCOUNTER_ATTRIBUTES])
    found = pending.pending_stays(rows, deliveries).collect()
    assert {(r.encounter_id, r.length_of_stay_days, r.site_code) for r in found} == {(7, 2, "S002"), (8, 4, None)}


def test_outcomes_of_pending_stays_change_nothing(spark, small, tmp_path):
    fact = fact_from_folder(spark, small)
    awaited = fact.where("encounter_id % 7 = 0").dropDuplicates(["encounter_id"]).withColumn("site_code", F.lit("S001")).cache()
    unknown = awaited.withColumn("readmitted_30d_flag", F.lit(1))
    scored = []
    for rows, known in ((awaited, fact), (unknown, fact.where("encounter_id % 7 <> 0"))):
        store = Warehouse(spark, root=str(tmp_path), database=str(len(scored)))
        scored.append({r.encounter_id: round(r.risk_score, 6) for r in pending.score_pending_stays(rows, known, store).collect()})
        assert store.model("pending_risk") is not None
    assert scored[0] == scored[1] and len(scored[0]) == awaited.count()


def test_every_pending_stay_of_a_folder_is_listed_once(spark, small):
    found = pending.score_pending_stays_job(spark, small).collect()
    assert len({r.encounter_id for r in found}) == len(found) > 0
    assert all(0 <= r.risk_score <= 1 for r in found)
    listed = {r.site_code for r in read_table(spark, small, "extract_deliveries").where("kind = 'pending'").collect()}
    assert {r.site_code for r in found} <= listed | {None}
