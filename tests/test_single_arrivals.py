"""Stays that arrived once are classified and dated by the task that read them."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from wardline.plans import deliveries as d
from wardline.sources.schema import ENCOUNTER_ATTRIBUTES


@pytest.fixture
def sent(spark):
    """200 stays in five partitions, whose number stands in ``weight``, and their delivery; made up for these tests."""
    known = {"encounter_id": F.col("id"), "weight": F.spark_partition_id().cast("string"), "delivery_id": F.lit(1).cast("long")}
    kinds = [*((c, t) for c, t in ENCOUNTER_ATTRIBUTES if c != "delivery_id"), ("delivery_id", "long")]
    raw = spark.range(0, 200, 1, 5).select(*[known.get(c, F.lit(None).cast(t)).alias(c) for c, t in kinds])
    day = datetime.datetime(2008, 1, 1)
    sent = spark.createDataFrame([(1, day, "A", day)], "delivery_id long, received_at timestamp, site_code string, period_start timestamp")
    return raw, F.broadcast(sent)


def stayed(rows, place: str = "weight") -> int:
    return rows.where(F.spark_partition_id().cast("string") == F.col(place)).count()


def test_triage(spark, sent):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        assert stayed(d.triage(sent[0])) == 200
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_history(sent):
    assert stayed(d.encounter_history(*sent)) == 200


def test_latest_and_first_version(sent):
    assert stayed(d.stay_history(d.delivered_rows(*sent), ("weight",)), "latest.weight") == 200
