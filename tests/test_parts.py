"""Merging by parts gives the table of a full merge, and writes only the parts that change."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import rows_of_spark
from wardline.plans import deliveries
from wardline.plans.deliveries import current_table, delivered_rows, deliveries_table, latest_versions, merge_into_current
from wardline.plans.staging import extract
from wardline.sources import parts
from wardline.sources.tables import Warehouse


def test_a_late_delivery_rewrites_few_parts(spark, small, tmp_path, monkeypatch):
    monkeypatch.setattr(parts.merge_parts, "__defaults__", (300,))
    warehouse = Warehouse(spark, root=str(tmp_path), database="raw")
    rows = delivered_rows(extract(spark, small), deliveries_table(spark, small))
    newest = rows.agg(F.max("encounter_id")).first()[0]
    late = rows.where(F.col("encounter_id") > newest - 2000)
    merge_into_current(warehouse, rows.where(F.col("encounter_id") <= newest - 2000))
    before = {r.part: r.folder for r in warehouse.table("encounter_current/parts").collect()}
    merge_into_current(warehouse, late)
    after = {r.part: r.folder for r in warehouse.table("encounter_current/parts").collect()}
    changed = {p for p in after if after[p] != before.get(p)}
    assert len(before) > 5 and 0 < len(changed) <= 2
    want = rows_of_spark(latest_versions(rows))
    assert rows_of_spark(current_table(warehouse)) == want
    assert rows_of_spark(merge_into_current(warehouse, rows.where("delivery_id % 3 = 0"))) == want  # known rows change nothing

    # A merge that fails leaves the table as it was.
    monkeypatch.setattr(deliveries, "latest_versions", lambda x: x.select("no_such_column"))
    with pytest.raises(Exception, match="no_such_column"):
        merge_into_current(warehouse, late)
    assert rows_of_spark(current_table(warehouse)) == want


def test_a_crowded_part_is_written_by_several_tasks(spark, small, tmp_path, monkeypatch):
    monkeypatch.setattr(parts, "ROWS_PER_TASK", 500)
    warehouse = Warehouse(spark, root=str(tmp_path), database="raw")
    rows = delivered_rows(extract(spark, small), deliveries_table(spark, small))
    merged = merge_into_current(warehouse, rows)
    assert warehouse.table("encounter_current/parts").count() == 1
    assert merged.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0] < 1000
