"""The full refresh: relations read by name, the same models as built directly, and a run that stops halfway."""

from __future__ import annotations

import warnings

import pytest

from tests.oracle import rows_of_spark
from wardline.plans import refresh
from wardline.plans.intermediate import int_age_numeric, int_icd9_grouped
from wardline.plans.staging import stg_diagnoses, stg_encounters, stg_medications
from wardline.sources.releases import MANIFEST, open_release
from wardline.sources.tables import Warehouse


def test_refresh_publishes_all_relations_together(spark, small, tmp_path, monkeypatch):
    store = Warehouse(spark, root=str(tmp_path), database="release")
    with warnings.catch_warnings(record=True) as warned:
        warnings.simplefilter("always")
        found = {(r.schema_name, r.relation_name): r for r in refresh.refresh_warehouse(spark, small, store).collect()}
    assert not [w for w in warned if "were written" in str(w.message)]
    assert store.table("test_report").count() == 61

    raw = spark.table("raw.encounters")
    stays = raw.where("encounter_id is not null").select("encounter_id").distinct().count()
    rows = {name: found["staging" if name.startswith(("stg", "int")) else "analytics", name].rows for name in ("stg_encounters", "int_age_numeric", "fct_encounter")}
    assert set(rows.values()) == {stays} and found["staging", "stg_medications"].rows == 23 * stays
    assert found["raw", "encounters"].rows == raw.count() and found["staging", "stg_diagnoses"].relation_kind == "view"

    current = store.table("current_stays")
    staged = stg_encounters(current)
    built = {"stg_encounters": staged, "stg_diagnoses": stg_diagnoses(staged), "stg_medications": stg_medications(current),
             "int_age_numeric": int_age_numeric(staged), "int_icd9_grouped": int_icd9_grouped(stg_diagnoses(staged))}
    for name, model in built.items():
        view = spark.table(f"staging.{name}")
        assert view.columns == model.columns and [f.dataType for f in view.schema] == [f.dataType for f in model.schema]
        assert rows_of_spark(view) == rows_of_spark(model)

    # A run that stops after it stored some tables leaves the earlier release in force.
    before, manifest = rows_of_spark(spark.table("analytics.fct_encounter")), store.location(MANIFEST)
    monkeypatch.setattr(refresh, "dim_patient", lambda fact: fact.select("no_such_column"))
    with pytest.raises(Exception, match="no_such_column"):
        refresh.refresh_warehouse(spark, small, store)
    assert store.location(MANIFEST) == manifest
    spark.sql("DROP TABLE analytics.fct_encounter")  # as in a new session
    open_release(store)
    assert rows_of_spark(spark.table("analytics.fct_encounter")) == before


def test_missing_lookups_are_skipped_but_extracts_are_not(spark, small, tmp_path):
    store = Warehouse(spark, root=str(tmp_path / "store"), database="release")
    folder = tmp_path / "tables"
    folder.mkdir()
    for name in ("encounter_extract", "extract_deliveries", "extract_csv_lines"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    found = refresh.refresh_warehouse(spark, str(folder), store).collect()
    assert {r.relation_name for r in found if r.schema_name == "raw"} == {"encounters"}
    with pytest.raises(Exception, match="encounter_extract|PATH_NOT_FOUND"):
        refresh.refresh_warehouse(spark, str(tmp_path / "nowhere"), store)
