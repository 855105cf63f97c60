"""Full rebuild: row counts match, views are published, reruns leave identical tables."""

from __future__ import annotations

from tests.oracle import assert_same, duck
from wardline.plans import build
from wardline.plans.lookups import check_stored_loads, load_id_mappings, mapping_lines, verify_loads
from wardline.plans.staging import extract
from wardline.sources.tables import Warehouse


def test_build_counts_match_reference_sql(spark, odd):
    assert_same(build.build_all_models_job(spark, odd), duck(odd), build.BUILD_ALL_MODELS_SQL)
    for view in ("stg_encounters", "stg_diagnoses", "stg_medications", "int_age_numeric", "int_icd9_grouped"):
        assert spark.table(view).count() > 0


def test_rebuild_is_identical(spark, small, scratch):
    wh = Warehouse(spark, root=f"{scratch}/rebuild")
    build.build_all_models(extract(spark, small), wh)
    first = {t: sorted(map(str, wh.table(t).collect())) for t in ("fct_encounter", "dim_patient", "dim_diagnosis_category")}
    build.build_all_models(extract(spark, small), wh)
    second = {t: sorted(map(str, wh.table(t).collect())) for t in first}
    assert first == second
    assert sorted(map(str, spark.table("analytics.fct_encounter").collect())) == first["fct_encounter"]


def test_missing_and_short_tables_are_reported(spark, small, scratch):
    wh = Warehouse(spark, root=f"{scratch}/loads", database="raw")
    raw, mapping = extract(spark, small), mapping_lines(spark, small)
    expected = verify_loads(raw, load_id_mappings(mapping, wh))
    assert {r.table_name for r in check_stored_loads(expected, wh).where("not matches").collect()} == {"raw_encounters"}
    wh.replace(raw, "raw_encounters")
    assert check_stored_loads(expected, wh).where("not matches").count() == 0
    wh.replace(raw.limit(5), "raw_encounters")
    assert [r.stored_rows for r in check_stored_loads(expected, wh).where("not matches").collect()] == [5]
