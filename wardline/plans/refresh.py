"""The full refresh: load everything, build the models, publish them together, test them and count what was stored."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession

from wardline.functions.clinical import DRUG_COLUMNS
from wardline.plans.build import refuse_malformed_codes
from wardline.plans.deliveries import deliveries_table, delivered_rows, latest_versions
from wardline.plans.intermediate import INT_AGE_NUMERIC_SQL, INT_ICD9_GROUPED_SQL
from wardline.plans.lookups import mapping_lines
from wardline.plans.marts import dim_diagnosis_category, dim_patient, fct_encounter
from wardline.plans.quality_checks import ALL_CHECKS, raw_encounters, run_tests, store_results
from wardline.plans.sqltext import TOKENS_SQL
from wardline.plans.staging import STG_DIAGNOSES_SQL, STG_ENCOUNTERS_SQL, extract, stg_diagnoses, stg_encounters
from wardline.session import join_path, path_exists
from wardline.sources.csv_lines import parse_csv_lines
from wardline.sources.releases import VIEW, Relation, count_rows, publish_release, store_table
from wardline.sources.schema import EXTRACT_COLUMNS
from wardline.sources.sectioned import lookup_tables, split_sectioned_lines
from wardline.sources.tables import Warehouse, read_table, small_splits, source_key

_DRUGS = ", ".join(f"'{d.replace('_', '-')}', {d}" for d in DRUG_COLUMNS)
# One scan for all drugs; a union would read the stays once for each.
MEDICATIONS_VIEW_SQL = f"""
select encounter_id, medication_name, dose_status,
  case when dose_status = 'No' then 0 else 1 end as on_medication_flag,
  case when dose_status in ('Up', 'Down') then 1 else 0 end as dose_changed_flag,
  case when dose_status = 'Up' then 1 when dose_status = 'Down' then -1 else 0 end as dose_direction
from (select encounter_id, medication_name, case when dose in ({TOKENS_SQL}) then null else dose end as dose_status
      from (select encounter_id, stack({len(DRUG_COLUMNS)}, {_DRUGS}) as (medication_name, dose) from encounter_extract))
"""
STAGING_VIEWS = {
    "stg_encounters": STG_ENCOUNTERS_SQL,
    "stg_diagnoses": STG_DIAGNOSES_SQL,
    "stg_medications": MEDICATIONS_VIEW_SQL,
    "int_age_numeric": INT_AGE_NUMERIC_SQL,
    "int_icd9_grouped": INT_ICD9_GROUPED_SQL,
}


def load_all_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered stays, and those of pending files with the delivery that each file belongs to."""
    pending, _ = parse_csv_lines(read_table(spark, folder, "extract_csv_lines"))
    files = deliveries_table(spark, folder).select("file_name", "delivery_id")
    return extract(spark, folder).select(*EXTRACT_COLUMNS).unionByName(pending.join(files, "file_name", "left").select(*EXTRACT_COLUMNS))


def refresh_warehouse(spark: SparkSession, folder: str, store: Warehouse) -> DataFrame:
    """Refresh all relations from ``folder`` and return each with its rows.

    Loaded tables go to schema ``raw``, views to ``staging`` and marts to ``analytics``.
    All change together, and only after everything is stored; a run that stops before
    leaves the earlier relations as they were.  A missing extract is an error, a missing
    lookup file is not.  The results of all declared data tests are stored as
    ``test_report``; failed tests, and tables that don't hold what was written, are warned of.
    """
    with small_splits(spark):
        relation, raw = store_table(store, load_all_stays(spark, folder), "raw", "encounters")
    relations = [relation]
    if path_exists(spark, join_path(folder, "id_mapping_lines.parquet")):
        for name, table in lookup_tables(split_sectioned_lines(mapping_lines(spark, folder))).items():
            relations.append(store_table(store, table, "raw", name)[0])

    current = store.replace(latest_versions(delivered_rows(raw, deliveries_table(spark, folder))), "current_stays")
    stays = stg_encounters(current)
    refuse_malformed_codes(stg_diagnoses(stays))
    source = f"from parquet.`{store.location('current_stays')}`"
    relations += [Relation("staging", name, VIEW, sql.replace("from encounter_extract", source)) for name, sql in STAGING_VIEWS.items()]
    with small_splits(spark):
        relation, fact = store_table(store, fct_encounter(stays), "analytics", "fct_encounter")
        relations.append(relation)
        for name, model in (("dim_patient", dim_patient), ("dim_diagnosis_category", dim_diagnosis_category)):
            relations.append(store_table(store, model(fact), "analytics", name)[0])

    publish_release(store, relations)
    counts = count_rows(store, relations)
    for relation, rows in zip(relations, counts, strict=True):
        if relation.written is not None and rows != relation.written:
            warnings.warn(f"{relation.full_name} holds {rows} rows, but {relation.written} were written")
    check_release(store, relations)
    return spark.createDataFrame(
        [(r.schema_name, r.relation_name, r.relation_kind, rows) for r, rows in zip(relations, counts, strict=True)],
        "schema_name string, relation_name string, relation_kind string, rows long")


def check_release(store: Warehouse, relations: list[Relation]) -> DataFrame:
    """Run the declared data tests on the published relations, and store and return their report."""
    tested = {r.relation_name: store.spark.table(r.full_name) for r in relations}
    tested["raw"] = raw_encounters(tested["encounters"])
    report = store_results(store, run_tests(store.spark, tested, ALL_CHECKS), "test_report")
    for failed in report.where("not passed").orderBy("table_name", "column_name", "check_name").collect():
        warnings.warn(f"data test {failed.check_name} fails for {failed.failures} values of {failed.table_name}.{failed.column_name}")
    return report


def refresh_warehouse_job(spark: SparkSession, folder: str) -> DataFrame:
    return refresh_warehouse(spark, folder, Warehouse(spark, database=f"releases/{source_key(folder)}"))

