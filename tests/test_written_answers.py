"""Analyses of a small extract made up for the test, against answers written out by hand."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from wardline.functions.clinical import icd9_category
from wardline.functions.nulls import null_if_token
from wardline.operators.rates import readmission_rates
from wardline.plans import deliveries as d
from wardline.plans.marts import fct_encounter
from wardline.plans.patients import patient_first_last_encounter
from wardline.plans.staging import stg_encounters
from wardline.sources.schema import ENCOUNTER_ATTRIBUTES


def extract_of(spark, names, rows):
    """Extract rows with the given columns; all others are NULL."""
    given = names.split()
    types = dict(ENCOUNTER_ATTRIBUTES)
    schema = ", ".join(f"{n} {types[n].simpleString() if n in types else 'bigint'}" for n in given)
    rest = [F.lit(None).cast(t).alias(n) for n, t in ENCOUNTER_ATTRIBUTES if n not in given]
    if "delivery_id" not in given:
        rest.append(F.lit(1).cast("bigint").alias("delivery_id"))
    return spark.createDataFrame(rows, schema).select("*", *rest).select(*types, "delivery_id")


def answers(df, names):
    return sorted((tuple(r) for r in df.select(*names.split()).collect()), key=str)


@pytest.fixture(scope="module")
def stays(spark):
    raw = extract_of(spark, "encounter_id patient_nbr age diag_1 time_in_hospital number_outpatient number_emergency number_inpatient number_diagnoses readmitted", [
        (1, 1, "[60-70)", "428", 7, 1, 1, 0, 7, "<30"),
        (2, 1, "[70-80)", "250.8", 8, 1, 1, 1, 8, ">30"),
        (3, 2, "?", "?", 1, 0, 0, 0, 1, "NO"),
        (4, 2, "[0-10)", "V57", 1, 0, 0, 0, 1, "<30"),
        (5, 3, "[40-50)", "428", 1, 0, 0, 0, 1, "NO"),
        (5, 3, "[40-50)", "428", 1, 0, 0, 0, 1, "NO"),
        (None, 3, "[40-50)", "428", 1, 0, 0, 0, 1, "<30"),
    ])
    return fct_encounter(stg_encounters(raw))


def test_fact(stays):
    assert answers(stays, "encounter_id age_midpoint age_group primary_diagnosis_category high_utilizer_flag long_stay_flag complex_case_flag readmitted_30d_flag") == [
        (1, 65, "Senior", "Circulatory", 0, 0, 0, 1),
        (2, 75, "Senior", "Diabetes", 1, 1, 1, 0),
        (3, None, "Unknown", "Other", 0, 0, 0, 0),
        (4, 5, "Young", "Other", 0, 0, 0, 1),
        (5, 45, "Middle", "Circulatory", 0, 0, 0, 0),
        (5, 45, "Middle", "Circulatory", 0, 0, 0, 0),
    ]


def test_rates_and_patients(stays):
    rates = readmission_rates(stays, ["primary_diagnosis_category"])
    assert answers(rates, "primary_diagnosis_category encounters readmissions_30d readmission_rate_30d_pct") == [
        ("Circulatory", 3, 1, 33.33), ("Diabetes", 1, 0, 0.0), ("Other", 2, 1, 50.0)]
    assert answers(patient_first_last_encounter(stays), "patient_id first_encounter_id last_encounter_id encounter_rows distinct_encounters last_readmitted_30d_flag") == [
        (1, 1, 2, 2, 2, 0), (2, 3, 4, 2, 2, 1), (3, 5, 5, 2, 1, 0)]


def test_deliveries(spark):
    raw = extract_of(spark, "encounter_id patient_nbr diag_1 readmitted delivery_id", [
        (1, 1, "428", "NO", 1), (1, 1, "428", "<30", 2), (2, 2, "250", "NO", 1), (2, 2, "250", "NO", 1), (3, 2, "250", "NO", 2)])
    sent = spark.createDataFrame([(1, datetime(2020, 1, 9), "A", date(2019, 12, 1)), (2, datetime(2020, 2, 9), "B", date(2020, 1, 1))],
                                 "delivery_id long, received_at timestamp, site_code string, period_start date")
    rows = d.delivered_rows(raw, sent)
    assert answers(d.latest_versions(rows), "encounter_id readmitted delivery_id") == [(1, "<30", 2), (2, "NO", 1), (3, "NO", 2)]
    assert answers(d.site_readmission_rates(d.stay_history(rows, d.SITE_COLUMNS)), "site_code patients encounters readmissions_30d readmission_rate_30d_pct") == [
        ("A", 2, 2, 1, 50.0), ("B", 1, 1, 0, 0.0)]
    assert answers(d.readmission_trend_by_year(d.stay_history(rows, d.TREND_COLUMNS)), "period_year primary_diagnosis_category encounters readmissions_30d") == [
        (2019, "Circulatory", 1, 1), (2019, "Diabetes", 1, 0), (2020, "Diabetes", 1, 0)]
    assert answers(d.outcome_revisions_by_site(d.stay_history(rows, d.REVISION_COLUMNS)), "site_code stays revised to_30d") == [("A", 2, 1, 1), ("B", 1, 0, 0)]
    assert answers(d.encounter_version_changes(raw, sent), "encounter_id from_delivery_id to_delivery_id changed_columns") == [(1, 1, 2, ["readmitted"])]
    assert answers(d.duplicate_encounter_report(raw), "encounter_id rows distinct_versions deliveries kind") == [
        (1, 2, 2, 2, "versions"), (2, 2, 1, 1, "exact_repeat")]


def test_triage(spark):
    raw = extract_of(spark, "encounter_id patient_nbr gender age readmitted", [
        (1, 1, "Male", "[0-10)", "NO"), (2, 1, "male", "[5-15)", "?"), (3, None, "?", None, ">30"), (3, 1, "Female", "?", "<30"), (None, 1, None, None, "NO")])
    assert answers(d.triage(raw), "encounter_id reasons") == [
        (1, []), (2, ["bad_readmitted", "bad_gender", "bad_age"]), (3, ["duplicate_encounter_id"]), (3, ["null_patient", "duplicate_encounter_id"]), (None, ["null_encounter_id"])]


def test_every_category_range(spark):
    runs, last = [], None
    for root, category in spark.range(1001).select("id", icd9_category(F.col("id").cast("int"))).orderBy("id").collect():
        if category != last:
            runs.append((root, category))
            last = category
    assert runs == [
        (0, "Other"), (140, "Neoplasms"), (240, "Other"), (250, "Diabetes"), (251, "Other"), (390, "Circulatory"), (460, "Respiratory"),
        (520, "Digestive"), (580, "Genitourinary"), (630, "Other"), (710, "Musculoskeletal"), (740, "Other"), (785, "Circulatory"),
        (786, "Respiratory"), (787, "Digestive"), (788, "Genitourinary"), (789, "Other"), (800, "Injury"), (1000, "Other")]


def test_null_tokens(spark):
    texts = ["?", "", "None", "NA", "NULL", "N/A", "n/a", "NaN", "nan", "null", "<NA>", "#N/A", "none", " ?", "na", "NO", "0", "-"]
    found = spark.createDataFrame([(x,) for x in texts], "x string").select("x", null_if_token(F.col("x")).alias("kept")).where("kept is not null")
    assert [r.x for r in found.collect()] == ["none", " ?", "na", "NO", "0", "-"]
