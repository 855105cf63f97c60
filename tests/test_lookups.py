"""Lookup files, decoding, load verification and load profiles."""

from __future__ import annotations

import csv
import io

import pytest
from pyspark.errors import AnalysisException

from tests.oracle import assert_same, duck
from wardline.functions.nulls import NULL_TOKENS
from wardline.plans import loads, lookups as lk
from wardline.sources.csv_lines import load_encounter_files, parse_csv_lines
from wardline.sources.schema import ENCOUNTER_ATTRIBUTES
from wardline.sources.sectioned import read_lookup_files, split_sectioned_lines
from wardline.sources.tables import Warehouse

CASES = [
    ("load_id_mappings", lk.load_id_mappings_job, lk.LOAD_ID_MAPPINGS_SQL),
    ("verify_loads", lk.verify_loads_job, lk.VERIFY_LOADS_SQL),
    ("fct_encounter_decoded", lk.fct_encounter_decoded_job, lk.FCT_ENCOUNTER_DECODED_SQL),
    ("readmission_by_admission_type", lk.readmission_by_admission_type_job, lk.READMISSION_BY_ADMISSION_TYPE_SQL),
    ("readmission_by_discharge_disposition", lk.readmission_by_discharge_disposition_job,
     lk.READMISSION_BY_DISCHARGE_DISPOSITION_SQL),
    ("readmission_by_admission_source", lk.readmission_by_admission_source_job,
     lk.READMISSION_BY_ADMISSION_SOURCE_SQL),
    ("unmapped_lookup_ids", lk.unmapped_lookup_ids_job, lk.UNMAPPED_LOOKUP_IDS_SQL),
    ("lookup_id_conflicts", lk.lookup_id_conflicts_job, lk.LOOKUP_ID_CONFLICTS_SQL),
    ("extract_load_profile", loads.extract_load_profile_job, loads.EXTRACT_LOAD_PROFILE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, odd, name, job, sql):
    assert_same(job(spark, odd), duck(odd), sql)


def test_sectioned_file_edge_cases(spark):
    # Invented lookup file exercising preamble, repeated headers, missing commas and bad ids.
    text = [
        "text before any header", "admission_type_id,description", "1,Emergency", "6,NULL", ",", "",
        "discharge_disposition_id,description", "9,dropped when the header repeats",
        "discharge_disposition_id,description", '19,"Home, with care"', "x,bad id", "7",
        "admission_source_id,description", "  \t ",
    ]
    lines = spark.createDataFrame([("f.csv", i + 1, t) for i, t in enumerate(text)],
                                  "file_name string, line_no long, line string")
    def key(r):
        return (r[0], r[1] is None, r[1] or 0, r[2] or "")

    got = sorted(((r.section, r.id, r.description) for r in split_sectioned_lines(lines).collect()), key=key)
    want = sorted([
        ("admission_type", 1, "Emergency"), ("admission_type", 6, "NULL"), ("admission_type", None, ""),
        ("discharge_disposition", 19, '"Home, with care"'), ("discharge_disposition", None, "bad id"),
        ("discharge_disposition", 7, None),
    ], key=key)
    assert got == want


def _brute_force_csv(rows):
    """Parse the lines table with Python's csv module: per file, header-bound dictionaries."""
    files = {}
    for r in rows:
        files.setdefault(r.file_name, []).append((r.line_no, r.line))
    parsed, profile = [], {}
    for name, lines in files.items():
        lines.sort()
        header = [h.lower().replace("-", "_") for h in next(csv.reader([lines[0][1].rstrip("\r")]))]
        n, missing = 0, 0
        for _, line in lines[1:]:
            line = line[:-1] if line.endswith("\r") else line
            if line == "":
                continue
            fields = next(csv.reader(io.StringIO(line)))
            n += 1
            for i in range(len(header)):
                v = fields[i] if i < len(fields) else None
                missing += v is None or v in NULL_TOKENS
            record = {}
            for attr, _t in ENCOUNTER_ATTRIBUTES:
                v = fields[header.index(attr)] if attr in header and header.index(attr) < len(fields) else None
                record[attr] = None if v is None or v in NULL_TOKENS else v
            parsed.append((name, record))
        profile[name] = (n, len(header), missing)
    return parsed, profile


def test_csv_lines_match_python_csv_parser(spark, odd):
    lines = spark.read.parquet(f"{odd}/extract_csv_lines.parquet")
    rows, profile = parse_csv_lines(lines)
    want_rows, want_profile = _brute_force_csv(lines.collect())
    got_profile = {r.file_name: (r.rows, r.columns, r.missing_cells) for r in profile.collect()}
    assert got_profile == want_profile
    got = sorted(str(sorted((k, None if v is None else str(v)) for k, v in r.asDict().items() if k != "file_name"))
                 for r in rows.collect())
    want = sorted(str(sorted((k, v) for k, v in rec.items())) for _, rec in want_rows)
    assert got == want


def test_csv_quoting_rules(spark):
    # Invented two-line file: quoted comma, doubled quote, carriage return, empty line.
    header = "encounter_id,medical_specialty,race"
    body = ['1,"Surgery, Thoracic",Caucasian\r', '2,"say ""hi""",?', "", "3,,NA"]
    lines = spark.createDataFrame([("f.csv", i + 1, t) for i, t in enumerate([header] + body)],
                                  "file_name string, line_no long, line string")
    rows, profile = parse_csv_lines(lines)
    got = sorted((r.encounter_id, r.medical_specialty, r.race) for r in rows.collect())
    assert got == [(1, "Surgery, Thoracic", "Caucasian"), (2, 'say "hi"', None), (3, None, None)]
    assert [(r.rows, r.columns, r.missing_cells) for r in profile.collect()] == [(3, 3, 3)]


def test_load_encounter_csv_rerun_is_identical(spark, odd):
    first = sorted(map(tuple, loads.load_encounter_csv_job(spark, odd).collect()))
    table1 = sorted(map(str, Warehouse(spark, database="raw").table("raw_encounters").collect()))
    second = sorted(map(tuple, loads.load_encounter_csv_job(spark, odd).collect()))
    table2 = sorted(map(str, Warehouse(spark, database="raw").table("raw_encounters").collect()))
    assert first == second and table1 == table2 and len(table1) > 0


def test_files_load_like_their_lines(spark, odd, tmp_path):
    # A small block size makes Spark read the made-up file in several tasks.
    header = "encounter_id,medical_specialty,race"
    body = [f'{k},"Surgery, {k}",{"?" if k % 3 else "Asian"}\r' for k in range(2000)]
    (tmp_path / "a.csv").write_text("\n".join([header, *body[:1000], header, "", *body[1000:]]), newline="")
    (tmp_path / "b.csv").write_text("race,encounter_id\nAsian,5\n")
    warehouse = Warehouse(spark, root=str(tmp_path / "warehouse"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        profile = load_encounter_files(spark, [str(tmp_path / "*.csv")], warehouse).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r.rows, r.columns, r.missing_cells) for r in profile) == [(1, 2, 0), (2000, 3, 1333)]
    loaded = warehouse.table("raw_encounters").select("encounter_id", "medical_specialty", "race").collect()
    assert sorted(map(tuple, loaded), key=str) == sorted(
        [(k, f"Surgery, {k}", None if k % 3 else "Asian") for k in range(2000)] + [(5, None, "Asian")], key=str)


def test_missing_extract_fails_and_missing_lookup_is_skipped(spark, tmp_path):
    with pytest.raises(AnalysisException):
        load_encounter_files(spark, [str(tmp_path / "none.csv")], Warehouse(spark, root=str(tmp_path / "warehouse")))
    (tmp_path / "ids.csv").write_text("admission_type_id,description\n1,Emergency\n")
    lines = read_lookup_files(spark, [str(tmp_path / "none.csv"), str(tmp_path / "ids.csv")])
    assert [(r.section, r.id, r.description) for r in split_sectioned_lines(lines).collect()] == [("admission_type", 1, "Emergency")]
    assert read_lookup_files(spark, [str(tmp_path / "none.csv")]).count() == 0
