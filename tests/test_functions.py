"""Scalar rules at their edges: categories, code roots, rounding, ages, segments, flags."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wardline.functions import clinical as c
from wardline.functions.flags import flag, mean2, rate_pct


def _one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_category_boundaries(spark):
    codes = ["139", "140", "239.9", "240", "784", "785", "786", "787", "788", "789", "250.83", "V57", "E909",
             "038.9", "999", "1234", None]
    want = ["Other", "Neoplasms", "Neoplasms", "Other", "Other", "Circulatory", "Respiratory", "Digestive",
            "Genitourinary", "Other", "Diabetes", "Other", "Other", "Other", "Injury", "Other", "Other"]
    got = _one(spark, c.icd9_category(c.icd9_integer(F.col("code"))), [(x,) for x in codes], "code string")
    assert got == want


def test_code_type_and_root(spark):
    rows = [("250.83",), ("V57",), ("E909",), ("038.9",)]
    df = spark.createDataFrame(rows, "code string")
    got = [(r[0], r[1]) for r in df.select(c.icd9_code_type(F.col("code")), c.icd9_integer(F.col("code"))).collect()]
    assert got == [("N", 250), ("V", None), ("E", None), ("N", 38)]


@pytest.mark.parametrize("code", ["v57", ".5", "4O8"])
def test_malformed_code_stops_the_job(spark, code):
    df = spark.createDataFrame([(code,)], "code string")
    assert df.select(c.is_malformed_icd9(F.col("code"))).first()[0] is True
    with pytest.raises(Exception):
        df.select(c.icd9_integer(F.col("code"))).collect()


def test_exact_half_up_rates(spark):
    df = spark.createDataFrame([(23, 160), (152, 101), (1, 8), (0, 5), (5, None)], "s long, n long")
    got = [(r[0], r[1]) for r in df.select(rate_pct(F.col("s"), F.col("n")), mean2(F.col("s"), F.col("n"))).collect()]
    assert got == [(14.38, 0.14), (150.5, 1.5), (12.5, 0.13), (0.0, 0.0), (None, None)]


def test_age_brackets(spark):
    labels = ["[20-30)", "[30-40)", "[60-70)", "[90-100)", "[100-110)", "[70-80) ", None]
    df = spark.createDataFrame([(x,) for x in labels], "b string")
    got = [(r[0], r[1]) for r in df.select(c.age_midpoint(F.col("b")), c.age_group(F.col("b"))).collect()]
    assert got == [(25, "Young"), (35, "Middle"), (65, "Senior"), (95, "Elderly"), (None, "Unknown"),
                   (None, "Unknown"), (None, "Unknown")]


def test_segments_and_flags(spark):
    got = _one(spark, c.patient_segment(F.col("n")), [(x,) for x in (1, 2, 5, 6, 10, 11)], "n long")
    assert got == ["Single-encounter", "Repeat (2-5)", "Repeat (2-5)", "Frequent (6-10)", "Frequent (6-10)",
                   "Very Frequent (10+)"]
    assert _one(spark, flag(F.col("x") > 2), [(3,), (2,), (None,)], "x int") == [1, 0, 0]
