"""Readmission with other things being equal: excess ratios of hospitals and drivers of readmission.

Both analyses fit one effect for every value of every factor to the current
version of each stay.  A hospital's effect is what remains of its readmissions
once its patient mix is accounted for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators.effects import Effects, count_cells, fit_effects
from wardline.plans.deliveries import delivered_rows, deliveries_table, fact_with_first_delivery, stay_history
from wardline.plans.staging import extract
from wardline.sources.schema import EXTRACT_COLUMNS

FLAG = "readmitted_30d_flag"
PATIENT_MIX = ("age_group", "primary_diagnosis_category", "high_utilizer_flag", "long_stay_flag", "complex_case_flag")
DRIVERS = ("age_group", "race", "gender", "primary_diagnosis_category", "discharge_disposition_id", "a1c_result",
           "medication_changed_flag", "high_utilizer_flag", "long_stay_flag", "complex_case_flag")
EFFECT_PENALTY = 0.5
SITE_PENALTY = 12.5  # hospitals with few stays are judged close to the average


def _expect(model: Effects, factor: str):
    """Sum the fitted risk of each cell, with and without the effect of ``factor``."""
    at = 1 + list(model.values).index(factor)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [model.weights[p] for p in model.places(batch)]
            n = batch.column("n").to_numpy(zero_copy_only=False)
            odds = sum(parts)
            risks = [pa.array(n / (1 + np.exp(-x))) for x in (odds, odds - parts[at])]
            yield pa.RecordBatch.from_arrays([batch.column(factor), batch.column("n"), batch.column("flagged"), *risks],
                                             names=[factor, "n", "flagged", "predicted", "expected"])
    return run


def hospital_excess_readmission_ratio(fact: DataFrame) -> DataFrame:
    """Predicted over expected thirty-day readmissions of each ``site_code``.

    Expected readmissions are those of the same patients at an average hospital.
    Where all stays have the same outcome there is nothing to fit, and the three
    fitted columns are NULL.
    """
    cells = count_cells(fact, [*PATIENT_MIX, "site_code"], FLAG)
    model = fit_effects(cells, dict.fromkeys(PATIENT_MIX, EFFECT_PENALTY) | {"site_code": SITE_PENALTY})
    if model is None:
        none = F.lit(None).cast("double")
        risks = cells.select("site_code", "n", "flagged", none.alias("predicted"), none.alias("expected"))
    else:
        risks = cells.mapInArrow(_expect(model, "site_code"), "site_code string, n long, flagged long, predicted double, expected double")
    return risks.groupBy("site_code").agg(
        F.sum("n").alias("encounters"), F.sum("flagged").alias("readmissions_30d"),
        F.sum("predicted").alias("predicted_readmissions"), F.sum("expected").alias("expected_readmissions"),
    ).withColumn("excess_ratio", F.col("predicted_readmissions") / F.col("expected_readmissions"))


def readmission_risk_drivers(fact: DataFrame) -> DataFrame:
    """Stays, readmissions and adjusted odds ratio of every value of every factor in ``DRIVERS``."""
    cells = count_cells(fact, list(DRIVERS), FLAG)
    model = fit_effects(cells, dict.fromkeys(DRIVERS, EFFECT_PENALTY))
    pairs = F.inline(F.array(*(F.struct(F.lit(f).alias("factor"), F.col(f).alias("value")) for f in DRIVERS)))
    counts = cells.select("n", "flagged", pairs).groupBy("factor", "value").agg(
        F.sum("n").alias("encounters"), F.sum("flagged").alias("readmissions_30d"))
    ratios = [] if model is None else [(f, value, float(np.exp(x))) for f in DRIVERS for value, x in model.of(f).items()]
    ratios = fact.sparkSession.createDataFrame(ratios, "of_factor string, of_value string, odds_ratio double")
    same = (F.col("factor") == F.col("of_factor")) & F.col("value").eqNullSafe(F.col("of_value"))
    return counts.join(ratios, same, "left").select("factor", "value", "encounters", "readmissions_30d", "odds_ratio")


def _current_stays(spark: SparkSession, folder: str) -> DataFrame:
    # One delivery can hold differing rows of a stay.  Only all columns together pick the same one as the stored current state.
    return fact_with_first_delivery(stay_history(delivered_rows(extract(spark, folder), deliveries_table(spark, folder)), EXTRACT_COLUMNS))


def hospital_excess_readmission_ratio_job(spark: SparkSession, folder: str) -> DataFrame:
    return hospital_excess_readmission_ratio(_current_stays(spark, folder))


def readmission_risk_drivers_job(spark: SparkSession, folder: str) -> DataFrame:
    return readmission_risk_drivers(_current_stays(spark, folder))
