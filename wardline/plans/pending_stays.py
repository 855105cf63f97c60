"""Stays of pending files, listed by risk of readmission for follow-up care.

The outcome of these stays is not known yet, or not to be trusted yet.  A model
trained on the current version of every other stay scores them, and each hospital
gets its own ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.operators.repeated import without_keys
from wardline.plans.deliveries import current_fact, delivered_rows, deliveries_table, latest_versions
from wardline.plans.marts import fct_encounter
from wardline.plans.risk import fit, score
from wardline.plans.staging import extract, stg_encounters
from wardline.sources.csv_lines import parse_csv_lines
from wardline.sources.schema import EXTRACT_COLUMNS
from wardline.sources.tables import Warehouse, read_table, source_key

SCORE_BANDS = 4096


def pending_stays(rows: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Fact rows of the latest version of each stay in ``rows``, with the ``site_code`` that sent it.

    ``rows`` are parsed file rows with their ``file_name``.  A file that ``deliveries``
    doesn't list has no site, and any listed version is newer than its versions.
    """
    files = deliveries.select("file_name", "delivery_id")
    delivered = delivered_rows(rows.join(files, "file_name", "left").select(*EXTRACT_COLUMNS), deliveries)
    latest = stg_encounters(latest_versions(delivered), carry=("delivery_id",))
    return fct_encounter(latest, carry=("delivery_id",)).join(deliveries.select("delivery_id", "site_code"), "delivery_id", "left").drop("delivery_id")


def rank_within_sites(scores: DataFrame, bands: int = SCORE_BANDS) -> DataFrame:
    """Add ``site_rank``: 1 + stays of the same site with a higher ``risk_score``; no site counts as one.

    Equal scores are counted first and ranked within bands of scores.  What the bands
    above hold is added afterwards, so a site with most of the stays is ranked by many tasks.
    """
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    band = F.floor(F.col("risk_score") * bands)
    ties = scores.groupBy("site_code", "risk_score").agg(F.count("*").alias("stays")).withColumn("band", band)
    higher = F.sum("stays").over(before(Window.partitionBy("site_code", "band").orderBy(F.desc("risk_score"))))
    above = F.sum("stays").over(before(Window.partitionBy("site_code").orderBy(F.desc("band"))))
    banded = ties.groupBy("site_code", "band").agg(F.sum("stays").alias("stays")).select(
        F.col("site_code").alias("site"), F.col("band").alias("site_band"), F.coalesce(above, F.lit(0)).alias("above"))
    ranked = ties.withColumn("higher", F.coalesce(higher, F.lit(0))).join(
        banded, F.col("site_code").eqNullSafe(F.col("site")) & (F.col("band") == F.col("site_band")))
    ranked = ranked.select(F.col("site_code").alias("site"), F.col("risk_score").alias("site_score"), (1 + F.col("higher") + F.col("above")).alias("site_rank"))
    same = F.col("site_code").eqNullSafe(F.col("site")) & (F.col("risk_score") == F.col("site_score"))
    return scores.join(ranked, same).drop("site", "site_score")


def score_pending_stays(pending: DataFrame, known: DataFrame, warehouse: Warehouse, name: str = "pending_risk") -> DataFrame:
    """Train on the ``known`` fact rows that are not pending, store the model, and rank the pending stays.

    Returns encounter_id, patient_id, site_code, risk_score and site_rank for each row of
    ``pending``, whose outcome columns are never read.
    """
    model = fit(without_keys(known, pending, "encounter_id"))
    warehouse.replace_model(model, name)
    scores = score(model, pending).select("encounter_id", "risk_score")
    # Stored, so that ranks and scores come from one computation.
    stored = warehouse.replace(pending.select("encounter_id", "patient_id", "site_code").join(scores, "encounter_id"), f"{name}_scores")
    return rank_within_sites(stored)


def score_pending_stays_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the pending files of ``folder``, train on its delivered stays, and rank the pending ones."""
    warehouse = Warehouse(spark, database=f"pending/{source_key(folder)}")
    deliveries = deliveries_table(spark, folder)
    parsed, _ = parse_csv_lines(read_table(spark, folder, "extract_csv_lines"))
    pending = warehouse.replace(pending_stays(warehouse.replace(parsed, "raw_encounters"), deliveries), "pending_stays")
    # Stored, so that the latest versions are chosen once and not for each pass over them.
    known = current_fact(latest_versions(delivered_rows(extract(spark, folder), deliveries)))
    return score_pending_stays(pending, warehouse.replace(known, "known_stays"), warehouse)
