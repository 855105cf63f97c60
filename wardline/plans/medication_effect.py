"""What changing the diabetes medication does to thirty-day readmission.

Changed stays differ from others, so each is compared with an unchanged stay that was
equally likely to be changed.  Nearest scores are found in blocks of the sorted scores.
Each block needs only the nearest unchanged stays of the blocks around it, so no task
sorts all stays.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.operators.sequence import DEFAULT_TARGET_BLOCKS, block_bounds, in_blocks
from wardline.plans.deliveries import current_fact, deliveries_table, delivered_rows, latest_versions
from wardline.plans.risk import CATEGORICAL, LABEL, MAX_ITERATIONS, NUMERIC, held_for_fit, prepare, risk_pipeline
from wardline.plans.staging import extract
from wardline.sources.tables import Warehouse, source_key

CHANGED = "medication_changed_flag"
FEATURES = [c for c in NUMERIC if c != CHANGED]
TRAITS = ("high_utilizer_flag", "long_stay_flag", "complex_case_flag", "on_diabetes_medication_flag")
CALIPER = 0.01


def propensity_scores(fct: DataFrame) -> DataFrame:
    """``encounter_id`` and the probability that the stay's medication was changed, from its other traits."""
    rows = prepare(fct.withColumn(LABEL, F.col(CHANGED)), CATEGORICAL, FEATURES)
    model = risk_pipeline(CATEGORICAL, FEATURES).fit(rows)
    if model.stages[-1].summary.totalIterations >= MAX_ITERATIONS:
        raise RuntimeError(f"the propensity model did not converge in {MAX_ITERATIONS} iterations")
    return model.transform(rows).select("encounter_id", vector_to_array("probability")[1].alias("propensity_score"))


def nearest_matches(scores: DataFrame, caliper: float = CALIPER, blocks: int = DEFAULT_TARGET_BLOCKS) -> DataFrame:
    """For each propensity_score of ``scores``, the unchanged stay with the nearest one, if within ``caliper``.

    Equal scores share their match, the smallest encounter_id; of two stays equally near
    the one with the lower score is taken.  Returns propensity_score and matched_encounter_id.
    """
    score = "propensity_score"
    values = scores.groupBy(score).agg(F.min(F.when(F.col(CHANGED) == 0, F.col("encounter_id"))).alias("stay"))
    values = in_blocks(values, score, block_bounds(values, score, blocks))
    values = values.select("_block", score, F.when(F.col("stay").isNotNull(), F.struct(score, "stay")).alias("candidate"))

    def latest(column: str, window):
        return F.last(column, ignorenulls=True).over(window)

    inside = lambda order: Window.partitionBy("_block").orderBy(order(score)).rowsBetween(Window.unboundedPreceding, 0)
    ahead = lambda order: Window.orderBy(order("_block")).rowsBetween(Window.unboundedPreceding, -1)
    ends = values.groupBy("_block").agg(F.min("candidate").alias("lowest"), F.max("candidate").alias("highest"))
    ends = ends.select("_block", latest("highest", ahead(F.asc)).alias("before"), latest("lowest", ahead(F.desc)).alias("after"))
    around = values.withColumns({"below": latest("candidate", inside(F.asc)), "above": latest("candidate", inside(F.desc))}).join(ends, "_block")
    around = around.select(score, F.coalesce("below", "before").alias("below"), F.coalesce("above", "after").alias("above"))
    down, up = F.col(score) - F.col("below.propensity_score"), F.col("above.propensity_score") - F.col(score)
    nearest = F.when(F.col("above").isNull() | (down <= up), F.col("below")).otherwise(F.col("above"))
    return around.select(score, F.when(F.least(down, up) <= caliper, nearest.stay).alias("matched_encounter_id"))


def medication_change_effect(fct: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Every stay with its propensity score, which is stored, and the match of each changed stay."""
    stays = warehouse.replace(fct.select("encounter_id", CHANGED, LABEL).join(propensity_scores(fct), "encounter_id"), "medication_propensity")
    matched = stays.join(nearest_matches(stays), "propensity_score", "left")
    return matched.select("encounter_id", CHANGED, LABEL, "propensity_score",
                          F.when(F.col(CHANGED) == 1, F.col("matched_encounter_id")).alias("matched_encounter_id"))


def compare_matches(matched: DataFrame, fct: DataFrame) -> DataFrame:
    """Mean of each trait among changed and unchanged stays, before and after matching.

    The row of ``readmitted_30d_flag`` holds the effect: the difference after matching.
    """
    names = (LABEL, *TRAITS)
    traits = fct.select("encounter_id", *names)
    own = matched.select("encounter_id", CHANGED, F.col("matched_encounter_id").alias("match")).join(traits, "encounter_id")
    pairs = own.where(F.col("match").isNotNull()).select("match").join(traits.withColumnRenamed("encounter_id", "match"), "match")
    means = own.agg(*(F.avg(F.when(condition, F.col(n))).alias(f"{n}_{k}") for n in names for k, condition in enumerate(
        (F.col(CHANGED) == 1, F.col(CHANGED) == 0, F.col("match").isNotNull())))).first()
    matches = pairs.agg(*(F.avg(n).alias(n) for n in names)).first()
    rows = [(n, *(means[f"{n}_{k}"] for k in range(3)), matches[n]) for n in names]
    found = fct.sparkSession.createDataFrame(rows, "trait string, changed double, unchanged double, changed_matched double, matches double")
    return found.withColumn("difference", F.col("changed_matched") - F.col("matches"))


def medication_change_effect_job(spark: SparkSession, folder: str) -> DataFrame:
    """Match the current stays of ``folder``; store the matches, the effect and the balance of traits."""
    warehouse = Warehouse(spark, database=f"analytics/{source_key(folder)}")
    current = current_fact(latest_versions(delivered_rows(extract(spark, folder), deliveries_table(spark, folder))))
    with held_for_fit(current) as fct:
        matched = warehouse.replace(medication_change_effect(fct, warehouse), "medication_matches")
        warehouse.replace(compare_matches(matched, fct), "medication_effect")
    return matched
