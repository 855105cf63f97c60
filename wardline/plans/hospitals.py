"""Hospitals over time: the flow of transferred patients, alarms on rising readmissions, and figures of any period.

Stays are summed up per hospital and date before anything runs in order, so the
later steps hold some rows a hospital however many stays there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.plans.deliveries import REVISION_COLUMNS, deliveries_table, delivered_rows, fact_with_first_delivery, stay_history
from wardline.plans.stay_dates import patient_readmission_intervals
from wardline.plans.staging import extract
from wardline.session import checkpoint_dir
from wardline.sources.tables import Warehouse, read_table, source_key

# ---------------------------------------------------------------- transfers

FOLLOWED = 0.85
STEPS, MOST_STEPS, CLOSE_ENOUGH = 8, 400, 1e-12


def transfers_between(register: DataFrame) -> DataFrame:
    """Patients admitted within a day of leaving another hospital, counted by both: from_site, to_site, transfers."""
    moved = patient_readmission_intervals(register).where(F.col("days_since_discharge").isin(0, 1))
    site = register.select("encounter_id", F.col("site_code").alias("to_site"))
    left = register.select(F.col("encounter_id").alias("previous_encounter_id"), F.col("site_code").alias("from_site"))
    both = moved.join(site, "encounter_id").join(left, "previous_encounter_id").where("from_site != to_site")
    return both.groupBy("from_site", "to_site").agg(F.count("*").alias("transfers"))


def hospital_transfer_ranking(register: DataFrame) -> DataFrame:
    """Hospitals with their transfers and their weight in the flow of patients, which adds up to 1.

    A patient is followed from transfer to transfer, and with a chance of 15 % at each
    step, or where no transfers lead on, starts again at any hospital.  Weights are first
    found up to a common factor.  Each step adds the next transfer to all ways counted so
    far; steps end when they no longer change the sum, and it is an error if they don't.
    """
    checkpoint_dir(register.sparkSession)
    flow = transfers_between(register).checkpoint()
    out = flow.groupBy(F.col("from_site").alias("site_code")).agg(F.sum("transfers").alias("transfers_out"))
    into = flow.groupBy(F.col("to_site").alias("site_code")).agg(F.sum("transfers").alias("transfers_in"))
    sites = register.select("site_code").distinct().join(out, "site_code", "left").join(into, "site_code", "left").fillna(0).checkpoint()
    shares = flow.join(out, flow.from_site == out.site_code).select(
        F.col("from_site").alias("site_code"), "to_site", (FOLLOWED * F.col("transfers") / F.col("transfers_out")).alias("share")).checkpoint()

    arriving, weights, taken = sites.select("site_code", F.lit(1.0).alias("weight")), None, 0
    while True:
        steps = [arriving]
        for _ in range(STEPS):
            moved = steps[-1].join(shares, "site_code").groupBy(F.col("to_site").alias("site_code"))
            steps.append(moved.agg(F.sum(F.col("weight") * F.col("share")).alias("weight")))
        arriving = steps[-1].checkpoint()
        for step in steps[:-1]:
            weights = step if weights is None else weights.union(step)
        weights = weights.groupBy("site_code").agg(F.sum("weight").alias("weight")).checkpoint()
        taken += STEPS
        still, total = arriving.agg(F.sum("weight")).first()[0] or 0.0, weights.agg(F.sum("weight")).first()[0]
        if not total or still <= CLOSE_ENOUGH * total:
            break
        if taken >= MOST_STEPS:
            raise ArithmeticError(f"weights still change after {taken} steps")
    return sites.join(weights, "site_code").select(
        "site_code", "transfers_in", "transfers_out", (F.col("weight") / F.lit(total)).alias("importance"))


def hospital_transfer_ranking_job(spark: SparkSession, folder: str) -> DataFrame:
    return hospital_transfer_ranking(read_table(spark, folder, "stay_register"))


# ---------------------------------------------------------------- alarms

ALARM_DEVIATIONS = 3


def hospital_readmission_alarms(register: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Weekly readmissions of each hospital above the common rate, summed up since they last fell to it.

    ``outcomes`` has encounter_id and readmitted_30d_flag.  The sum that never falls below
    0 is a running total less its lowest value so far, so weeks need no loop.  Both are
    kept as whole multiples of 1 / all discharges: a sum that is back at 0 is exactly 0.
    """
    checkpoint_dir(register.sparkSession)
    left = register.where(F.col("discharged_on").isNotNull()).join(outcomes, "encounter_id")
    weeks = left.groupBy("site_code", F.trunc("discharged_on", "week").alias("week_start")).agg(
        F.count("*").alias("discharges"), F.sum("readmitted_30d_flag").cast("long").alias("readmissions_30d")).checkpoint()
    all_left, all_back = weeks.agg(F.sum("discharges"), F.sum("readmissions_30d")).first()
    rate = (all_back or 0) / (all_left or 1)
    so_far = Window.partitionBy("site_code").orderBy("week_start").rowsBetween(Window.unboundedPreceding, 0)
    whole = lambda column, times: F.col(column).cast("decimal(18,0)") * F.lit(times or 0).cast("decimal(18,0)")
    weeks = weeks.withColumn("total", F.sum(whole("readmissions_30d", all_left) - whole("discharges", all_back)).over(so_far))
    weeks = weeks.withColumn("excess", F.col("total") - F.least(F.min("total").over(so_far), F.lit(0).cast("decimal(18,0)")))
    weeks = weeks.withColumn("left_so_far", F.sum("discharges").over(so_far))
    at_zero = F.max(F.when(F.col("excess") == 0, F.col("left_so_far"))).over(so_far)
    excess = F.col("excess").cast("double") / F.lit(float(all_left or 1))
    rows = weeks.select("site_code", "week_start", "discharges", "readmissions_30d", excess.alias("running_excess"),
                        (F.col("left_so_far") - F.coalesce(at_zero, F.lit(0))).alias("run_discharges"))
    return rows.withColumn("alarm", F.col("running_excess") > ALARM_DEVIATIONS * F.sqrt(F.col("run_discharges") * F.lit(rate * (1 - rate))))


def hospital_readmission_alarms_job(spark: SparkSession, folder: str) -> DataFrame:
    history = stay_history(delivered_rows(extract(spark, folder), deliveries_table(spark, folder)), REVISION_COLUMNS)
    outcomes = fact_with_first_delivery(history).select("encounter_id", "readmitted_30d_flag")
    return hospital_readmission_alarms(read_table(spark, folder, "stay_register"), outcomes)


# ---------------------------------------------------------------- figures of any period

DAILY_TABLE = "daily_admissions"
SKETCH_SIZE = 14  # a relative error of 0.8 %


def update_daily_admissions(register: DataFrame, warehouse: Warehouse, name: str = DAILY_TABLE) -> DataFrame:
    """Store one summary per hospital and day: admissions, and a sketch of the patients that merges with others.

    A day is summed up when it is new or its stays have changed, which a checksum of them
    tells; other summaries stay as they are.  Returns the current summaries.
    """
    spark, day = register.sparkSession, ["site_code", "admitted_on"]
    content = [F.count("*").alias("admissions"), F.bit_xor(F.xxhash64("encounter_id", "patient_nbr")).alias("content")]
    batches = warehouse.batches(name)
    changed = register
    if batches:
        stored = spark.read.parquet(warehouse.path(name)).select(*day, "admissions", "content", "batch")
        stored = stored.groupBy(*day).agg(F.max_by(F.struct("admissions", "content"), "batch").alias("s")).select(*day, "s.*")
        days = register.groupBy(*day).agg(*content).join(stored, [*day, "admissions", "content"], "left_anti").select(*day)
        changed = register.join(days, day, "left_semi")
    if not batches or not changed.isEmpty():
        sketch = F.hll_sketch_agg("patient_nbr", F.lit(SKETCH_SIZE)).alias("patients")
        warehouse.write_batch(changed.groupBy(*day).agg(*content, sketch), name, max(batches, default=-1) + 1)
    stored = spark.read.parquet(warehouse.path(name))
    return stored.groupBy(*day).agg(F.max_by(F.struct("admissions", "patients"), "batch").alias("s")).select(*day, "s.*")


def hospital_period_figures(daily: DataFrame) -> DataFrame:
    """Admissions and distinct patients of each hospital, and of all (site_code null), by month, quarter and year.

    Reads the daily summaries alone.  Sketches merge to months first, and months to longer periods.
    """
    merged = [F.sum("admissions").alias("admissions"), F.hll_union_agg("patients").alias("patients")]
    months = daily.groupBy("site_code", F.trunc("admitted_on", "month").alias("month")).agg(*merged)
    kinds = F.inline(F.array(*(F.struct(F.lit(k).alias("period_kind"), F.trunc("month", k).alias("period_start")) for k in ("month", "quarter", "year"))))
    periods = months.select("site_code", "admissions", "patients", kinds)
    by_site = periods.groupBy("site_code", "period_kind", "period_start").agg(*merged)
    together = by_site.groupBy(F.lit(None).cast("string").alias("site_code"), "period_kind", "period_start").agg(*merged)
    return by_site.union(together).select(
        "site_code", "period_kind", "period_start", "admissions", F.hll_sketch_estimate("patients").alias("patients"))


def hospital_period_figures_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the stored summaries of ``folder`` up to date and answer from them."""
    warehouse = Warehouse(spark, database=f"analytics/{source_key(folder)}")
    return hospital_period_figures(update_daily_admissions(read_table(spark, folder, "stay_register"), warehouse))
