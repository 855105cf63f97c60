"""Alerts for patients admitted again soon after a discharge, from a stream of registered stays.

Registrations come in any order.  A late one can only bring a discharge nearer to an
admission, never take one away, so an alert once raised stands and at most gets a
nearer discharge.  Each micro-batch therefore appends the alerts that it raises or
corrects to a folder of its own, and readers take the nearest discharge of each stay.
A replayed micro-batch writes the same folder again.

Registered stays are stored by their quarters of admission and discharge.  A stay can only
matter to others within thirty days, so a micro-batch reads the quarters around what
arrived, however many years are stored.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.plans.stay_dates import READMISSION_DAYS
from wardline.session import join_path
from wardline.streaming.extract_streams import StreamPlaces, run, table_stream

STAYS_TABLE, ALERTS_TABLE = "registered_stays", "readmission_alerts"
_STAY = "encounter_id long, patient_nbr long, site_code string, admitted_on date, discharged_on date"
_QUARTERS = {"admitted_quarter": "admitted_on", "discharged_quarter": "discharged_on"}


def nearest_discharges(stays: DataFrame, within_days: int = READMISSION_DAYS) -> DataFrame:
    """Stays with the same patient's latest other stay discharged by the day of admission.

    Only discharges at most ``within_days`` earlier count.  The two latest discharges
    by each day are enough, since only one of them can be the stay itself.  They are
    found per patient and day first, so what a window over one patient holds is a
    row a day, even for a placeholder number with a large share of all stays.
    """
    known = stays.where(F.col("patient_nbr").isNotNull())
    day = ["patient_nbr", "day"]
    ended = known.where(F.col("discharged_on").isNotNull()).select(
        "patient_nbr", F.col("discharged_on").alias("day"), F.struct("discharged_on", "encounter_id", "site_code").alias("index"))
    ended = ended.withColumn("place", F.row_number().over(Window.partitionBy(*day).orderBy(F.desc("index")))).where("place <= 2")
    ended = ended.groupBy(*day).agg(F.sort_array(F.collect_list("index"), asc=False).alias("ended"))
    admitted = known.select("patient_nbr", F.col("admitted_on").alias("day")).distinct()

    by_day = Window.partitionBy("patient_nbr").orderBy("day")
    before = F.last(F.get("ended", F.lit(0)), ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    days = admitted.join(ended, day, "full").withColumn("before", before)
    two = F.slice(F.array_compact(F.concat("ended", F.array("before"))), 1, 2)
    days = days.withColumn("two", two).select(*day, F.last("two", ignorenulls=True).over(by_day).alias("two"))

    other = F.filter("two", lambda x: x.encounter_id != F.col("encounter_id"))
    found = known.withColumn("day", F.col("admitted_on")).join(days, day).withColumn("index", F.get(other, F.lit(0)))
    return found.where(F.date_diff("admitted_on", "index.discharged_on") <= within_days).select(*stays.columns, "index")


def quarters_around(stays: DataFrame, days: int = READMISSION_DAYS) -> list[date]:
    """First days of all quarters within ``days`` of an admission or discharge of ``stays``."""
    day = stays.select(F.explode(F.array(*_QUARTERS.values())).alias("day")).where("day is not null").distinct()
    quarters = F.sequence(F.trunc(F.date_sub("day", days), "quarter"), F.date_add("day", days), F.expr("interval 3 months"))
    return sorted(r.quarter for r in day.select(F.explode(quarters).alias("quarter")).distinct().collect())


def stored_stays(spark: SparkSession, path: str, quarters: list[date]) -> DataFrame:
    """Stored stays with an admission or discharge in one of ``quarters``; others are not read."""
    stays = spark.read.schema(f"{_STAY}, batch long, admitted_quarter date, discharged_quarter date").parquet(path)
    return stays.where(F.col("admitted_quarter").isin(quarters) | F.col("discharged_quarter").isin(quarters)).drop("batch", *_QUARTERS)


def stream_readmission_alerts(spark: SparkSession, stream: DataFrame, places: StreamPlaces) -> DataFrame:
    """Raise or correct alerts for every arriving stay; return the alerts so far, one for each stay."""
    stays_path, alerts_path = (places.warehouse.path(name) for name in (STAYS_TABLE, ALERTS_TABLE))

    def raise_alerts(batch: DataFrame, batch_id: int) -> None:
        stays = batch.select("encounter_id", "patient_nbr", "site_code", "admitted_on", "discharged_on")
        by_quarter = stays.withColumns({name: F.trunc(day, "quarter") for name, day in _QUARTERS.items()})
        places.warehouse.write_batch(by_quarter.hint("rebalance", *_QUARTERS), STAYS_TABLE, batch_id, partition_by=list(_QUARTERS))
        new = spark.read.schema(_STAY).parquet(join_path(stays_path, f"batch={batch_id}")).select(stays.columns)
        seen = stored_stays(spark, stays_path, quarters_around(new))
        affected = seen.join(new.select("patient_nbr").distinct(), "patient_nbr", "left_semi").select(new.columns)
        # An alert is new if its stay or the discharge before it has just arrived.
        alerts = nearest_discharges(affected)
        arrived = new.select(F.col("encounter_id").alias("arrived_id"))
        changed = alerts.join(arrived, F.col("encounter_id") == F.col("arrived_id"), "left_semi").union(
            alerts.join(arrived, F.col("index.encounter_id") == F.col("arrived_id"), "left_semi"))
        places.warehouse.write_batch(changed, ALERTS_TABLE, batch_id)

    run(stream.writeStream.foreachBatch(raise_alerts).option("checkpointLocation", places.checkpoint))
    stay = ["encounter_id", "patient_nbr", "site_code", "admitted_on"]
    alerts = spark.read.parquet(alerts_path).groupBy(*stay).agg(F.max("index").alias("index"))
    return alerts.select(
        "encounter_id", F.col("patient_nbr").alias("patient_id"), "site_code", "admitted_on",
        F.col("index.encounter_id").alias("index_encounter_id"), F.col("index.site_code").alias("index_site_code"),
        F.date_diff("admitted_on", "index.discharged_on").alias("days_since_discharge"))


def stream_readmission_alerts_job(spark: SparkSession, folder: str) -> DataFrame:
    places = StreamPlaces(spark, "readmission_alerts", join_path(folder, "stay_register"))
    return stream_readmission_alerts(spark, table_stream(spark, folder, "stay_register"), places)


# Reference SQL: the alerts once every registration has arrived.
STREAM_READMISSION_ALERTS_SQL = f"""
select s.encounter_id, s.patient_nbr as patient_id, s.site_code, s.admitted_on, i.encounter_id as index_encounter_id,
  i.site_code as index_site_code, cast(s.admitted_on - i.discharged_on as integer) as days_since_discharge
from stay_register s join stay_register i on s.patient_nbr = i.patient_nbr and s.encounter_id <> i.encounter_id
  and i.discharged_on between s.admitted_on - {READMISSION_DAYS} and s.admitted_on
qualify row_number() over (partition by s.encounter_id order by i.discharged_on desc, i.encounter_id desc) = 1
"""
