"""Deliveries: versions of stays across files, the current-state table and reconciliation.

A stay may arrive more than once: repeated in one file, or re-sent in a later
correction.  The current version of a stay is the row from the delivery with
the latest ``received_at`` (then the highest ``delivery_id``); its first
delivery is the earliest one.  Stays that arrived once are taken as they are;
only the rows of stays that arrived again meet, in one aggregation per
``encounter_id``.  That is order-independent, so merging deliveries in any
order, or merging the same delivery twice, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.functions.nulls import NULL_TOKENS, null_if_token
from wardline.functions.clinical import AGE_BRACKETS
from wardline.operators.rates import readmission_rates, with_rate
from wardline.operators.repeated import split_repeated
from wardline.plans import sqltext as _q
from wardline.plans.marts import FCT_ENCOUNTER_SQL, fct_encounter
from wardline.plans.staging import extract, stg_encounters
from wardline.sources.parts import merge_parts, read_parts
from wardline.sources.schema import ATTRIBUTE_NAMES, ENCOUNTER_ATTRIBUTES, EXTRACT_COLUMNS
from wardline.sources.tables import Warehouse, read_table, source_key

CURRENT_TABLE = "encounter_current"


def deliveries_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "extract_deliveries")


def delivered_rows(raw: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Extract rows with a non-NULL id plus their delivery's ``received_at``, ``site_code`` and ``period_start``.

    The join is left to the optimizer: the delivery list grows with the data,
    so it is broadcast only when its measured size allows.
    """
    d = deliveries.select("delivery_id", "received_at", "site_code", "period_start")
    return raw.where(F.col("encounter_id").isNotNull()).join(d, "delivery_id", "left")


def _version(*fields: str):
    """A delivery-ordered struct: ``received_at``, ``delivery_id``, then ``fields``.

    Structs compare field by field with NULL lowest, so ``max`` of it is the
    newest version and ``min`` the first; two differing rows of one delivery
    are ordered by their content, the same way on every run.
    """
    return F.struct(F.col("received_at").alias("_received_at"), F.col("delivery_id").alias("_delivery_id"),
                    *[F.col(c) for c in fields])


def latest_versions(rows: DataFrame) -> DataFrame:
    """One row per ``encounter_id``: all extract columns of its latest version plus ``received_at``."""
    columns = [*EXTRACT_COLUMNS, "received_at"]
    once, several = split_repeated(rows.select(*columns), "encounter_id")
    latest = several.groupBy("encounter_id").agg(F.max(_version(*columns)).alias("v"))
    return once.unionByName(latest.select(*[F.col(f"v.{c}").alias(c) for c in columns]))


def stay_history(rows: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Per ``encounter_id``: ``columns`` of the latest version (``latest.*``) and the first delivery (``first.*``)."""
    latest, first = _version(*columns), _version("readmitted", "site_code", "period_start")
    once, several = split_repeated(rows, "encounter_id")
    met = several.groupBy("encounter_id").agg(F.max(latest).alias("latest"), F.min(first).alias("first"))
    return once.select("encounter_id", latest.alias("latest"), first.alias("first")).unionByName(met)


def merge_into_current(warehouse: Warehouse, incoming: DataFrame, name: str = CURRENT_TABLE) -> DataFrame:
    """Upsert delivered rows (with ``received_at``) into the stored current-state table.

    The stored versions and the incoming rows compete by the same ordering,
    so re-applying a delivery changes nothing and an older version never
    replaces a newer one.  Only the parts of the table that hold incoming stays are
    written again, and a merge that fails leaves the stored state as it was.
    """
    return merge_parts(warehouse, incoming.select(*EXTRACT_COLUMNS, "received_at"), name, "encounter_id", latest_versions)


def current_table(warehouse: Warehouse, name: str = CURRENT_TABLE) -> DataFrame:
    """The stored current-state table."""
    return read_parts(warehouse, name)


def merge_extract_deliveries_job(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all deliveries of ``folder`` into its own current-state table."""
    warehouse = Warehouse(spark, database=f"raw/{source_key(folder)}")
    rows = delivered_rows(extract(spark, folder), deliveries_table(spark, folder))
    return merge_into_current(warehouse, rows)


def current_fact(current: DataFrame) -> DataFrame:
    """The encounter fact over current versions: one row per distinct stay."""
    return fct_encounter(stg_encounters(current.drop("received_at")))


def fct_encounter_current_job(spark: SparkSession, folder: str) -> DataFrame:
    """Merge deliveries, then build and store the fact over current versions."""
    current = merge_extract_deliveries_job(spark, folder)
    return Warehouse(spark).replace(current_fact(current), "fct_encounter_current")


# ---------------------------------------------------------------- per-site and per-period analyses

# Columns of the latest version that each analysis uses; only these are shuffled.
SITE_COLUMNS = ("patient_nbr", "readmitted")
TREND_COLUMNS = ("diag_1", "readmitted")
REVISION_COLUMNS = ("readmitted",)


def _history(spark: SparkSession, folder: str, columns: tuple[str, ...]) -> DataFrame:
    return stay_history(delivered_rows(extract(spark, folder), deliveries_table(spark, folder)), columns)


def fact_with_first_delivery(history: DataFrame) -> DataFrame:
    """Current-version fact rows plus ``site_code`` and ``period_start`` of each stay's first delivery.

    Source columns that ``history`` does not carry are NULL.
    """
    carried = history.schema["latest"].dataType.names
    base = history.select("encounter_id",
                          *[(F.col(f"latest.{c}") if c in carried else F.lit(None).cast(t)).alias(c)
                            for c, t in ENCOUNTER_ATTRIBUTES if c != "encounter_id"],
                          F.col("first.site_code").alias("site_code"),
                          F.col("first.period_start").alias("period_start"))
    carry = ("site_code", "period_start")
    return fct_encounter(stg_encounters(base, carry=carry), carry=carry)


def site_readmission_rates(history: DataFrame) -> DataFrame:
    """Thirty-day readmission per sending site, each stay once with its latest outcome."""
    agg = fact_with_first_delivery(history).groupBy("site_code").agg(
        F.countDistinct("patient_id").alias("patients"),
        F.count(F.lit(1)).alias("encounters"),
        F.sum("readmitted_30d_flag").cast("long").alias("readmissions_30d"))
    return with_rate(agg)


def site_readmission_rates_job(spark, folder):
    return site_readmission_rates(_history(spark, folder, SITE_COLUMNS))


def readmission_trend_by_year(history: DataFrame) -> DataFrame:
    """Thirty-day readmission per year of first delivery and primary category."""
    fact = fact_with_first_delivery(history).withColumn("period_year", F.year("period_start"))
    return readmission_rates(fact, ["period_year", "primary_diagnosis_category"])


def readmission_trend_by_year_job(spark, folder):
    return readmission_trend_by_year(_history(spark, folder, TREND_COLUMNS))


def outcome_revisions_by_site(history: DataFrame) -> DataFrame:
    """Per site of first delivery: stays, stays whose latest outcome differs from the first, and those now '<30'."""
    first, latest = F.col("first.readmitted"), F.col("latest.readmitted")
    revised = ~first.eqNullSafe(latest)
    return history.groupBy(F.col("first.site_code").alias("site_code")).agg(
        F.count(F.lit(1)).alias("stays"),
        F.count_if(revised).alias("revised"),
        F.count_if(revised & (latest == "<30")).alias("to_30d"))


def outcome_revisions_by_site_job(spark, folder):
    return outcome_revisions_by_site(_history(spark, folder, REVISION_COLUMNS))


# ---------------------------------------------------------------- reconciliation and triage

LATE_AFTER_DAYS = 60


def delivery_reconciliation(deliveries: DataFrame, raw: DataFrame, csv_lines: DataFrame,
                            late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Declared versus received rows per delivery, and lateness in whole days.

    Received rows are counted per delivery (extract rows) or per pending file
    (non-empty lines after the header) before meeting the delivery list.
    """
    loaded = raw.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("_loaded"))
    text = F.regexp_replace(F.col("line"), "\r$", "")
    pending = (csv_lines.where((F.col("line_no") > 1) & (text != ""))
               .groupBy("file_name").agg(F.count(F.lit(1)).alias("_pending")))
    joined = deliveries.join(loaded, "delivery_id", "left").join(pending, "file_name", "left")
    received = F.coalesce(F.when(F.col("kind") == "pending", F.col("_pending")).otherwise(F.col("_loaded")),
                          F.lit(0).cast("long"))
    micros = F.timestamp_diff("MICROSECOND", F.col("period_end"), F.col("received_at"))
    days_late = F.floor(micros / F.lit(86_400_000_000.0)).cast("int")
    return joined.select(
        "delivery_id", "site_code", "kind", "declared_rows", received.alias("received_rows"),
        (F.col("declared_rows") == received).alias("count_matches"),
        days_late.alias("days_late"), (days_late > late_after_days).alias("is_late"))


def delivery_reconciliation_job(spark, folder):
    return delivery_reconciliation(deliveries_table(spark, folder), extract(spark, folder),
                                   read_table(spark, folder, "extract_csv_lines"))


VALID_GENDERS = ("Male", "Female", "Unknown/Invalid")
VALID_OUTCOMES = ("<30", ">30", "NO")


def triage(raw: DataFrame, tokens=NULL_TOKENS) -> DataFrame:
    """Every extract row with ``reasons`` it breaks the source rules (in rule order) and ``quarantined``.

    Only rows whose id may repeat are moved, to join how often it does.
    """
    once, several = split_repeated(raw, "encounter_id")
    repeated = several.groupBy("encounter_id").agg(F.count(F.lit(1)).alias("_id_rows")).where(F.col("_id_rows") > 1)
    rows = once.withColumn("_id_rows", F.lit(None).cast("long")).unionByName(several.join(repeated, "encounter_id", "left"))
    readmitted = null_if_token(F.col("readmitted"), tokens)
    gender = null_if_token(F.col("gender"), tokens)
    age = null_if_token(F.col("age"), tokens)
    rules = [
        ("null_encounter_id", F.col("encounter_id").isNull()),
        ("null_patient", F.col("patient_nbr").isNull()),
        ("bad_readmitted", readmitted.isNull() | ~readmitted.isin(*VALID_OUTCOMES)),
        ("duplicate_encounter_id", F.col("_id_rows").isNotNull()),
        ("bad_gender", gender.isNotNull() & ~gender.isin(*VALID_GENDERS)),
        ("bad_age", age.isNotNull() & ~age.isin(*[b[0] for b in AGE_BRACKETS])),
    ]
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    return (rows.select(*EXTRACT_COLUMNS, reasons.alias("reasons"))
            .withColumn("quarantined", F.size("reasons") > 0)
            .withColumn("status", F.when(F.col("quarantined"), F.lit("quarantine")).otherwise(F.lit("clean"))))


def quarantine_invalid_encounters(raw: DataFrame, warehouse: Warehouse, name: str = "encounter_triage") -> DataFrame:
    """Store every row partitioned by ``status``: the quarantine and clean tables are its two partitions.

    One pass classifies and writes all rows; readers of either table prune to
    their partition.
    """
    stored = warehouse.replace(triage(raw), name, partition_by=["status"])
    return stored.select("encounter_id", "delivery_id", "quarantined", "reasons")


def quarantine_invalid_encounters_job(spark, folder):
    return quarantine_invalid_encounters(extract(spark, folder), Warehouse(spark, database="raw"))


def quarantined_rows(warehouse: Warehouse, name: str = "encounter_triage") -> DataFrame:
    """The quarantine table: rows breaking the source rules, with reasons."""
    return warehouse.table(name).where(F.col("status") == "quarantine")


def clean_rows(warehouse: Warehouse, name: str = "encounter_triage") -> DataFrame:
    """The clean table: rows that meet the source rules."""
    return warehouse.table(name).where(F.col("status") == "clean").drop("reasons", "quarantined", "status")


# ---------------------------------------------------------------- versions and duplicates

def encounter_version_changes(raw: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Attributes changed between consecutive distinct versions of each stay, in delivery order.

    Rows are spread by stay once; dropping repeats and comparing versions both keep that spread.
    """
    versions = delivered_rows(raw, deliveries).repartition("encounter_id").dropDuplicates(list(EXTRACT_COLUMNS))
    order = Window.partitionBy("encounter_id").orderBy("received_at", "delivery_id", *ATTRIBUTE_NAMES)
    prev = F.struct(*[F.col(c) for c in ATTRIBUTE_NAMES])
    with_prev = versions.select("encounter_id", "delivery_id", prev.alias("cur"),
                                F.lag(prev).over(order).alias("prev"),
                                F.lag("delivery_id").over(order).alias("from_delivery_id"))
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"prev.{c}").eqNullSafe(F.col(f"cur.{c}")), F.lit(c)) for c in ATTRIBUTE_NAMES]))
    return (with_prev.where(F.col("prev").isNotNull())
            .select("encounter_id", "from_delivery_id", F.col("delivery_id").alias("to_delivery_id"),
                    changed.alias("changed_columns"))
            .where(F.size("changed_columns") > 0))


def encounter_version_changes_job(spark, folder):
    return encounter_version_changes(extract(spark, folder), deliveries_table(spark, folder))


def encounter_history(raw: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Every stay as dated versions: what was known from ``valid_from`` until ``valid_to``.

    A version is what arrived at one moment; one that repeats the version before it
    is left out.  A stay that arrived once has one version and is compared with nothing.
    The result does not depend on the order in which deliveries are read.
    """
    arrived = raw.where(F.col("encounter_id").isNotNull()).join(deliveries.select("delivery_id", "received_at"), "delivery_id")
    content = [c for c in ATTRIBUTE_NAMES if c != "encounter_id"]
    once, several = split_repeated(arrived, "encounter_id")
    versions = (several.groupBy("encounter_id", F.col("received_at").alias("valid_from"))
                .agg(F.max(F.struct("delivery_id", *content)).alias("v"))
                .select("encounter_id", "valid_from", "v.delivery_id", F.struct(*[F.col(f"v.{c}") for c in content]).alias("content")))
    order = Window.partitionBy("encounter_id").orderBy("valid_from")
    changed = versions.withColumn("before", F.lag("content").over(order)).where(~F.col("content").eqNullSafe(F.col("before")))
    dated = changed.withColumn("valid_to", F.lead("valid_from").over(order))
    dated = dated.select("encounter_id", "delivery_id", "content.*", "valid_from", "valid_to")
    only = once.withColumnRenamed("received_at", "valid_from").withColumn("valid_to", F.lit(None).cast(dated.schema["valid_to"].dataType))
    return only.unionByName(dated).select(*EXTRACT_COLUMNS, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))


def snapshot_encounter_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the history of all stays of ``folder``; without new deliveries the same rows are stored again."""
    history = encounter_history(extract(spark, folder), deliveries_table(spark, folder))
    return Warehouse(spark, database=f"raw/{source_key(folder)}").replace(history, "encounter_history")


def duplicate_encounter_report(raw: DataFrame) -> DataFrame:
    """Ids on more than one row, classified as exact repeats or differing versions.

    Rows are spread by id once; counting equal rows, then versions, keeps that spread.
    """
    versions = (raw.where(F.col("encounter_id").isNotNull()).repartition("encounter_id")
                .groupBy(*EXTRACT_COLUMNS).agg(F.count(F.lit(1)).alias("_copies")))
    agg = versions.groupBy("encounter_id").agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_versions"),
        F.countDistinct("delivery_id").alias("deliveries"))
    return (agg.where(F.col("rows") > 1)
            .withColumn("kind", F.when(F.col("distinct_versions") == 1, F.lit("exact_repeat"))
                        .otherwise(F.lit("versions"))))


def duplicate_encounter_report_job(spark, folder):
    return duplicate_encounter_report(extract(spark, folder))


# ---------------------------------------------------------------- reference SQL

_DELIVERED_SQL = """
select e.*, d.received_at, d.site_code, d.period_start
from encounter_extract e left join extract_deliveries d using (delivery_id)
where e.encounter_id is not null
"""

_ROW_DESC = ", ".join(f"{c} desc nulls last" for c in EXTRACT_COLUMNS)

MERGE_EXTRACT_DELIVERIES_SQL = f"""
select {', '.join(EXTRACT_COLUMNS)}, received_at from ({_DELIVERED_SQL}) r
qualify row_number() over (partition by encounter_id order by received_at desc, delivery_id desc, {_ROW_DESC}) = 1
"""

FCT_ENCOUNTER_CURRENT_SQL = FCT_ENCOUNTER_SQL.replace(
    "from encounter_extract\nwhere encounter_id is not null",
    f"from ({MERGE_EXTRACT_DELIVERIES_SQL}) m\nwhere encounter_id is not null")

_FIRST_SQL = f"""
first as (select encounter_id, site_code, period_start, readmitted from ({_DELIVERED_SQL}) r
          qualify row_number() over (partition by encounter_id
                                     order by received_at, delivery_id, readmitted asc nulls first) = 1)"""


def latest_by_sql(sql: str, columns: tuple[str, ...]) -> str:
    """The same SQL with differing rows of one delivery ordered by ``columns`` only."""
    return sql.replace(_ROW_DESC, ", ".join(f"{c} desc nulls last" for c in columns))


SITE_READMISSION_RATES_SQL = f"""
with {_FIRST_SQL}, fct as ({latest_by_sql(FCT_ENCOUNTER_CURRENT_SQL, SITE_COLUMNS)})
select first.site_code, count(distinct fct.patient_id) as patients, count(*) as encounters,
  cast(sum(readmitted_30d_flag) as bigint) as readmissions_30d,
  {_q.rate('sum(readmitted_30d_flag)', 'count(*)')} as readmission_rate_30d_pct
from fct join first using (encounter_id) group by 1
"""

READMISSION_TREND_BY_YEAR_SQL = f"""
with {_FIRST_SQL}, fct as ({latest_by_sql(FCT_ENCOUNTER_CURRENT_SQL, TREND_COLUMNS)})
select cast(year(first.period_start) as integer) as period_year, primary_diagnosis_category, count(*) as encounters,
  cast(sum(readmitted_30d_flag) as bigint) as readmissions_30d,
  {_q.rate('sum(readmitted_30d_flag)', 'count(*)')} as readmission_rate_30d_pct
from fct join first using (encounter_id) group by 1, 2
"""

OUTCOME_REVISIONS_BY_SITE_SQL = f"""
with {_FIRST_SQL}, latest as ({latest_by_sql(MERGE_EXTRACT_DELIVERIES_SQL, REVISION_COLUMNS)})
select first.site_code, count(*) as stays,
  count(*) filter (where first.readmitted is distinct from latest.readmitted) as revised,
  count(*) filter (where first.readmitted is distinct from latest.readmitted and latest.readmitted = '<30') as to_30d
from first join latest using (encounter_id) group by 1
"""

DELIVERY_RECONCILIATION_SQL = f"""
with loaded as (select delivery_id, count(*) as n from encounter_extract group by 1),
pending as (select file_name, count(*) as n from extract_csv_lines
            where line_no > 1 and regexp_replace(line, '\r$', '') <> '' group by 1),
j as (select d.*, coalesce(case when d.kind = 'pending' then p.n else l.n end, 0) as received_rows,
        cast(floor((epoch_us(d.received_at) - epoch_us(d.period_end)) / 86400000000.0) as integer) as days_late
      from extract_deliveries d left join loaded l using (delivery_id) left join pending p using (file_name))
select delivery_id, site_code, kind, declared_rows, received_rows, declared_rows = received_rows as count_matches,
  days_late, days_late > {LATE_AFTER_DAYS} as is_late
from j
"""

_BRACKETS_SQL = ", ".join(f"'{b[0]}'" for b in AGE_BRACKETS)
QUARANTINE_INVALID_ENCOUNTERS_SQL = f"""
with ids as (select encounter_id, count(*) as n from encounter_extract where encounter_id is not null group by 1),
r as (select e.encounter_id, e.delivery_id, {_q.clean('e.readmitted')} as readmitted, {_q.clean('e.gender')} as gender,
        {_q.clean('e.age')} as age, e.patient_nbr, ids.n
      from encounter_extract e left join ids using (encounter_id)),
x as (select encounter_id, delivery_id, list_filter([
    case when encounter_id is null then 'null_encounter_id' end,
    case when patient_nbr is null then 'null_patient' end,
    case when readmitted is null or readmitted not in ('<30', '>30', 'NO') then 'bad_readmitted' end,
    case when n > 1 then 'duplicate_encounter_id' end,
    case when gender is not null and gender not in ('Male', 'Female', 'Unknown/Invalid') then 'bad_gender' end,
    case when age is not null and age not in ({_BRACKETS_SQL}) then 'bad_age' end], lambda z: z is not null) as reasons
  from r)
select encounter_id, delivery_id, len(reasons) > 0 as quarantined, reasons from x
"""

DUPLICATE_ENCOUNTER_REPORT_SQL = f"""
with d as (select distinct * from encounter_extract where encounter_id is not null),
v as (select encounter_id, count(*) as distinct_versions from d group by 1),
a as (select encounter_id, count(*) as rows, count(distinct delivery_id) as deliveries
      from encounter_extract where encounter_id is not null group by 1 having count(*) > 1)
select a.encounter_id, rows, distinct_versions, deliveries,
  case when distinct_versions = 1 then 'exact_repeat' else 'versions' end as kind
from a join v using (encounter_id)
"""

_VERSION_ORDER = ", ".join(f"{c} asc nulls first" for c in ATTRIBUTE_NAMES)
ENCOUNTER_VERSION_CHANGES_SQL = f"""
with v as (select distinct e.* from encounter_extract e where e.encounter_id is not null),
d as (select v.*, x.received_at from v left join extract_deliveries x using (delivery_id)),
o as (select *, {', '.join(f'lag({c}) over w as prev_{c}' for c in ATTRIBUTE_NAMES)},
        lag(delivery_id) over w as from_delivery_id, row_number() over w as k
      from d window w as (partition by encounter_id order by received_at, delivery_id, {_VERSION_ORDER})),
c as (select encounter_id, from_delivery_id, delivery_id as to_delivery_id, list_filter([
        {', '.join(f"case when {c} is distinct from prev_{c} then '{c}' end" for c in ATTRIBUTE_NAMES)}
      ], lambda z: z is not null) as changed_columns from o where k > 1)
select * from c where len(changed_columns) > 0
"""

_CONTENT = ", ".join(ATTRIBUTE_NAMES)
SNAPSHOT_ENCOUNTER_HISTORY_SQL = f"""
with v as (select e.*, d.received_at as valid_from from encounter_extract e join extract_deliveries d using (delivery_id)
           where e.encounter_id is not null
           qualify row_number() over (partition by encounter_id, received_at order by delivery_id desc, {_ROW_DESC}) = 1),
c as (select * from v qualify row({_CONTENT}) is distinct from lag(row({_CONTENT})) over (partition by encounter_id order by valid_from)),
n as (select *, lead(valid_from) over (partition by encounter_id order by valid_from) as valid_to from c)
select {', '.join(EXTRACT_COLUMNS)}, valid_from, valid_to, valid_to is null as is_current from n
"""
