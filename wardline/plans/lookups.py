"""Lookup tables from sectioned id files, and decoding the fact's coded ids.

The lookup tables are small code lists, but nothing here assumes it: joins
to them aggregate the fact first where the result is a rollup, and
otherwise leave the join strategy to the optimizer, which broadcasts only
after checking the size of the lookup side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators.rates import readmission_rates
from wardline.plans import sqltext as _q
from wardline.plans.marts import FCT_ENCOUNTER_SQL, fact_from_folder
from wardline.plans.staging import extract
from wardline.sources.sectioned import SECTION_HEADERS, SECTIONS, latest_lookup, lookup_tables, split_sectioned_lines
from wardline.sources.tables import Warehouse, read_table

# Fact column carrying each section's coded id.
SECTION_COLUMNS = {s: f"{s}_id" for s in SECTIONS}


def mapping_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "id_mapping_lines")


def load_id_mappings(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Split lookup files into sections and store ``ids_<section>`` for each section with rows.

    Returns the parsed rows ``(file_name, line_no, section, id, description)``.
    """
    rows = split_sectioned_lines(lines)
    for name, table in lookup_tables(rows).items():
        warehouse.replace(table, name)
    return rows


def load_id_mappings_job(spark: SparkSession, folder: str) -> DataFrame:
    return load_id_mappings(mapping_lines(spark, folder), Warehouse(spark, database="raw"))


def verify_loads(raw: DataFrame, mapping_rows: DataFrame) -> DataFrame:
    """Row counts of the raw encounter table and of each lookup table that has rows."""
    raw_count = raw.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("raw_encounters").alias("table_name"), "rows")
    lookups = mapping_rows.groupBy("section").agg(F.count(F.lit(1)).alias("rows")).select(
        F.concat(F.lit("ids_"), F.col("section")).alias("table_name"), "rows")
    return raw_count.unionByName(lookups)


def check_stored_loads(expected: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Compare the ``expected`` rows of each table with what is stored: NULL stored rows mean no complete table.

    ``expected`` is the result of ``verify_loads``, which has at most four rows.
    """
    stored = [(r.table_name, r.rows, warehouse.table(r.table_name).count() if warehouse.exists(r.table_name) else None)
              for r in expected.collect()]
    found = warehouse.spark.createDataFrame(stored, "table_name string, rows long, stored_rows long")
    return found.withColumn("matches", F.col("rows").eqNullSafe(F.col("stored_rows")))


def verify_loads_job(spark: SparkSession, folder: str) -> DataFrame:
    return verify_loads(extract(spark, folder), split_sectioned_lines(mapping_lines(spark, folder)))


def decoding_table(spark: SparkSession, folder: str) -> DataFrame:
    """``(section, id, description)``: the winning lookup row per section and id."""
    return latest_lookup(split_sectioned_lines(mapping_lines(spark, folder)))


def _section_lookup(lookup: DataFrame, section: str, id_col: str, desc_col: str) -> DataFrame:
    return lookup.where(F.col("section") == section).select(
        F.col("id").alias(id_col), F.col("description").alias(desc_col))


def fct_encounter_decoded(fct: DataFrame, lookup: DataFrame) -> DataFrame:
    """The fact's three coded ids with their descriptions; one row per fact row."""
    out = fct.select("encounter_id", *SECTION_COLUMNS.values())
    for section, col in SECTION_COLUMNS.items():
        key = f"_{section}_key"
        side = _section_lookup(lookup, section, key, f"{section}_description")
        out = out.join(side, out[col].cast("long") == side[key], "left").drop(key)
    return out.select("encounter_id", *[x for s, c in SECTION_COLUMNS.items() for x in (c, f"{s}_description")])


def fct_encounter_decoded_job(spark: SparkSession, folder: str) -> DataFrame:
    return fct_encounter_decoded(fact_from_folder(spark, folder), decoding_table(spark, folder))


def readmission_by_coded_id(fct: DataFrame, lookup: DataFrame, section: str) -> DataFrame:
    """Thirty-day readmission per coded id of ``section`` with its description.

    The fact is rolled up first; only the per-id result meets the lookup.
    """
    col = SECTION_COLUMNS[section]
    rates = readmission_rates(fct, [col])
    side = _section_lookup(lookup, section, "_key", "description")
    joined = rates.join(side, rates[col].cast("long") == side["_key"], "left")
    return joined.select(col, "description", "encounters", "readmissions_30d", "readmission_rate_30d_pct")


def readmission_by_admission_type_job(spark, folder):
    return readmission_by_coded_id(fact_from_folder(spark, folder), decoding_table(spark, folder), "admission_type")


def readmission_by_discharge_disposition_job(spark, folder):
    return readmission_by_coded_id(fact_from_folder(spark, folder), decoding_table(spark, folder),
                                   "discharge_disposition")


def readmission_by_admission_source_job(spark, folder):
    return readmission_by_coded_id(fact_from_folder(spark, folder), decoding_table(spark, folder), "admission_source")


def unmapped_lookup_ids(fct: DataFrame, lookup: DataFrame) -> DataFrame:
    """Coded ids used on stays that the lookup files do not decode, with their stay counts."""
    ids = fct.select(*[F.col(c).alias(s) for s, c in SECTION_COLUMNS.items()]).unpivot(
        [], list(SECTION_COLUMNS), "section", "id")
    used = ids.where(F.col("id").isNotNull()).groupBy("section", "id").agg(
        F.count(F.lit(1)).alias("encounters"))
    known = lookup.select("section", F.col("id").alias("_id"))
    return used.join(known, (used.section == known.section) & (used.id.cast("long") == known._id), "left_anti")


def unmapped_lookup_ids_job(spark, folder):
    return unmapped_lookup_ids(fact_from_folder(spark, folder), decoding_table(spark, folder))


def lookup_id_conflicts(mapping_rows: DataFrame) -> DataFrame:
    """Section ids described by more than one lookup row, with their distinct descriptions."""
    grouped = mapping_rows.where(F.col("id").isNotNull()).groupBy("section", "id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_set("description")).alias("descriptions"))
    return (grouped.where(F.col("rows") > 1)
            .withColumn("differs", F.size("descriptions") > 1))


def lookup_id_conflicts_job(spark, folder):
    return lookup_id_conflicts(split_sectioned_lines(mapping_lines(spark, folder)))


# Reference SQL: lookup files and decoding.
_HEADER_CASE = "case text " + " ".join(
    f"when '{h}' then '{s}'" for h, s in SECTION_HEADERS.items()) + " end"

LOAD_ID_MAPPINGS_SQL = f"""
with t as (select file_name, line_no, regexp_replace(line, '^\\s+|\\s+$', '', 'g') as text from id_mapping_lines),
h as (select *, {_HEADER_CASE} as hs from t where text <> ''),
o as (select *, max(case when hs is not null then line_no end)
        over (partition by file_name order by line_no rows between unbounded preceding and current row) as open_at
      from h),
s as (select o.*, hh.hs as section from o join h hh on hh.file_name = o.file_name and hh.line_no = o.open_at),
last as (select file_name, hs, max(line_no) as last_at from h where hs is not null group by 1, 2),
kept as (select s.* from s join last on last.file_name = s.file_name and last.hs = s.section
         and last.last_at = s.open_at where s.hs is null),
parts as (select *, case when contains(text, ',') then split_part(text, ',', 1) else text end as id_text from kept)
select file_name, line_no, section,
  case when regexp_full_match(id_text, '[+-]?[0-9]+') then try_cast(id_text as bigint) end as id,
  case when contains(text, ',') then substr(text, instr(text, ',') + 1) end as description
from parts
"""

LOOKUP_SQL = f"""
select section, id, description from ({LOAD_ID_MAPPINGS_SQL}) m where id is not null
qualify row_number() over (partition by section, id order by file_name desc, line_no desc) = 1
"""

VERIFY_LOADS_SQL = f"""
select 'raw_encounters' as table_name, count(*) as rows from encounter_extract
union all
select 'ids_' || section, count(*) from ({LOAD_ID_MAPPINGS_SQL}) m group by section
"""

FCT_ENCOUNTER_DECODED_SQL = f"""
with fct as ({FCT_ENCOUNTER_SQL}), lk as ({LOOKUP_SQL})
select f.encounter_id,
  f.admission_type_id, a.description as admission_type_description,
  f.discharge_disposition_id, d.description as discharge_disposition_description,
  f.admission_source_id, s.description as admission_source_description
from fct f
left join lk a on a.section = 'admission_type' and a.id = f.admission_type_id
left join lk d on d.section = 'discharge_disposition' and d.id = f.discharge_disposition_id
left join lk s on s.section = 'admission_source' and s.id = f.admission_source_id
"""


def _by_coded_id_sql(section: str) -> str:
    col = SECTION_COLUMNS[section]
    return f"""
with fct as ({FCT_ENCOUNTER_SQL}), lk as ({LOOKUP_SQL}),
agg as (select {col}, count(*) as encounters, cast(sum(readmitted_30d_flag) as bigint) as readmissions_30d
        from fct group by 1)
select agg.{col}, lk.description, encounters, readmissions_30d,
  {_q.rate('readmissions_30d', 'encounters')} as readmission_rate_30d_pct
from agg left join lk on lk.section = '{section}' and lk.id = agg.{col}
"""


READMISSION_BY_ADMISSION_TYPE_SQL = _by_coded_id_sql("admission_type")
READMISSION_BY_DISCHARGE_DISPOSITION_SQL = _by_coded_id_sql("discharge_disposition")
READMISSION_BY_ADMISSION_SOURCE_SQL = _by_coded_id_sql("admission_source")

UNMAPPED_LOOKUP_IDS_SQL = f"""
with fct as ({FCT_ENCOUNTER_SQL}), lk as ({LOOKUP_SQL}),
ids as (select 'admission_type' as section, admission_type_id as id from fct
        union all select 'discharge_disposition', discharge_disposition_id from fct
        union all select 'admission_source', admission_source_id from fct)
select section, id, count(*) as encounters from ids
where id is not null and not exists (select 1 from lk where lk.section = ids.section and lk.id = ids.id)
group by 1, 2
"""

LOOKUP_ID_CONFLICTS_SQL = f"""
with m as ({LOAD_ID_MAPPINGS_SQL})
select section, id, count(*) as rows,
  list_sort(list_distinct(coalesce(list(description) filter (where description is not null), []))) as descriptions,
  count(distinct description) > 1 as differs
from m where id is not null group by 1, 2 having count(*) > 1
"""
